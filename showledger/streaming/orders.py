"""Streaming jobs that maintain tables from the polled order feeds.

Each job lands new polls in its inbox in `batches` deliveries and streams them into its tables.
"""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from showledger.functions.money import FEE, from_cents, from_fee_units
from showledger.functions.times import business_day
from showledger.jobs.loading import merge_versions
from showledger.operators.intervals import (
    IntervalColumns,
    resolve_interval_overlaps,
    join_intervals,
)
from showledger.operators.totals import union_by_name
from showledger.operators.versions import first_per_key, anti_join_by_keys
from showledger.plans.feeds import LEADER_ORDERS, ORDERS, SHOW_INTERVAL
from showledger.plans.labels import INVALID_ORDER_CODE
from showledger.plans.orders import COMMISSION, HAS_CREATE_TIME
from showledger.plans.warehouse import Warehouse
from showledger.scratch import materialize
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable
from showledger.streaming.batches import (
    RawStream,
    RunningTotals,
    run_stream,
    is_batch_committed,
)

STATE_COLUMNS = (
    "oid",
    "arrival_no",
    "account_id",
    "cps_order_status",
    "order_trade_amount",
    "order_create_time",
    "update_time",
)
VERSION_KEYS = ("oid", "update_time", "cps_order_status")

# Land only the fields that the streams read; titles and IDs account for most of an order's size.
_POLL_FIELDS = ("oid", "arrival_no", "fetched_at", "update_time", "cps_order_status")
_STREAMED_FIELDS = {
    "cps_orders": (
        *_POLL_FIELDS,
        "distributor_id",
        "order_trade_amount",
        "order_create_time",
        "arrays_zip(product_view.estimated_income) as product_view",
    ),
    "leader_orders": (*_POLL_FIELDS, "activity_id", "regimental_promotion_amount"),
}

_IS_VALID = f"cps_order_status is distinct from {INVALID_ORDER_CODE}"
_AMOUNT_CENTS = "coalesce(order_trade_amount, 0)"
_AMOUNTS = (
    f"{_AMOUNT_CENTS} as origin_cents",
    f"if({_IS_VALID}, {_AMOUNT_CENTS}, 0) as final_cents",
)


def create_polled_stream(
    store: Store,
    data_dir: str,
    source: str,
    job_name: str,
    batches: int,
    stateful: bool = False,
) -> RawStream:
    """Create a stream of a polled feed over a job's inbox. Fields that are not landed are null."""

    def select_streamed_fields(polled_df: DataFrame) -> DataFrame:
        return polled_df.selectExpr(*_STREAMED_FIELDS[source]).to(polled_df.schema)

    return RawStream(
        store,
        f"{job_name}.{source}",
        data_dir,
        [source],
        select_streamed_fields,
        batches,
        stateful=stateful,
    )


def order_states(polled_df: DataFrame) -> DataFrame:
    """Return the typed state columns of each polled version that has an order ID."""
    return ORDERS.versions(polled_df).select(*STATE_COLUMNS)


def upsert_states(table: StoredTable, states: DataFrame, batch_id: int) -> None:
    """Upsert a batch of order states and record its earliest creation time as the starting point for recomputation."""
    if not is_batch_committed(table, batch_id):
        min_create_time = states.agg(F.min("order_create_time")).first()[0]
        metadata = {
            "batch_id": batch_id,
            "earliest_order": min_create_time and min_create_time.isoformat(),
        }
        merge_versions(table, ORDERS, states, metadata)


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain a table of the latest order states from polled versions, which may arrive out of order."""
    store = Store(spark, output_dir)
    polls = create_polled_stream(store, data_dir, "cps_orders", "order_states", batches)
    states = order_states(polls.rows)
    table = store.table("order_states")
    table.create(states.schema)
    run_stream(
        store,
        "order_states",
        states,
        lambda batch_df, batch_id: upsert_states(table, batch_df, batch_id),
        polls.arrivals,
    )
    return table.read()


def append_new_versions(
    change_log: StoredTable, versions: DataFrame, batch_id: int
) -> None:
    """Append the first arrival of each version not yet in the change log, using null-safe key comparison."""
    if not is_batch_committed(change_log, batch_id):
        deduplicated_df = first_per_key(versions, VERSION_KEYS, ["arrival_no"])
        new_versions = anti_join_by_keys(
            deduplicated_df, change_log.read_near(versions, ["oid"]), VERSION_KEYS
        )
        change_log.append(new_versions, {"batch_id": batch_id})


def stream_order_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Deduplicate overlapping polls into an append-only change log with exactly one row per order version."""
    store = Store(spark, output_dir)
    polls = create_polled_stream(
        store, data_dir, "cps_orders", "order_changes", batches
    )
    versions = polls.rows.filter(ORDERS.usable).select(
        *VERSION_KEYS, "arrival_no", "fetched_at", "order_trade_amount"
    )
    change_log = store.table("order_changes")
    change_log.create(versions.schema)
    run_stream(
        store,
        "order_changes",
        versions,
        lambda batch_df, batch_id: append_new_versions(change_log, batch_df, batch_id),
        polls.arrivals,
    )
    return change_log.read()


def create_order_totals(
    store: Store,
    name: str,
    groups: Sequence[str],
    measures: Sequence[str],
    contribution: Callable[[DataFrame], DataFrame],
) -> RunningTotals:
    """Create running totals in table `name` over the latest order versions, which are stored in `<name>_orders`."""
    orders = store.table(f"{name}_orders")
    totals = store.table(name)
    return RunningTotals(
        orders, totals, ORDERS.keys, ORDERS.version, groups, measures, contribution
    )


def create_business_day_totals(store: Store) -> RunningTotals:
    """Create running totals of order counts and amounts in cents per business day and account."""

    def compute_contribution(states: DataFrame) -> DataFrame:
        dated_orders = states.filter(HAS_CREATE_TIME).withColumn(
            "order_date", business_day("order_create_time")
        )
        return dated_orders.selectExpr(
            "*",
            "1L as origin_orders",
            f"if({_IS_VALID}, 1L, 0L) as final_orders",
            *_AMOUNTS,
        )

    measures = ["origin_orders", "origin_cents", "final_orders", "final_cents"]
    return create_order_totals(
        store,
        "business_day_gmv",
        ["order_date", "account_id"],
        measures,
        compute_contribution,
    )


def create_show_totals(store: Store, shows: DataFrame) -> RunningTotals:
    """Create running totals of order counts and amounts in cents per show.

    Overlaps are resolved once up front, so each order matches at most one interval.
    """
    intervals = materialize(resolve_interval_overlaps(shows, SHOW_INTERVAL))
    interval_cols = IntervalColumns("account_id", "stretch_start", "stretch_end")

    def compute_contribution(states: DataFrame) -> DataFrame:
        matched_df = join_intervals(
            states, "order_create_time", intervals, interval_cols
        )
        return matched_df.selectExpr("*", "1L as order_count", *_AMOUNTS)

    groups = ["account_id", "start_time", "end_time"]
    measures = ["order_count", "origin_cents", "final_cents"]
    return create_order_totals(
        store, "show_gmv", groups, measures, compute_contribution
    )


def _run_totals_stream(
    store: Store, data_dir: str, name: str, running_totals: RunningTotals, batches: int
) -> DataFrame:
    polls = create_polled_stream(store, data_dir, "cps_orders", name, batches)
    states = order_states(polls.rows)
    running_totals.create(states)
    run_stream(store, name, states, running_totals.apply, polls.arrivals)
    return running_totals.totals.read()


def stream_business_day_gmv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain running GMV per business day and account, correcting earlier days as orders are returned or changed."""
    store = Store(spark, output_dir)
    return _run_totals_stream(
        store, data_dir, "business_day_gmv", create_business_day_totals(store), batches
    )


def stream_session_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Maintain running order counts and GMV per recorded show, attributing orders in an overlap to the later show.

    Shows must be known before their orders arrive. Use `stream_show_attribution` for late-arriving or corrected shows.
    """
    store = Store(spark, output_dir)
    running_totals = create_show_totals(
        store, Warehouse(spark, data_dir)["ods_live_records"]
    )
    return _run_totals_stream(store, data_dir, "show_gmv", running_totals, batches)


def order_sides(affiliate_polls: DataFrame, leader_polls: DataFrame) -> DataFrame:
    """Union both feeds into (oid, affiliate, leader) rows with one join side set. Each side sorts by version."""
    affiliate = struct(
        *ORDERS.version,
        "account_id",
        "cps_order_status",
        from_cents("estimated_income").alias("estimated_income"),
    )
    leader = struct(
        *LEADER_ORDERS.version,
        "activity_id",
        expr("cps_order_status as leader_status"),
        from_fee_units("regimental_promotion_amount").alias("service_income"),
    )
    return union_by_name(
        ORDERS.versions(affiliate_polls).select("oid", affiliate.alias("affiliate")),
        LEADER_ORDERS.versions(leader_polls).select("oid", leader.alias("leader")),
    )


def upsert_join_sides(join_state: StoredTable, sides: DataFrame, batch_id: int) -> None:
    """Upsert the latest version of each join side per order. Unmatched sides are retained indefinitely."""

    def merge_latest_sides(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(sides)
        return combined_df.groupBy("oid").agg(
            F.max("affiliate").alias("affiliate"), F.max("leader").alias("leader")
        )

    if not is_batch_committed(join_state, batch_id):
        join_state.merge(sides, ["oid"], merge_latest_sides, {"batch_id": batch_id})


def get_matched_orders(sides: DataFrame) -> DataFrame:
    """Return the orders that have both join sides, with their total commission."""
    matched_df = sides.filter(
        "affiliate is not null and leader is not null"
    ).selectExpr(
        "oid",
        "affiliate.account_id",
        "affiliate.cps_order_status",
        "leader.leader_status",
        "leader.activity_id",
        "affiliate.estimated_income",
        "leader.service_income",
    )
    return matched_df.withColumn("commission", expr(f"cast({COMMISSION} as {FEE})"))


def stream_order_fee_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Join the affiliate and service-fee streams on order ID, regardless of which side arrives first."""
    store = Store(spark, output_dir)
    affiliate = create_polled_stream(
        store, data_dir, "cps_orders", "order_fees", batches
    )
    leader = create_polled_stream(
        store, data_dir, "leader_orders", "order_fees", batches
    )
    sides = order_sides(affiliate.rows, leader.rows)
    join_state = store.table("order_fees")
    join_state.create(sides.schema)
    arrivals = zip_longest(affiliate.arrivals, leader.arrivals)
    run_stream(
        store,
        "order_fees",
        sides,
        lambda batch_df, batch_id: upsert_join_sides(join_state, batch_df, batch_id),
        arrivals,
    )
    return get_matched_orders(join_state.read())
