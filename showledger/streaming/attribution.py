"""Attribute orders to live shows, handling out-of-order arrival and later corrections on both sides.

A stream-stream join on the show's time range emits each matching pair of order version and show version once,
regardless of arrival order. It has no watermark, because late data must not be dropped. A superseded version never
becomes current again, so the stored table only needs to add each batch's pairs and drop those with a superseded side.
"""

from datetime import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    floor,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from showledger.functions.times import to_naive_micros
from showledger.operators.totals import union_by_name
from showledger.operators.versions import latest_per_key
from showledger.plans.feeds import LIVE_RECORDS, ORDERS
from showledger.scratch import materialize
from showledger.sources.store import Store
from showledger.streaming.batches import (
    RawStream,
    append_batch_idempotently,
    with_batch_materialization,
    run_stream,
    is_batch_committed,
)
from showledger.streaming.orders import (
    STATE_COLUMNS,
    order_states,
    create_polled_stream,
)

# Join state is keyed by account, time bucket (`cell`) and salt (`lane`) to spread a busy show across many tasks.
# Buckets wrap around modulo _CELLS, which caps how often a long show is replicated without affecting the matches.
_CELL_HOURS, _CELLS, _LANES = 6, 1024, 8
_SHOW_STRUCT = "struct(session_id, feed as show_feed, start_time, end_time) as show"
_HAS_ACCOUNT_AND_CREATE_TIME = (
    "account_id is not null and order_create_time is not null"
)


def show_versions(sessions_df: DataFrame) -> DataFrame:
    """Return `account_id` and a `show` struct for each usable recorded show version and planned show that was held."""
    is_show = f"feed = 'record' and {LIVE_RECORDS.usable} or feed = 'plan' and status_code = 1"
    return sessions_df.filter(is_show).selectExpr("account_id", _SHOW_STRUCT)


def union_with_order_show_pairs(
    order_states_df: DataFrame, shows_df: DataFrame
) -> DataFrame:
    """Union order versions, show versions and the order-show pairs where the order was created during the show."""
    bucketed_orders_df = order_states_df.filter(
        _HAS_ACCOUNT_AND_CREATE_TIME
    ).withColumns(
        {
            "cell": pmod(_cell("order_create_time"), _CELLS),
            "lane": pmod(F.hash("arrival_no"), _LANES),
        }
    )
    start_bucket = _cell("show.start_time")
    end_bucket = _cell("show.end_time")
    bucketed_shows_df = (
        shows_df.filter("show.start_time <= show.end_time")
        .withColumn(
            "cell",
            explode(
                sequence(start_bucket, least(end_bucket, start_bucket + _CELLS - 1))
            ),
        )
        .withColumn("cell", pmod("cell", _CELLS))
        .withColumn("lane", explode(sequence(lit(0), lit(_LANES - 1))))
    )
    key_condition = " and ".join(
        f"made.{key} = held.{key}" for key in ("account_id", "cell", "lane")
    )
    join_condition = expr(
        f"{key_condition} and order_create_time >= show.start_time and order_create_time <= show.end_time"
    )
    pairs_df = bucketed_orders_df.alias("made").join(
        bucketed_shows_df.alias("held"), join_condition
    )
    return union_by_name(
        order_states_df,
        shows_df,
        pairs_df.select(*(f"made.{name}" for name in STATE_COLUMNS), "show"),
    )


class ShowAttribution:
    """Stores all show versions, and the latest version of each order with the current `shows` it is attributed to."""

    def __init__(self, store: Store, stream_df: DataFrame):
        self._shows = store.table("show_versions")
        self._orders = store.table("show_attribution")
        self._shows.create(
            stream_df.selectExpr("account_id", "show.*", "0L as batch_id").schema
        )
        self._orders.create(
            stream_df.select(*STATE_COLUMNS, array("show").alias("shows")).schema
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch from `union_with_order_show_pairs` into the stored tables."""
        shows_df = batch_df.filter("oid is null").selectExpr(
            "account_id", "show.*", f"{batch_id}L as batch_id"
        )
        append_batch_idempotently(self._shows, shows_df, batch_id)
        if is_batch_committed(self._orders, batch_id):
            return
        updates_df = batch_df.filter("oid is not null")
        superseded_df = materialize(self._superseded_records())

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            pairs_df = existing_df.select(
                *STATE_COLUMNS, explode_outer("shows").alias("show")
            ).unionByName(updates_df)
            flagged_df = pairs_df.join(
                superseded_df, expr("show.session_id = superseded_id"), "left"
            )
            current_shows = collect_set(
                when(isnull("superseded_id"), col("show"))
            ).alias("shows")
            return latest_per_key(
                flagged_df.groupBy(*STATE_COLUMNS).agg(current_shows),
                ORDERS.keys,
                ORDERS.version,
            )

        stale_order_ids_df = self._orders_of(
            superseded_df.filter(col("superseded_in") == batch_id)
        )
        self._orders.merge(
            union_by_name(updates_df.select("oid"), stale_order_ids_df),
            ORDERS.keys,
            merge_updates,
            {"batch_id": batch_id},
        )

    def read(self) -> DataFrame:
        """Return one row per order-show pair. Unattributed orders get a single row with null show columns."""
        pairs_df = (
            self._orders.read()
            .filter(_HAS_ACCOUNT_AND_CREATE_TIME)
            .withColumn("show", explode_outer("shows"))
        )
        order_cols = (
            "account_id",
            "order_create_time",
            "cps_order_status",
            "order_trade_amount",
        )
        return pairs_df.select("oid", "show.*", *order_cols)

    def _superseded_records(self) -> DataFrame:
        """Return the show records superseded by a later crawl. The show table does not grow with order volume."""
        records_df = self._shows.read().filter("show_feed = 'record'")
        show_window = Window.partitionBy(*LIVE_RECORDS.keys)
        versions_df = records_df.select(
            col("session_id").alias("superseded_id"),
            col("start_time").alias("superseded_from"),
            F.max("session_id").over(show_window).alias("last_id"),
            F.max("batch_id").over(show_window).alias("superseded_in"),
        )
        return versions_df.filter("superseded_id < last_id")

    def _orders_of(self, superseded_df: DataFrame) -> DataFrame:
        """Return the ids of stored orders attributed to these shows, skipping key ranges with only older orders."""
        min_start_time = superseded_df.agg(F.min("superseded_from")).first()[0]
        recent_orders_df = self._orders.read_created_since(
            min_start_time or datetime.max
        )
        pairs_df = recent_orders_df.select(
            "oid", explode("shows.session_id").alias("superseded_id")
        )
        return pairs_df.join(superseded_df, "superseded_id", "left_semi").select("oid")


def stream_show_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Attribute orders to planned and recorded shows by creation time, including late and corrected shows."""
    store = Store(spark, output_dir)
    order_stream = create_polled_stream(
        store, data_dir, "cps_orders", "show_attribution", batches, stateful=True
    )
    inbox_name = "show_attribution.live_sessions"
    sources = ["live_sessions"]
    session_stream = RawStream(
        store,
        inbox_name,
        data_dir,
        sources,
        lambda df: df,
        batches,
        "session_id",
        stateful=True,
    )
    stream_df = union_with_order_show_pairs(
        order_states(order_stream.rows), show_versions(session_stream.rows)
    )
    attribution = ShowAttribution(store, stream_df)
    arrivals = zip_longest(order_stream.arrivals, session_stream.arrivals)
    run_stream(
        store,
        "show_attribution",
        stream_df,
        with_batch_materialization(attribution.apply),
        arrivals,
    )
    return attribution.read()


def _cell(time_col: str) -> Column:
    return floor(to_naive_micros(time_col) / (_CELL_HOURS * 3600 * 10**6))
