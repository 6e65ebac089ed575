"""Apply new polls and crawled files incrementally to a stored warehouse, keeping its tables consistent intraday."""

import hashlib
from collections.abc import Collection, Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, struct

from showledger.functions.money import FEE, YUAN, total
from showledger.functions.times import business_day
from showledger.functions.values import literal, is_between
from showledger.jobs.dimensions import CHANNEL_TABLES, load_new_dimension_files
from showledger.jobs.loading import merge_versions
from showledger.jobs.progress import (
    EXPORT_FEEDS,
    ORDER_FEEDS,
    ORDER_FILES,
    FeedCheckpoint,
)
from showledger.jobs.refresh import (
    run_in_dependency_order,
    store_missing_tables,
    get_stored_dependencies,
)
from showledger.jobs.summaries import ORDER_FACTS
from showledger.operators.lookups import from_lowest_key, with_keys_of
from showledger.operators.sizing import BROADCAST_BYTES, input_size_at_most
from showledger.operators.totals import union_by_name
from showledger.operators.versions import anti_join_by_keys
from showledger.plans.orders import COMMISSION, HAS_CREATE_TIME
from showledger.plans.warehouse import FEEDS, LandingWarehouse, Warehouse, lineage
from showledger.run_dates import BUSINESS_DAY_HOUR, DEFAULT_RUN_TIME, at_hour
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.store import Store

SOURCES = ("cps_orders", "leader_orders", "crawled_orders")
EXPORT_FACTS = ("dwd_commission_orders", "dwd_recreation_orders", "dwd_mcn_orders")
# Summaries aggregated directly from orders, and the summaries derived from those.
SUMMED = ("dws_sales_daily", "dws_slices")
DERIVED = ("dws_sales_owned", *CHANNEL_TABLES)
# Stored dimensions are reused as is, so rebuilt days follow the same rules as untouched days.
# `showledger.jobs.dimensions` updates them along with every day they affect.
DIMENSIONS = (
    "sheet_rows",
    "dim_accounts",
    "dwd_item_periods",
    "ods_slice_periods",
    "ods_code_lists",
)
CONTROL_TOTAL_TABLES = ("dwd_orders", "dws_sales_daily", *DERIVED)


def is_before_run_day(source: str, run_time: datetime) -> Column:
    """Return a predicate for rows polled before the run day or, for crawled orders, read from another day's file."""
    if source == "crawled_orders":
        return expr(f"contains(file_path, '{run_time.date()}') is not true")
    return expr(f"(fetched_at < {literal(at_hour(run_time.date(), 0))}) is true")


def bootstrap_store(warehouse: Warehouse, store: Store, names: Collection[str]) -> None:
    """Build any feeds, main order facts and named tables missing from the store, and initialize the checkpoint."""
    store_missing_tables(
        warehouse,
        store,
        [*ORDER_FEEDS, *ORDER_FACTS, "dim_accounts", "sheet_rows", *names],
    )
    if not (checkpoint := FeedCheckpoint(store)).has_begun:
        checkpoint.finish(warehouse.run_time.date())


def filter_unloaded_rows(store: Store, source: str, raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that are newer than their order's stored row. Only ids and versions are compared."""
    # Prefiltering on the incoming order ids saves a shuffle for small inputs but adds one for large inputs.
    arrival_dfs = []
    prefilter = (
        with_keys_of if input_size_at_most(raw_df, BROADCAST_BYTES) else from_lowest_key
    )
    for name in _get_source_feeds(source):
        feed = FEEDS[name]
        version = struct(*feed.version)
        incoming_df = feed.versions(feed.extract(raw_df)).select(
            "oid", version.alias("offered")
        )
        stored_df = prefilter(
            store.table(name).read().select("oid", version.alias("stored")),
            incoming_df,
            "oid",
        )
        joined_df = incoming_df.join(stored_df, "oid", "left")
        arrival_dfs.append(
            joined_df.filter("stored is null or offered > stored").select(
                "offered.arrival_no"
            )
        )
    return materialize(
        with_keys_of(raw_df, materialize(union_by_name(*arrival_dfs)), "arrival_no")
    )


def apply_delivery(
    warehouse: Warehouse,
    store: Store,
    delivery: Mapping[str, DataFrame],
    not_after: date | None = None,
) -> date | None:
    """Merge new rows from any of the `SOURCES` into the stored feeds, and update the stored facts and summaries.

    Facts are updated per order. Summaries are rebuilt from the first affected business day, or from `not_after` if
    that is earlier, and that start day is returned. Deliveries may be stale, duplicated, empty or out of order. An
    interrupted run is completed by the next one.
    """

    def load_feed(name: str) -> None:
        feed = FEEDS[name]
        if not (
            versions := feed.versions(feed.extract(delivery[feed.source]))
        ).isEmpty():
            merge_versions(store.table(name), feed, versions)

    run_in_parallel(
        store.spark,
        load_feed,
        [name for source in delivery for name in _get_source_feeds(source)],
    )
    checkpoint = FeedCheckpoint(store)
    run_day = warehouse.run_time.date()
    changed_ids_df = materialize(checkpoint.changed_orders())
    feeds = _read_changed_orders(store, ORDER_FEEDS, changed_ids_df)
    # A changed order affects both its current and its previous business day.
    affected_dfs = [
        feeds["ods_orders"],
        feeds["ods_leader_orders"],
        *_read_changed_orders(store, ORDER_FACTS, changed_ids_df).values(),
    ]
    if run_day != checkpoint.run_day:
        affected_dfs += _find_recently_shipped_orders(
            store, *sorted([run_day, checkpoint.run_day])
        )
    create_times_df = union_by_name(
        *(df.select("order_create_time") for df in affected_dfs)
    )
    days = [
        create_times_df.agg(business_day("min(order_create_time)")).first()[0],
        checkpoint.unfinished_from,
        not_after,
    ]
    first_day = min(filter(None, days), default=None)

    checkpoint.begin(first_day)
    if not changed_ids_df.isEmpty():
        _update_facts(
            warehouse.given(**feeds), store, changed_ids_df, checkpoint.changed_feeds()
        )
    if first_day:
        _replace_summaries(warehouse, store, first_day)
    checkpoint.finish(run_day, first_day)
    return first_day


def warehouse_intraday_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply dimension changes, then new order polls, fee polls and crawled files, to the stored warehouse.

    Only raw files that no earlier run has loaded are read. Returns control totals per table and day before the first
    order delivery (stage 0) and after each delivery. Tables missing from the output folder are first bootstrapped from
    the data available before the run day.
    """
    warehouse = LandingWarehouse(spark, data_dir, run_time)
    store = Store(spark, output_dir)
    files = store.manifest(ORDER_FILES).unloaded_sources(data_dir, SOURCES)
    is_resumed = FeedCheckpoint(store).has_begun
    initial_inputs = {
        source: warehouse[source].filter(is_before_run_day(source, run_time))
        for source in SOURCES
    }
    bootstrap_store(
        warehouse.given(**initial_inputs),
        store,
        ["dwd_item_periods", *EXPORT_FACTS, *SUMMED, *DERIVED],
    )
    if is_resumed:
        load_new_dimension_files(warehouse, store)
    stage_totals = [_compute_control_totals(store)]
    for source in SOURCES:
        delivery = (
            {source: filter_unloaded_rows(store, source, files.rows(source))}
            if files.paths(source)
            else {}
        )
        stage_totals.append(
            _compute_control_totals(
                store, changed_from=apply_delivery(warehouse, store, delivery)
            )
        )
    files.enter()
    return union_by_name(
        *(
            df.select(lit(stage).alias("stage_no"), "*")
            for stage, df in enumerate(stage_totals)
        )
    )


def _get_source_feeds(source: str) -> list[str]:
    return [name for name in ORDER_FEEDS if FEEDS[name].source == source]


def _get_existing_tables(store: Store, names: Iterable[str]) -> list[str]:
    return [name for name in names if store.table(name).exists]


def _read_changed_orders(
    store: Store, names: Collection[str], changed_ids_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the changed orders' rows from each stored table, keyed by table name."""
    filtered_dfs = [
        with_keys_of(store.table(name).read(), changed_ids_df, "oid") for name in names
    ]
    return dict(zip(names, run_in_parallel(store.spark, materialize, filtered_dfs)))


def _find_recently_shipped_orders(
    store: Store, earlier_run: date, later_run: date
) -> list[DataFrame]:
    """Return the orders whose "shipped yesterday" status may differ between the two run days."""
    is_recently_shipped = is_between(
        "date(send_time)", earlier_run - timedelta(days=1), later_run
    )
    return [
        store.table(name).read().filter(is_recently_shipped) for name in ORDER_FACTS
    ]


def _update_facts(
    changes_warehouse: Warehouse,
    store: Store,
    changed_ids_df: DataFrame,
    feeds: set[str],
) -> None:
    """Upsert the changed orders into each stored fact downstream of `feeds`, deleting any that no longer qualify."""

    def update_fact(name: str) -> None:
        updates_df = changes_warehouse.build(name)
        keys = ["oid"]
        store.table(name).merge(
            changed_ids_df,
            keys,
            lambda df: anti_join_by_keys(df, changed_ids_df, keys).unionByName(
                updates_df
            ),
        )

    downstream_facts = (
        name for name in (*ORDER_FACTS, *EXPORT_FACTS) if feeds & lineage(name)
    )
    run_in_parallel(
        store.spark, update_fact, _get_existing_tables(store, downstream_facts)
    )


def _replace_summaries(warehouse: Warehouse, store: Store, first_day: date) -> None:
    """Rebuild the stored summaries from `first_day` onward.

    Orders and exports are read from the store, because the raw folder may hold more or less data than was delivered.
    """
    start = at_hour(first_day, BUSINESS_DAY_HOUR)
    inputs = {name: store.table(name).read_created_since(start) for name in ORDER_FACTS}
    inputs |= {
        name: from_lowest_key(store.table(name).read(), inputs["dwd_orders"], "oid")
        for name in EXPORT_FEEDS
    }
    inputs |= {
        name: store.table(name).read()
        for name in _get_existing_tables(store, DIMENSIONS)
    }
    summaries = _get_existing_tables(store, [*SUMMED, *DERIVED])
    rebuilt_dfs = {}

    def rebuild_summary(name: str) -> None:
        upstream_dfs = {
            dep: rebuilt_dfs[dep] for dep in get_stored_dependencies(name, summaries)
        }
        table = store.table(name)
        table.replace_days(
            warehouse.given(**inputs, **upstream_dfs).build(name),
            "order_date",
            first_day,
        )
        if name in SUMMED:
            rebuilt_dfs[name] = table.read_last_days()

    run_in_dependency_order(store.spark, rebuild_summary, summaries)


def _compute_control_totals(
    store: Store, changed_from: date | None = None
) -> DataFrame:
    """Return row count, GMV and commission per table and business day for the current table versions.

    The totals are stored with a hash of each table's version and recomputed only for tables that have changed. If the
    caller knows that days before `changed_from` are unchanged, only undated rows and rows from that day onward are
    aggregated; otherwise the whole table is.
    """
    totals = store.table("control_totals")
    tables = {name: store.table(name) for name in CONTROL_TOTAL_TABLES}
    hashes = {
        name: hashlib.sha256(str(table.paths).encode()).hexdigest()
        for name, table in tables.items()
    }
    changed_tables = [
        name for name in CONTROL_TOTAL_TABLES if totals.notes.get(name) != hashes[name]
    ]
    is_unchanged_day = expr(f"(order_date < {literal(changed_from)}) is true")

    def select_measures(name: str) -> DataFrame:
        df = tables[name].read()
        is_fact = name in ORDER_FACTS
        if changed_from and is_fact:
            recent_df = tables[name].read_created_since(
                at_hour(changed_from, BUSINESS_DAY_HOUR)
            )
            df = recent_df.unionByName(df.filter(f"not ({HAS_CREATE_TIME})"))
        return df.select(
            lit(name).alias("table_name"),
            (
                business_day("order_create_time").alias("order_date")
                if is_fact
                else "order_date"
            ),
            col("amount" if is_fact else "origin_gmv").alias("gmv"),
            (
                "commission"
                if "commission" in df.columns
                else expr(COMMISSION).alias("commission")
            ),
        )

    if changed_tables:
        grouped = (
            union_by_name(
                *run_in_parallel(store.spark, select_measures, changed_tables)
            )
            .filter(~is_unchanged_day)
            .groupBy("table_name", "order_date")
        )
        sums = total("gmv", YUAN).alias("gmv"), total("commission", FEE).alias(
            "commission"
        )
        recomputed_df = grouped.agg(count("*").alias("row_count"), *sums)
        totals.create(recomputed_df.schema)
        totals.replace(
            recomputed_df.union(
                totals.read().filter(
                    is_unchanged_day | ~col("table_name").isin(changed_tables)
                )
            ),
            hashes,
        )
    return totals.read()
