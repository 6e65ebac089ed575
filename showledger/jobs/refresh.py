"""Full refresh: rebuild every stored table from the raw inputs in dependency order."""

from collections.abc import Callable, Collection, Iterator
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from showledger.functions.money import YUAN, total
from showledger.jobs.progress import DIMENSION_FILES, ORDER_FILES, FeedCheckpoint
from showledger.jobs.run_log import RunLog
from showledger.operators.totals import union_by_name
from showledger.plans.platform import PLATFORM_TABLES
from showledger.plans.warehouse import TABLES, LandingWarehouse, Warehouse
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.session import run_in_parallel, run_with_dependencies
from showledger.sources.manifest import list_files
from showledger.sources.raw import SCHEMAS, check_sources, source_path
from showledger.sources.store import Store
from showledger.sources.tables import StoredTable

# Raw inputs that reports read directly. A refresh copies them so that reports need only the output folder.
COPIED_SOURCES = (
    "supplier_firms",
    "product_versions",
    "action_log",
    "item_links",
    "staff_users",
    "shop_accounts",
    "live_sessions",
    "sheet_rows",
)
# Six tables read this view. A refresh materializes it so that the join of orders to exports is shuffled only once.
SHARED_VIEW = "marked_orders"
STORED_TABLES = (
    *(name for name, table in TABLES.items() if not table.view),
    SHARED_VIEW,
    *COPIED_SOURCES,
)
COMPLETION_STEP = "refresh"
_MERGE_KEYS = {
    **{name: table.keys for name, table in TABLES.items()},
    **{table.source: (table.source_key,) for table in PLATFORM_TABLES},
}

# The tables whose row counts and GMV are compared from one refresh to the next.
CONTROL_TOTAL_TABLES = (
    "dim_accounts",
    "dwd_orders",
    "dwd_leader_orders",
    "dwd_item_periods",
    "dws_sales_daily",
    "dws_sales_owned",
    "dws_slice_mcn",
    "dws_slice_recreation",
    "dws_slice_slicer",
    "ads_income_forecast",
    "ads_sale_targets",
    "ads_bd_product_reviews",
)


def get_stored_dependencies(name: str, stored: Collection[str]) -> set[str]:
    """Return the `stored` tables that a table depends on, directly or through tables that are not stored."""
    inputs = TABLES[name].inputs if name in TABLES else []
    return {
        dep
        for source in inputs
        for dep in (
            [source] if source in stored else get_stored_dependencies(source, stored)
        )
    }


def group_by_dependency_level(names: Collection[str]) -> Iterator[tuple[str, ...]]:
    """Yield groups of tables in topological order, each depending only on tables in earlier groups."""
    graph = TopologicalSorter(
        {name: sorted(get_stored_dependencies(name, names)) for name in names}
    )
    graph.prepare()
    while graph.is_active():
        level = graph.get_ready()
        yield level
        graph.done(*level)


def run_in_dependency_order(
    spark: SparkSession, action: Callable[[str], object], names: Collection[str]
) -> None:
    """Run `action` for each table as soon as it has completed for that table's dependencies in `names`."""
    run_with_dependencies(
        spark,
        action,
        {name: sorted(get_stored_dependencies(name, names)) for name in names},
    )


def store_table(
    warehouse: Warehouse,
    store: Store,
    name: str,
    stored: Collection[str],
    lasting: bool = True,
) -> DataFrame:
    """Build, write and return one table. Its dependencies listed in `stored` are read from the store.

    If `lasting` is set, the table is partitioned by day or by key so that later jobs can update it incrementally.
    """
    df = warehouse.given(
        **{
            dep: store.table(dep).read()
            for dep in get_stored_dependencies(name, stored)
        }
    ).build(name)
    table = store.table(name)
    if lasting and name in TABLES and TABLES[name].by_day:
        table.replace_days(df, "order_date")
    else:
        table.replace(df, keys=_MERGE_KEYS.get(name, ()) if lasting else ())
    return table.read()


def store_tables(
    warehouse: Warehouse,
    store: Store,
    run_log: RunLog,
    names: Collection[str],
    lasting: bool = False,
    max_tables: int | None = None,
) -> bool:
    """Store the named tables that the run has not yet completed, and log their row counts."""

    def store_and_count(name: str) -> dict:
        return {"rows": store_table(warehouse, store, name, names, lasting).count()}

    return run_log.work_through(
        group_by_dependency_level(names), store_and_count, max_tables
    )


def store_missing_tables(
    warehouse: Warehouse, store: Store, names: Collection[str]
) -> None:
    """Build and store any of the named tables that do not exist yet."""

    def store_if_missing(name: str) -> None:
        if not store.table(name).exists:
            store_table(warehouse, store, name, names)

    run_in_dependency_order(store.spark, store_if_missing, names)


def get_refresh_log(store: Store, run_time: datetime) -> RunLog:
    """Return the refresh log for a run time, which holds each table's status and row count."""
    return RunLog(store.folder / "runs" / f"refresh-{run_time:%Y%m%dT%H%M%S}")


def refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_time: datetime,
    max_tables: int | None = None,
) -> bool:
    """Build the whole warehouse from the raw inputs in `data_dir`, and return whether it is complete.

    Rerunning with the same run time skips completed tables; a new run time rebuilds them all.

    Raw files are listed before the first table is built, and that listing seeds the intraday jobs' manifests. Those
    jobs skip the listed files and load any that arrive while the refresh is running.
    """
    check_sources(spark, data_dir)
    store = Store(spark, output_dir)
    warehouse = LandingWarehouse(spark, data_dir, run_time)
    run_log = get_refresh_log(store, run_time)
    raw_files = StoredTable(
        store.folder / "runs" / f"raw-files-{run_time:%Y%m%dT%H%M%S}"
    )
    if not run_log.done_steps():
        raw_files.replace(
            list_files(spark, {name: source_path(data_dir, name) for name in SCHEMAS})
        )
    is_complete = store_tables(
        warehouse, store, run_log, STORED_TABLES, lasting=True, max_tables=max_tables
    )
    if is_complete and not run_log.is_done(COMPLETION_STEP):
        FeedCheckpoint(store).finish(run_time.date())
        if raw_files.exists:
            for job in (ORDER_FILES, DIMENSION_FILES):
                store.manifest(job).restart_from(raw_files.read())
        run_log.record(COMPLETION_STEP, "done")
    return is_complete


def control_totals(store: Store) -> DataFrame:
    """Return the row count and paid GMV of the main stored tables. GMV is null for tables without a GMV column."""

    def compute_totals(name: str) -> DataFrame:
        df = store.table(name).read()
        gmv_column = next(
            (column for column in ("amount", "origin_gmv") if column in df.columns),
            None,
        )
        gmv = total(gmv_column, YUAN) if gmv_column else lit(None).cast(YUAN)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            gmv.alias("gmv"),
        )

    return union_by_name(
        *run_in_parallel(store.spark, compute_totals, CONTROL_TOTAL_TABLES)
    )


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    tables_per_run: int = (len(STORED_TABLES) + 1) // 2,
) -> DataFrame:
    """Load all sources, build every layer of the warehouse, and return control totals read from the stored tables.

    The refresh stops after every `tables_per_run` tables and resumes from the run log alone, as it would after a crash.
    """
    if tables_per_run < 1:
        raise ValueError("tables_per_run must be at least 1")
    store = Store(spark, output_dir)
    is_complete = False
    while not is_complete:
        is_complete = refresh(
            spark, data_dir, store.folder.path, run_time, tables_per_run
        )
    return control_totals(store)
