"""Staff commission workbook. Its eight sheets determine staff pay, so they must be mutually consistent."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from showledger.files import Location
from showledger.jobs.refresh import store_tables
from showledger.jobs.run_log import RunLog
from showledger.operators.totals import union_by_name
from showledger.plans.warehouse import Warehouse
from showledger.reports import company, finance, merchandising, shows
from showledger.session import run_in_parallel
from showledger.sources.store import Store

SHEETS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "live_session_gmv": shows.live_session_gmv,
    "paid_traffic_kpi": shows.paid_traffic_kpi,
    "external_gmv_share": merchandising.external_gmv_share,
    "target_monitor": company.target_monitor,
    "bd_commission_base": merchandising.bd_commission_base,
    "private_domain_sales": shows.private_domain_sales,
    "event_session_actuals": shows.event_session_actuals,
    "slice_settlement": finance.slice_settlement,
}

# All input tables of the sheets. They are snapshotted before the first sheet is written, so loads during the run
# or before a restart cannot make the sheets inconsistent.
SNAPSHOT_TABLES = (
    "staff_users",
    "live_sessions",
    "sheet_rows",
    "ods_commission_income",
    "ods_recreation",
    "ods_mcn_orders",
    "dim_accounts",
    "dwd_orders",
    "dwd_leader_orders",
    "dwd_item_periods",
    "dws_sales_daily",
)

COMPLETION_MARKER = "workbook"


def _current_run_dir(store: Store) -> Location:
    """Return the latest run's directory if that run is incomplete, otherwise the directory for a new run."""
    runs_dir = store.folder / "runs"
    run_names = [name for name in runs_dir.children() if name.startswith("workbook-")]
    if run_names and not RunLog(runs_dir / run_names[-1] / "log").is_done(
        COMPLETION_MARKER
    ):
        return runs_dir / run_names[-1]
    return runs_dir / f"workbook-{len(run_names) + 1:06d}"


def _take_snapshot(warehouse: Warehouse, snapshot: Store, run_log: RunLog) -> None:
    """Take zero-copy snapshots of the input tables that are already stored, and materialize the rest."""
    for name in filter(warehouse.is_stored, SNAPSHOT_TABLES):
        if not run_log.is_done(name):
            warehouse.store.table(name).freeze_as(snapshot.table(name))
            run_log.record(name, "done")
    store_tables(warehouse, snapshot, run_log, SNAPSHOT_TABLES)


def write_workbook(
    spark: SparkSession, data_dir: str, output_dir: str, max_sheets: int | None = None
) -> bool:
    """Write the current run's pending sheets and return whether the workbook is complete.

    Once the workbook is complete, the next call starts a new run that overwrites every sheet.
    """
    store = Store(spark, output_dir)
    run_dir = _current_run_dir(store)
    run_log = RunLog(run_dir / "log")
    snapshot = Store(spark, (run_dir / "snapshot").path)
    _take_snapshot(Warehouse(spark, data_dir), snapshot, run_log)

    def write_sheet(name: str) -> dict:
        sheet = store.sheet(name)
        sheet.replace(SHEETS[name](spark, snapshot.folder.path))
        return {"path": sheet.path}

    is_complete = run_log.work_through([list(SHEETS)], write_sheet, max_sheets)
    if is_complete:
        run_log.record(COMPLETION_MARKER, "done", sheets=list(SHEETS))
    return is_complete


def sheet_sizes(store: Store) -> DataFrame:
    """Return the row and column counts of each sheet, read from the written files."""

    def get_sheet_size(name: str) -> DataFrame:
        sheet_df = store.sheet(name).read()
        column_count = lit(len(sheet_df.columns)).alias("column_count")
        return sheet_df.agg(
            lit(name).alias("sheet_name"), count("*").alias("row_count"), column_count
        )

    return union_by_name(*run_in_parallel(store.spark, get_sheet_size, SHEETS))


def commission_workbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets_per_run: int = 4,
) -> DataFrame:
    """Write all sheets of the staff commission report from a single warehouse snapshot and return their sizes.

    The job stops after every `sheets_per_run` sheets and resumes using only the run log, as it would after a crash.
    """
    if sheets_per_run < 1:
        raise ValueError("sheets_per_run must be at least 1")
    store = Store(spark, output_dir)
    is_complete = False
    while not is_complete:
        is_complete = write_workbook(spark, data_dir, store.folder.path, sheets_per_run)
    return sheet_sizes(store)
