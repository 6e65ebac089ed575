"""Incrementally sync the merchandising platform's tables into stored tables via CSV extracts."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, lit, to_json

from showledger.files import Journal
from showledger.functions.values import is_between
from showledger.jobs.dimensions import apply_dimension_delivery
from showledger.jobs.loading import window_bounds
from showledger.jobs.progress import FeedCheckpoint
from showledger.operators.lookups import with_keys_of
from showledger.operators.totals import union_by_name
from showledger.operators.versions import first_per_key
from showledger.plans.platform import PLATFORM_TABLES, PRODUCTS, PlatformTable
from showledger.plans.warehouse import LandingWarehouse
from showledger.run_dates import DEFAULT_RUN_TIME
from showledger.scratch import materialize
from showledger.session import run_in_parallel
from showledger.sources.formats import CSV
from showledger.sources.manifest import NewFiles
from showledger.sources.store import Store


def get_window_log(store: Store, job: str) -> Journal:
    """Return a sync job's log of completed windows, each with its `begin`, `end` and `rows` copied per table."""
    return Journal(store.folder / "runs" / f"windows-{job}")


def copy_changes(
    store: Store,
    files: NewFiles,
    job: str,
    tables: Sequence[PlatformTable],
    windows: int,
) -> None:
    """Copy change records from new raw files window by window, logging each window once every table has stored it.

    A run resumes from the watermark (the end of the last window) or the earliest change missing from the stored
    tables, whichever is earlier, so late-arriving changes are always copied. Extracts are retained under `extracts/`
    as an audit trail of the source data.
    """
    log = get_window_log(store, job)
    change_times_df = union_by_name(
        *run_in_parallel(
            store.spark, partial(_get_pending_change_times, store, files), tables
        )
    )
    min_time, max_time = change_times_df.agg(
        F.min("changed_at"), F.max("changed_at")
    ).first()
    if min_time is None:
        return
    if last_window := log.latest():
        watermark = datetime.fromisoformat(last_window["end"])
        min_time = min(min_time, watermark)
        max_time = max(max_time, watermark)
    for begin, end in window_bounds(min_time, max_time, windows):
        counts = run_in_parallel(
            store.spark, partial(_copy_window, store, files, begin, end), tables
        )
        counts_by_source = {table.source: count for table, count in zip(tables, counts)}
        log.append(
            {
                "begin": begin.isoformat(),
                "end": end.isoformat(),
                "rows": counts_by_source,
            }
        )


def ods_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, windows: int = 3
) -> DataFrame:
    """Sync changed products from the merchandising platform into the current products table via CSV extracts."""
    store = Store(spark, output_dir)
    files = store.manifest("products").unloaded_sources(data_dir, [PRODUCTS.source])
    copy_changes(store, files, "products", [PRODUCTS], windows)
    files.enter()
    return store.table(PRODUCTS.target).read()


def platform_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: int = 3,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sync all six platform tables using shared windows, and propagate changes to any warehouse in the same folder.

    Returns the change time, null count and total text length of every stored row, for reconciliation against the
    platform.
    """
    store = Store(spark, output_dir)
    files = store.manifest("platform").unloaded_sources(
        data_dir, (table.source for table in PLATFORM_TABLES)
    )
    copy_changes(store, files, "platform", PLATFORM_TABLES, windows)
    if files.sources and FeedCheckpoint(store).has_begun:
        delivery = {
            table.source: _find_new_rows(store, files, table)
            for table in PLATFORM_TABLES
            if files.paths(table.source)
        }
        apply_dimension_delivery(
            LandingWarehouse(spark, data_dir, run_time), store, delivery
        )
    files.enter()
    return union_by_name(
        *(
            _build_row_checks(table, store.table(table.target).read())
            for table in PLATFORM_TABLES
        )
    )


def _find_new_rows(store: Store, files: NewFiles, table: PlatformTable) -> DataFrame:
    """Return the synced rows that are not yet in the warehouse.

    On a version tie the warehouse row is kept, because the CSV round trip converts empty strings to null.
    """
    synced_df = with_keys_of(
        store.table(table.target).read(), files.rows(table.source), table.key
    )
    warehouse_table = store.table(table.source)
    return (
        table.newer_than(synced_df, warehouse_table.read(), table.source_key)
        if warehouse_table.exists
        else synced_df.filter("false")
    )


def _get_pending_change_times(
    store: Store, files: NewFiles, table: PlatformTable
) -> DataFrame:
    """Return the timestamps of change records that are newer than the stored row for their key."""
    changes_df = files.rows(table.source).select(*table.columns)
    target = store.table(table.target)
    target.create(changes_df.schema)
    return table.newer_than(changes_df, target.read(), table.key).selectExpr(
        f"{table.changed_at} as changed_at"
    )


def _copy_window(
    store: Store, files: NewFiles, begin: datetime, end: datetime, table: PlatformTable
) -> int:
    """Extract the changes from `begin` to `end` inclusive, upsert them from the extract, and return the row count."""
    extract_dir = (
        store.folder
        / "extracts"
        / table.target
        / f"{end.date()}-{uuid.uuid4().hex[:8]}"
    )
    changes_df = (
        files.rows(table.source)
        .select(*table.columns)
        .filter(is_between(table.changed_at, begin, end))
    )
    metrics = Observation()
    extract_df = materialize(
        _round_trip_csv(changes_df, table.key, extract_dir.path).observe(
            metrics, F.count("*").alias("rows")
        )
    )

    def merge_latest(stored_df: DataFrame) -> DataFrame:
        return first_per_key(
            stored_df.unionByName(extract_df), [table.key], [table.version().desc()]
        )

    if metrics.get["rows"]:
        store.table(table.target).merge(extract_df, [table.key], merge_latest)
    return metrics.get["rows"]


def _round_trip_csv(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write rows to CSV and read them back. Arrays are JSON-encoded; empty strings become null except in the key."""
    array_types = {
        name: dtype for name, dtype in df.dtypes if dtype.startswith("array")
    }
    serialized_df = df.withColumns({name: to_json(name) for name in array_types})
    CSV.write(serialized_df, path)
    restored_columns = {
        name: from_json(name, dtype) for name, dtype in array_types.items()
    }
    if (key, "string") in df.dtypes:
        restored_columns[key] = coalesce(key, lit(""))
    return CSV.read(df.sparkSession, serialized_df.schema, [path]).withColumns(
        restored_columns
    )


def _build_row_checks(table: PlatformTable, df: DataFrame) -> DataFrame:
    length_exprs = {
        "string": "coalesce(length({}), 0)",
        "array<string>": "coalesce(length(array_join({}, '')), 0)",
    }
    text_length = " + ".join(
        [
            "0L",
            *(
                length_exprs[dtype].format(name)
                for name, dtype in df.dtypes
                if dtype in length_exprs
            ),
        ]
    )
    return df.selectExpr(
        f"'{table.source}' as table_name",
        f"string({table.key}) as row_key",
        f"{table.changed_at} as changed_at",
        " + ".join(f"int({name} is null)" for name in df.columns) + " as null_count",
        f"{text_length} as text_length",
    )
