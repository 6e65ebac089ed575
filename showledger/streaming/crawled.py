"""Incremental ingestion of crawler files, with a ledger of per-file counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from showledger.functions.money import count_where
from showledger.operators.lookups import join_lookup
from showledger.sources.store import Store
from showledger.streaming.batches import (
    RawStream,
    RunningTotals,
    run_stream,
    is_batch_committed,
)

FILE_KEYS = ["feed", "file_path"]


def count_by_file(lines: DataFrame) -> DataFrame:
    """Count the lines, distinct orders and lines with a null order ID in each file."""
    return lines.groupBy(*FILE_KEYS).agg(
        count("*").alias("line_count"),
        count_distinct("oid").alias("order_count"),
        count_where("oid is null").alias("keyless_count"),
    )


class FileLedger:
    """Tracks the latest line of each crawled order, plus each file's ingested and still-current line counts."""

    def __init__(self, store: Store, lines: DataFrame):
        self._files = store.table("crawled_files")
        self._current = RunningTotals(
            records=store.table("crawled_lines"),
            totals=store.table("crawled_current_counts"),
            keys=["feed", "oid"],
            version=["arrival_no"],
            groups=FILE_KEYS,
            measures=["current_count"],
            contribution=lambda df: df.selectExpr("*", "1L as current_count"),
        )
        self._files.create(count_by_file(lines).schema)
        self._current.create(lines)

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Load a batch of complete files, skipping those already in the ledger. New files are recorded in it last."""
        if is_batch_committed(self._files, batch_id):
            return
        new_lines = lines.join(self._files.read(), FILE_KEYS, "left_anti").select(
            *lines.columns
        )
        self._current.apply(new_lines.filter("oid is not null"), batch_id)
        self._files.append(count_by_file(new_lines), {"batch_id": batch_id})

    def read(self) -> DataFrame:
        return (
            self._files.read()
            .join(self._current.totals.read(), FILE_KEYS, "left")
            .fillna({"current_count": 0})
        )


def stream_crawled_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Ingest each crawler file exactly once as it arrives and return the file ledger."""
    store = Store(spark, output_dir)
    raw_stream = RawStream(
        store,
        "crawled_files",
        data_dir,
        ["crawled_orders"],
        _with_file_arrival_time,
        batches,
        "landed_at",
    )
    lines = raw_stream.rows.drop("landed_at")
    ledger = FileLedger(store, lines)
    run_stream(store, "crawled_files", lines, ledger.load, raw_stream.arrivals)
    return ledger.read()


def _with_file_arrival_time(lines: DataFrame) -> DataFrame:
    """Add `landed_at`, the highest `arrival_no` in each file, so that no file is split across deliveries."""
    return join_lookup(
        lines,
        lines.groupBy("file_path").agg(F.max("arrival_no").alias("landed_at")),
        ["file_path"],
    )
