"""DataFrame helpers shared by the corpus operators: document keys, sampling and checkpointing."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from showledger.files import TemporaryFolder
from showledger.scratch import materialize

IDENTITY_COLUMNS = ("ordinal", "text_hash")
_MAX_ORDINAL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_release_requests = WeakKeyDictionary()
_release_lock = Lock()


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced, treating null as empty."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def identity() -> list[Column]:
    """Build the `IDENTITY_COLUMNS`, which order documents by id and distinguish texts with duplicate or null ids."""
    ordinal = coalesce(col("doc_id").cast("long"), lit(_MAX_ORDINAL))
    return [ordinal.alias("ordinal"), xxhash64(text_bytes()).alias("text_hash")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join `results_df`, adding or replacing its columns in `docs_df`. It must be unique on `IDENTITY_COLUMNS`."""
    join_key = unique_column_name(docs_df, "identity")
    result_col = unique_column_name(docs_df, "found")
    value_cols = [name for name in results_df.columns if name not in IDENTITY_COLUMNS]
    packed_df = results_df.select(
        struct(*IDENTITY_COLUMNS).alias(join_key), struct(*value_cols).alias(result_col)
    )
    joined_df = docs_df.withColumn(join_key, struct(*identity())).join(
        packed_df, join_key, "left"
    )
    return joined_df.withColumns(
        {name: col(result_col)[name] for name in value_cols}
    ).drop(join_key, result_col)


def checkpointed(df: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Materialize `df` to shared scratch storage and clean up its shuffle files on the executors.

    Checkpoint aggregates before joining them back on their grouping key. Otherwise Spark reuses the aggregation's
    partitioning for the join, and adaptive query execution cannot split skewed partitions.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last thread exits this context. Query results are unaffected."""
    with _release_lock:
        previous_values = _release_requests.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _release_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int
) -> DataFrame:
    """Return the `text`, `doc_id` and 0/1 `label` of a deterministic sample of at most `max_documents` documents.

    `labels_df` has `doc_id` and `label`; rows with a null in either are ignored. An id with multiple labels is labelled
    1 if any is nonzero, and an id with multiple texts keeps the lexicographically greatest.
    """
    valid_labels_df = labels_df.select(
        "doc_id", (col("label").cast("int") != 0).cast("int").alias("label")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    joined_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", valid_text())
    )
    sample_df = joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return checkpointed(sample_df.select("text", "doc_id", "label"))
