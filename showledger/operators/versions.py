"""Deduplication of record versions to one row per key.

Each deduplication can be reapplied to its own output combined with new versions, so the same function handles both a
full rebuild from history and an incremental merge of a new batch into the stored table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this as a window group limit that keeps one row per key in each input partition before the shuffle, so
    a hot key costs only one row per task. Unlike `min_by` on a struct, it also allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `version_cols`, ranking nulls lowest."""
    return first_per_key(df, keys, [desc(name) for name in version_cols])


def anti_join_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is absent from `other_df`, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def semi_join_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match `keys_df` on all of its columns, using null-safe equality."""
    return _filter_by_keys(df, keys_df, keys_df.columns, "left_semi")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.selectExpr(*(f"{key} as _other_{key}" for key in keys))
    return df.join(
        keys_df, expr(" and ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = left_df.withColumn("_sign", lit(1)).unionByName(
        right_df.withColumn("_sign", lit(-1))
    )
    return (
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter("_sign != 0")
        .drop("_sign")
    )


def upserted(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `target_df` with `updates_df` upserted into it. The updates must be unique by key."""
    return anti_join_by_keys(target_df, updates_df, keys).unionByName(updates_df)


def latest_with_frozen_columns(
    df: DataFrame,
    keys: Sequence[str],
    frozen_cols: Sequence[str],
    first_seen_col: str,
    last_seen_col: str,
) -> DataFrame:
    """Deduplicate by key, taking `frozen_cols` at the minimum `first_seen_col` and the rest at the maximum `last_seen_col`."""
    earliest_cols = [first_seen_col, *frozen_cols]
    latest_cols = [name for name in df.columns if name not in (*keys, *earliest_cols)]
    aggregated_df = df.groupBy(*keys).agg(
        expr(f"min_by(struct({', '.join(earliest_cols)}), {first_seen_col}) as _early"),
        expr(f"max_by(struct({', '.join(latest_cols)}), {last_seen_col}) as _late"),
    )
    return aggregated_df.selectExpr(*keys, "_early.*", "_late.*").selectExpr(
        *df.columns
    )
