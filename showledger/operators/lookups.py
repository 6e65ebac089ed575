"""Lookup joins for enriching and filtering DataFrames by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    posexplode,
    split,
    xxhash64,
)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially large lookup table to a DataFrame whose join keys may be skewed.

    Spark broadcasts the lookup table if its measured size allows. Otherwise, adaptive query execution splits a hot key
    across tasks, but only if both sides are shuffled specifically for this join. A table that was just reduced to one
    row per key is not reshuffled, so the hot key would end up in a single task. Adding the key's hash to the join keys
    forces that shuffle on both sides.
    """
    key_hash = xxhash64(*join_keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*join_keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def from_lowest_key(history: DataFrame, recent: DataFrame, key: str) -> DataFrame:
    """Filter `history` to rows whose key is at least the minimum key in `recent`.

    When keys increase over time, Parquet statistics let the scan skip most of the history.
    """
    return history.filter(col(key) >= recent.agg(F.min(key)).scalar())


def with_keys_of(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Filter `history` to rows whose key appears in `changes`."""
    return join_lookup(
        from_lowest_key(history, changes, key),
        changes.select(key).distinct(),
        [key],
        "left_semi",
    )


def ensure_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` so that the optimizer knows the key is unique.

    Spark can then eliminate a left join to this table, and its upstream computation, when none of its columns is used.
    """
    return df.dropDuplicates([key])


def with_names(
    df: DataFrame, lookup_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Resolve several id columns to names using one lookup table (a role-playing dimension).

    `lookup_df` has two columns, an id and its name. `column_map` maps each output column to its source id column.
    """
    for name_col, id_col in column_map.items():
        df = df.join(
            lookup_df.toDF(f"_{name_col}_id", name_col),
            F.expr(f"{id_col} = _{name_col}_id"),
            "left",
        )
    return df.drop(*(f"_{name_col}_id" for name_col in column_map))


def with_name_lists(
    df: DataFrame, key: str, lookup_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    """Resolve columns of comma-separated ids to names, like `with_names`. `df` must be unique by `key`.

    Order and duplicates are preserved, ids without a name are left unchanged, and an empty list yields null.
    """
    id_lists = create_map(
        *(
            expr
            for name_col, ids_col in column_map.items()
            for expr in (lit(name_col), col(ids_col))
        )
    )
    exploded_ids = (
        df.select(key, explode(id_lists).alias("role", "ids"))
        .filter("ids != ''")
        .select(key, "role", posexplode(split("ids", ",")).alias("place", "member_id"))
    )
    listagg_expr = (
        "listagg(coalesce(member_name, member_id), ',') within group (order by place)"
    )
    name_lists = (
        with_names(exploded_ids, lookup_df, {"member_name": "member_id"})
        .groupBy(key)
        .agg(
            *(
                F.expr(f"{listagg_expr} filter (where role = '{name_col}')").alias(
                    name_col
                )
                for name_col in column_map
            )
        )
    )
    return df.join(name_lists, key, "left")
