"""Sum aggregations at one or more grains. Rates are non-additive, so callers derive them from the sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from showledger.functions.money import total


def sum_aggregates(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build a sum expression for each measure, preserving its name and type and treating null as 0."""
    dtypes = dict(df.dtypes)
    return [total(name, dtypes[name]).alias(name) for name in measures]


def sum_by(
    df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str]
) -> DataFrame:
    """Group by `keys` and sum each measure."""
    return df.groupBy(*keys).agg(*sum_aggregates(df, measures))


def sum_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    totals: Sequence[Sequence[str]],
) -> DataFrame:
    """Sum measures by `keys` and by each coarser grouping set in `totals`, in a single shuffle.

    Total rows have null in the rolled-up keys. The `is_total` flag distinguishes them from rows with an actual null key.
    """
    grouping_sets = [list(keys), *map(list, totals)]
    return df.groupingSets(grouping_sets, *keys).agg(
        expr("grouping_id() != 0 as is_total"), *sum_aggregates(df, measures)
    )


def expand_to_day_and_month(df: DataFrame, date_col: str) -> DataFrame:
    """Emit each row once per `grain` ('day' and 'month') with its `period_start`. Aggregate by day before calling."""
    stack_expr = f"stack(2, 'day', {date_col}, 'month', trunc({date_col}, 'month')) as (grain, period_start)"
    return df.selectExpr(stack_expr, "*").drop(date_col)


def with_share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add each row's share of the grand total, using a scalar subquery for the total."""
    return df.withColumn(
        output_col, try_divide(value_col, df.agg(F.sum(value_col)).scalar())
    )


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df
