"""Point-in-interval range joins and interval overlap resolution.

Intervals are inclusive at both ends. An interval with a null bound, or that ends before it starts, is empty.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lead, max_by, sequence, struct

from showledger.operators.lookups import join_lookup

# Keys with at most this many intervals are joined without binning.
SMALL_KEY_MAX_INTERVALS = 16
# Maximum bins per key. This limits the replication of long intervals and never affects which rows match.
MAX_BINS = 4096


@dataclass(frozen=True)
class IntervalColumns:
    """Column names for an interval's key and its inclusive start and end dates or timestamps."""

    key: str
    start: str
    end: str


def join_day_periods(
    daily_totals: DataFrame,
    date_col: str,
    periods: DataFrame,
    cols: IntervalColumns,
    how: str = "inner",
) -> DataFrame:
    """Join daily aggregates to the periods that have the same key and contain the date.

    The number of days and periods per key is bounded by the calendar regardless of order volume, so joining on the key
    is sufficient. The key's hash is also compared, as explained in `join_lookup`. For events, use `join_intervals`.
    """
    key_condition = f"{cols.key} = _owner and xxhash64({cols.key}) = xxhash64(_owner)"
    join_condition = (
        f"{key_condition} and {date_col} >= {cols.start} and {date_col} <= {cols.end}"
    )
    return daily_totals.join(
        periods.withColumnRenamed(cols.key, "_owner"), expr(join_condition), how
    ).drop("_owner")


def join_intervals(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    cols: IntervalColumns,
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals that have the same key and contain its `time_col` value.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. Joining on the key alone would compare all points and
    intervals of a hot key in a single task. Instead, keys with many intervals are split into time bins, about one per
    interval, and joined on key and bin. Each point falls in exactly one bin, so no match is lost or duplicated. The
    first and last bins are unbounded, which keeps open-ended intervals cheap.
    """
    intervals = intervals.filter(f"{cols.start} <= {cols.end}")
    bin_specs = (
        intervals.groupBy(cols.key)
        .agg(
            expr(f"{_seconds_since_2000(f'min({cols.end})')} as _low"),
            expr(f"{_seconds_since_2000(f'max({cols.start})')} as _high"),
            expr(f"least(count(*), {MAX_BINS}) as _cells"),
        )
        .filter(f"_cells > {SMALL_KEY_MAX_INTERVALS} and _low < _high")
    )
    bin_spec_cols = ("_low", "_high", "_cells")
    binned_points = (
        join_lookup(points, bin_specs, [cols.key])
        .withColumn("_cell", _cell(time_col))
        .drop(*bin_spec_cols)
    )
    binned_intervals = (
        intervals.join(bin_specs, cols.key, "left")
        .withColumn("_covered", explode(sequence(_cell(cols.start), _cell(cols.end))))
        .withColumnRenamed(cols.key, "_owner")
        .drop(*bin_spec_cols)
    )
    join_condition = f"{cols.key} = _owner and _cell = _covered and {time_col} >= {cols.start} and {time_col} <= {cols.end}"
    return binned_points.join(binned_intervals, expr(join_condition), how).drop(
        "_cell", "_covered", "_owner"
    )


def _seconds_since_2000(time_expr: str) -> str:
    return f"cast(cast({time_expr} as timestamp_ntz) - timestamp_ntz'2000-01-01' as bigint)"


def _cell(time_col: str) -> Column:
    """Return the bin index for a time. It is non-decreasing over time, and 0 for keys that are not binned."""
    return expr(
        f"coalesce(width_bucket({_seconds_since_2000(time_col)}, _low, _high, _cells), 0)"
    )


def find_period_overlaps(periods: DataFrame, cols: IntervalColumns) -> DataFrame:
    """Return the disjoint date ranges covered by more than one period of the same key.

    `depth` is the number of periods covering a range, and `new_pairs` is the number of pairs that first overlap there.
    Both come from a running count of starts and ends (a sweep line), pre-aggregated by day, so pairs are never enumerated.
    """
    boundaries = periods.filter(f"{cols.start} <= {cols.end}").selectExpr(
        cols.key,
        f"stack(2, {cols.start}, 1, date_add({cols.end}, 1), -1) as (_day, _change)",
    )
    daily_deltas = boundaries.groupBy(cols.key, "_day").agg(
        expr("sum(_change) as _change"), expr("count_if(_change > 0) as _opened")
    )
    window = Window.partitionBy(cols.key).orderBy("_day")
    segments = daily_deltas.withColumns(
        {"depth": F.sum("_change").over(window), "_next": lead("_day").over(window)}
    )
    return segments.filter("depth > 1").selectExpr(
        cols.key,
        f"_day as {cols.start}",
        f"date_sub(_next, 1) as {cols.end}",
        "depth",
        "_opened * (depth - _opened) + _opened * (_opened - 1) div 2 as new_pairs",
    )


def resolve_interval_overlaps(intervals: DataFrame, cols: IntervalColumns) -> DataFrame:
    """Split time intervals into disjoint segments and assign each to the covering interval with the latest start.

    Returns the selected interval's row with `stretch_start` and `stretch_end`. Starts must be unique within a key.
    """
    one_microsecond = "interval 1 microsecond"
    boundaries = (
        intervals.filter(f"{cols.start} <= {cols.end}")
        .selectExpr(
            cols.key,
            f"explode(array({cols.start}, {cols.end} + {one_microsecond})) as stretch_start",
        )
        .distinct()
    )
    next_start = lead("stretch_start").over(
        Window.partitionBy(cols.key).orderBy("stretch_start")
    )
    segments = boundaries.withColumn("stretch_end", next_start - expr(one_microsecond))
    non_key_cols = [name for name in intervals.columns if name != cols.key]
    return (
        join_intervals(segments, "stretch_start", intervals, cols)
        .groupBy(cols.key, "stretch_start", "stretch_end")
        .agg(max_by(struct(*non_key_cols), cols.start).alias("_winner"))
        .select(cols.key, "_winner.*", "stretch_start", "stretch_end")
    )
