"""Skew-aware window operations: row numbers, lags and aggregates over ordered groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    lag,
    max_by,
    row_number,
    size,
    spark_partition_id,
    struct,
)

from showledger.scratch import materialize

# A single task sorts a group below this size quickly, so splitting it is never worthwhile.
HOT_GROUP_ROWS = 10_000


def ordered_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> OrderedGroups:
    """Group rows by `keys` and sort each group by `order` (ascending, nulls first), which must have no ties.

    A window function processes a whole group in one task, so group sizes are checked for skew first. If a group is far
    larger than the average task input, the rows are range-partitioned and each partition is processed independently.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8
    )
    max_group_size, total_rows = (
        rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    if max_group_size is None or max_group_size <= max(
        HOT_GROUP_ROWS, 2 * total_rows / num_partitions
    ):
        return OrderedGroups(rows, tuple(keys), tuple(order))
    partitioned_df = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    return _SplitGroups(partitioned_df, tuple(keys), tuple(order), partitioned_df)


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations for groups that each fit in one task. Chain methods to add columns, then call `rows`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def numbered(
        self, name: str, from_end: str | None = None, within: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add a 1-based row number per group or `within` subgroup, and optionally a reverse one named `from_end`."""
        window = Window.partitionBy(*self.keys, *within).orderBy(*self.order)
        columns = {name: row_number().over(window)}
        if from_end:
            group_size = count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            columns[from_end] = (group_size - columns[name] + 1).cast("int")
        return self._with(columns)

    def with_previous(self, columns: Mapping[str, str]) -> OrderedGroups:
        """Add the previous row's values, null for the first row. `columns` maps output names to source columns."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return self._with(
            {name: lag(source).over(window) for name, source in columns.items()}
        )

    def with_greatest_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum `value` over all preceding rows, or null if there is no earlier non-null value."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with({name: F.max(value).over(window)})

    def with_label_count(self, name: str, label_col: str) -> OrderedGroups:
        """Add the per-group distinct count of a low-cardinality column."""
        return self._with(
            {name: size(collect_set(label_col).over(Window.partitionBy(*self.keys)))}
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self.frame.drop("_range")

    def _with(self, columns: Mapping[str, Column]) -> OrderedGroups:
        return replace(self, frame=self.frame.withColumns(dict(columns)))


@dataclass(frozen=True)
class _SplitGroups(OrderedGroups):
    """Range-partitioned groups: results are computed per partition, then corrected with the others' aggregates."""

    ranges: DataFrame

    def numbered(
        self, name: str, from_end: str | None = None, within: Sequence[str] = ()
    ) -> OrderedGroups:
        window = Window.partitionBy("_group").orderBy("_range")
        offsets = struct(
            F.sum("_summary")
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before"),
            F.sum("_summary")
            .over(window.rowsBetween(1, Window.unboundedFollowing))
            .alias("after"),
        )
        corrected = {name: expr(f"cast({name} + coalesce(_carried.before, 0) as int)")}
        if from_end:
            corrected[from_end] = expr(
                f"cast({from_end} + coalesce(_carried.after, 0) as int)"
            )
        return self._correct(
            self._pieces().numbered(name, from_end, within),
            count("*"),
            offsets,
            corrected,
            within,
        )

    def with_previous(self, columns: Mapping[str, str]) -> OrderedGroups:
        last_row = max_by(struct(*set(columns.values())), struct(*self.order))
        prev_row = lag("_summary").over(Window.partitionBy("_group").orderBy("_range"))
        corrected = {
            name: expr(f"if(_place = 1, _carried.{source}, {name})")
            for name, source in columns.items()
        }
        return self._correct(
            self._pieces().with_previous(columns).numbered("_place"),
            last_row,
            prev_row,
            corrected,
        )

    def with_greatest_before(self, name: str, value: Column) -> OrderedGroups:
        window = (
            Window.partitionBy("_group")
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial = self._pieces().with_greatest_before(name, value)
        corrected = {name: greatest("_carried", name)}
        return self._correct(
            partial, F.max(value), F.max("_summary").over(window), corrected
        )

    def with_label_count(self, name: str, label_col: str) -> OrderedGroups:
        labels = array_distinct(
            flatten(collect_list("_summary").over(Window.partitionBy("_group")))
        )
        corrected = {name: coalesce("_carried", name)}
        partial = self._pieces().with_label_count(name, label_col)
        return self._correct(partial, collect_set(label_col), size(labels), corrected)

    def _pieces(self) -> OrderedGroups:
        return OrderedGroups(self.frame, (*self.keys, "_range"), self.order)

    def _correct(
        self,
        partial: OrderedGroups,
        summary_expr: Column,
        carry_expr: Column,
        corrected: Mapping[str, Column],
        within: Sequence[str] = (),
    ) -> OrderedGroups:
        """Compute `_summary` per group and partition, derive `_carried` across partitions, and apply `corrected`."""
        group_key = struct(*self.keys, *within).alias("_group")
        summary_df = self.ranges.groupBy(group_key, "_range").agg(
            summary_expr.alias("_summary")
        )
        partition_count = count("*").over(Window.partitionBy("_group")).alias("_pieces")
        carry_df = summary_df.select(
            "_group", "_range", carry_expr.alias("_carried"), partition_count
        ).filter("_pieces > 1")
        # Safe to broadcast: only a partition's first and last groups can span partitions, so there are at most two
        # rows per partition and subgroup.
        joined_df = partial.frame.select("*", group_key).join(
            broadcast(carry_df), ["_group", "_range"], "left"
        )
        return replace(
            self,
            frame=joined_df.withColumns(dict(corrected)).drop(
                "_group", "_carried", "_pieces", "_place"
            ),
        )
