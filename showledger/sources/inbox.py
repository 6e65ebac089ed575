"""Landing directory for a feed's files, with one subdirectory per delivery."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, percentile_approx
from pyspark.sql.types import StructType

from showledger.files import Location, TemporaryFolder
from showledger.operators.sizing import repartition_for_write
from showledger.scratch import materialize
from showledger.sources.formats import PARQUET, FileFormat

_MAX_SEQUENCE_COLUMN = "up_to"
# The leading underscore makes Spark skip this subdirectory when reading a delivery.
_LANDED = "_landed"


class Inbox:
    """A landing directory whose deliveries are staged, then published atomically to `ready/`.

    External producers, such as crawlers, can also publish by renaming a completed directory into `ready/`.
    """

    def __init__(self, folder: Location, file_format: FileFormat):
        self.folder = folder
        self.ready = folder / "ready"
        self.file_format = file_format
        self.ready.make_folder()

    def deliveries(self) -> list[str]:
        """List delivery names: sequenced deliveries by maximum sequence number, then any others by name."""
        names = self.ready.children()
        sequenced_names = [
            f"{_MAX_SEQUENCE_COLUMN}={bound}"
            for bound in _get_delivery_upper_bounds(names)
        ]
        return sequenced_names + sorted(set(names) - set(sequenced_names))

    def read(self, delivery: str, schema: StructType) -> DataFrame:
        """Read one delivery. Partition columns in the schema take their values from directory names."""
        return self.file_format.read(
            self.folder.spark, schema, [(self.ready / delivery).path]
        ).select(*schema.names)

    def stream(
        self, schema: StructType, spark: SparkSession | None = None
    ) -> DataFrame:
        """Read existing and future deliveries as a stream, using the configuration of `spark` if given."""
        options = {**self.file_format.options, "recursiveFileLookup": "true"}
        return (spark or self.folder.spark).readStream.load(
            self.ready.path, self.file_format.name, schema, **options
        )

    def land(
        self,
        df: DataFrame,
        sequence_col: str,
        deliveries: int = 1,
        partition_cols: Sequence[str] = (),
    ) -> list[str]:
        """Publish the rows that have not landed yet and return the new delivery names."""
        return list(self.land_gradually(df, sequence_col, deliveries, partition_cols))

    def land_gradually(
        self,
        df: DataFrame,
        sequence_col: str,
        deliveries: int,
        partition_cols: Sequence[str] = (),
        by: Column | None = None,
    ) -> Iterator[str]:
        """Stage new rows as roughly equal-sized `deliveries` in one pass, then publish one per iteration.

        `sequence_col` is an integer column whose values are never shared across loads. Each delivery stores its
        sequence numbers, so rows land exactly once regardless of arrival order. Deliveries are ordered by that column,
        or by the integer expression `by`; rows with equal values land together, and nulls come first.
        """
        df = self._not_landed(df, sequence_col)
        upper_bounds, upper_bound_expr = _split_sequence_ranges(
            df, sequence_col, deliveries, by
        )
        if not upper_bounds:
            return
        labelled_df = df.withColumn(_MAX_SEQUENCE_COLUMN, upper_bound_expr)
        staging = TemporaryFolder(self.folder, "staging")
        self.file_format.write(
            repartition_for_write(labelled_df, partition_cols),
            (staging / "rows").path,
            [_MAX_SEQUENCE_COLUMN, *partition_cols],
        )
        PARQUET.write(
            labelled_df.select(sequence_col, _MAX_SEQUENCE_COLUMN),
            (staging / "numbers").path,
            [_MAX_SEQUENCE_COLUMN],
        )
        for name in (f"{_MAX_SEQUENCE_COLUMN}={bound}" for bound in upper_bounds):
            delivery_dir = staging / "rows" / name
            (delivery_dir / _LANDED).make_folder()
            (staging / "numbers" / name).publish_as(delivery_dir / _LANDED / "numbers")
            delivery_dir.publish_as(self.ready / name)
            yield name
        staging.discard()

    def deliver(self, name: str, df: DataFrame) -> None:
        """Publish `df` as a single delivery, unless one with that name already exists."""
        if not (self.ready / name).exists():
            staging = TemporaryFolder(self.folder, "staging")
            self.file_format.write(df, (staging / name).path)
            (staging / name).publish_as(self.ready / name)
            staging.discard()

    def _not_landed(self, df: DataFrame, sequence_col: str) -> DataFrame:
        """Filter out rows that have already landed.

        Only deliveries whose upper bound is at least the lowest incoming sequence number are checked. Outside a
        backfill, there are none.
        """
        upper_bounds = _get_delivery_upper_bounds(self.ready.children())
        min_sequence = df.agg(F.min(sequence_col)).first()[0] if upper_bounds else None
        overlapping_bounds = [
            bound
            for bound in upper_bounds
            if min_sequence is not None and bound >= min_sequence
        ]
        if not overlapping_bounds:
            return df
        sequence_paths = [
            (self.ready / f"{_MAX_SEQUENCE_COLUMN}={bound}" / _LANDED / "numbers").path
            for bound in overlapping_bounds
        ]
        landed_sequences_df = PARQUET.read(
            self.folder.spark, df.select(sequence_col).schema, sequence_paths
        )
        return materialize(
            df.join(landed_sequences_df, sequence_col, "left_anti").select(*df.columns)
        )


def _get_delivery_upper_bounds(deliveries: Sequence[str]) -> list[int]:
    """Return the maximum sequence numbers encoded in delivery names, in ascending order."""
    return sorted(
        int(name.split("=")[1])
        for name in deliveries
        if name.startswith(f"{_MAX_SEQUENCE_COLUMN}=")
    )


def _split_sequence_ranges(
    df: DataFrame, sequence_col: str, num_ranges: int, by: Column | None
) -> tuple[list[str], Column]:
    """Split rows into at most `num_ranges` ranges of roughly equal size.

    Return each range's maximum sequence number and an expression that maps a row to the maximum of its range.
    """
    split_key = col(sequence_col) if by is None else by
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    split_points, max_sequence = df.agg(
        percentile_approx(split_key, quantiles, 1000) if quantiles else array(),
        F.max(sequence_col),
    ).first()
    split_points = sorted(set(split_points or ()))
    range_index = sum(
        ((split_key > bound).eqNullSafe(True).cast("int") for bound in split_points),
        lit(0),
    )
    if by is None:
        max_by_range = dict(enumerate([*split_points, max_sequence]))
    else:
        max_by_range = dict(
            df.groupBy(range_index.alias("part")).agg(F.max(sequence_col)).collect()
        )
    upper_bounds = [
        str(max_by_range[i])
        for i in sorted(max_by_range)
        if max_by_range[i] is not None
    ]
    return list(dict.fromkeys(upper_bounds)), get(
        lit([str(max_by_range.get(i)) for i in range(len(split_points) + 1)]),
        range_index,
    )
