"""Size-based broadcast hints and output file sizing."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from showledger.files import Location

# Compressed input up to this size fits in every executor's memory.
BROADCAST_BYTES = 8 * 1024**2
# Inputs with more files than this are treated as large without checking file sizes.
MEASURED_FILES = 512


def input_size_at_most(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` is backed by input files known to total at most `max_bytes`."""
    paths = df.inputFiles()
    file_sizes = (Location(df.sparkSession, unquote(path)).size() for path in paths)
    return 0 < len(paths) <= MEASURED_FILES and sum(file_sizes) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small. `df` must have at most one row per input row.

    Spark greatly overestimates the size of a table built from joins and would shuffle all orders to join with it.
    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if input_size_at_most(df, BROADCAST_BYTES) else df


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, well-sized files. Oversized partitions are split."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df
