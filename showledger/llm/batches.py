"""Run vectorized functions in Spark tasks, on Arrow batches sized by bytes rather than row count."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showledger.llm.arrays import (
    balanced_slices,
    list_offsets,
    run_offsets,
    segment_sums,
)
from showledger.llm.corpus import unique_column_name

# Vectorized processing needs roughly 30x the size of its input text in memory.
BATCH_BYTES = 4 * 1024**2

Columns = Sequence[np.ndarray | pa.Array]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def make_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema.names).cast(schema)


def split_by_bytes(
    columns: Sequence[pa.Array], limit: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Split columns into batches of roughly equal size, measured in bytes or list elements of the first column."""
    first = columns[0]
    sizes = (
        np.diff(list_offsets(first))
        if pa.types.is_nested(first.type)
        else pc.binary_length(first).to_numpy()
    )
    return (
        [column[span] for column in columns] for span in balanced_slices(sizes, limit)
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    limit: int,
    bytes_of: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer `keys` into batches of about `limit` rows or bytes, without splitting groups."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))
        sizes = (
            segment_sums(pc.binary_length(rows[bytes_of]).to_numpy(), offsets)
            if bytes_of
            else np.diff(offsets)
        )
        chunks = [
            rows[offsets[span.start] : offsets[span.stop]]
            for span in balanced_slices(sizes, limit)
        ]
        yield from chunks[:-1]
        carryover = chunks[-1:]
    yield from carryover


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[Column],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to arrays of `input_cols`, one result per row.

    Only the input columns are serialized from the JVM to Python.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in split_by_bytes(batch.flatten(), batch_bytes):
                yield make_record_batch(func(*columns), arrow_schema).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(input_cols))
    )
    result_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic, or Spark would re-evaluate it for every filter on its output.
    df = df.withColumn(result_col, compute_columns.asNondeterministic()(input_struct))
    return df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def flat_map_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str, limit: int = BATCH_BYTES
) -> DataFrame:
    """Apply `func` to each batch's column arrays to emit any number of rows. The first column must hold the text."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in split_by_bytes(batch.columns, limit):
                yield make_record_batch(func(*columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)
