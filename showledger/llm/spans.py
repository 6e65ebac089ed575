"""Remove byte ranges from documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from showledger.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    flatten_records,
    lengths_to_offsets,
    ranges,
    unflatten_records,
)
from showledger.llm.batches import Columns, with_arrow_columns
from showledger.llm.corpus import IDENTITY_COLUMNS, text_bytes, join_results


def remove_spans(
    docs: DataFrame, spans: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Remove possibly overlapping `spans` (`IDENTITY_COLUMNS`, `start`, `stop`) from the documents' bytes.

    Adds three columns named by `output_cols`: the remaining bytes, the merged removed spans and the removed byte count.
    """
    remaining_col, spans_col, removed_count_col = output_cols
    spans_by_doc = spans.groupBy(*IDENTITY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias(spans_col)
    )
    schema = f"{remaining_col} binary, {spans_col} array<struct<start int, stop int>>, {removed_count_col} long"
    return with_arrow_columns(
        join_results(docs, spans_by_doc),
        _remove_spans_from_batch,
        [text_bytes(), col(spans_col)],
        schema,
    )


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each group. The result is sorted by group id and start."""
    if not len(group_ids):
        return group_ids, starts, stops
    base = group_ids.astype(np.int64) << 32
    order = np.argsort(base + starts)
    sorted_starts = (base + starts)[order]
    max_stops = np.maximum.accumulate((base + stops)[order])
    has_gap = sorted_starts[1:] > max_stops[:-1]
    first = order[np.append(True, has_gap)]
    return (
        group_ids[first],
        starts[first],
        max_stops[np.append(has_gap, True)] - base[first],
    )


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> Columns:
    data, offsets = flatten_bytes(texts)
    text_ids, starts, stops = merge_intervals(*flatten_records(spans))
    removed_counts = np.bincount(text_ids, stops - starts, len(texts)).astype(np.int64)
    remaining = unflatten_bytes(
        np.delete(data, ranges(offsets[text_ids] + starts, stops - starts)),
        offsets - lengths_to_offsets(removed_counts),
    )
    return (
        remaining,
        unflatten_records(len(texts), text_ids, start=starts, stop=stops),
        removed_counts,
    )
