"""Exact deduplication of fixed-length byte substrings, using suffix arrays over shards of the corpus.

A *window* is a substring of that length. A suffix array only finds duplicates within its shard, so the corpus is
partitioned by content: a window's *anchor* is its minimizer (the substring with the smallest hash), and all windows
with the same anchor get the same partition key, `home`. Windows with a unique anchor cannot be duplicates and never
leave their task. Hashes only determine partitioning; matches are decided by comparing bytes.

Identical passages are deduplicated first, so only the earliest occurrence is indexed in a suffix array. A very
frequent anchor would still skew its partition, so those passages are repartitioned by longer anchors, and finally by
the whole window.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from showledger.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    flatten_records,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from showledger.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    flat_map_batches,
    make_record_batch,
    rebatch_by_group,
)
from showledger.llm.corpus import IDENTITY_COLUMNS, checkpointed, identity, text_bytes
from showledger.llm.spans import merge_intervals, remove_spans
from showledger.llm.suffix_array import build_plcp_array, build_suffix_array

SHARD_BYTES = 1024**2
# Anchors from the same blocks of the same documents share a partition key, so a repeated passage is shuffled intact.
_BLOCK_BYTES = 4096
# Periodic text keeps the same anchor indefinitely. Splitting it after this many windows produces identical runs.
_MAX_ANCHOR_RUN_LENGTH = 1024
# Hashing makes about 20 passes over a batch, so the batch should fit in the CPU cache.
_HASH_BATCH_BYTES = 128 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKEWED_ROUTE = 0
_POSITION_COLUMNS = (*IDENTITY_COLUMNS, "offset")
_SPAN_SCHEMA = "ordinal long, text_hash long, start int, stop int"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, skew_threshold_bytes: int = 32 * 1024
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by text hash (for different texts with the same id), then by offset.
    Substrings may overlap, never cross documents, and are matched against the original input. Adds `kept` (binary,
    since removal may split a character; empty for null text), the merged `removed_spans` and the byte count `n_removed`.

    `skew_threshold_bytes` limits how much text a shard accepts for a single anchor. It does not affect the result.
    """
    pieces = docs.select(text_bytes(), *identity(), lit(0).alias("offset"))
    routed_passages, spans = [], []
    for anchor_length in sorted({max(1, length // 3), max(1, length * 5 // 6), length}):
        unique_passages, duplicate_spans = _deduplicate_passages(
            checkpointed(
                _candidate_passages(pieces, length, anchor_length, skew_threshold_bytes)
            )
        )
        routed_passages.append(unique_passages.filter(col("home") != _SKEWED_ROUTE))
        pieces = unique_passages.filter(col("home") == _SKEWED_ROUTE).drop("home")
        spans.append(duplicate_spans)
    spans.append(_search_shards(reduce(DataFrame.union, routed_passages), length))
    return remove_spans(
        docs,
        checkpointed(reduce(DataFrame.union, spans)),
        ("kept", "removed_spans", "n_removed"),
    )


def _candidate_passages(
    pieces: DataFrame, length: int, anchor_length: int, skew_threshold_bytes: int
) -> DataFrame:
    """Return the passages of `pieces` whose anchors occur more than once, each with its `home` partition key."""
    pieces = pieces.withColumn("piece", xxhash64(*_POSITION_COLUMNS))
    anchor_runs = flat_map_batches(
        pieces.select("text", "piece"),
        partial(_find_anchor_runs, length, anchor_length),
        "anchor long, piece long, start int, stop int, occurrences int",
        _HASH_BATCH_BYTES,
    )
    block_hash = xxhash64("piece", floor(col("start") / _BLOCK_BYTES)).bitwiseOR(1)
    is_skewed = F.sum(col("stop") - col("start") + length - 1) > skew_threshold_bytes
    partition_key = when(is_skewed, _SKEWED_ROUTE).otherwise(F.min(block_hash))
    anchor_partitions = anchor_runs.groupBy("anchor").agg(
        partition_key.alias("home"), (F.sum("occurrences") > 1).alias("recurs")
    )
    routed_runs = anchor_runs.join(
        checkpointed(anchor_partitions.filter("recurs").drop("recurs")), "anchor"
    )
    routes = routed_runs.groupBy("piece").agg(
        collect_set(struct("start", "stop", "home")).alias("routes")
    )
    return flat_map_batches(
        pieces.join(checkpointed(routes), "piece").select(
            "text", *_POSITION_COLUMNS, sort_array("routes").alias("routes")
        ),
        partial(_extract_passages, length),
        "text binary, ordinal long, text_hash long, offset int, home long",
    )


def _deduplicate_passages(passages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct passage, and the spans of all later occurrences.

    First occurrences are excluded from the spans by position, so the duplicates of a frequent passage are never
    collected in one partition and their bytes are not shuffled.
    """
    earliest = passages.groupBy("home", "text").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("at")
    )
    unique_passages = checkpointed(earliest.select("text", "at.*", "home"))
    span_cols = [
        *IDENTITY_COLUMNS,
        col("offset").alias("start"),
        (col("offset") + F.length("text")).alias("stop"),
    ]
    flagged_spans = unique_passages.select(
        *span_cols, lit(True).alias("is_first")
    ).union(passages.select(*span_cols, lit(False)))
    spans = flagged_spans.groupBy(*IDENTITY_COLUMNS, "start", "stop").agg(
        bool_or("is_first").alias("is_first")
    )
    return unique_passages, spans.filter("not is_first").drop("is_first")


def _search_shards(passages: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans among passages with the same `home` partition key."""
    arrow_schema = ddl_to_arrow_schema(_SPAN_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_group(batches, ["home"], SHARD_BYTES, bytes_of="text"):
            yield make_record_batch(_find_repeats_in_shard(shard, length), arrow_schema)

    return (
        passages.repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(search_partition, _SPAN_SCHEMA)
    )


def _find_repeats_in_shard(shard: pa.RecordBatch, length: int) -> Columns:
    """Return duplicate spans: equal windows are adjacent in the suffix array, and only the earliest per run is kept."""
    shard = shard.sort_by([(name, "ascending") for name in IDENTITY_COLUMNS])
    data, offsets = flatten_bytes(shard["text"])
    suffixes = build_suffix_array(data)
    matches_previous = build_plcp_array(data, suffixes)[suffixes] >= length
    has_match = matches_previous | np.append(matches_previous[1:], False)
    suffixes = suffixes[has_match]
    runs = np.flatnonzero(~matches_previous[has_match])

    doc_offsets = run_offsets(*(shard[name].to_numpy() for name in IDENTITY_COLUMNS))
    passage_ids = offsets_to_segment_ids(offsets)[suffixes]
    positions = (
        (offsets_to_segment_ids(doc_offsets) << 32)
        + shard["offset"].to_numpy()
        - offsets[:-1]
    )[passage_ids] + suffixes
    is_window = suffixes + length <= offsets[passage_ids + 1]
    earliest = np.minimum.reduceat(
        np.where(is_window, positions, np.iinfo(np.int64).max), runs
    )
    duplicate_positions = positions[
        is_window
        & (positions > np.repeat(earliest, np.diff(runs, append=len(positions))))
    ]

    doc_indices, starts = np.divmod(np.sort(duplicate_positions), 1 << 32)
    doc_indices, starts, stops = merge_intervals(doc_indices, starts, starts + length)
    return (
        *(shard[name].take(doc_offsets[doc_indices]) for name in IDENTITY_COLUMNS),
        starts,
        stops,
    )


def _find_anchor_runs(
    length: int, anchor_length: int, texts: pa.Array, pieces: pa.Array
) -> Columns:
    """Return the runs of consecutive window starts that share an anchor, with the anchor's occurrence count per run."""
    data, offsets = flatten_bytes(texts)
    hashes = _substring_hashes(
        np.append(data, np.zeros(length, np.uint8)), anchor_length
    )
    anchor_positions = _sliding_argmin(hashes, length - anchor_length + 1)
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])

    is_boundary = np.append(True, anchor_positions[1:] != anchor_positions[:-1])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_ids]
    text_ids = text_ids[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchors = hashes[anchor_positions[starts]].view(np.int64)

    runs = run_offsets(text_ids, anchors)
    max_run_length = _MAX_ANCHOR_RUN_LENGTH if anchor_length < length else 1
    runs = run_offsets(
        text_ids,
        anchors,
        (starts - starts[runs[:-1]][offsets_to_segment_ids(runs)]) // max_run_length,
    )
    first, last = runs[:-1], runs[1:] - 1
    base = offsets[text_ids[first]]
    return (
        anchors[first],
        pieces.take(text_ids[first]),
        starts[first] - base,
        stops[last] - base,
        np.diff(runs),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position by repeatedly combining the hashes of two shorter substrings."""
    hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    for shift in _doubling_shifts(length):
        hashes = (
            (hashes[:-shift] ^ hashes[:-shift] >> np.uint64(29)) + hashes[shift:]
        ) * _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of every `width` consecutive hashes by their upper 32 bits. Ties go to the lowest index."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(width):
        packed = np.minimum(packed[:-shift], packed[shift:])
    return packed.astype(np.uint32)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding aggregate from 1 element to `width` elements by pairwise combination."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _extract_passages(
    length: int,
    texts: pa.Array,
    ordinals: pa.Array,
    text_hashes: pa.Array,
    piece_offsets: pa.Array,
    routes: pa.Array,
) -> Columns:
    """Extract the bytes of the routed windows, merging adjacent runs with the same partition key unless skewed."""
    data, offsets = flatten_bytes(texts)
    text_ids, starts, stops, partition_keys = flatten_records(routes)
    is_boundary = (partition_keys == _SKEWED_ROUTE) | (starts != np.roll(stops, 1))
    runs = run_offsets(text_ids, partition_keys, np.cumsum(is_boundary))
    text_ids = text_ids[runs[:-1]]
    starts = starts[runs[:-1]]
    partition_keys = partition_keys[runs[:-1]]
    stops = stops[runs[1:] - 1] + length - 1
    # Pieces with colliding hash keys receive each other's routes, which is harmless if the routes are in bounds.
    in_bounds = stops <= np.diff(offsets)[text_ids]
    text_ids, starts, partition_keys, sizes = (
        text_ids[in_bounds],
        starts[in_bounds],
        partition_keys[in_bounds],
        (stops - starts)[in_bounds],
    )
    buffer_starts = offsets[text_ids] + starts
    passage_bytes = b"".join(
        data[begin:end]
        for begin, end in zip(buffer_starts.tolist(), (buffer_starts + sizes).tolist())
    )
    passages = unflatten_bytes(
        np.frombuffer(passage_bytes, np.uint8), lengths_to_offsets(sizes)
    )
    return (
        passages,
        ordinals.take(text_ids),
        text_hashes.take(text_ids),
        piece_offsets.to_numpy()[text_ids] + starts,
        partition_keys,
    )
