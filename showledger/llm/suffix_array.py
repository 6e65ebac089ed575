"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

Based on Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from showledger.llm.arrays import lengths_to_offsets, ranges, run_offsets

# With fewer ready entries than this, a scalar loop is cheaper than vectorized induction.
_SMALL_BLOCK = 48


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic suffix order."""
    if not len(data):
        return np.empty(0, np.int64)
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the previous one in the suffix array.

    If both suffixes are preceded by the same byte, the value is one less than at the previous position. Only the
    remaining (irreducible) positions are compared, with a doubling step size.
    """
    size = len(data)
    previous = np.empty(size, np.int64)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    padded = np.append(data.astype(np.int16), np.int16(-1))
    match_ends = np.zeros(size, np.int64)
    pending = np.flatnonzero(
        (np.roll(padded, 1)[:-1] != padded[previous - 1]) | (previous == size)
    )
    prefix_length, step = 0, 4
    while len(pending):
        offsets = np.arange(prefix_length, prefix_length + step)
        current_bytes, previous_bytes = (
            padded.take(starts[:, None] + offsets, mode="clip")
            for starts in (pending, previous[pending])
        )
        mismatches = current_bytes != previous_bytes
        match_ends[pending] = pending + prefix_length + mismatches.argmax(axis=1)
        pending, prefix_length, step = (
            pending[~mismatches.any(axis=1)],
            prefix_length + step,
            prefix_length + step,
        )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a symbol array that ends in a unique 0 sentinel."""
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    by_substring = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions])]
    )
    order = (np.cumsum(is_lms) - 1)[by_substring[is_lms[by_substring]]]
    del by_substring
    ranks = _rank_lms_substrings(text, lms_positions, order)
    if ranks[order[-1]] < len(ranks) - 1:
        order = _sort_suffixes(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The next differing symbol determines the type of a run of equal symbols."""
    runs = run_offsets(text)
    symbols = text[runs[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(runs))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, given their sort order. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    same_length = np.flatnonzero(~is_new)[1:]
    mismatches = (
        text[ranges(starts[same_length], lengths[same_length])]
        != text[ranges(starts[same_length - 1], lengths[same_length])]
    )
    is_new[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes, then S-type from L-type in a reverse pass."""
    ascending = _induce_pass(text, ~is_s_type, lms_positions)
    descending = _induce_pass(
        text.max() - text,
        np.append(is_s_type[:-1], False),
        ascending[~is_s_type[ascending]][::-1],
    )
    return np.append(len(text) - 1, descending[::-1])


def _induce_pass(
    text: np.ndarray, is_target: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Insert the suffixes selected by `is_target` in order among the sorted `seeds`, in a single scan.

    If a scanned suffix's predecessor is a target, the predecessor is placed at the head of its own bucket. All entries
    before the first empty slot are final, so they are processed as a batch.
    """
    alphabet_size = text.max() + 1
    target_offsets = lengths_to_offsets(
        np.bincount(text[is_target], minlength=alphabet_size)
    )
    heads = target_offsets + lengths_to_offsets(
        np.bincount(text[seeds], minlength=alphabet_size)
    )
    size = int(heads[-1])
    predecessor_buckets = np.append(np.int32(-1), np.where(is_target, text, -1)[:-1])

    queue = np.empty(size, np.int64)
    occupied = bytearray(size + 1)
    occupied_flags = np.frombuffer(occupied, np.uint8)
    slots = np.arange(len(seeds)) + target_offsets[text[seeds] + 1]
    queue[slots], occupied_flags[slots] = seeds, 1
    queue_view = memoryview(queue)
    heads_view = memoryview(heads)
    buckets_view = memoryview(predecessor_buckets)

    cursor = 0
    while cursor < size:
        block_end = occupied.find(0, cursor)
        if block_end - cursor < _SMALL_BLOCK:
            block_end = min(cursor + _SMALL_BLOCK, size)
            for suffix in queue_view[cursor:block_end]:
                if (bucket := buckets_view[suffix]) >= 0:
                    slot = heads_view[bucket]
                    queue_view[slot], occupied[slot], heads_view[bucket] = (
                        suffix - 1,
                        1,
                        slot + 1,
                    )
        else:
            block = queue[cursor:block_end]
            source_indices, slots = _allocate_bucket_slots(
                predecessor_buckets[block], heads
            )
            queue[slots], occupied_flags[slots] = block[source_indices] - 1, 1
        cursor = block_end
    return queue


def _allocate_bucket_slots(
    buckets: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries that have a bucket and their slots, allocated in order. Advances `heads` in place."""
    valid_indices = (buckets >= 0).nonzero()[0]
    sort_keys = buckets[valid_indices].astype(np.int64) << 32 | valid_indices
    sort_keys.sort()
    buckets = sort_keys >> 32
    positions = np.arange(len(sort_keys))
    run_starts = positions.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    slots = heads[buckets] + positions - np.maximum.accumulate(run_starts)
    np.add.at(heads, buckets, 1)
    return sort_keys & 0xFFFFFFFF, slots
