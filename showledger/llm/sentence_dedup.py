"""Sentence-level deduplication of repeated passages.

Every span of a few consecutive sentences is hashed, each hash is joined to its first occurrence in the corpus, and
the sentences covered by any later occurrence are removed.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from showledger.llm.arrays import ranges, run_offsets
from showledger.llm.batches import Columns, flat_map_batches
from showledger.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpointed,
    unique_column_name,
    identity,
    text_bytes,
)
from showledger.llm.spans import remove_spans
from showledger.llm.words import Words

# Maximum number of words per clause.
CLAUSE_WORDS = 12
_HASH_MULTIPLIER = 0x9E3779B1
_POSITION_SENTINEL = 2**40


@dataclass(frozen=True)
class SpanRule:
    """The minimum size of a hashed span: either `sentences` sentences of any length, or `words` words.

    Word-based spans may start and end at clause boundaries, so duplicates are also found in unpunctuated transcripts.
    """

    sentences: int = 4
    words: int = 20

    def shortest_runs(
        self, sentences: np.ndarray, clauses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop word offsets of the shortest qualifying spans starting or ending at each clause.

        The spans are in text order, and together they cover every longer qualifying span.
        """
        forward = self._ends(sentences, clauses)
        backward = -self._ends(-sentences[::-1], -clauses[::-1])[::-1]
        starts = np.append(clauses, backward)
        stops = np.append(forward, clauses)
        packed_spans = np.sort(
            (starts << 32 | stops)[(starts >= 0) & (stops < _POSITION_SENTINEL)]
        )
        return np.divmod(packed_spans[run_offsets(packed_spans)[:-1]], 1 << 32)

    def _ends(self, sentences: np.ndarray, clauses: np.ndarray) -> np.ndarray:
        sentence_ends = np.append(sentences, _POSITION_SENTINEL).take(
            np.searchsorted(sentences, clauses) + self.sentences, mode="clip"
        )
        return np.minimum(
            sentence_ends,
            np.append(clauses, _POSITION_SENTINEL)[
                np.searchsorted(clauses, clauses + self.words)
            ],
        )


def clause_offsets(words: Words, sentence_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each clause's first word, followed by the total word count.

    The same rule applies to sentences of any length: a clause starts at the start of the sentence, and at the word
    with the minimum hash in each sliding window of `CLAUSE_WORDS` words within it. All copies of a passage are
    therefore split the same way regardless of context (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A word's
    hash is computed from its length and its first and last bytes.
    """
    signatures = (
        (words.stops - words.starts) % 256 << 8 | words.data[words.starts]
    ) << 8 | words.data[words.stops - 1]
    sort_keys = signatures * _HASH_MULTIPLIER % 2**31 << 32 | np.arange(len(signatures))
    window_starts = ranges(
        sentence_offsets[:-1],
        np.maximum(np.diff(sentence_offsets) - CLAUSE_WORDS + 1, 0),
    )
    is_boundary = np.zeros(len(signatures) + 1, bool)
    is_boundary[
        reduce(
            np.minimum,
            (sort_keys[window_starts + shift] for shift in range(CLAUSE_WORDS)),
        )
        % 2**32
    ] = True
    is_boundary[sentence_offsets] = True
    return np.flatnonzero(is_boundary)


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from `text` every sentence or clause within a qualifying span that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by position within a text; rows that share an id are not deduplicated
    against each other. Spans are compared by a 64-bit hash of their words, with whitespace normalized. Each kana or
    Han character counts as a word. A sentence is removed with its trailing whitespace, and all other bytes are kept.

    Adds `removed_spans`, as byte offsets into the original text, and `n_removed`, the number of bytes removed. A null
    text stays null, and a fully duplicated text becomes empty.
    """
    return _remove_repeated_spans(docs, rule, "removed_spans", "n_removed")


def drop_repeated_sentences(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like `remove_repeated_sentences`, but add no columns, and drop documents whose sentences are all removed."""
    spans_col = unique_column_name(docs, "removed_spans")
    n_removed_col = unique_column_name(docs, "n_removed")
    deduped = _remove_repeated_spans(docs, rule, spans_col, n_removed_col)
    return deduped.filter(
        (col(n_removed_col) == 0) | col("text").rlike(r"[^\x00-\x20]")
    ).drop(spans_col, n_removed_col)


def _remove_repeated_spans(
    docs: DataFrame, rule: SpanRule, spans_col: str, n_removed_col: str
) -> DataFrame:
    """Remove duplicate spans, recording their offsets in `spans_col` and the bytes removed in `n_removed_col`.

    Frequent spans are partially aggregated before the shuffle, and adaptive query execution handles the skewed join.
    """
    schema = "span long, ordinal long, text_hash long, start int, stop int, seen_above boolean"
    spans = flat_map_batches(
        docs.select(text_bytes(), *identity()), partial(_hash_spans, rule), schema
    )
    span_stats = spans.groupBy("span").agg(
        F.min("ordinal").alias("first_holder"), count("*").alias("occurrences")
    )
    candidates = spans.join(
        checkpointed(span_stats.filter("occurrences > 1").drop("occurrences")), "span"
    )
    duplicates = candidates.filter("ordinal > first_holder or seen_above").select(
        *IDENTITY_COLUMNS, "start", "stop"
    )
    deduped_col = unique_column_name(docs, "kept")
    deduped = remove_spans(
        docs, checkpointed(duplicates), (deduped_col, spans_col, n_removed_col)
    )
    return deduped.withColumn(
        "text", when(isnotnull("text"), col(deduped_col).cast("string"))
    ).drop(deduped_col)


def _hash_spans(
    rule: SpanRule, texts: pa.Array, ordinals: pa.Array, text_hashes: pa.Array
) -> Columns:
    words = Words(texts, split_unspaced=True)
    sentence_offsets = words.sentence_offsets()
    start_word, stop_word = rule.shortest_runs(
        sentence_offsets, clause_offsets(words, sentence_offsets)
    )
    text_ids = np.searchsorted(words.offsets, start_word, "right") - 1
    within_text = stop_word <= words.offsets[text_ids + 1]
    text_ids = text_ids[within_text]
    start_word = start_word[within_text]
    stop_word = stop_word[within_text]

    passages = words.single_spaced(start_word, stop_word - 1)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, passages), np.uint64, len(text_ids)
    ).view(np.int64)
    seen_in_text = np.ones(len(text_ids), bool)
    seen_in_text[np.unique(hashes + text_ids, return_index=True)[1]] = False

    text_starts = words.text_offsets[text_ids]
    text_stops = words.text_offsets[text_ids + 1]
    starts = words.starts[start_word]
    stops = np.minimum(np.append(words.starts, len(words.data))[stop_word], text_stops)
    return (
        hashes,
        ordinals.take(text_ids),
        text_hashes.take(text_ids),
        starts - text_starts,
        stops - text_starts,
        seen_in_text,
    )
