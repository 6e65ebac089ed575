"""Span-level language identification.

A word's candidate languages are those that use its script. Each candidate is scored on the word's character n-grams,
and Viterbi decoding, with a penalty for each language switch, segments the text into spans.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from showledger.llm.arrays import (
    balanced_slices,
    code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    unflatten_records,
    segment_sums,
)
from showledger.llm.batches import (
    BATCH_BYTES,
    Columns,
    flat_map_batches,
    with_arrow_columns,
)
from showledger.llm.corpus import valid_text

UNDETERMINED = "und"
# Unicode ranges of common scripts. All other letters are grouped into a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF)],
}
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
# A language is considered to use a script if at least this fraction of its letters belong to that script.
_MIN_SCRIPT_SHARE = 0.05
_NGRAM_ORDERS = 3
# N-grams are hashed into at most 2^16 slots per language, and at most 2^24 slots across all languages.
_SLOT_BITS, _MODEL_BITS = 16, 24
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Weight of the cross-language mean added to each language's n-gram frequencies, to avoid zero probabilities.
_SMOOTHING = 0.02
_LETTERS_PER_BATCH = 64 * 1024


class _LetterBatch:
    """A batch of texts, lowercased and split into words. A word is a run of letters in the same script."""

    def __init__(self, texts: pa.Array, script_of: np.ndarray):
        self.text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self._characters = code_points(" ".join(pc.utf8_lower(texts).to_pylist()) + " ")
        scripts = script_of[self._characters]
        self._is_letter = scripts > 0
        is_boundary = scripts != np.roll(scripts, 1)
        self.starts = np.flatnonzero(is_boundary & self._is_letter)
        self.stops = np.flatnonzero(is_boundary & np.roll(self._is_letter, 1))
        self.scripts = scripts[self.starts]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def parts(self) -> list[slice]:
        return list(balanced_slices(self.stops - self.starts, _LETTERS_PER_BATCH))

    def ngram_slots(self, word_slice: slice, slot_bits: int) -> np.ndarray:
        """Return the hash slot of the n-gram ending at each character of the given words, with one row per order.

        The separator after each word is included. Slot 0 means no n-gram.
        """
        char_slice = slice(
            self.starts[word_slice.start], self.stops[word_slice.stop - 1] + 1
        )
        is_letter = self._is_letter[char_slice]
        letters = self._characters[char_slice] * is_letter
        slots = np.empty((_NGRAM_ORDERS, len(letters)), np.int64)
        prefix_hashes = np.uint32(0)
        for order in range(_NGRAM_ORDERS):
            hashes = (
                prefix_hashes + letters * np.uint32(1 + 0x10000 * order)
            ) * _HASH_MULTIPLIER
            slots[order] = hashes >> 32 - slot_bits
            prefix_hashes = np.roll((hashes ^ hashes >> 15) * is_letter, 1)
        return slots


@dataclass(frozen=True)
class LanguageModel:
    """N-gram slot log-probabilities and scripts for each language, ordered from most to least frequent language."""

    languages: list[str]
    log_shares: np.ndarray
    writes_script: np.ndarray
    script_of: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> Columns:
        """Return the primary language, its score and the language spans for each text."""
        batch = _LetterBatch(texts, self.script_of)
        word_scores = self._word_scores(batch)
        last_words, lang_ids = viterbi_decode(
            word_scores, batch.offsets, switch_penalty
        )
        span_offsets = np.append(0, last_words + 1)
        text_ids = np.searchsorted(batch.offsets, last_words, "right") - 1

        span_scores = segment_sums(word_scores.T, span_offsets).astype(np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(lang_ids)), lang_ids] / odds.sum(axis=1)
        letter_counts = segment_sums(batch.stops - batch.starts, span_offsets)
        lang_weights = np.zeros((len(texts), len(self.languages)))
        np.add.at(lang_weights, (text_ids, lang_ids), letter_counts * confidence)

        names = pa.array([*self.languages, UNDETERMINED])
        is_known = (
            np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
            & self.writes_script.any()
        )
        score = lang_weights.max(axis=1) / np.maximum(
            np.bincount(text_ids, letter_counts, len(texts)), 1
        )
        text_starts = batch.text_offsets[text_ids]
        starts = batch.starts[span_offsets[:-1]] - text_starts
        stops = batch.stops[last_words] - text_starts
        spans = unflatten_records(
            len(texts), text_ids, start=starts, stop=stops, lang=names.take(lang_ids)
        )
        return (
            names.take(
                np.where(is_known, lang_weights.argmax(axis=1), len(self.languages))
            ),
            score * is_known,
            spans,
        )

    def _word_scores(self, batch: _LetterBatch) -> np.ndarray:
        """Return log-likelihoods by language and word. Words in a script no language uses score equally for all."""
        scores = np.zeros((len(self.languages), len(batch.starts)), np.float32)
        has_candidates = self.writes_script.any(axis=0)
        for word_slice in batch.parts():
            slots = batch.ngram_slots(word_slice, _slot_bits(self.languages))
            scripts = batch.scripts[word_slice]
            starts = batch.starts[word_slice] - batch.starts[word_slice.start]
            scores[:, word_slice] = np.where(has_candidates[scripts], -np.inf, 0)
            for row, log_probs, uses_script in zip(
                scores[:, word_slice], self.log_shares, self.writes_script
            ):
                if (is_candidate := uses_script[scripts]).any():
                    log_likelihoods = (
                        np.add.reduceat(log_probs.take(slots).sum(axis=0), starts)
                        / _NGRAM_ORDERS
                    )
                    np.copyto(row, log_likelihoods, where=is_candidate)
        return scores


def fit_language_model(
    docs: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on the `text` of about `documents_per_language` sampled documents for each non-null `lang`.

    Texts are deduplicated so that a heavily duplicated page cannot dominate the sample or skew its language's
    statistics. N-grams are counted on the executors and aggregated into one fixed-size table shared by all languages.
    If the labelled data contains no letters, the model classifies every text as undetermined.
    """
    labelled = docs.select(valid_text(), col("lang").cast("string")).filter(
        "lang is not null"
    )
    lang_stats = labelled.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text")
    )
    distinct_counts = dict(
        lang_stats.orderBy(desc("rows"), "lang").drop("rows").collect()
    )
    languages = list(distinct_counts) or [UNDETERMINED]
    script_table = _build_script_table()
    slot_bits = _slot_bits(languages)
    lang_id = array_position(lit(languages), col("lang")).cast("int") - 1
    distinct_count = get(lit([*distinct_counts.values(), 1]), lang_id)
    sample = labelled.filter(
        pmod(xxhash64("text"), distinct_count) < documents_per_language
    )
    partial_counts = flat_map_batches(
        sample.select("text", lang_id.alias("language")).distinct(),
        partial(_count_features, script_table, slot_bits),
        "language int, feature int, count long",
    )
    totals = partial_counts.groupBy("language", "feature").sum("count").toArrow()
    counts = np.zeros(
        (len(languages), (1 << slot_bits) + _OTHER_SCRIPT + 1), np.float32
    )
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()

    feature_groups = np.hsplit(counts, [1 << slot_bits])
    ngram_freqs, script_freqs = (
        group / np.maximum(group.sum(axis=1, keepdims=True), 1)
        for group in feature_groups
    )
    log_probs = np.log(ngram_freqs + _SMOOTHING * ngram_freqs.mean(axis=0) + 1e-9)
    return LanguageModel(
        languages,
        log_probs - log_probs.max(axis=0),
        script_freqs >= _MIN_SCRIPT_SHARE,
        script_table,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_spans` columns, computed from the full text only and without a shuffle.

    Each span has a `lang`, plus `start` and `stop` character offsets. A language's score, from 0 to 1, is the fraction
    of letters in its spans, weighted by span confidence; `lang_pred` is the highest-scoring language. Ties, such as for
    an unseen script, go to the more frequent language. Null texts and texts without letters get 'und' with score 0.
    """
    schema = "lang_pred string, score double, lang_spans array<struct<start int, stop int, lang string>>"
    batch_bytes = min(BATCH_BYTES, 4 * BATCH_BYTES // len(model.languages))
    return with_arrow_columns(
        docs,
        partial(model.label, switch_penalty=switch_penalty),
        [valid_text()],
        schema,
        batch_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last word index and the label of each span on the best path through each word sequence.

    `scores` has one row per label. Once a label trails the best one by more than the penalty, switching into it scores
    higher than staying in it. When backtracking, each span therefore starts after the last word at which its label
    trailed by that much.
    """
    totals = _viterbi_forward(scores, offsets, penalty)
    best_labels = totals.argmax(axis=0)
    should_switch = totals < totals.max(axis=0) - penalty
    backpointers = np.maximum.accumulate(
        np.where(should_switch, np.arange(len(best_labels), dtype=np.int32), -1), axis=1
    )
    is_span_end = np.zeros(len(best_labels), bool)
    first_words = offsets[:-1]
    last_words = offsets[1:] - 1
    while (is_active := last_words >= first_words).any():
        first_words = first_words[is_active]
        last_words = last_words[is_active]
        is_span_end[last_words] = True
        last_words = backpointers[best_labels[last_words], last_words]
    return np.flatnonzero(is_span_end), best_labels[is_span_end]


def _viterbi_forward(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score for each label and word, up to an additive constant per word.

    Vectorized across sequences: words are packed in time-major order, with the longest sequence first in each step.
    """
    sequence_ids = offsets_to_segment_ids(offsets)
    steps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = (
        step_offsets[steps] + np.argsort(np.argsort(-np.diff(offsets)))[sequence_ids]
    )
    lattice = np.empty_like(scores)
    lattice[:, packed_indices] = scores
    boundaries = step_offsets.tolist()
    for prev_start, start, stop in zip(boundaries, boundaries[1:], boundaries[2:]):
        prev_scores = lattice[:, prev_start : prev_start + stop - start]
        lattice[:, start:stop] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )
    return lattice.take(packed_indices, axis=1)


def _slot_bits(languages: list[str]) -> int:
    return min(_SLOT_BITS, _MODEL_BITS - (len(languages) - 1).bit_length())


def _count_features(
    script_of: np.ndarray, slot_bits: int, texts: pa.Array, languages: pa.Array
) -> Columns:
    """Count n-grams per slot and letters per script for each language. Script features are indexed after the slots."""
    results, num_slots = [], 1 << slot_bits
    for language in languages.unique():
        batch = _LetterBatch(texts.filter(pc.equal(languages, language)), script_of)
        counts = np.zeros(num_slots + _OTHER_SCRIPT + 1, np.int64)
        for word_slice in batch.parts():
            counts[1:num_slots] += np.bincount(
                batch.ngram_slots(word_slice, slot_bits).ravel(), minlength=num_slots
            )[1:]
        np.add.at(counts[num_slots:], batch.scripts, batch.stops - batch.starts)
        features = np.flatnonzero(counts)
        results.append(
            np.stack(
                [np.full(len(features), language.as_py()), features, counts[features]]
            )
        )
    return list(np.hstack(results))


def _build_script_table() -> np.ndarray:
    """Map each code point to a script ID, or to 0 if it is neither a letter nor a combining mark of a listed script."""
    is_letter = np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    table = np.where(is_letter, _OTHER_SCRIPT, 0).astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[
                [
                    code
                    for code in range(first, last + 1)
                    if unicodedata.category(chr(code))[0] in "LM"
                ]
            ] = script_id
    return table
