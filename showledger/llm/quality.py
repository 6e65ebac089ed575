"""Text quality classification using random-indexing word vectors and a small neural network.

Every word has a sparse random *index vector*. Its *context vector* is the sum of its neighbours' index vectors over
the whole corpus, so words used in similar contexts get similar vectors (Sahlgren, "An Introduction to Random
Indexing", 2005). A word vector concatenates the context vector with the index vector of the word's *shape*, which
also provides features for out-of-vocabulary words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from showledger.llm.arrays import (
    flatten_bytes,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from showledger.llm.batches import Columns, split_by_bytes, with_arrow_columns
from showledger.llm.corpus import (
    unique_column_name,
    sample_labelled_documents,
    text_bytes,
)
from showledger.llm.network import Network, fit_network
from showledger.llm.words import Words

# Words and shapes are hashed into fixed-size tables, so the model does not grow with the corpus.
WORD_SLOTS, CONTEXT_WIDTH = 2**15, 32
SHAPE_SLOTS, SHAPE_WIDTH = 509, 64
_SHAPE_ENTRIES = 8
_POOLED_WIDTH = CONTEXT_WIDTH + SHAPE_WIDTH + 4
# Character classes used to build word shapes. Non-ASCII bytes form an additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalized context vectors, with one column per word slot."""

    contexts: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text: its mean word vector plus four statistics that mean pooling loses.

        These are the fractions of duplicate words, duplicate bigrams and immediately repeated words, and the log of
        the word count.
        """
        words = Words(texts)
        vocabulary, word_ids = words.vocabulary()
        text_ids = offsets_to_segment_ids(words.offsets)
        word_counts = np.diff(words.offsets)
        slots = _word_slots(vocabulary)[word_ids]
        context_sums = [
            segment_sums(dimension.take(slots), words.offsets)
            for dimension in self.contexts
        ]
        shape_counts = np.bincount(
            text_ids * SHAPE_SLOTS + _shape_slots(vocabulary)[word_ids],
            minlength=len(texts) * SHAPE_SLOTS,
        )

        same_text = text_ids[1:] == text_ids[:-1]
        pair_text_ids = text_ids[1:][same_text]
        left = slots[:-1][same_text]
        right = slots[1:][same_text]
        repeats = [
            _count_repeats(text_ids, slots, len(texts)),
            _count_repeats(pair_text_ids, left * WORD_SLOTS + right, len(texts)),
            np.bincount(pair_text_ids[left == right], minlength=len(texts)),
        ]
        totals = np.column_stack(
            [
                *context_sums,
                shape_counts.reshape(-1, SHAPE_SLOTS) @ _shape_vectors(),
                *repeats,
            ]
        )
        return np.column_stack(
            [totals / np.maximum(word_counts, 1)[:, None], np.log1p(word_counts)]
        )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> Columns:
        features = self.vectors.pool(texts)
        # Round off floating-point noise from the matrix multiplication, which varies with batch size.
        return [self.network.probabilities(features).round(9) * features.any(axis=1)]


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Aggregate context vectors over all documents, using one fixed-size table of partial sums per partition."""
    column_names = ["slot", *(f"dimension_{i}" for i in range(CONTEXT_WIDTH))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((CONTEXT_WIDTH, WORD_SLOTS), np.int64)
        for batch in batches:
            for (texts,) in split_by_bytes(batch.columns):
                _accumulate_contexts(totals, texts)
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([slots, *totals[:, slots]], column_names)

    partial_sums = docs.select(text_bytes()).mapInArrow(
        aggregate_partition, ", ".join(f"{name} long" for name in column_names)
    )
    slots, *dimensions = (
        partial_sums.groupBy("slot").sum(*column_names[1:]).toArrow().columns
    )
    contexts = np.zeros((CONTEXT_WIDTH, WORD_SLOTS))
    contexts[:, slots.to_numpy()] = [dimension.to_numpy() for dimension in dimensions]
    return WordVectors(
        (contexts / np.maximum(np.linalg.norm(contexts, axis=0), 1)).astype(np.float32)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> QualityModel:
    """Learn word vectors from all `docs`, then train the network on at most `max_documents` labelled documents.

    `labels` has columns `doc_id` and `label` (1 for high quality, 0 for low). If either class is missing, every text
    with at least one word gets the same score, which is 0.5 if there are no labelled examples.
    """
    vectors = learn_word_vectors(docs)

    def extract_features(texts: pa.Array) -> Columns:
        return [
            pa.FixedSizeListArray.from_arrays(
                vectors.pool(texts).ravel(), _POOLED_WIDTH
            )
        ]

    sample = with_arrow_columns(
        sample_labelled_documents(docs, labels, max_documents),
        extract_features,
        [text_bytes()],
        "pooled array<double>",
    )
    examples = sample.drop("text").toArrow().sort_by("doc_id")
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _POOLED_WIDTH)
    )
    return QualityModel(vectors, fit_network(features, examples["label"].to_numpy()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the calibrated probability that the full text is high quality, without a shuffle.

    Texts with no words score 0.
    """
    return with_arrow_columns(docs, model.score, [text_bytes()], "score double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the documents that score at least `threshold`, preserving the input columns."""
    score_col = unique_column_name(docs, "score")
    scored = with_arrow_columns(
        docs, model.score, [text_bytes()], f"{score_col} double"
    )
    return scored.filter(col(score_col) >= threshold).drop(score_col)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions of the +1 and -1 entries in each word slot's index vector."""
    rng = np.random.default_rng(1)
    positive_dims = rng.integers(CONTEXT_WIDTH, size=WORD_SLOTS)
    return (
        positive_dims,
        (positive_dims + rng.integers(1, CONTEXT_WIDTH, size=WORD_SLOTS))
        % CONTEXT_WIDTH,
    )


def _accumulate_contexts(totals: np.ndarray, texts: pa.Array) -> None:
    """Add the index vectors of each word's left and right neighbours to its column of `totals`, in place."""
    words = Words(texts)
    vocabulary, word_ids = words.vocabulary()
    slots = _word_slots(vocabulary)[word_ids]
    same_text = np.diff(offsets_to_segment_ids(words.offsets)) == 0
    left = slots[:-1][same_text]
    right = slots[1:][same_text]
    positive_dims, negative_dims = index_vectors()
    for word_slots, neighbour_slots in ((left, right), (right, left)):
        for dimensions, sign in ((positive_dims, 1), (negative_dims, -1)):
            np.add.at(
                totals.ravel(),
                (dimensions * WORD_SLOTS)[neighbour_slots] + word_slots,
                sign,
            )


def _word_slots(vocabulary: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh32_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.int64, len(vocabulary)) % WORD_SLOTS


def _shape_slots(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape: its set of character classes, its first and last class, and its bucketed length."""
    byte_to_class = np.repeat(
        [len(_CHARACTER_CLASSES), len(_CHARACTER_CLASSES) + 1], 128
    ).astype(np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_bytes(vocabulary)
    class_ids = byte_to_class[data]
    shape_features = (
        np.bitwise_or.reduceat(1 << class_ids, offsets[:-1]),
        class_ids[offsets[:-1]],
        class_ids[offsets[1:] - 1],
        np.minimum(np.diff(offsets) // 3, 7),
    )
    return np.ravel_multi_index(shape_features, (256, 8, 8, 8)) % SHAPE_SLOTS


def _shape_vectors() -> np.ndarray:
    entries = np.zeros((SHAPE_SLOTS, SHAPE_WIDTH))
    entries[:, :_SHAPE_ENTRIES] = np.resize([1, -1], _SHAPE_ENTRIES)
    return np.random.default_rng(2).permuted(entries, axis=1)


def _count_repeats(
    text_ids: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate values in each text, excluding first occurrences."""
    keys = np.sort(text_ids << 32 | values)
    return np.bincount(np.delete(keys, run_offsets(keys)[:-1]) >> 32, minlength=n_texts)
