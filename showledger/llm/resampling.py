"""Importance resampling on hashed n-grams, to select the documents most similar to a target corpus.

Based on Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance Resampling" (2023). Unigrams,
and optionally bigrams, are hashed into buckets with CRC-32. A document's weight is the log-likelihood ratio of its
features under the target and corpus bucket distributions. Adding Gumbel noise to the weights and taking the top k
gives a sample without replacement.

Frequent features account for most occurrences, so their hashes are precomputed and broadcast as the *head*. Only the
*tail* is hashed on the executors, where a bigram's hash resumes from the CRC state of its first word. Both paths
produce the same buckets.
"""

import string
import zlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    floor,
    get,
    lit,
    log,
    row_number,
    sha2,
    spark_partition_id,
    substring,
)

from showledger.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from showledger.llm.batches import Columns, flat_map_batches, with_arrow_columns
from showledger.llm.corpus import (
    IDENTITY_COLUMNS,
    checkpointed,
    identity,
    text_bytes,
    join_results,
)

# Gains and scores are fixed-point logarithms in thousandths, so their sums are exact in any order.
SCALE = 1000
# Longer words stay in the tail, which bounds the size of the broadcast in bytes.
_HEAD_WORD_BYTES = 64
_NO_PAIR = np.iinfo(np.int64).max


class _Tokens:
    """A tokenized batch of texts. Words are runs of ASCII digits, lowercased ASCII letters and non-ASCII characters.

    Word i is `vocabulary[which[i]]` and belongs to the text at index `text[i]`.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_bytes(texts)
        lowercased = _build_case_folding_table()[data]
        in_word = lowercased > 0
        is_boundary = np.diff(in_word, prepend=False, append=False)
        is_boundary[text_offsets] = True
        word_bytes = lowercased[in_word]
        encoded = unflatten_bytes(
            word_bytes,
            np.append(np.flatnonzero(is_boundary[:-1][in_word]), len(word_bytes)),
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.which = encoded.indices.to_numpy().astype(np.int64)
        self.text = offsets_to_segment_ids(
            np.searchsorted(np.flatnonzero(is_boundary[:-1] & in_word), text_offsets)
        )

    def places_in(self, words: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary word in `words`, or -1 if it is missing."""
        return (
            pc.index_in(self.vocabulary, words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Dictionary-encode the bigrams.

        Returns the first and second word ids of each distinct bigram, then each occurrence's bigram id and text index.
        """
        same_text = self.text[1:] == self.text[:-1]
        encoded = pa.array(
            (self.which[:-1] << 32 | self.which[1:])[same_text]
        ).dictionary_encode()
        return (
            *np.divmod(encoded.dictionary.to_numpy(), 1 << 32),
            encoded.indices.to_numpy(),
            self.text[1:][same_text],
        )


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes space-joined n-grams of up to `max_words` words into `buckets` buckets with CRC-32.

    `head` holds the frequent words, their CRC states, the sorted keys of the frequent bigrams, and their buckets.
    """

    max_words: int
    buckets: int
    head: Broadcast

    def features(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and bucket of every feature."""
        head_words, head_states, head_pairs, head_buckets = self.head.value
        head_indices = tokens.places_in(head_words)
        states = np.empty(len(head_indices), np.int64)
        states[head_indices >= 0] = head_states[head_indices[head_indices >= 0]]
        states[head_indices < 0] = _crc_states(
            tokens.vocabulary.filter(head_indices < 0)
        )
        word_buckets = (states % self.buckets)[tokens.which]
        if self.max_words == 1:
            return tokens.text, word_buckets

        first_ids, second_ids, pair_ids, text_ids = tokens.pairs()
        keys = _pair_keys(head_indices[first_ids], head_indices[second_ids])
        positions = np.searchsorted(head_pairs, keys)
        pair_buckets = head_buckets[positions]
        in_tail = head_pairs[positions] != keys
        tail_states = _extend_crc_states(
            states[first_ids[in_tail]], tokens.vocabulary.take(second_ids[in_tail])
        )
        pair_buckets[in_tail] = tail_states % self.buckets
        return np.append(tokens.text, text_ids), np.append(
            word_buckets, pair_buckets[pair_ids]
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket gains: the log ratio of smoothed target to corpus frequency, scaled by `SCALE` and rounded down."""

    hasher: FeatureHasher
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> Columns:
        """Return the word count, feature count and log importance weight (sum of gains) of each text."""
        tokens = _Tokens(texts)
        text_ids, bucket_ids = self.hasher.features(tokens)
        weights = np.bincount(text_ids, self.gains[bucket_ids], len(texts)).astype(
            np.int64
        )
        return (
            np.bincount(tokens.text, minlength=len(texts)),
            np.bincount(text_ids, minlength=len(texts)),
            weights,
        )


def fit_feature_hasher(
    docs: DataFrame, max_words: int = 2, buckets: int = 10_000, head_size: int = 2**18
) -> FeatureHasher:
    """Build a hasher that broadcasts precomputed hashes for frequent words and frequent bigrams of those words.

    The minimum relative frequency is 1 / `head_size`, so there are at most `head_size` of each. The head size affects
    only performance, not results.
    """
    if max_words not in (1, 2):
        raise ValueError("features are runs of up to 1 or 2 words")
    words = _find_frequent_keys(
        flat_map_batches(
            docs.select(text_bytes()), _count_words, "word binary, count long"
        ),
        head_size,
    )
    words = words.cast(pa.large_binary())
    states = _crc_states(words)
    pairs = np.zeros(0, np.int64)
    if max_words == 2:
        pair_counts = flat_map_batches(
            docs.select(text_bytes()),
            partial(_count_pairs, words),
            "pair long, count long",
        )
        pairs = np.sort(_find_frequent_keys(pair_counts, head_size).to_numpy())
    pair_buckets = (
        _extend_crc_states(states[pairs >> 32], words.take(pairs % (1 << 32))) % buckets
    )
    head = words, states, np.append(pairs, _NO_PAIR), np.append(pair_buckets, 0)
    return FeatureHasher(
        max_words, buckets, docs.sparkSession.sparkContext.broadcast(head)
    )


def count_features_per_bucket(docs: DataFrame, hasher: FeatureHasher) -> np.ndarray:
    """Count the features in each bucket across all documents."""

    def count_batch(texts: pa.Array) -> Columns:
        counts = np.bincount(hasher.features(_Tokens(texts))[1])
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = flat_map_batches(
        docs.select(text_bytes()), count_batch, "bucket long, count long"
    )
    bucket_ids, bucket_counts = (
        partial_counts.groupBy("bucket").sum("count").toArrow().columns
    )
    totals = np.zeros(hasher.buckets, np.int64)
    totals[bucket_ids.to_numpy()] = bucket_counts.to_numpy()
    return totals


def fit_importance_model(
    docs: DataFrame, target: DataFrame, hasher: FeatureHasher
) -> ImportanceModel:
    """Fit per-bucket gains from every `text` in the corpus and the target, including duplicate rows.

    Counts use add-one smoothing, so an empty input is treated as a uniform distribution.
    """
    corpus_counts, target_counts = (
        count_features_per_bucket(df, hasher) + 1.0 for df in (docs, target)
    )
    return ImportanceModel(
        hasher,
        np.floor(
            SCALE
            * np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            )
        ),
    )


def resample(
    docs: DataFrame, model: ImportanceModel, percent: int, seed: int, min_words: int = 0
) -> DataFrame:
    """Sample `percent` of the documents with at least `min_words` words, rounding the sample size down.

    Adds `n_features` and `weight` for the full text, both 0 if it is null or empty; `score`, the weight plus noise
    that depends only on `seed` and `doc_id`; and `rank`, the 1-based rank in the sample, or null if not sampled.
    Ties are broken by smaller id, then by text hash. Rows with the same id and text are sampled as one document.
    """
    projected = docs.select("text", _gumbel_noise(seed).alias("noise"), *identity())
    weighted = with_arrow_columns(
        projected,
        model.weigh,
        [text_bytes()],
        "n_words long, n_features long, weight long",
    )
    scored = weighted.selectExpr(
        *IDENTITY_COLUMNS, "n_words", "n_features", "weight", "weight + noise as score"
    )
    scored = checkpointed(scored.distinct())
    ranks = _rank_top_rows(
        scored.filter(col("n_words") >= min_words).select("score", *IDENTITY_COLUMNS),
        percent,
    )
    return join_results(
        docs, scored.drop("n_words").join(ranks, list(IDENTITY_COLUMNS), "left")
    )


def _rank_top_rows(scores: DataFrame, percent: int) -> DataFrame:
    """Rank the top `percent` of rows by score without a single-partition window.

    Rows are range-partitioned, and each partition's row numbers are offset by the row count of preceding partitions.
    """
    sort_keys = [desc("score"), *IDENTITY_COLUMNS]
    partitioned = checkpointed(
        scores.repartitionByRange(*sort_keys).withColumn("range", spark_partition_id())
    )
    partition_ids, row_counts = (
        column.to_numpy()
        for column in partitioned.groupBy("range").count().toArrow().columns
    )
    offsets = lengths_to_offsets(
        np.bincount(partition_ids, row_counts).astype(np.int64)
    )
    sample_size = int(offsets[-1]) * percent // 100
    candidates = partitioned.withColumn("above", get(lit(offsets), "range")).filter(
        col("above") < sample_size
    )
    rank = col("above") + row_number().over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return candidates.select(*IDENTITY_COLUMNS, rank.alias("rank")).filter(
        col("rank") <= sample_size
    )


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-SCALE * log(-log(uniform)))


def _find_frequent_keys(counts: DataFrame, head_size: int) -> pa.Array:
    """Return the keys with relative frequency >= 1 / `head_size`. Unlike top-k, this needs no single-task merge."""
    key = counts.columns[0]
    totals = checkpointed(
        counts.groupBy(key).agg(F.sum("count").cast("double").alias("count"))
    )
    return (
        totals.filter(col("count") * head_size >= totals.agg(F.sum("count")).scalar())
        .toArrow()[key]
        .combine_chunks()
    )


def _count_words(texts: pa.Array) -> Columns:
    tokens = _Tokens(texts)
    is_short = pc.binary_length(tokens.vocabulary).to_numpy() <= _HEAD_WORD_BYTES
    return tokens.vocabulary.filter(is_short), np.bincount(tokens.which)[is_short]


def _count_pairs(head_words: pa.Array, texts: pa.Array) -> Columns:
    tokens = _Tokens(texts)
    first_ids, second_ids, pair_ids, _ = tokens.pairs()
    head_indices = tokens.places_in(head_words)
    keys = _pair_keys(head_indices[first_ids], head_indices[second_ids])
    return keys[keys >= 0], np.bincount(pair_ids)[keys >= 0]


def _pair_keys(first_indices: np.ndarray, second_indices: np.ndarray) -> np.ndarray:
    """Pack two head indices into a bigram key, which is negative if either word is not in the head."""
    return first_indices << 32 | second_indices


def _crc_states(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )


def _extend_crc_states(states: np.ndarray, words: pa.Array) -> np.ndarray:
    """Return each CRC state extended with a space and the corresponding word."""
    suffixes = (b" " + word for word in words.to_numpy(zero_copy_only=False))
    return np.fromiter(map(zlib.crc32, suffixes, states.tolist()), np.int64, len(words))


def _build_case_folding_table() -> np.ndarray:
    """Build a byte lookup table that lowercases ASCII letters and maps word separators to 0."""
    table = np.arange(256, dtype=np.uint8) * (np.arange(256) >= 128)
    alphanumeric = (string.digits + string.ascii_letters).encode()
    table[list(alphanumeric)] = list(alphanumeric.lower())
    return table
