"""Sentence-level toxicity detection trained on document-level labels (multiple-instance learning).

Each sentence is scored by a logistic model over hashed character n-grams of its words, so inflected words and scripts
without spaces need no special handling. A document is toxic if any of its sentences is (noisy-OR), so training on
document labels makes the sentences compete to explain the label. A second training stage adds document context: an
isolated match in a long text may be noise, while one accompanied by other matches rarely is.

Probabilities are represented as hazards, -log P(clean), which are additive under noisy-OR.
"""

import string
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    log,
    octet_length,
    xxhash64,
)

from showledger.llm.arrays import (
    flatten_bytes,
    flatten_records,
    offsets_to_segment_ids,
    ranges,
    unflatten_records,
    run_offsets,
    segment_sums,
)
from showledger.llm.batches import Columns, flat_map_batches, with_arrow_columns
from showledger.llm.corpus import checkpointed, sample_labelled_documents, valid_text
from showledger.llm.network import Adam, sigmoid
from showledger.llm.words import Words

# N-grams are taken from space-padded words, aligned to character boundaries and measured in bytes: " fool" matches a
# prefix, " fool " matches the whole word, and a single Han character is long enough.
NGRAM_BYTE_LENGTHS = range(3, 11)
_HASH_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…。，！？"
# To be selected, an n-gram must occur in this many toxic documents and raise the odds of toxicity by this factor.
_MIN_SUPPORT = 3
_MIN_LIFT = 4.0
_CONTEXT_DECAY = 0.3
_TRAINING_STEPS = 600
# Keep batches small: each byte of a batch's distinct words starts several n-grams.
_BATCH_BYTES = 1024**2


def ngram_hashes(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and hash of every candidate n-gram."""
    data, offsets = flatten_bytes(terms)
    is_char_boundary = np.append(data & 0xC0 != 0x80, True)
    stops = np.flatnonzero(is_char_boundary[:-1])
    term_idx = offsets_to_segment_ids(offsets)[stops]
    hashes = np.zeros(len(stops), np.int64)
    ngrams = []
    for size in range(1, NGRAM_BYTE_LENGTHS.stop):
        in_bounds = stops < offsets[term_idx + 1]
        term_idx = term_idx[in_bounds]
        stops = stops[in_bounds] + 1
        hashes = (hashes[in_bounds] + data[stops - 1]) * _HASH_MULTIPLIER
        if size in NGRAM_BYTE_LENGTHS:
            ngrams.append(np.stack([term_idx, hashes])[:, is_char_boundary[stops]])
    return tuple(np.hstack(ngrams))


class _SentenceBatch:
    """A batch of texts split into sentences and terms (lowercased, punctuation-trimmed, space-padded words)."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.word_offsets = self.words.sentence_offsets()
        self.offsets = np.searchsorted(self.word_offsets, self.words.offsets)
        vocab, vocab_idx = self.words.vocabulary()
        normalized = pc.utf8_trim(
            pc.utf8_lower(vocab.cast(pa.string())), _PUNCTUATION
        ).dictionary_encode()
        self.terms = pc.binary_join_element_wise("", normalized.dictionary, "", " ")
        self.term_of_word = normalized.indices.to_numpy()[vocab_idx]

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match the n-gram hashes in `cues` and return (sentence index, feature index, count) arrays in text order."""
        term_idx, hashes = ngram_hashes(self.terms)
        feature_idx = pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()
        term_idx, feature_idx = np.divmod(
            np.sort(term_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]),
            1 << 32,
        )
        term_offsets = np.searchsorted(term_idx, np.arange(len(self.terms) + 1))
        hits_per_word = np.diff(term_offsets)[self.term_of_word]
        sentence_idx = np.repeat(
            offsets_to_segment_ids(self.word_offsets), hits_per_word
        )
        packed_keys = np.sort(
            sentence_idx << 32
            | feature_idx[ranges(term_offsets[self.term_of_word], hits_per_word)]
        )
        runs = run_offsets(packed_keys)
        return *np.divmod(packed_keys[runs[:-1]], 1 << 32), np.diff(runs)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sparse (CSR) n-gram counts for the sentences that match at least one feature.

    `document` maps each sentence to its document, and `offsets` delimits its feature indices (`cue`) and counts.
    """

    document: np.ndarray
    offsets: np.ndarray
    cue: np.ndarray
    count: np.ndarray
    lengths: np.ndarray

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.cue] * self.count, self.offsets)

    def context(self, evidence: np.ndarray) -> np.ndarray:
        """Return per-sentence features: intercept, log of the document's sentence count, log1p of its other evidence."""
        other_evidence = np.bincount(self.document, evidence)[self.document] - evidence
        return np.column_stack(
            [
                np.ones(len(other_evidence)),
                np.log(self.lengths[self.document]),
                np.log1p(other_evidence),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier over the n-gram hashes in `cues`.

    A sentence's evidence is the weighted sum of its n-gram counts, and its prior log-odds are `bias` plus a `context`
    term. Its hazard is the increase that the evidence causes over the prior hazard, so sentences without evidence
    contribute nothing, however many there are. Each document also gets a baseline hazard from the bias, to account for
    toxicity that no feature captures.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    context: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def score(self, texts: pa.Array, sentence_threshold: float) -> Columns:
        """Return each text's toxicity probability and its offending sentences."""
        sentences = _SentenceBatch(texts)
        sentence_idx, feature_idx, counts = sentences.hits(self.cues)
        offsets = run_offsets(sentence_idx)
        sentence_idx = sentence_idx[offsets[:-1]]
        features = _SentenceFeatures(
            offsets_to_segment_ids(sentences.offsets)[sentence_idx],
            offsets,
            feature_idx,
            counts,
            np.diff(sentences.offsets),
        )
        evidence = features.evidence(self.weights)
        sentence_hazards, doc_hazards = _compute_hazards(
            features,
            evidence,
            self.bias + features.context(evidence) @ self.context,
            self.bias,
        )

        is_offending = -np.expm1(-sentence_hazards) >= sentence_threshold
        words = sentences.words
        doc_idx = features.document[is_offending]
        sentence_scores = -np.expm1(-sentence_hazards[is_offending])
        starts = words.starts[sentences.word_offsets[sentence_idx[is_offending]]]
        stops = words.stops[sentences.word_offsets[sentence_idx[is_offending] + 1] - 1]
        sentence_texts = pa.array(
            [words.data[start:stop].tobytes() for start, stop in zip(starts, stops)],
            pa.string(),
        )
        doc_starts = words.text_offsets[doc_idx]
        offending = unflatten_records(
            len(texts),
            doc_idx,
            start=starts - doc_starts,
            stop=stops - doc_starts,
            score=sentence_scores,
            sentence=sentence_texts,
        )
        return -np.expm1(-doc_hazards), offending


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 * 1024**2,
) -> ToxicityModel:
    """Train on a sample of the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or clean (0).

    The sample holds at most `max_documents` untruncated texts totalling at most `max_bytes`. This bounds the number of
    features, all of which are trained, and the size of the per-sentence counts, which are collected to the driver
    instead of the texts. Without toxic examples, every text scores near 0.
    """
    sample = _limit_sample_bytes(
        sample_labelled_documents(docs, labels, max_documents), max_bytes
    )
    feature_hashes, l1_penalties = _select_ngram_features(sample)
    schema = "sentences long, hits array<struct<sentence int, cue int, uses int>>"
    featurized = with_arrow_columns(
        sample,
        partial(_count_features, feature_hashes),
        [col("text")],
        schema,
        _BATCH_BYTES,
    )
    examples = featurized.drop("text").toArrow().sort_by("doc_id")

    doc_idx, sentence_idx, feature_idx, counts = flatten_records(
        examples["hits"].combine_chunks()
    )
    offsets = run_offsets(doc_idx, sentence_idx)
    is_toxic = examples["label"].to_numpy()
    features = _SentenceFeatures(
        doc_idx[offsets[:-1]],
        offsets,
        feature_idx,
        counts,
        examples["sentences"].to_numpy(),
    )
    weights, bias = _fit_weights(features, is_toxic, l1_penalties)
    context_weights = _fit_context(features, is_toxic, features.evidence(weights), bias)
    return ToxicityModel(
        feature_hashes[weights > 0], weights[weights > 0], bias, context_weights
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the document's toxicity probability) and `offending_sentences` columns without a shuffle.

    `offending_sentences` lists the sentences scoring at least `sentence_threshold`, each with `start` and `stop` byte
    offsets and its own `score`. Length alone never makes a text toxic. Null or empty texts have no sentences and score 0.
    """
    schema = "score double, offending_sentences array<struct<start int, stop int, score double, sentence string>>"
    score_batch = partial(model.score, sentence_threshold=sentence_threshold)
    return with_arrow_columns(docs, score_batch, [valid_text()], schema, _BATCH_BYTES)


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep texts in sampling order up to `max_bytes` in total. The single-partition window holds only ids and sizes."""
    sizes = sample.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy(xxhash64("doc_id"), "doc_id")
    )
    within_limit = sizes.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )
    return sample.join(broadcast(within_limit), "doc_id", "left_semi")


def _select_ngram_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams overrepresented in toxic documents, and the L1 penalty for each.

    By chance, the best of n candidates reaches a log-likelihood ratio of about log n. Features far above that are barely
    penalized and those below it heavily (based on Zou, "The Adaptive Lasso and Its Oracle Properties", 2006).
    """
    batch_counts = flat_map_batches(
        sample.select("text", "label"),
        _count_terms,
        "term string, toxic long, clean long",
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    term_counts = checkpointed(batch_counts.groupBy("term").agg(*sum_exprs))
    total_toxic, total_clean, num_candidates = (
        1 + (total or 0) for total in term_counts.agg(*sum_exprs, F.count("*")).first()
    )

    ngram_counts = flat_map_batches(
        term_counts,
        _expand_counts_to_ngrams,
        "cue long, toxic long, clean long",
        _BATCH_BYTES // 4,
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = toxic * log(toxic / total_toxic / pooled_rate) + clean * log(
        greatest(clean, lit(1)) / total_clean / pooled_rate
    )
    is_predictive = (toxic >= _MIN_SUPPORT) & (
        toxic / total_toxic >= _MIN_LIFT * clean / total_clean
    )
    selected = (
        ngram_counts.groupBy("cue")
        .agg(*sum_exprs)
        .filter(is_predictive)
        .select("cue", llr)
        .toArrow()
        .sort_by("cue")
    )
    return (
        selected[0].to_numpy(),
        (np.log(num_candidates) / selected[1].to_numpy()) ** 2,
    )


def _count_terms(texts: pa.Array, labels: pa.Array) -> Columns:
    """Return each term with its document frequency in toxic and in clean texts."""
    sentences = _SentenceBatch(texts)
    packed_keys = np.sort(
        offsets_to_segment_ids(sentences.words.offsets) << 32 | sentences.term_of_word
    )
    doc_idx, term_idx = np.divmod(packed_keys[run_offsets(packed_keys)[:-1]], 1 << 32)
    is_toxic = labels.to_numpy()[doc_idx] == 1
    return sentences.terms, *(
        np.bincount(term_idx[mask], minlength=len(sentences.terms))
        for mask in (is_toxic, ~is_toxic)
    )


def _expand_counts_to_ngrams(
    terms: pa.Array, toxic: pa.Array, clean: pa.Array
) -> Columns:
    term_idx, hashes = ngram_hashes(terms)
    return hashes, toxic.take(term_idx), clean.take(term_idx)


def _count_features(cues: np.ndarray, texts: pa.Array) -> Columns:
    sentences = _SentenceBatch(texts)
    sentence_idx, feature_idx, counts = sentences.hits(cues)
    doc_idx = np.searchsorted(sentences.offsets, sentence_idx, "right") - 1
    hits = unflatten_records(
        len(texts),
        doc_idx,
        sentence=sentence_idx - sentences.offsets[doc_idx],
        cue=feature_idx,
        uses=counts,
    )
    return np.diff(sentences.offsets), hits


def _compute_hazards(
    features: _SentenceFeatures, evidence: np.ndarray, priors: np.ndarray, bias: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence and document hazards. Scoring and both training stages share this likelihood."""
    sentence_hazards = np.logaddexp(0, priors + evidence) - np.logaddexp(0, priors)
    return sentence_hazards, np.bincount(
        features.document, sentence_hazards, len(features.lengths)
    ) + np.logaddexp(0, bias) * (features.lengths > 0)


def _compute_gradients(
    features: _SentenceFeatures,
    is_toxic: np.ndarray,
    evidence: np.ndarray,
    priors: np.ndarray,
    bias: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss gradients with respect to sentence evidence, sentence priors and the document-level bias."""
    doc_hazards = _compute_hazards(features, evidence, priors, bias)[1]
    grad_hazard = (
        1 - is_toxic - is_toxic / np.expm1(np.clip(doc_hazards, 1e-12, 50))
    ) * (features.lengths > 0)
    grad_evidence = grad_hazard[features.document] * sigmoid(priors + evidence)
    return (
        grad_evidence,
        grad_evidence - grad_hazard[features.document] * sigmoid(priors),
        grad_hazard.sum() * sigmoid(bias),
    )


def _fit_weights(
    features: _SentenceFeatures, is_toxic: np.ndarray, l1_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative n-gram weights and the bias, without context features."""
    weights = np.zeros(len(l1_penalties))
    bias = np.full(1, -6.0 if is_toxic.any() else -30.0)
    optimizer = Adam([weights, bias], rate=0.2, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        grad_evidence, grad_prior, grad_bias = _compute_gradients(
            features, is_toxic, features.evidence(weights), bias, bias
        )
        grad_per_hit = (
            np.repeat(grad_evidence, np.diff(features.offsets)) * features.count
        )
        optimizer.step(
            [
                np.bincount(features.cue, grad_per_hit, len(l1_penalties))
                + l1_penalties,
                grad_prior.sum() + grad_bias,
            ]
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _fit_context(
    features: _SentenceFeatures, is_toxic: np.ndarray, evidence: np.ndarray, bias: float
) -> tuple[float, float, float]:
    """Fit the context weights. Features are mean-centred so that one that is constant in the sample gets no weight."""
    if not evidence.any():
        return 0.0, 0.0, 0.0
    features = replace(features, document=features.document[evidence > 0])
    evidence = evidence[evidence > 0]
    context_features = features.context(evidence)
    weights = np.zeros(3)
    means = context_features[:, 1:].mean(axis=0)
    context_features[:, 1:] -= means
    optimizer = Adam([weights], rate=0.1, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        grad_prior = _compute_gradients(
            features, is_toxic, evidence, bias + context_features @ weights, bias
        )[1]
        optimizer.step([grad_prior @ context_features + _CONTEXT_DECAY * weights])
    weights[0] -= weights[1:] @ means
    return tuple(weights.tolist())
