"""Test importance resampling against a brute-force reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from showledger.llm import queries, resampling
from showledger.llm.resampling import fit_feature_hasher, fit_importance_model, resample
from tests.llm.support import documents, random_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_resample(
    docs, target_texts, max_words, num_buckets, percent, seed, min_words
) -> Counter:
    def tokenize(text):
        return WORD.findall((text or "").encode().lower())

    def hash_features(text):
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(words) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    corpus_counts, target_counts = (
        Counter(f for text in texts for f in hash_features(text))
        for texts in ([t for _, t in docs], target_texts)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * corpus_total
                / ((corpus_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in range(num_buckets)
    ]
    scored = {}
    for doc_id, text in docs:
        noise = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in hash_features(text))
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        scored[doc_id, text] = (doc_id, len(hash_features(text)), weight, score)
    eligible = [doc for doc in scored if len(tokenize(doc[1])) >= min_words]
    eligible.sort(key=lambda doc: (-scored[doc][3], doc[0] is None, doc[0]))
    ranks = {
        doc: rank
        for rank, doc in enumerate(eligible[: len(eligible) * percent // 100], 1)
    }
    return Counter((*scored[doc], ranks.get(doc)) for doc in docs)


def summary(sample_df) -> Counter:
    return Counter(
        map(
            tuple,
            sample_df.select(
                "doc_id", "n_features", "weight", "score", "rank"
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("max_words", "head_size"), [(2, 0), (2, 40), (2, 2**16), (1, 40)]
)
def test_resample_matches_brute_force_for_any_head_size(
    spark, rng, max_words, head_size
):
    docs = [
        (doc_id, random_text(rng, rng.randrange(6), ["ka", "Lo", "É", "中"]))
        for doc_id in range(80)
    ]
    docs += [
        docs[1],
        (2, "Same id."),
        (None, "Don't A-B x2\0y @`{/:[ Ñ"),
        *enumerate([None, "", "?! _", "x"], 80),
    ]
    target_texts = [random_text(rng, 3, ["ka", "Lo"]), None, "ends"] * 2
    docs_df = documents(spark, docs)
    hasher = fit_feature_hasher(docs_df, max_words, 97, head_size)
    model = fit_importance_model(
        docs_df, documents(spark, enumerate(target_texts)), hasher
    )
    assert summary(resample(docs_df, model, 35, 9, 12)) == brute_force_resample(
        docs, target_texts, max_words, 97, 35, 9, 12
    )


def test_only_tail_features_are_hashed_in_tasks(spark, monkeypatch):
    docs_df = documents(spark, [(1, "a b a b a b a c")])
    hasher = fit_feature_hasher(docs_df, head_size=3)
    hashed_inputs = []
    crc32 = zlib.crc32
    monkeypatch.setattr(
        zlib,
        "crc32",
        lambda data, state=0: hashed_inputs.append(data) or crc32(data, state),
    )
    hasher.features(resampling._Tokens(docs_df.toArrow()["text"].combine_chunks()))
    assert hashed_inputs == [b"c", b" c"]


def test_tied_scores_are_ranked_by_id_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    scores_df = session.range(1000).selectExpr(
        "-int(id % 3 = 0) as score", "id as ordinal", "0L as text_hash"
    )
    ranked = resampling._rank_top_rows(scores_df, percent=70).orderBy("rank").collect()
    expected = sorted(range(1000), key=lambda ordinal: ordinal % 3 == 0)[:700]
    assert [(row.rank, row.ordinal) for row in ranked] == list(enumerate(expected, 1))


def test_importance_sample_query_matches_brute_force(spark, samples):
    corpus_dir = samples / "sf0.01"
    docs = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    ]
    target_texts = pq.read_table(corpus_dir / "benchmark.parquet")["text"].to_pylist()
    sample_df = queries.importance_sample(spark, str(corpus_dir))
    assert {dtype for _, dtype in sample_df.dtypes} == {"bigint"}
    assert summary(sample_df) == brute_force_resample(
        docs, target_texts, 1, 10_000, 10, 2024, 20
    )


def test_rejects_ngrams_longer_than_two_words(spark):
    with pytest.raises(ValueError, match="1 or 2 words"):
        fit_feature_hasher(documents(spark, []), max_words=3)
