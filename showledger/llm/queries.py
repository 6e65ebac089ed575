"""Queries that run each operator with production settings on the tables in a corpus folder.

The folder contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text)
and `embeddings` (vec_id, embedding, label), each as `<name>.parquet`. Classifiers exclude one fold of the ids from
training and flag it as `held_out`, so that their accuracy can be evaluated on the output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from showledger.llm.bpe import ByteBpe, round_trip
from showledger.llm.decontamination import find_contamination
from showledger.llm.embedding_dedup import find_duplicate_embeddings
from showledger.llm.filter_audit import audit_filters, heuristic_filters
from showledger.llm.language import fit_language_model, identify_languages
from showledger.llm.quality import QualityModel, fit_quality_model, score_quality
from showledger.llm.resampling import fit_feature_hasher, fit_importance_model, resample
from showledger.llm.sentence_dedup import remove_repeated_sentences
from showledger.llm.simhash import find_near_duplicates
from showledger.llm.suffix_dedup import remove_repeated_bytes
from showledger.llm.token_counts import TokenCounter, count_tokens
from showledger.llm.toxicity import fit_toxicity_model, score_toxicity
from showledger.llm.vector_search import top_inner_products

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# DuckDB reference query for `nearest_embeddings`, using brute-force search.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# DuckDB reference query for `duplicate_embeddings`, using all-pairs cosine similarity.
DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.components, b.components) >= 0.98
), reachable AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = component_id AS kept
FROM reachable
GROUP BY vec_id
"""

# DuckDB reference query for `importance_sample`, computing each word's CRC-32 bit by bit.
IMPORTANCE_SAMPLE_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, true AS in_corpus FROM documents
    UNION ALL
    SELECT NULL, text, false FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, in_corpus, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM texts
), vocabulary AS (
    SELECT word, flatten(list_transform(
        regexp_extract_all(hex(encode(word)), '..'),
        lambda byte: list_transform(range(8), lambda place: (('0x' || byte)::BIGINT >> place) & 1)
    )) AS bits
    FROM (SELECT DISTINCT word FROM words)
), buckets AS MATERIALIZED (
    SELECT word, xor(4294967295, list_reduce(
        bits, lambda state, next_bit: xor(state >> 1, xor(state & 1, next_bit) * '0xEDB88320'::BIGINT), 4294967295
    )) % 10000 AS bucket
    FROM vocabulary
), totals AS (
    SELECT bucket, count(*) FILTER (in_corpus) AS s, count(*) FILTER (NOT in_corpus) AS t
    FROM words JOIN buckets USING (word)
    GROUP BY bucket
), gains AS (
    SELECT bucket,
           floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM totals
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
           (('0x' || left(sha256('2024:' || doc_id), 8))::BIGINT::DOUBLE + 0.5) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank
FROM scored LEFT JOIN drawn USING (doc_id)
"""

# DuckDB reference query for `filter_interactions`, evaluating every document under every filter order.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) AS numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, filter_order[step] AS own, contains(failed, own) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
       count(*) FILTER (NOT is_gone AND fails) AS removed,
       count(*) FILTER (is_gone AND fails) AS redundant,
       count(*) FILTER (failed = own) AS unique_fails,
       count(*) FILTER (NOT is_gone AND fails AND quality = 1) AS good_lost,
       count(*) FILTER (NOT is_gone AND fails AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, own
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the production tokenizer in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality model on a corpus folder, holding out the labels of one of five folds."""
    return fit_quality_model(
        read_table(spark, folder, "documents"),
        _read_training_labels(spark, folder, "quality", _in_fold(0, 5)),
    )


def with_token_digests(tokenized: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of the token ids and decoded text to the output of `round_trip`."""
    return tokenized.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2("packed_ids", 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and per-language spans."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        _texts(spark, data_dir), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score", "lang_spans"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for verifying token files."""
    tokenized = round_trip(
        _texts(spark, data_dir), ByteBpe(tokenizer_path(tokenizer_dir))
    )
    return with_token_digests(tokenized).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def deduplicated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus, and return the remaining text and removed spans."""
    return remove_repeated_sentences(_texts(spark, data_dir)).select(
        "doc_id", "text", "n_removed", "removed_spans"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a word 13-gram with each document, allowing up to two substitutions."""
    contamination = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", size("overlaps").alias("n_items"), "overlaps"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th `vec_id`, with components floored to steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        # `floor` returns a long, so skip it for very large doubles, which are already integers.
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, whole_numbers=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(1, 3)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, _read_training_labels(spark, data_dir, "toxic", held_out)
        ),
    )
    return scored.select(
        "doc_id",
        _held_out_flag(held_out),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        "offending_sentences",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed the 512-token context limit."""
    counts = count_tokens(
        _texts(spark, data_dir), TokenCounter(tokenizer_path(tokenizer_dir))
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    components = find_near_duplicates(
        _texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high-quality training text."""
    scored = score_quality(
        _texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _held_out_flag(_in_fold(0, 5)),
        "score",
        _predicted_label(QUALITY_THRESHOLD),
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier, and return removal counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(_texts(spark, data_dir), length=100).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label into connected components at cosine similarity >= 0.98.

    Returns each embedding's link count, the smallest id in its component, and whether it is the one kept.
    """
    components = find_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark, and sample 10% of those with at least 20 words."""
    docs = _texts(spark, data_dir)
    hasher = fit_feature_hasher(docs, max_words=1, buckets=10_000)
    model = fit_importance_model(docs, read_table(spark, data_dir, "benchmark"), hasher)
    resampled = resample(docs, model, percent=10, seed=2024, min_words=20)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what four heuristic filters and exact dedup each remove under all 120 filter orders."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return audit_filters(docs, labels, heuristic_filters(), duplicates="E", by="lang")


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids yield null, so they are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _read_training_labels(
    spark: SparkSession, folder: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col(column).alias("label"))
    )


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
