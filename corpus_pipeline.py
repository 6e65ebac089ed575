"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the corpus directory containing the labels and the benchmark. All
stages except the last preserve the input columns, regardless of their names. Every stage processes texts without
truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from showledger.llm import queries
from showledger.llm.bpe import ByteBpe, round_trip
from showledger.llm.corpus import checkpointed
from showledger.llm.decontamination import drop_contaminated
from showledger.llm.quality import drop_low_quality
from showledger.llm.sentence_dedup import drop_repeated_sentences
from showledger.llm.simhash import drop_near_duplicates
from showledger.scratch import create_temp_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the corpus's quality model, including null and empty texts.

    Texts are scored without truncation and the threshold is inclusive. Duplicate rows are all kept or all dropped.
    Null IDs and other columns do not affect the score and pass through. Empty input returns no rows.
    """
    return drop_low_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Null and empty texts form one cluster.

    Texts are fingerprinted without truncation. Null IDs sort last, ties are broken by text hash, and duplicate rows
    are reduced to one. Other columns pass through. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans, drop documents that become empty, and recompute `n_chars`.

    Null and empty texts are unchanged, and texts are searched without truncation. Null IDs sort last. Rows with the
    same ID, including duplicate rows, are not deduplicated against each other. Other columns pass through. Empty input
    returns no rows.
    """
    deduped_df = drop_repeated_sentences(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps a benchmark item. Null and empty texts never match.

    Texts are searched without truncation. Rows are checked independently, so duplicates are all kept or all dropped.
    Null IDs and other columns pass through. Empty input returns no rows, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count, and digests of the token IDs and decoded text.

    Null and empty texts produce no tokens, and texts are encoded without truncation. Null IDs and duplicate rows are
    kept, and other columns are dropped. Empty input returns no rows.
    """
    tokenized = queries.with_token_digests(
        round_trip(docs.select("doc_id", "text"), ByteBpe(queries.tokenizer_path()))
    )
    return tokenized.select(
        "doc_id", "token_ids", "n_tokens", "ids_sha256", "decoded_sha256"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result to shared scratch storage.

    Each checkpoint is deleted as soon as the next one is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        checkpoint_dir = create_temp_dir(spark)
        docs = checkpointed(stage(spark, docs, sf_dir), checkpoint_dir)
        if previous_dir:
            previous_dir.discard()
        previous_dir = checkpoint_dir
    return docs
