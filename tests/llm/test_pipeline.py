"""Test the corpus jobs and the pipeline end to end on sample data, edge-case rows and empty tables."""

import hashlib
import random
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from showledger.cli import find_jobs
from showledger.llm import queries
from tests.llm.support import collect_by_doc_id, random_text

TABLES = ("documents", "labels", "benchmark", "embeddings")
DOCUMENT_JOBS = [
    queries.document_languages,
    queries.token_digests,
    queries.deduplicated_sentences,
    queries.benchmark_overlaps,
    queries.toxicity_scores,
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.deduplicated_bytes,
    queries.importance_sample,
]
INTERNAL_COLUMN_NAMES = "identity found computed turn ordinal text_hash root count first is_first noise seed words a.b".split()
RESULT_COLUMN_NAMES = "Score kept overlaps removed_spans n_removed n_tokens fingerprint weight rank lang_pred".split()


@pytest.fixture(scope="module")
def sample(samples) -> dict[str, pa.Table]:
    return {
        name: pq.read_table(samples / "sf0.01" / f"{name}.parquet") for name in TABLES
    }


def write_folder(data_dir, tables: dict[str, pa.Table], extra_texts=()) -> str:
    extra_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in extra_texts]
    extra_docs = pa.Table.from_pylist(extra_rows, tables["documents"].schema)
    for name, table in (
        tables | {"documents": pa.concat_tables([tables["documents"], extra_docs])}
    ).items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_folder(sample, tmp_path_factory) -> str:
    long = random_text(random.Random(0), 40_000)
    cases = [
        (None, None),
        (None, "No id."),
        (1, "Same id."),
        (-1, ""),
        (-2, None),
        (-3, "\0"),
        (-4, long),
        (-4, long),
    ]
    return write_folder(
        tmp_path_factory.mktemp("odd"),
        {name: table[:40] for name, table in sample.items()},
        cases,
    )


@pytest.fixture(scope="module")
def empty_folder(sample, tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("empty"),
        {name: table[:0] for name, table in sample.items()},
    )


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_job_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_folder, monkeypatch, job
):
    colliding_cols = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES], lit("mine")
    )
    docs_df = queries.read_table(spark, odd_folder, "documents").withColumns(
        colliding_cols
    )
    monkeypatch.setattr(queries, "_texts", lambda *_: docs_df)
    rows = job(spark, odd_folder).drop("text").collect()
    assert len(rows) == 48 and not any("mine" in tuple(row) for row in rows)
    null_cols = {
        col
        for row in rows
        if row.doc_id is not None
        for col, value in row.asDict().items()
        if value is None
    }
    assert null_cols <= {"rank"}
    first, second = (row for row in rows if row.doc_id == -4)
    assert first == second


@pytest.mark.parametrize(
    "job", [*find_jobs(["showledger.llm"]).values(), corpus_pipeline.run]
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_other_columns(
    spark, odd_folder, name, stage
):
    colliding_cols = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES], lit("mine")
    )
    docs_df = queries.read_table(spark, odd_folder, "documents").withColumns(
        colliding_cols
    )
    # Deliberately corrupt one text so that it is not valid UTF-8.
    docs_df = docs_df.withColumn(
        "text", expr("if(doc_id = -3, cast(x'61ff2062c3' as string), text)")
    )
    result_df = stage(spark, docs_df, odd_folder)
    if stage is corpus_pipeline.tokenize:
        assert result_df.agg(count("ids_sha256")).first()[0] == 48
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {row[col] for row in result_df.collect() for col in colliding_cols} == {
            "mine"
        }


@pytest.mark.parametrize(
    ("job", "table", "truth", "prediction", "fold", "folds", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 2, 4, 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 1, 3, 0.93),
        (queries.quality_scores, "labels", "quality", "predicted", 0, 5, 0.95),
    ],
)
def test_held_out_accuracy(
    spark,
    samples,
    sample,
    tmp_path,
    job,
    table,
    truth,
    prediction,
    fold,
    folds,
    accuracy,
):
    rows = collect_by_doc_id(job(spark, str(samples / "sf0.01")))
    assert all(
        row.held_out == (zlib.crc32(str(id_).encode()) % folds == fold)
        for id_, row in rows.items()
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    held_out = [
        (rows[row["doc_id"]], row[truth])
        for row in sample[table].to_pylist()
        if rows[row["doc_id"]].held_out
    ]
    assert sum(
        row[prediction] == expected for row, expected in held_out
    ) >= accuracy * len(held_out)

    def corrupt_held_out_label(row: dict) -> dict:
        return (
            row | {truth: "xx" if truth == "lang" else 1 - row[truth]}
            if rows[row["doc_id"]].held_out
            else row
        )

    corrupted = pa.Table.from_pylist(
        list(map(corrupt_held_out_label, sample[table].to_pylist())),
        sample[table].schema,
    )
    assert (
        collect_by_doc_id(
            job(spark, write_folder(tmp_path, sample | {table: corrupted}))
        )
        == rows
    )


def test_nearest_embeddings_match_reference_sql(spark, samples, sample):
    with duckdb.connect() as connection:
        connection.register("embeddings", sample["embeddings"])
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    result_df = queries.nearest_embeddings(spark, str(samples / "sf0.01"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_pipeline_applies_every_stage(spark, sample, tmp_path, tokenizer_dir, rng):
    good_ids = {row["doc_id"] for row in sample["labels"].to_pylist() if row["quality"]}
    docs = [
        row["text"]
        for row in sample["documents"].to_pylist()
        if row["doc_id"] in good_ids and row["lang"] == "en"
    ]
    vocabulary = [
        word
        for text in docs
        for word in text.split()
        if word.isalpha() and word.islower()
    ]

    def make_text() -> str:
        return " ".join(
            " ".join(rng.choices(vocabulary, k=12)).capitalize() + "."
            for _ in range(12)
        )

    clean = make_text()
    novel = make_text()
    leak = sample["benchmark"]["text"][0].as_py().upper()
    junk = "buy$$$ now### " * 90
    extra_texts = {
        -9: clean,
        -8: clean,
        -7: f"{novel}\n{clean}",
        -6: f"{make_text()} {leak} {make_text()}",
        -5: junk,
    }
    rows = collect_by_doc_id(
        corpus_pipeline.run(spark, write_folder(tmp_path, sample, extra_texts.items()))
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    assert {i: tokenizer.decode(row.token_ids) for i, row in rows.items() if i < 0} == {
        -9: clean,
        -7: f"{novel}\n",
    }
    token_ids = tokenizer.encode(clean).ids
    assert (
        rows[-9].ids_sha256
        == hashlib.sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)).hexdigest()
    )
    assert rows[-9].decoded_sha256 == hashlib.sha256(clean.encode()).hexdigest()
    assert len(good_ids & set(rows)) > 0.75 * len(good_ids)
