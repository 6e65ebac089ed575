"""Helpers that build synthetic text and small DataFrames for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from showledger.llm.batches import ddl_to_arrow_schema

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "pe", "du", "ré", "ño"]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    fields = ddl_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def words(
    rng: random.Random, count: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def sentence(
    rng: random.Random, num_words: int = 10, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables)).capitalize() + "."


def random_text(
    rng: random.Random, num_sentences: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        sentence(rng, rng.randint(7, 12), syllables) for _ in range(num_sentences)
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
