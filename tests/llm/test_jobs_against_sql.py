"""Test corpus jobs end to end, with production settings, against independent reference SQL."""

import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from showledger.llm import queries
from showledger.llm.batches import ddl_to_arrow_schema
from tests.llm.support import random_text

SQL_BY_JOB = {
    queries.duplicate_embeddings: queries.DUPLICATE_EMBEDDINGS_SQL,
    queries.importance_sample: queries.IMPORTANCE_SAMPLE_SQL,
}
SCHEMAS = {
    "documents": "doc_id long, text string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> Path:
    """Write synthetic edge cases: 19- and 20-word texts, and vectors just above and below the similarity threshold."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    texts = [
        None,
        "",
        " ?! ",
        "ÉCOLE école İ 中文 😀\0Zz9_a",
        "w " * 19,
        *["w " * 20] * 3,
    ]
    texts += [random_text(rng, rng.randrange(1, 6)) for _ in range(60)]
    angle, vectors = (
        0.0,
        [None, [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]] * 2,
    )
    for step in range(24):
        angle += math.acos(0.98) * (1.001 if step % 6 == 0 else 0.999)
        vectors += [
            [norm * math.cos(angle), norm * math.sin(angle)]
            for norm in (1, 1, 3)[: 1 + step % 3]
        ]
    labelled = [(vector, label) for vector in vectors for label in (1, 2, None)]
    rng.shuffle(labelled)
    rows = {
        "documents": zip(texts),
        "benchmark": zip([None, "", "W école", random_text(rng, 9)]),
        "embeddings": labelled,
    }
    for name, schema in SCHEMAS.items():
        fields = ddl_to_arrow_schema(schema)
        records = [
            dict(zip(fields.names, (row_id, *row)))
            for row_id, row in enumerate(rows[name], -3)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, fields), data_dir / f"{name}.parquet"
        )
    return data_dir


@pytest.mark.parametrize("corpus", ["odd", "sample"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, samples, odd_corpus, job, corpus):
    data_dir = odd_corpus if corpus == "odd" else samples / "sf0.01"
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, str(data_dir)).toArrow()
    sort_key = expected.schema.names[0]
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )
