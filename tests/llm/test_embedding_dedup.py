"""Test near-duplicate embedding groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from showledger.llm import embedding_dedup
from showledger.llm.embedding_dedup import PStableLsh, find_duplicate_embeddings
from tests.llm.support import table

# Few hash tables keep the tests fast; with so few projections they still find every matching pair.
COARSE_HASHING = PStableLsh(projections=6, miss_probability=1e-6)


def vectors(spark, rows):
    return table(spark, "vec_id long, embedding array<double>, label string", rows)


def results(df) -> dict:
    return {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in df.collect()
    }


def brute_force_dedup(rows) -> dict:
    ids, embeddings, labels = map(np.array, zip(*rows))
    embeddings = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (embeddings @ embeddings.T >= 0.98) & (labels[:, None] == labels)
    roots = ids
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, ids.max()).min(axis=1)
    ):
        roots = next_roots
    return {
        id_: (degree, root, id_ == root)
        for id_, degree, root in zip(ids, adjacency.sum(axis=1) - 1, roots)
    }


def make_vector_cluster(rng, count: int, cosine: float, dim: int = 32) -> np.ndarray:
    """Generate vectors of varying magnitude around one direction, with pairwise similarity of about `cosine`."""
    center = rng.normal(size=dim)
    noise = rng.normal(size=(count, dim)) * math.sqrt((1 / cosine - 1) / dim)
    return (center / np.linalg.norm(center) + noise) * rng.lognormal(0, 2, (count, 1))


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the result of every `_tiles` call."""
    captured, original = [], embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


@pytest.mark.parametrize(
    ("hashing", "block_rows"), [(PStableLsh(), 1024), (COARSE_HASHING, 25)]
)
def test_links_and_components_match_brute_force(spark, tiles, hashing, block_rows):
    rng = np.random.default_rng(5)
    angles = np.arange(25) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30)))
    clusters = [
        make_vector_cluster(rng, *spec)
        for spec in [(120, 0.98), (90, 0.995), (60, 0.9999), *[(2, 0.98)] * 40]
    ]
    points = np.vstack(
        [
            rng.normal(size=(150, 32)),
            chain,
            *clusters,
            np.tile(clusters[0][0], (200, 1)),
        ]
    )
    ids = rng.permutation(len(points)) - 99
    labels = rng.choice(list("aaaab"), len(points))
    rows = list(zip(ids.tolist(), points.tolist(), labels))
    result_df = find_duplicate_embeddings(
        vectors(spark, rows), 0.98, "label", hashing, block_rows
    )
    assert results(result_df) == brute_force_dedup(rows)
    assert (
        tiles[0].groupBy("cell", "low", "high").count().agg(F.max("count")).first()[0]
        < 3 * block_rows
    )


@pytest.mark.parametrize(("cosine", "width"), [(0.9995, 32), (0.994, 128)])
def test_counts_dense_cluster_links_without_pairwise_comparison(
    spark, tiles, cosine, width
):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [make_vector_cluster(rng, 3000, cosine, width), rng.normal(size=(50, width))]
    )
    result_df = find_duplicate_embeddings(
        vectors(spark, enumerate(points.tolist())), block_rows=20
    )
    assert results(result_df) == {
        n: (2999, 0, n == 0) if n < 3000 else (0, n, True) for n in range(len(points))
    }
    assert tiles[0].count() < 3000


def test_opposite_vectors_are_not_assigned_a_core(spark):
    rows = [
        (1, [2.0, 0.0], 1),
        (2, [-5.0], 1),
        (3, [1.0, 0.09], 3),
        (4, [9.0, -0.81], 3),
    ]
    nodes_df = table(spark, "node long, embedding array<double>, pivot long", rows)
    cores_df = embedding_dedup._assign_cores(nodes_df, 0.98).select("node", "core")
    assert dict(cores_df.collect()) == {1: None, 2: None, 3: 3, 4: 3}


def test_collision_rate_at_threshold_matches_expected_probability():
    hashing = PStableLsh()
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    collisions = np.array(
        [
            hashing.buckets(n, base) == hashing.buckets(n, similar)
            for n in hashing.tables(0.98)
        ]
    )
    assert len(collisions) == 64 and collisions.mean() == pytest.approx(
        hashing.collision_probability(0.98), rel=0.1
    )
    assert collisions.any(axis=0).mean() > 0.999
    assert not any(
        (hashing.buckets(n, base) == hashing.buckets(n, orthogonal)).any()
        for n in range(8)
    )


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [math.nan], [math.inf, 1.0]]
    rows = [
        *((vec_id, vector, "a") for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[(20, [7.0, 1.0], "a")] * 2,
        (21, [7.0, 0.0, 1.0], "a"),
        (22, [7.0, 0.0, -1.001], "a"),
        (23, [7.0, 1.0], "b"),
        *((vec_id, [7.0, 1.0], None) for vec_id in (24, 25)),
        (None, [7.0, 1.0], "a"),
        (31, [-1e300, 1e300], "a"),
        (30, [-1e-300, 1e-300], "a"),
        (40, [0.0, 5.0], "a"),
        (40, [0.0, -5.0], "a"),
    ]
    colliding_cols = dict.fromkeys(
        ["found", "node", "weight", "digest", "cell"], lit("mine")
    )
    input_df = vectors(spark, rows).withColumns(
        {**colliding_cols, "kept": lit("replaced")}
    )
    result_df = find_duplicate_embeddings(
        input_df, within="label", hashing=COARSE_HASHING
    )
    expected_duplicates = {
        20: (1, 20, True),
        21: (1, 20, False),
        30: (1, 30, True),
        31: (1, 30, False),
    }
    assert (
        results(result_df)
        == {row[0]: (0, row[0], True) for row in rows} | expected_duplicates
    )
    assert result_df.select(*colliding_cols).collect() == [
        ("mine",) * len(colliding_cols)
    ] * len(rows)


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_duplicate_embeddings(vectors(spark, []), threshold=1.0)
