"""Test top-k inner product search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from showledger.llm import vector_search
from showledger.llm.vector_search import top_inner_products
from tests.llm.support import table


def vectors(spark, rows, element_type="long"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def make_clustered_vectors(count: int, scale: int) -> list[tuple[int, list[int]]]:
    """Generate vectors clustered around a few directions, with widely varying norms."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(8, 12))[rng.integers(8, size=count)] + rng.normal(
        0, 0.3, (count, 12)
    )
    return list(
        enumerate(
            (points * rng.lognormal(0, 0.7, (count, 1)) * scale)
            .astype(np.int64)
            .tolist()
        )
    )


@pytest.mark.parametrize(
    ("scale", "block_components"), [(3, 2**21), (100, 400), (10**7, 2**21)]
)
def test_top_k_matches_brute_force(spark, scale, block_components):
    rows = make_clustered_vectors(600, scale)
    rows += [(600, [0] * 12), *((vec_id, rows[0][1]) for vec_id in range(601, 900))]
    queries, expected = rows[::20], []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in rows
            if id_ != query_id
        )
        expected += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:5], 1)
        ]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 5, block_components
    )
    assert sorted(result_df.collect()) == expected


def test_uses_both_pruning_strategies_and_skips_low_norm_vectors(monkeypatch):
    pair_counts = {"_by_length": 0, "_by_coordinates": 0}

    def make_spy(name):
        prune = getattr(vector_search._Search, name)

        def spy(search, queries, active_queries, candidates, bucket, thresholds):
            pair_counts[name] += len(active_queries) * len(bucket)
            return prune(
                search, queries, active_queries, candidates, bucket, thresholds
            )

        return spy

    for name in pair_counts:
        monkeypatch.setattr(vector_search._Search, name, make_spy(name))
    rows = pa.table(
        [*zip(*make_clustered_vectors(3000, 100)), [-math.inf] * 3000],
        ["vec_id", "embedding", "threshold"],
    )
    vector_search._Search(5, True, "long").best(rows[:50], rows)
    assert all(pair_counts.values()) and sum(pair_counts.values()) < 50 * 3000 / 5


@pytest.mark.parametrize("equally_long", [False, True])
def test_queries_probe_few_shards_without_losing_recall(
    spark, monkeypatch, equally_long
):
    embeddings = np.array([vector for _, vector in make_clustered_vectors(4000, 100)])
    if equally_long:
        embeddings = (
            1000 * embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
        ).astype(np.int64)
    probe_dfs = []
    search = vector_search._search_shards
    monkeypatch.setattr(
        vector_search,
        "_search_shards",
        lambda *args: probe_dfs.append(args[0]) or search(*args),
    )
    rows = list(enumerate(embeddings.tolist()))
    result_df = top_inner_products(
        vectors(spark, rows[:40]), vectors(spark, rows), 5, 1200, skip_own_id=False
    )
    expected_ids = np.argsort(-embeddings[:40] @ embeddings.T, kind="stable")[:, :5]
    assert [
        row.vec_id for row in sorted(result_df.collect())
    ] == expected_ids.ravel().tolist()
    assert sum(df.count() for df in probe_dfs) < 40 * 40 / 3


def test_searches_large_magnitude_vectors_and_raises_only_if_returned_score_overflows(
    spark,
):
    query_df = vectors(spark, [(1, [2.0**31 + 1, 1.0])], "double")
    rows = [
        (2, [2.0**31 + 1, 5.0]),
        (3, [2.0**70, -(2.0**101) - 2.0**70]),
        (4, [-1e40, 0.0]),
        (5, [0.0, -3.0]),
    ]
    result_df = top_inner_products(
        query_df, vectors(spark, rows, "double"), 3, whole_numbers=True
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, (2**31 + 1) ** 2 + 5),
        (1, 2, 3, 0),
        (1, 3, 5, -3),
    ]
    with pytest.raises(Exception, match="vectors 1 and 4 overflows"):
        top_inner_products(
            query_df, vectors(spark, rows, "double"), 4, whole_numbers=True
        ).collect()


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [math.nan]),
        (5, [math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        *invalid_rows,
        (6, [-0.5]),
        (7, []),
        (8, [0.0, 1.0, 5.0]),
        (8, [0.0, 1.0, 5.0]),
    ]
    result_df = top_inner_products(
        vectors(spark, [rows[0], *rows[:6]], "double"),
        vectors(spark, rows, "double"),
        9,
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 8, 2.0),
        (1, 2, 8, 2.0),
        (1, 3, 7, 0.0),
        (1, 4, 6, -0.5),
    ]


def test_handles_empty_inputs_self_matches_and_column_name_collisions(spark):
    df = vectors(spark, [(1, [2])]).selectExpr(
        "*", "'x' as score", "'x' as turn", "'x' as row", "'x' as query_id"
    )
    empty_df = vectors(spark, [])
    assert [
        top_inner_products(*inputs, 5).count()
        for inputs in ((df, empty_df), (empty_df, df), (df, df))
    ] == [0, 0, 0]
    assert top_inner_products(df, df, 5, skip_own_id=False).collect() == [(1, 1, 1, 4)]
