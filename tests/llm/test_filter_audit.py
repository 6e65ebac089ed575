"""Test the filter order audit against applying the filters sequentially."""

from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql.functions import length, lit

from showledger.llm import filter_audit, queries
from showledger.llm.corpus import identity
from showledger.llm.filter_audit import audit_filters, heuristic_filters
from tests.llm.support import table


def corpus(spark, rows):
    return table(spark, "doc_id long, text string, lang string", rows)


def labels(spark, rows=()):
    return table(spark, "doc_id long, quality int, toxic int", rows)


def make_text(num_distinct: int, num_repeated: int = 0, between: str = " ") -> str:
    return between.join(
        [*(f"w{i:03d}" for i in range(num_distinct)), *["w000"] * num_repeated]
    )


def test_audit_matches_sequential_filtering_in_every_order(spark):
    valid_text = make_text(100)
    cases = [
        (1, valid_text, "en", ""),
        (1, valid_text, "en", ""),
        (2, valid_text, "de", "E"),
        (None, valid_text, "en", "E"),
        (3, make_text(99), "en", "A"),
        (4, make_text(99), "en", "AE"),
        (5, make_text(80, 20, "\x0b"), "en", ""),
        (6, make_text(79, 21), "en", "B"),
        (7, make_text(100, between="\xa0"), "en", "A"),
        (8, "Aé😀ÉÉÉÉÉÉÉ", None, "A"),
        (9, "Aé😀ÉÉÉÉÉÉ", "", "AC"),
        (10, "x X x x|", "en", "ABCD"),
        (11, f"{valid_text}\n#", "en", "D"),
        (12, None, "en", "A"),
        (13, "", "en", "AE"),
        (14, make_text(500_000) + "*", "de", "D"),
    ]
    label_rows = [
        (2, 1, 0),
        (3, 1, 1),
        (3, 0, None),
        (10, None, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    quality_ids, toxic_ids, expected = {2, 3}, {3, 10}, {}
    for part in ("en", "de", ""):
        docs, shapley = [
            (doc_id, failures)
            for doc_id, _, lang, failures in cases
            if (lang or "") == part
        ], Counter()
        steps = {}
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                flagged = [failures for _, failures in docs if name in failures]
                label_counts = [
                    sum(id_ in ids for id_ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                redundant, shapley[name] = len(flagged) - len(removed), shapley[
                    name
                ] + len(removed)
                steps[part, order, step] = (
                    len(remaining),
                    len(removed),
                    redundant,
                    flagged.count(name),
                    *label_counts,
                )
        expected |= {
            key: (*counts, shapley[key[1][key[2] - 1]]) for key, counts in steps.items()
        }

    colliding_cols = dict.fromkeys(
        ["part", "failed", "ordinal", "text_hash", "quality", "step"], lit("mine")
    )
    df = audit_filters(
        corpus(spark, cases).withColumns(colliding_cols),
        labels(spark, label_rows),
        heuristic_filters(),
    )
    assert sorted(map(tuple, df.collect())) == sorted(
        (*key, *counts) for key, counts in expected.items()
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        filter_audit,
        "identity",
        lambda: [identity()[0], length("text").alias("text_hash")],
    )
    docs_df = corpus(
        spark,
        [
            (1, "a", "x"),
            (2, "b", "x"),
            *((doc_id, "b", "y") for doc_id in range(3, 1003)),
        ],
    )
    report_df = audit_filters(docs_df, labels(spark), {})
    assert sorted(report_df.select("part", "kept", "removed").collect()) == [
        ("x", 2, 0),
        ("y", 0, 1000),
    ]


def test_filter_interactions_match_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = connection.sql(queries.FILTER_INTERACTIONS_SQL).to_arrow_table()
    actual = queries.filter_interactions(spark, str(data_dir)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [(name, "ascending") for name in ("part", "filter_order", "step")]
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_rejects_duplicate_filter_names(spark):
    with pytest.raises(ValueError, match="distinct names"):
        audit_filters(
            corpus(spark, []), labels(spark), heuristic_filters(), duplicates="A"
        )
