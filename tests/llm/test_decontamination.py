"""Test benchmark overlap detection against a brute-force comparison of all windows."""

from itertools import combinations

import pytest
from pyspark.sql.functions import array, explode

from showledger.llm import decontamination
from showledger.llm.corpus import checkpointed
from showledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import collect_by_doc_id, documents, random_text, table, words


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def replaced(item: list[str], positions) -> str:
    return " ".join(
        "other" if position in positions else word for position, word in enumerate(item)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_matches_with_two_word_substitutions_but_not_three(spark, rng):
    item = words(rng, 13)
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark, enumerate(replaced(item, positions) for positions in edits)
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, " ".join(item))]))
    assert {row.doc_id for row in clean_df.collect()} == {
        doc_id for doc_id, edit in enumerate(edits) if len(edit) == 3
    }


@pytest.mark.parametrize(("broadcast_bytes", "frequent_seed"), [(0, 1), (2**20, 1000)])
def test_overlaps_match_brute_force(
    spark, rng, monkeypatch, broadcast_bytes, frequent_seed
):
    monkeypatch.setattr("showledger.operators.sizing.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "FREQUENT_SEED", frequent_seed)
    items = [rng.choices("ab", k=length) for length in range(1, 19)]
    texts = [rng.choices("ab", k=rng.randrange(40)) for _ in range(50)]
    result_df = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    for row in result_df.collect():
        text, expected = texts[row.doc_id], []
        for item_id, item in enumerate(items):
            window = min(len(item), 13)
            starts = [
                start
                for start in range(len(text) - window + 1)
                for offset in range(len(item) - window + 1)
                if sum(
                    a != b for a, b in zip(text[start : start + window], item[offset:])
                )
                <= 2 * window // 13
            ]
            expected += [(item_id, starts[0], starts[-1] + window)] if starts else []
        assert (row.overlaps, row.contaminated) == (expected, bool(expected))


def test_handles_formatting_short_items_and_long_documents(spark, rng):
    long = words(rng, 20)
    medium = words(rng, 12)
    short = words(rng, 5)
    han = "这是一个为测试而编造的很长的中文句子"
    items = [
        *enumerate(map(" ".join, [long, medium, short]), 1),
        (1, " ".join(long)),
        (4, None),
        (5, "?"),
        (None, han),
    ]
    texts = {
        1: random_text(rng, 20_000) + " " + ",\n".join(long).upper(),
        2: "Far too short: " + " ".join(short),
        3: f"{replaced(short, [4])} {replaced(medium, [2, 9])}",
        4: f"前言。{han}",
        5: None,
        6: replaced(medium, [6]),
    }
    actual = collect_by_doc_id(
        find_contamination(documents(spark, texts.items()), benchmark(spark, items))
    )
    item_ids_by_doc = {
        doc_id: [overlap.item_id for overlap in row.overlaps]
        for doc_id, row in actual.items()
    }
    assert item_ids_by_doc == {1: [1], 2: [3], 3: [], 4: [None], 5: [], 6: [2]}
    assert actual[2].overlaps == [(3, 3, 8)]


def test_common_phrase_generates_no_candidate_pairs(spark, rng, monkeypatch):
    def make_question(prefix: str) -> str:
        return " ".join(
            [
                "which of the following statements is true about",
                *(prefix + word for word in words(rng, 9)),
            ]
        )

    # Bypass verification so the result exposes every candidate pair produced by the join.
    monkeypatch.setattr(
        decontamination._SeedPlan, "verified_starts", lambda self: array("position")
    )
    items = [(item_id, make_question(f"i{item_id}")) for item_id in range(200)]
    texts = [
        *(make_question(f"d{doc_id}") for doc_id in range(200)),
        replaced(items[7][1].split()[:13], [8, 10]),
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert result_df.select("doc_id", explode("overlaps.item_id")).collect() == [
        (200, 7)
    ]


def test_plans_have_no_python_udfs_and_empty_benchmark_matches_nothing(
    spark, rng, monkeypatch, capsys
):
    monkeypatch.setattr(
        decontamination, "checkpointed", lambda df: df.explain() or checkpointed(df)
    )
    result_df = find_contamination(
        documents(spark, [(1, random_text(rng, 3))]), benchmark(spark, [])
    )
    result_df.explain()
    plans = capsys.readouterr().out
    assert "Generate" in plans and "Python" not in plans and "Arrow" not in plans
    assert not result_df.first().contaminated
