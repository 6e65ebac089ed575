"""Test SimHash fingerprints, BK-trees and connected components against brute force."""

import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from showledger.llm.bk_tree import build_forest, search_forest
from showledger.llm.components import find_component_roots
from showledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
    find_fingerprint_roots,
)
from tests.llm.support import documents, random_text, table


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_clustered_fingerprints(rng, num_clusters: int, num_variants: int) -> list[int]:
    """Generate clusters of distinct signed fingerprints by flipping one to five bits of existing members."""
    fingerprints = set()
    for _ in range(num_clusters):
        cluster = [rng.getrandbits(64)]
        for _ in range(num_variants):
            cluster.append(
                rng.choice(cluster)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        fingerprints.update(value - 2**63 for value in cluster)
    return list(fingerprints)


@given(
    st.lists(
        st.sampled_from(["a", "B", "É", "é", " ", "\t", "\x0b", "\x1c", "\xa0", "a b "])
    ).map("".join)
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    assert fingerprint(text.encode()) % 2**64 == expected


def test_fingerprint_counts_every_shingle_of_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 80_000) == fingerprint(b"b b b")


def test_bk_tree_finds_exact_neighbours_within_cell(rng):
    values = np.array(make_clustered_fingerprints(rng, 3, 100))
    cells = values % 2
    actual = set(
        zip(
            *map(
                np.ndarray.tolist,
                search_forest(build_forest(cells, values), cells, values, 4),
            )
        )
    )
    assert actual == {
        (a, b)
        for a in values.tolist()
        for b in values.tolist()
        if hamming_distance(a, b) <= 4 and a % 2 == b % 2
    }


@pytest.mark.parametrize("max_cell_rows", [1024, 12])
def test_fingerprint_roots_match_brute_force(spark, rng, monkeypatch, max_cell_rows):
    monkeypatch.setattr("showledger.operators.sizing.BROADCAST_BYTES", max_cell_rows**2)
    values = make_clustered_fingerprints(rng, 4, 70)
    edges = [pair for pair in combinations(values, 2) if hamming_distance(*pair) <= 3]
    roots = {value: value for value in values}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = find_fingerprint_roots(
        table(spark, "fingerprint long", zip(values)), 3, max_cell_rows
    )
    assert sorted(result_df.collect()) == sorted(
        (value, root) for value, root in roots.items() if value != root
    )


def test_chain_forms_single_connected_component(spark, rng):
    nodes = rng.sample(range(24), 24)
    edges_df = table(
        spark,
        "node long, root long",
        [(max(pair), min(pair)) for pair in pairwise(nodes)],
    )
    assert sorted(find_component_roots(edges_df).collect()) == [
        (node, 0) for node in range(1, 24)
    ]


def test_groups_exact_duplicates_near_duplicates_and_empty_texts(spark, rng):
    text = random_text(rng, 300)
    rows = [
        (5, text),
        (3, text + " Ps."),
        (8, text.replace(" ", "\n")),
        (None, text),
        (4, random_text(rng, 9)),
    ]
    actual = find_near_duplicates(
        documents(spark, [*rows, (7, None), (6, " "), (6, " ")])
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        5: 3,
        3: 3,
        8: 3,
        None: 3,
        4: 4,
        7: 6,
        6: 6,
    }
    assert len(actual) == 8


def test_keeps_exactly_one_row_per_duplicate_group(spark, rng):
    text = random_text(rng, 20)
    other_text = random_text(rng, 20)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (2, text, "a"),
        (3, text, "a"),
        (None, text, "a"),
        (2, other_text, None),
    ]
    actual = drop_near_duplicates(
        table(spark, "doc_id long, text string, source string", rows)
    ).collect()
    assert len(actual) == 2 and set(actual) == {(2, text, "a"), (2, other_text, None)}
