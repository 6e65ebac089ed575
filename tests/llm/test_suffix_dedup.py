"""Test suffix arrays and exact substring deduplication against brute force."""

import os
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from showledger.llm import suffix_dedup
from showledger.llm.suffix_array import build_plcp_array, build_suffix_array
from showledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import collect_by_doc_id, documents, random_text


def assert_suffix_and_lcp_arrays(text: bytes):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert build_plcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


def brute_force_dedup(rows: list[tuple], min_length: int) -> Counter:
    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[0], xxhash.xxh64_intdigest(row[1] or "", 42) ^ 2**63

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            removed_mask[start : start + min_length] |= (
                data[start : start + min_length] in seen
            )
            seen.add(data[start : start + min_length])
        retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            retained_bytes,
            removed_mask.sum(),
            sum(is_removed for is_removed, _ in groupby(removed_mask)),
        )
    return Counter(results[row] for row in rows)


def summary(df) -> Counter:
    return Counter(
        (row.doc_id, bytes(row.kept), row.n_removed, len(row.removed_spans))
        for row in df.collect()
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab", b"a" * 60]), max_size=40
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_for_small_texts(text):
    assert_suffix_and_lcp_arrays(text)


def test_suffix_and_lcp_arrays_with_deep_recursion_or_blockwise_induced_sort(rng):
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    passage = random_text(rng, 5).encode()
    for text in (
        fibonacci,
        rng.randbytes(3000),
        passage + random_text(rng, 40).encode() + passage,
    ):
        assert_suffix_and_lcp_arrays(text)


def test_duplicate_must_meet_minimum_length_within_one_document(spark):
    text = "".join(f"{number:04d}" for number in range(50))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, text[50:150]),
        (4, f"[{text[:99]}]"),
        (5, f"<{text[:100]}>"),
    ]
    actual = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, [*rows, (6, "z" * 101), (7, "y" * 100)]))
    )
    assert [actual[doc_id].n_removed for doc_id in range(1, 8)] == [
        0,
        0,
        0,
        0,
        100,
        100,
        0,
    ]
    assert (actual[5].kept, actual[5].removed_spans, actual[6].kept) == (
        b"<>",
        [(1, 101)],
        b"z",
    )


@pytest.mark.parametrize(
    ("length", "crowd_bytes"), [(100, 32_768), (100, 600), (12, 0)]
)
def test_deduplication_matches_brute_force_regardless_of_sharding(
    spark, rng, monkeypatch, length, crowd_bytes
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
    passages = [random_text(rng, num_sentences) for num_sentences in (1, 2, 3, 60)]

    def sample_excerpt() -> str:
        return rng.choice(passages)[rng.randrange(20) : -rng.randrange(1, 20)]

    texts = [
        random_text(rng, 1)
        + sample_excerpt()
        + random_text(rng, rng.randrange(2))
        + sample_excerpt()
        for _ in range(40)
    ]
    texts += [passages[2]] * 30 + [
        None,
        "",
        "é",
        "a" * 40_000,
        "a" * 150,
        "abc" * 2000,
        "中文" * 90,
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows += [rows[0], rows[1], (None, passages[1]), (2**62, passages[3])]
    rows += [(-99, f"{number} {passages[2]}") for number in range(4)]
    assert summary(
        remove_repeated_bytes(documents(spark, rows), length, crowd_bytes)
    ) == brute_force_dedup(rows, length)
