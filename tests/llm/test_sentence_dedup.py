"""Test deduplication of repeated sentence spans."""

from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest

from showledger.llm.sentence_dedup import (
    CLAUSE_WORDS,
    SpanRule,
    drop_repeated_sentences,
    remove_repeated_sentences,
)
from showledger.llm.words import Words
from tests.llm.support import collect_by_doc_id, documents, random_text, sentence, words


def test_sentences_end_at_punctuation_newlines_and_end_of_text():
    batch = Words(
        pa.array(['One  v1.2 two. "Three?" Four\nfive', "", " six 七。八！nine "])
    )
    offsets = batch.sentence_offsets()
    actual = [
        text.decode() for text in batch.single_spaced(offsets[:-1], offsets[1:] - 1)
    ]
    assert actual == [
        "One v1.2 two.",
        '"Three?"',
        "Four",
        "five",
        "six 七。",
        "八！",
        "nine",
    ]


def test_removes_only_later_duplicates_that_meet_minimum_length(spark, rng):
    passage = random_text(rng, 4)
    repeated_passage = random_text(rng, 3)
    long_sentence = sentence(rng, 55)
    short_span = "Yes. No. Why?"
    texts = {
        9: f"Late.\n{passage.replace(' ', '  ')}\nEnd.",
        2: f"Early. {passage} {short_span}",
        3: f"{repeated_passage} Again. {repeated_passage}",
        4: f"{short_span}\n{long_sentence} Oh.",
        5: f"Also. {long_sentence} Oh. Fine.",
        6: None,
        None: passage,
    }
    actual = collect_by_doc_id(
        remove_repeated_sentences(documents(spark, texts.items()))
    )
    expected = texts | {
        9: "Late.\nEnd.",
        3: f"{repeated_passage} Again. ",
        5: "Also. Fine.",
        None: "",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert actual[5].removed_spans == [(6, len(texts[5].encode()) - 5)]


def test_removes_unpunctuated_duplicate_passage_except_near_boundaries(spark, rng):
    def make_prefixed_words(prefix: object, count: int) -> list[str]:
        return [f"{prefix}{word}" for word in words(rng, count)]

    passage = make_prefixed_words("shared", 51)
    contexts = [
        (make_prefixed_words(doc_id, doc_id), make_prefixed_words(doc_id, 70 - doc_id))
        for doc_id in range(70)
    ]
    texts = [" ".join([*before, *passage, *after]) for before, after in contexts]
    actual = collect_by_doc_id(
        remove_repeated_sentences(documents(spark, enumerate(texts)))
    )
    assert actual.pop(0).text == texts[0]
    for doc_id, row in actual.items():
        before, after = contexts[doc_id]
        assert [
            word for word in row.text.split() if word not in passage
        ] == before + after
        assert row.text.count("shared") < 2 * CLAUSE_WORDS


def test_deduplication_matches_brute_force(spark, rng):
    rule = SpanRule(sentences=3, words=14)
    pool = [sentence(rng, count) for count in (1, 1, 2, 3, 4, 6, 7, 9, 11)]
    texts = [rng.choices(pool, k=rng.randrange(12)) for _ in range(60)]
    seen, expected = set(), {}
    for doc_id, sentences in enumerate(texts):
        removed = set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span_words = tuple(" ".join(sentences[start:stop]).split())
            if span_words in seen and (len(span_words) >= 14 or stop - start >= 3):
                removed.update(range(start, stop))
            seen.add(span_words)
        expected[doc_id] = " ".join(
            text for i, text in enumerate(sentences) if i not in removed
        )
    result_df = remove_repeated_sentences(
        documents(spark, enumerate(map(" ".join, texts))), rule
    )
    assert {row.doc_id: row.text.strip() for row in result_df.collect()} == expected


def test_same_splitting_rule_applies_to_all_sentence_lengths(spark, rng):
    def hash_word(word: str) -> int:
        data = word.encode()
        return (len(data) << 16 | data[0] << 8 | data[-1]) * 0x9E3779B1 % 2**31

    phrases = [words(rng, count) for count in (1, 2, 5, 13, 30, 45)]
    texts = [
        [
            sum(rng.choices(phrases, k=rng.randint(1, 4)), [])
            for _ in range(rng.randrange(7))
        ]
        for _ in range(25)
    ]
    seen, expected, rows = set(), {}, []
    for doc_id, sentences in enumerate(texts):
        rows.append((doc_id, "\n".join(map(" ".join, sentences))))
        tokens, offsets = sum(sentences, []), list(
            accumulate(map(len, sentences), initial=0)
        )
        windows = [
            range(i - CLAUSE_WORDS, i)
            for a, b in pairwise(offsets)
            for i in range(a + CLAUSE_WORDS, b + 1)
        ]
        boundaries = sorted(
            {
                *offsets,
                *(
                    min(window, key=lambda i: hash_word(tokens[i]))
                    for window in windows
                ),
            }
        )
        spans = [
            (a, b)
            for a, b in combinations(boundaries, 2)
            if b - a >= 20 or sum(a <= i <= b for i in offsets) > 4
        ]
        first_stop, last_start = dict(reversed(spans)), {
            stop: start for start, stop in spans
        }
        removed = set()
        for start, stop in (
            span
            for span in spans
            if first_stop[span[0]] == span[1] or last_start[span[1]] == span[0]
        ):
            removed.update(
                range(start, stop) if tuple(tokens[start:stop]) in seen else ()
            )
            seen.add(tuple(tokens[start:stop]))
        expected[doc_id] = [word for i, word in enumerate(tokens) if i not in removed]
    result_df = remove_repeated_sentences(documents(spark, rows))
    assert {row.doc_id: row.text.split() for row in result_df.collect()} == expected


@pytest.mark.parametrize("padding", [2, 15])
def test_removes_shared_words_regardless_of_sentence_length(spark, rng, padding):
    shared = [f"shared{word}" for word in words(rng, 45)]
    texts = [
        " ".join([*words(rng, padding), *shared, *words(rng, padding)])
        for _ in range(2)
    ]
    actual = collect_by_doc_id(
        remove_repeated_sentences(documents(spark, enumerate(texts)))
    )
    assert actual[1].text.count("shared") < 2 * CLAUSE_WORDS


def test_deduplicates_short_sentence_spans_and_text_without_spaces(spark, rng):
    def make_cjk_sentence(count: int) -> str:
        return "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(count)) + "。"

    passage = "".join(make_cjk_sentence(30) for _ in range(19))
    line = make_cjk_sentence(25)
    footer = "All rights reserved. Call us. Thank you."
    texts = [
        passage,
        passage,
        make_cjk_sentence(3) + line,
        line + "好。",
        f"Hi. {footer} Bye.",
        f"{footer} Bye. So.",
        f"Ho. {footer}",
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = collect_by_doc_id(remove_repeated_sentences(docs_df))
    assert [actual[doc_id].text for doc_id in (1, 3, 5, 6)] == [
        "",
        "好。",
        "So.",
        texts[6],
    ]
    assert (
        collect_by_doc_id(remove_repeated_sentences(docs_df, SpanRule(sentences=3)))[
            6
        ].text
        == "Ho. "
    )


def test_texts_with_same_id_are_not_deduplicated_against_each_other(spark, rng):
    passage = random_text(rng, 5)
    rows = [(1, f"One. {passage}"), (1, f"Two. {passage}"), (2, f"Three. {passage}")]
    actual = drop_repeated_sentences(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [*rows[:2], (2, "Three. ")]


def test_drops_emptied_documents_and_preserves_identical_rows(spark, rng):
    passage = random_text(rng, 5)
    rows = [(1, passage), (1, passage), (2, f"  {passage}"), (3, ""), (4, None)]
    actual = drop_repeated_sentences(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [*rows[:2], *rows[3:]]
