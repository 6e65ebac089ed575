"""Test the language, toxicity and quality models on held-out synthetic text."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from showledger.llm import language, quality
from showledger.llm.corpus import sample_labelled_documents
from showledger.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from showledger.llm.network import fit_temperature, fit_network, sigmoid
from showledger.llm.quality import drop_low_quality, fit_quality_model, score_quality
from showledger.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    ngram_hashes,
    score_toxicity,
)
from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    random_text,
    sentence,
    table,
    words,
)

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": ["sch", "ung", "ein", "tz", "ach", "ge"],
    "cc": ["да", "ко", "ни", "ст", "ов"],
}


def labels(spark, values):
    return table(spark, "doc_id long, label int", enumerate(values))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 5, LANGUAGES[lang]), lang)
        for lang in ["aa", "aa", "bb", "cc"] * 15
    ]
    return fit_language_model(
        table(
            spark,
            "text string, lang string",
            [*rows, (None, "aa"), ("unlabelled", None)],
        )
    )


def test_viterbi_decode_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 0, 5, 6, 6, 12, 15])
    for penalty in (0.1, 1.0, 3.0):
        scores = rng.normal(size=(3, 15))
        span_ends, span_langs = viterbi_decode(scores, offsets, penalty)
        best_path = np.repeat(span_langs, np.diff(span_ends, prepend=-1))
        for start, stop in pairwise(offsets):
            path_scores = {
                path: scores[list(path), range(start, stop)].sum()
                - penalty * np.count_nonzero(np.diff(path))
                for path in product(range(3), repeat=stop - start)
            }
            assert tuple(best_path[start:stop]) == max(path_scores, key=path_scores.get)


def test_word_scores_match_reference_ngram_model(spark, rng):
    def split_words(text: str) -> list[str]:
        return re.findall("[a-z]+|[а-я]+", text.lower())

    def ngrams(word: str) -> list[tuple[int, str]]:
        candidates = [
            (order, f"{word} "[:stop][-order:])
            for order in (1, 2, 3)
            for stop in range(1, len(word) + 2)
        ]
        return [ngram for ngram in candidates if ngram[1] != " "]

    alphabets = {"aa": ["ab", "c"], "bb": ["ba", "cc", "d"], "cc": ["да", "н"]}
    texts = {
        lang: random_text(rng, 5, syllables) for lang, syllables in alphabets.items()
    }
    model = fit_language_model(table(spark, "lang string, text string", texts.items()))
    counts = [
        Counter(ngram for word in split_words(texts[lang]) for ngram in ngrams(word))
        for lang in model.languages
    ]

    def score_word(word: str) -> np.ndarray:
        frequencies = np.array(
            [
                [counter[ngram] / counter.total() for counter in counts]
                for ngram in ngrams(word)
            ]
        )
        log_probs = np.log(
            frequencies + 0.02 * frequencies.mean(axis=1, keepdims=True) + 1e-9
        )
        in_script = [
            word.isascii() == texts[lang].isascii() for lang in model.languages
        ]
        return np.where(
            in_script,
            (log_probs - log_probs.max(axis=1, keepdims=True)).sum(axis=0) / 3,
            -np.inf,
        )

    text = "Abc, bad-CC 12 дан d; НДА cab!"
    actual = model._word_scores(
        language._LetterBatch(pa.array([text]), model.script_of)
    )
    np.testing.assert_allclose(
        actual.T, [score_word(word) for word in split_words(text)], atol=1e-4
    )


def test_language_model_scales_to_many_languages(spark):
    rows = [(f"l{i}", f"{chr(0x4E00 + i) * 3} " * 5) for i in range(300)]
    labelled_df = table(spark, "lang string, text string", rows)
    model = fit_language_model(labelled_df)
    assert model.log_shares.size <= 2**24
    assert (
        identify_languages(labelled_df, model).filter("lang = lang_pred").count() == 300
    )


def test_segments_mixed_text_at_language_boundaries(spark, language_model, rng):
    parts = [
        (lang, " ".join(words(rng, count, LANGUAGES[lang])))
        for lang, count in (("aa", 9), ("bb", 40), ("cc", 1))
    ]
    text = ". ".join(part for _, part in parts)
    row = identify_languages(documents(spark, [(1, text)]), language_model).first()
    assert [
        (span.lang, text[span.start : span.stop]) for span in row.lang_spans
    ] == parts
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.95


def test_handles_unidentifiable_text_and_late_language_switch(
    spark, language_model, rng
):
    late_switch_text = random_text(rng, 500) + random_text(rng, 1500, LANGUAGES["cc"])
    texts = [None, "", "12 !? ́", "ελληνικά", late_switch_text]
    actual = collect_by_doc_id(
        identify_languages(documents(spark, enumerate(texts)), language_model)
    )
    assert [actual[doc_id].lang_pred for doc_id in range(5)] == [
        "und",
        "und",
        "und",
        "aa",
        "cc",
    ]
    assert [actual[doc_id].score for doc_id in range(4)] == [
        0,
        0,
        0,
        pytest.approx(1 / 3),
    ]


@pytest.mark.parametrize("documents_per_language", [25, 5000])
def test_language_model_is_robust_to_mislabelled_duplicates(
    spark, rng, documents_per_language
):
    rows = [(random_text(rng, 5, LANGUAGES[lang]), lang) for lang in ["aa", "cc"] * 20]
    duplicates = [(random_text(rng, 5), "aa")] * 3001 + [
        (random_text(rng, 5, LANGUAGES["bb"]), "cc")
    ] * 3000
    model = fit_language_model(
        table(spark, "text string, lang string", rows + duplicates),
        documents_per_language,
    )
    actual = identify_languages(
        documents(spark, [(1, random_text(rng, 5, LANGUAGES["cc"]))]), model
    ).first()
    assert (actual.lang_pred, actual.score) == ("cc", pytest.approx(1))


def test_learns_toxic_sentences_from_document_labels(spark, rng):
    def make_insult() -> str:
        # "Grumb..." is an insult made up for this test.
        return f"{sentence(rng, 4)[:-1]} grumb{words(rng, 1)[0]}!"

    texts = [
        f"{random_text(rng, 4)} {'' if i % 5 else make_insult()} {random_text(rng, 4)}"
        for i in range(200)
    ]
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels(spark, [1, 0, 0, 0, 0] * 40)
    )
    insult = make_insult()
    unseen = [
        f"{random_text(rng, 3000)} {insult} {random_text(rng, 1)}",
        random_text(rng, 3000),
        None,
        "",
    ]
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(unseen)), model)
    )
    (flagged,) = actual[0].offending_sentences
    assert (
        flagged.sentence
        == insult
        == unseen[0].encode()[flagged.start : flagged.stop].decode()
    )
    assert actual[0].score > 0.7 > actual[1].score
    assert [
        (actual[doc_id].score, actual[doc_id].offending_sentences) for doc_id in (2, 3)
    ] == [(0, []), (0, [])]


def test_toxicity_scores_match_reference_noisy_or(spark):
    # "Grumb" and the Han character are insults made up for this test.
    weights = {" grumb": 4.0, "umbs ": 1.5, "呆": 3.0, " fine ": 0.0}
    bias = -4.0
    context = (0.5, -0.2, 0.7)
    cues = np.array([ngram_hashes(pa.array([cue]))[1][-1] for cue in weights])
    model = ToxicityModel(cues, np.array(list(weights.values())), bias, context)

    def score_document(sentences: list[str]) -> float:
        padded = [f" {text.lower().replace(' ', '  ')} " for text in sentences]
        evidence = [
            sum(weight * text.count(cue) for cue, weight in weights.items())
            for text in padded
        ]
        clean_prob = 1 - sigmoid(bias)
        total_evidence = sum(evidence)
        for cue_score in filter(None, evidence):
            prior = bias + np.dot(
                context,
                [1, math.log(len(sentences)), math.log1p(total_evidence - cue_score)],
            )
            clean_prob *= (1 - sigmoid(prior + cue_score)) / (1 - sigmoid(prior))
        return 1 - clean_prob

    benign = ["All fine", "Good day"] * 20_000
    texts = [
        ["Good day"],
        benign,
        ["Grumb", "Grumbs and crumbs"],
        ["Grumb", *benign, "你是呆子呆"],
        ["Regrumb"],
    ]
    actual = collect_by_doc_id(
        score_toxicity(
            documents(spark, enumerate("! ".join(text) for text in texts)), model
        )
    )
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        list(map(score_document, texts))
    )
    assert actual[0].score == actual[1].score


def test_learns_toxic_terms_in_text_without_spaces(spark, rng):
    def make_text(is_toxic: int) -> str:
        # The two characters are an insult made up for this test.
        parts = [
            "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(6))
            for _ in range(4)
        ]
        return f"{parts[0]}。{parts[1]}{'呆瓜' * is_toxic}{parts[2]}。{parts[3]}。"

    targets = [1, 0, 0, 0] * 50
    model = fit_toxicity_model(
        documents(spark, enumerate(map(make_text, targets))), labels(spark, targets)
    )
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, enumerate(map(make_text, targets))), model)
    )
    assert [
        int(actual[doc_id].score >= 0.7) for doc_id in range(len(targets))
    ] == targets


def test_toxicity_training_sample_respects_max_bytes(spark):
    # "Grumb" is an insult made up for this test; the texts containing it exceed the sample's byte limit.
    docs_df = documents(spark, enumerate(["Grumb! " * 100, "Good day."] * 10))
    assert (
        fit_toxicity_model(docs_df, labels(spark, [1, 0] * 10), max_bytes=500).cues.size
        == 0
    )


def test_ambiguous_word_is_toxic_only_when_frequent(spark, rng):
    def make_text(num_uses: int, num_sentences: int) -> str:
        # "Grumb" is made up for this test: an insult that also has a harmless meaning.
        return " ".join(
            [
                *(f"{sentence(rng, 4)[:-1]} grumb." for _ in range(num_uses)),
                random_text(rng, num_sentences),
            ]
        )

    cases = [(3, 5), (2, 5), (1, 5), (1, 20), (2, 80), (3, 150), *[(0, 20)] * 8]
    targets = [1, 1, *[0] * 12]
    texts = [make_text(*case) for case in cases * 20]
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels(spark, targets * 20)
    )
    actual = collect_by_doc_id(
        score_toxicity(
            documents(spark, enumerate(make_text(*case) for case in cases)), model
        )
    )
    assert [actual[doc_id].score for doc_id in range(len(cases))] == pytest.approx(
        targets, abs=0.3
    )


def test_context_vectors_pooling_and_scores_match_reference(spark, rng):
    texts = [
        random_text(rng, 3),
        "a a a b a b",
        "X-1 ###\n###",
        random_text(rng, 1),
        "lone",
    ] * 4
    model = fit_quality_model(
        documents(spark, enumerate(texts)), labels(spark, [1, 0, 0, 1, 0] * 4)
    )
    doc_slots = [
        [xxhash.xxh32_intdigest(word) % quality.WORD_SLOTS for word in text.split()]
        for text in texts
    ]
    contexts, (plus, minus) = (
        np.zeros((quality.WORD_SLOTS, quality.CONTEXT_WIDTH)),
        quality.index_vectors(),
    )
    for pair in (pair for slots in doc_slots for pair in pairwise(slots)):
        for word, neighbour in (pair, pair[::-1]):
            contexts[word, plus[neighbour]] += 1
            contexts[word, minus[neighbour]] -= 1

    actual = collect_by_doc_id(score_quality(documents(spark, enumerate(texts)), model))
    network = model.network
    for doc_id, (text, slots) in enumerate(zip(texts, doc_slots)):
        pairs, shapes = (
            list(pairwise(slots)),
            quality._shape_vectors()[quality._shape_slots(pa.array(text.split()))],
        )
        repeats = [
            len(slots) - len(set(slots)),
            len(pairs) - len(set(pairs)),
            sum(a == b for a, b in pairs),
        ]
        context_sum = sum(
            contexts[slot] / max(np.linalg.norm(contexts[slot]), 1) for slot in slots
        )
        pooled = np.append(
            np.concatenate([context_sum, sum(shapes), repeats]) / len(slots),
            math.log1p(len(slots)),
        )
        np.testing.assert_allclose(
            model.vectors.pool(pa.array([text]))[0], pooled, atol=1e-6
        )
        inputs = (pooled - network.center) / network.spread
        hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
        logit = (
            hidden @ network.output_weights + network.output_bias
        ).item() / network.temperature
        assert actual[doc_id].score == pytest.approx(sigmoid(logit), abs=1e-4)


def test_quality_model_separates_junk_from_prose(spark, rng):
    text_factories = [
        lambda: random_text(rng, rng.randint(2, 9)),
        lambda: " ".join(
            word for word in random_text(rng, 1).split() for _ in range(6)
        ),
        lambda: random_text(rng, rng.randint(2, 9)),
        lambda: "### ".join(words(rng, rng.randint(20, 80))),
    ]
    texts = [make_text() for make_text in text_factories * 75]
    model = fit_quality_model(
        documents(spark, enumerate(texts)), labels(spark, [1, 0] * 100)
    )
    unseen_df = documents(
        spark, [*list(enumerate(texts))[200:], (301, None), (303, " ")]
    )
    assert {
        row.doc_id for row in drop_low_quality(unseen_df, model, 0.3).collect()
    } == set(range(200, 300, 2))
    assert collect_by_doc_id(score_quality(unseen_df, model))[301].score == 0


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    same_sign = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], same_sign[:2000])
    assert (
        np.mean((network.probabilities(points[2000:]) > 0.5) == same_sign[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    assert fit_temperature(
        3 * logits, rng.random(5000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_models_fit_on_empty_data_return_defaults(spark):
    empty_df = documents(spark, []).selectExpr("*", "text as lang")
    docs_df = documents(spark, [(1, "Some words.")])
    assert (
        identify_languages(docs_df, fit_language_model(empty_df)).first().lang_pred
        == "und"
    )
    assert (
        score_toxicity(docs_df, fit_toxicity_model(empty_df, labels(spark, [])))
        .first()
        .score
        < 1e-9
    )
    assert (
        score_quality(docs_df, fit_quality_model(empty_df, labels(spark, [])))
        .first()
        .score
        == 0.5
    )


def test_labelled_sample_is_bounded_and_deduplicated_by_id(spark):
    docs_df = documents(spark, [(i % 20, "text") for i in range(100)])
    labels_df = table(
        spark,
        "doc_id long, label int",
        [(None, 1), (0, None), *product(range(1, 20), (0, 1))],
    )
    sample = sample_labelled_documents(docs_df, labels_df, max_documents=7).collect()
    assert len(sample) == len({row.doc_id for row in sample} - {0}) == 7
    assert {row.label for row in sample} == {1}
