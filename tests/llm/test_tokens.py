"""Test BPE encoding and token counts against the reference tokenizer libraries."""

import string

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showledger.llm import bpe
from showledger.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import collect_by_doc_id, documents, random_text, table

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0　▁'.!a1é中😀",
    "  ",
    "'s",
    "'re",
    "ll",
    "aaa",
    " the",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    ),
    max_size=6,
)
LONG_TEXTS = [
    "a" * 100_001,
    " " * 50_000 + "x",
    "中文的句子，没有空格。" * 5000,
    "line\n" * 20_000,
    "x9" * 40_000,
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return bpe.ByteBpe(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(
    scope="module",
    params=["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def counter_and_encoder(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    if path.suffix == ".model":
        return (
            TokenCounter(path),
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode,
        )
    reference_tokenizer = Tokenizer.from_file(str(path))
    return TokenCounter(path), lambda text: reference_tokenizer.encode(
        text, add_special_tokens=False
    )


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(token_ids).to_pylist() == texts


def test_encoding_long_words_matches_reference(tokenizer, library, rng):
    texts = [*LONG_TEXTS, "".join(rng.choices(string.ascii_lowercase, k=1_000_000))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(tokenizer_dir / "word_bpe_49k.json")


def test_documents_round_trip_through_encode_and_decode(spark, tokenizer, library, rng):
    texts = {1: random_text(rng, 30), 2: None, 3: "", 4: "it's <|endoftext|> 😀"}
    rows = collect_by_doc_id(
        bpe.decode(bpe.encode(documents(spark, texts.items()), tokenizer), tokenizer)
    )
    for doc_id, text in texts.items():
        assert (rows[doc_id].token_ids, rows[doc_id].decoded) == (
            library.encode(text or "").ids,
            text or "",
        )


def test_null_lists_and_invalid_ids_decode_to_empty_strings(spark, tokenizer):
    tokens_df = table(
        spark, "doc_id long, token_ids array<int>", [(1, None), (2, [None, 64, -5])]
    )
    assert [row.decoded for row in bpe.decode(tokens_df, tokenizer).collect()] == [
        "",
        "a",
    ]


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_chunked_token_counts_match_full_text_counts(counter_and_encoder, texts):
    counter, encode = counter_and_encoder
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(encode(text)) for text in texts
    ]


def test_counts_tokens_in_long_and_null_texts(spark, counter_and_encoder, rng):
    counter, encode = counter_and_encoder
    texts = [None, "", random_text(rng, 1000), *LONG_TEXTS]
    rows = collect_by_doc_id(count_tokens(documents(spark, enumerate(texts)), counter))
    for doc_id, text in enumerate(texts):
        assert (rows[doc_id].n_bytes, rows[doc_id].n_tokens) == (
            len((text or "").encode()),
            len(encode(text or "")),
        )


@pytest.mark.parametrize(
    "unit", ["слово\n", "λέξη,", "كلمة\t", "12345;", "-=-\n", "คำ้", "<|endoftext|>a"]
)
def test_chunking_long_texts_preserves_token_count_in_any_script(
    tokenizer_dir, library, unit
):
    counter = TokenCounter(tokenizer_dir / "byte_bpe_50k.json")
    texts = pa.array([unit * 30_000])
    assert counter.count(texts).tolist() == [len(library.encode(unit * 30_000))]
    assert pc.max(pc.binary_length(counter._pieces(texts)[0])).as_py() < 40_000
