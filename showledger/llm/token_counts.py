"""Counting tokens with a tokenizer's own library, without ever holding a document's ids.

Texts are cut where no token can cross. The distinct pieces of a batch are encoded once, in calls of equal bytes, and
only their lengths come back.
"""

import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from showledger.llm.arrays import (
    balanced_slices,
    unflatten_bytes,
    flatten_bytes,
    ranges,
    segment_sums,
)
from showledger.llm.batches import with_arrow_columns
from showledger.llm.corpus import valid_text

# A larger batch repeats more of its pieces; the library's output for one call is some hundred times its input.
_BATCH_BYTES = 12 * 1024**2
_ENCODE_CALL_BYTES = 32 * 1024
# The borders of a pre-tokenizer in text without lone spaces: after a run of letters, of digits or of other marks.
_WORD_END = re.compile(r"[^\W\d_](?=[\W\d_])|\d(?=\D)|[^\w\s'](?=[^\W_]|\s)")
# A cut at such a border is tried out on this many characters on either side.
_SPLIT_CHECK_CHARACTERS = 64
# White space outside ASCII, and the mark that SentencePiece writes for a space.
_UNICODE_SPACES = [
    character for character in map(chr, range(0x80, 0x3001)) if character.isspace()
] + ["▁"]
_PROBE_TEXT = "It's in the end, of the 2nd of 10 000 (or so) words.\nOf a  B-side; x86 , 中文。日本語、です é !"


class TokenCounter:
    """A `tokenizers` (.json) or SentencePiece (.model) file. No special token is added and nothing is truncated.

    Which kinds of cut are safe is tried out on a sample. A stretch without a safe cut, such as one unbroken run of
    letters, is encoded whole and takes some hundred times its size in memory.
    """

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path.name} is neither a tokenizers .json nor a SentencePiece .model file"
            )
        self._model = path.read_bytes()
        self._is_sentencepiece = path.suffix == ".model"
        self._encode = None
        self._cuts_at_spaces, self._cuts_after_words = self._safe_cuts()

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each text."""
        self._encode = self._encode or self._load()
        pieces, offsets = self._pieces(texts)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_string())
        lengths = np.zeros(len(distinct), np.int64)
        for call in balanced_slices(
            pc.binary_length(distinct).to_numpy(), _ENCODE_CALL_BYTES
        ):
            lengths[call] = list(
                map(
                    len,
                    self._encode(
                        distinct[call].to_numpy(zero_copy_only=False).tolist()
                    ),
                )
            )
        return segment_sums(lengths[pieces.indices.to_numpy()], offsets)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut at safe boundaries, and the offsets of each text's pieces."""
        data, text_offsets = flatten_bytes(texts)
        spaces = (
            _find_single_spaces(data, text_offsets)
            if self._cuts_at_spaces
            else text_offsets[:0]
        )
        border = np.zeros(len(data) + 1, bool)
        border[text_offsets] = border[spaces] = True
        if self._cuts_after_words:
            border[self._word_ends_in_long_pieces(data, np.flatnonzero(border))] = True
        cuts = np.flatnonzero(border)
        offsets = np.searchsorted(cuts, text_offsets)
        if self._is_sentencepiece:
            # SentencePiece puts a space before every input, which stands in for the one at the cut.
            data = np.delete(data, spaces)
            cuts = cuts - np.searchsorted(spaces, cuts)
        return unflatten_bytes(data, cuts), offsets

    def _word_ends_in_long_pieces(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> list[int]:
        """Further cuts, about a call's length apart, in the pieces that are longer than that.

        The trial keeps them out of special tokens, and away from characters that the library classes differently.
        """
        further = []
        for piece in np.flatnonzero(np.diff(cuts) > _ENCODE_CALL_BYTES):
            text = data[cuts[piece] : cuts[piece + 1]].tobytes().decode()
            position = cuts[piece]
            start = 0
            end = 0
            while found := _WORD_END.search(
                text, max(end, start + _ENCODE_CALL_BYTES // 4)
            ):
                end = found.end()
                if _split_preserves_token_ids(
                    self._encode,
                    [
                        text[end - _SPLIT_CHECK_CHARACTERS : end],
                        text[end : end + _SPLIT_CHECK_CHARACTERS],
                    ],
                ):
                    position = position + len(text[start:end].encode())
                    start = end
                    further.append(position)
        return further

    def _load(self) -> Callable[[list[str]], Sequence]:
        """The library's batch encoder, on the one core that a task has."""
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._model, num_threads=1
            ).encode
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    def _safe_cuts(self) -> tuple[bool, bool]:
        """Whether the sample keeps its ids when cut before spaces, beside special tokens too, and after words."""
        encode, sample = self._load(), _PROBE_TEXT
        if not self._is_sentencepiece:
            added = tokenizers.Tokenizer.from_buffer(
                self._model
            ).get_added_tokens_decoder()
            sample += "".join(f" {token.content} a" for token in added.values())
        at_spaces = re.split(
            r"(?<=\S) (?=\S)" if self._is_sentencepiece else r"(?<=\S)(?= \S)", sample
        )
        after_words = _WORD_END.sub("\\g<0>\0", _PROBE_TEXT).split("\0")
        return _split_preserves_token_ids(
            encode, at_spaces, " " * self._is_sentencepiece
        ), _split_preserves_token_ids(encode, after_words)


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_bytes` and `n_tokens` of each whole text, without a shuffle; both are 0 for a null or empty text."""
    return with_arrow_columns(
        docs,
        lambda texts: [pc.binary_length(texts), counter.count(texts)],
        [valid_text()],
        "n_bytes long, n_tokens long",
        _BATCH_BYTES,
    )


def _find_single_spaces(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """The positions of the spaces that stand between two other characters of one text, neither of them blank."""
    inked = data > ord(" ")
    leads = np.flatnonzero(data >= 0xC0)
    for size in (2, 3):
        blanks = [
            int.from_bytes(blank.encode(), "little")
            for blank in _UNICODE_SPACES
            if len(blank.encode()) == size
        ]
        encoded = sum(
            data.take(leads + byte, mode="clip").astype(np.int32) << 8 * byte
            for byte in range(size)
        )
        found = leads[np.isin(encoded, blanks)]
        inked[ranges(found, np.full(len(found), size))] = False
    lone = np.zeros(len(data) + 1, bool)
    lone[1:-2] = (data[1:-1] == ord(" ")) & inked[:-2] & inked[2:]
    lone[text_offsets] = lone[text_offsets - 1] = False
    return np.flatnonzero(lone)


def _split_preserves_token_ids(
    encode: Callable[[list[str]], Sequence], pieces: list[str], between: str = ""
) -> bool:
    """Whether the pieces have the same ids as the text that they make together."""
    whole, *parts = (
        getattr(encoded, "ids", encoded)
        for encoded in encode([between.join(pieces), *pieces])
    )
    return whole == [number for part in parts for number in part]
