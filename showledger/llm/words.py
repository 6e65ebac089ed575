"""Word tokenization and sentence segmentation for a batch of texts, using byte offsets."""

import numpy as np
import pyarrow as pa

from showledger.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets

# ASCII terminators end a sentence before whitespace, optionally with closing punctuation in between.
# CJK terminators end a sentence anywhere.
_SENTENCE_TERMINATORS = b".!?"
_CLOSING_PUNCTUATION = b"\"')]"
_CJK_SENTENCE_TERMINATORS = "。！？"
_SPACE = ord(" ")
# Code point ranges for kana and Han characters, which are written without spaces.
UNSPACED_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))


class Words:
    """A batch of texts tokenized on ASCII whitespace and control characters, and after CJK sentence terminators.

    `starts` and `stops` are byte offsets into `data`, where text i begins at `text_offsets[i]`. Its word indices run
    from `offsets[i]` up to `offsets[i + 1]`. With `split_unspaced`, each kana and Han character is a separate word.
    """

    def __init__(self, texts: pa.Array, split_unspaced: bool = False):
        self.data, self.text_offsets = flatten_bytes(texts)
        self._inked = self.data > _SPACE
        char_starts, code_points = _find_three_byte_characters(self.data)
        self._wide_stops = (
            char_starts[np.isin(code_points, list(map(ord, _CJK_SENTENCE_TERMINATORS)))]
            + 3
        )
        is_boundary = np.diff(self._inked, prepend=False, append=False)
        is_boundary[self.text_offsets] = is_boundary[self._wide_stops] = True
        for first, last in UNSPACED_RANGES if split_unspaced else ():
            unspaced_starts = char_starts[
                (code_points >= first) & (code_points <= last)
            ]
            is_boundary[unspaced_starts] = is_boundary[unspaced_starts + 3] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inked)
        self.stops = np.flatnonzero(is_boundary[1:] & self._inked) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as a binary array, and each word's index into it."""
        encoded = unflatten_bytes(
            self.data[self._inked], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def sentence_offsets(self) -> np.ndarray:
        """Return the index of each sentence's first word, followed by the word count. Newlines also end a sentence."""
        has_closing_punct = np.isin(
            self.data[self.stops - 1], list(_CLOSING_PUNCTUATION)
        ) & (self.stops - self.starts > 1)
        is_sentence_start = np.concatenate(
            [
                [True],
                np.isin(
                    self.data[self.stops - 1 - has_closing_punct],
                    list(_SENTENCE_TERMINATORS),
                ),
            ]
        )
        for breaks in (
            np.flatnonzero(self.data == ord("\n")),
            self._wide_stops,
            self.text_offsets,
        ):
            is_sentence_start[np.searchsorted(self.starts, breaks)] = True
        return np.flatnonzero(is_sentence_start)

    def single_spaced(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the text from each `first` to `last` word inclusive, with whitespace collapsed to single spaces."""
        extra_spaces = np.flatnonzero(~self._inked[1:] & ~self._inked[:-1]) + 1
        text = np.delete(np.maximum(self.data, _SPACE), extra_spaces).tobytes()
        starts, stops = (
            offsets - np.searchsorted(extra_spaces, offsets)
            for offsets in (self.starts[first], self.stops[last])
        )
        return [
            text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


def _find_three_byte_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and code points of all three-byte UTF-8 characters."""
    char_starts = np.flatnonzero(data[:-2] >> 4 == 0xE)
    high, middle, low = (data[char_starts + i].astype(np.int32) for i in range(3))
    return char_starts, (high & 0xF) << 12 | (middle & 0x3F) << 6 | low & 0x3F
