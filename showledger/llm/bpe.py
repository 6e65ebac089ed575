"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library.

The distinct words of a batch are stored in one flat array of symbols. Each iteration merges the lowest-ranked pair of
every word at once, and looks up the new pairs by binary search over the sorted pair keys.
"""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from showledger.llm.arrays import (
    unflatten_bytes,
    code_points,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from showledger.llm.batches import Columns, with_arrow_columns
from showledger.llm.corpus import valid_text

# Suffixes that are pre-tokenized as a separate word when they follow an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_NO_MERGE, _STALE = np.iinfo(np.int32).max, -1


class ByteBpe:
    """A byte-level BPE tokenizer with the standard pre-tokenization pattern, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str | os.PathLike):
        spec = json.loads(Path(path).read_bytes())
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        keys = np.array(
            [
                *(vocab[left] << 32 | vocab[right] for left, right in pairs),
                np.iinfo(np.int64).max,
            ]
        )
        self._pair_ranks = np.argsort(keys).astype(np.int32)
        self._pair_keys = keys[self._pair_ranks]

        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token not in self._added
        }
        tokens |= {token_id: token.encode() for token, token_id in self._added.items()}
        # All unknown ids map to the empty sentinel entry at the end.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._inside_token = np.zeros((256, 256), bool)
        self._inside_token[
            tuple(zip(*{pair for token in tokens.values() for pair in pairwise(token)}))
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special tokens in the text are recognized, but none are inserted."""
        data, text_offsets = flatten_bytes(texts)
        starts = np.flatnonzero(data & 0xC0 != 0x80)[
            self._word_starts(texts.to_pylist())
        ]
        words = unflatten_bytes(data, np.append(starts, len(data))).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            list_offsets(ids)[np.searchsorted(starts, text_offsets)], ids.flatten()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        texts = unflatten_bytes(data, offsets[list_offsets(token_ids)]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.large_string()
        )

    def _word_starts(self, texts: list[str]) -> np.ndarray:
        """Return a boolean mask of the characters that start a word. Merges never cross word boundaries."""
        offsets = lengths_to_offsets([len(text) for text in texts])
        special_starts, special_stops = self._special_spans(texts, offsets)
        characters = code_points("".join(texts) + "   ")
        classes = self._classify(characters)
        is_boundary = np.zeros(len(characters), bool)
        is_boundary[offsets] = is_boundary[special_starts] = is_boundary[
            special_stops
        ] = True
        is_word_start = is_boundary | (classes != np.roll(classes, 1))

        # The last whitespace character before a word prefixes that word if it is a space, and is split off otherwise.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _BLANK) & is_word_start[1:] & ~is_boundary[1:]
        )
        is_word_start[last_whitespace] = True
        is_word_start[last_whitespace[characters[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero(is_word_start & (characters == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[
                    (characters[matches + distance] == ord(letter))
                    & ~is_boundary[matches + distance]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_word_start[
            ranges(special_starts + 1, special_stops - special_starts - 1)
        ] = False
        return is_word_start[: offsets[-1]]

    def _special_spans(self, texts: list[str], offsets: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the added tokens in the texts."""
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        spans = [
            base + match.span()
            for base, text in zip(offsets[:, None], texts)
            for match in pattern.finditer(text)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _classify(self, characters: np.ndarray) -> np.ndarray:
        classes = self._classes[characters]
        cache_misses = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.flatnonzero(np.bincount(characters[cache_misses])):
            self._classes[code_point] = _character_class(chr(code_point))
        classes[cache_misses] = self._classes[characters[cache_misses]]
        return classes

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        added_indices = (
            pc.index_in(words, pa.array(self._added, pa.large_binary()))
            .fill_null(-1)
            .to_numpy()
        )
        special_words = np.flatnonzero(added_indices >= 0)
        symbols[offsets[special_words]] = np.array(list(self._added.values()))[
            added_indices[special_words]
        ]
        drop_indices = ranges(offsets[special_words] + 1, lengths[special_words] - 1)

        # Bytes that are never adjacent in a token cannot merge. Split there so long words need fewer iterations.
        is_segment_start = ~self._inside_token[np.roll(data, 1), data]
        is_segment_start[offsets[:-1]] = True
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32)
        symbols, merged_segment_ids = self._merge(
            np.delete(symbols, drop_indices), np.delete(segment_ids, drop_indices)
        )
        word_starts = np.searchsorted(merged_segment_ids, segment_ids[offsets[:-1]])
        return pa.LargeListArray.from_arrays(
            np.append(word_starts, len(symbols)), symbols
        )

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the symbols with their word ids. Fully merged words skip later iterations."""
        output_symbols = [symbols[:0]]
        output_word_ids = [word_ids[:0]]
        ranks = np.full(len(symbols), _STALE, np.int32)
        while len(symbols):
            word_offsets = run_offsets(word_ids)
            ranks[word_offsets[1:] - 1] = _NO_MERGE
            stale_indices = np.flatnonzero(ranks == _STALE)
            ranks[stale_indices] = self._ranks(
                symbols[stale_indices], symbols[stale_indices + 1]
            )

            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_offsets[:-1]), np.diff(word_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            output_symbols.append(symbols[~is_active])
            output_word_ids.append(word_ids[~is_active])

            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged_ids[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = _STALE
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            symbols = symbols[active_indices]
            word_ids = word_ids[active_indices]
            ranks = ranks[active_indices]
        word_ids = np.concatenate(output_word_ids)
        order = np.argsort(word_ids, kind="stable")
        return np.concatenate(output_symbols)[order], word_ids[order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[positions] == keys, self._pair_ranks[positions], _NO_MERGE
        )[pairs.indices.to_numpy()]


def encode(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a `token_ids` column, without truncation or a shuffle. Null or empty text yields an empty array."""
    return with_arrow_columns(
        docs_df,
        lambda texts: [tokenizer.encode(texts)],
        [valid_text()],
        "token_ids array<int>",
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. A null or empty array yields an empty string."""
    return with_arrow_columns(
        df, lambda ids: [tokenizer.decode(ids)], [col("token_ids")], "decoded string"
    )


def round_trip(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Run `encode` and `decode` in one pass. Also adds `packed_ids`: the ids as little-endian 32-bit integers."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        packed_ids = unflatten_bytes(
            ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * list_offsets(ids)
        )
        return ids, packed_ids, tokenizer.decode(ids)

    return with_arrow_columns(
        docs_df,
        encode_and_decode,
        [valid_text()],
        "token_ids array<int>, packed_ids binary, decoded string",
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in each run of consecutive positions (as in "aaaa")."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) != 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _character_class(character: str) -> int:
    """Classify a character with the `tokenizers` pre-tokenizer, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for example, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalizer, prefix, suffix or stripping tokens is supported"
        )
