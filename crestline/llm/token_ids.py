"""Batch tokenization that encodes each distinct word once.

A byte-level BPE tokenizer splits text with a fixed regex and encodes the parts independently. A
text can therefore be split wherever that regex is guaranteed to split, and the token ids of the
parts cached. This is several times faster than encoding the full text and gives the same ids.
"""

import json

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from crestline.llm.arrays import (
    get_bytes_and_offsets,
    factorize,
    lengths_to_offsets,
    binary_array_from_offsets,
)
from crestline.llm.frames import text_slices
from crestline.llm.words import hash_ranges

# Number of cache slots, and the byte and token limits for a cached word: 55 MB in total.
_PLACES = 1_100_000
_MAX_WORD_BYTES = 23
_MAX_TOKENS_PER_WORD = 12
_ENCODE_BATCH_SIZE = 16 << 10


def _byte_set(*ranges: range) -> np.ndarray:
    return np.isin(
        np.arange(256), [value for byte_range in ranges for value in byte_range]
    )


# Leading bytes of characters that cannot be whitespace. C2, E1, E2 and E3 can start Unicode spaces.
_NOT_BLANK = _byte_set(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))
_ASCII_LETTER = _byte_set(range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1))


def splits_by_byte_level_pattern(tokenizer_json: str) -> bool:
    """Return whether a tokenizer splits with the standard byte-level regex and no preprocessing."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _find_safe_splits(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level regex is guaranteed to split.

    These are before a space or on both sides of a newline that precedes a word, and between a
    letter and a following period or comma.
    """
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    # Keep a text's trailing whitespace in one run, regardless of how the next text begins.
    whitespace = whitespace[
        _NOT_BLANK[data[whitespace + 1]] & ~starts_text[whitespace + 1]
    ]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    after_newline = whitespace[data[whitespace] == ord("\n")] + 1
    return np.concatenate(
        [whitespace, after_newline, before_punct[_ASCII_LETTER[data[before_punct]]] + 1]
    )


def _pad_runs(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a length-prefixed, zero-padded row per run. Runs longer than ``width`` are all zeros."""
    lengths = np.diff(offsets)
    lengths[lengths > width] = 0
    rows = sliding_window_view(np.pad(values, (1, width)), width + 1)[offsets[:-1]]
    rows *= np.arange(width + 1) <= lengths[:, None]
    rows[:, 0] = lengths
    return rows


class Encoder:
    """A tokenizer loaded from its JSON definition. Special token strings are encoded as plain text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        ids = [self._ids_of([text]) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids_of(self, parts: list[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self._tokenizer.encode_batch_fast([parts], **options)[0].ids, np.int32
        )


class CachedWordEncoder(Encoder):
    """A caching encoder for tokenizers that satisfy ``splits_by_byte_level_pattern``.

    The cache is fixed-size and direct-mapped: each word hashes to one slot, where it stays until a
    colliding word evicts it.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        # A byte-level token string has one character per byte.
        self._token_bytes = np.fromiter(map(len, tokens), np.int32)
        self._words = np.zeros((_PLACES, _MAX_WORD_BYTES + 1), np.uint8)
        self._ids = np.zeros(
            (_PLACES, _MAX_TOKENS_PER_WORD + 1),
            np.min_scalar_type(len(self._token_bytes)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets] = True
        is_split[_find_safe_splits(data, starts_text=is_split)] = True
        split_offsets = np.flatnonzero(is_split)
        word_codes, words = factorize(binary_array_from_offsets(data, split_offsets))
        ids, word_offsets = get_bytes_and_offsets(
            self._recall_or_learn(words).take(word_codes)
        )
        return (
            ids.view(np.int32),
            word_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def _recall_or_learn(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's 32-bit token ids as bytes, encoding and caching on a miss."""
        data, offsets = get_bytes_and_offsets(words)
        cache_keys = _pad_runs(data, offsets, _MAX_WORD_BYTES)
        slots = hash_ranges(np.pad(data, (0, 8)), offsets[:-1], offsets[1:]) % _PLACES
        entries = self._ids[slots]
        is_hit = (self._words[slots] == cache_keys).all(axis=1) & (entries[:, 0] > 0)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        token_counts = entries[hits, 0]
        entries = entries[hits, 1:]
        cached_ids = entries[np.arange(_MAX_TOKENS_PER_WORD) < token_counts[:, None]]

        new_ids, new_offsets = self._encode_words(words.take(misses))
        _, to_cache = np.unique(slots[misses], return_index=True)
        to_cache = to_cache[cache_keys[misses[to_cache], 0] > 0]
        self._words[slots[misses[to_cache]]] = cache_keys[misses[to_cache]]
        self._ids[slots[misses[to_cache]]] = _pad_runs(
            new_ids, new_offsets, _MAX_TOKENS_PER_WORD
        )[to_cache]

        byte_offsets = 4 * lengths_to_offsets(
            np.concatenate([token_counts, np.diff(new_offsets)])
        )
        combined_ids = binary_array_from_offsets(
            np.concatenate([cached_ids, new_ids], dtype=np.int32), byte_offsets
        )
        return combined_ids.take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self._ids_of(strings[batch_slice])
            for batch_slice in text_slices(words, _ENCODE_BATCH_SIZE)
        )
        ids = np.concatenate([np.zeros(0, np.int32), *id_batches])
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), get_bytes_and_offsets(words)[1]
        )
