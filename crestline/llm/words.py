"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crestline.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    substrings,
    expand_runs,
)

_SPACE = ord(" ")
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: str) -> bytes:
    uppercase = string.ascii_uppercase
    lowercase = string.ascii_lowercase
    spaces = " " * len(separators)
    return bytes.maketrans(
        (uppercase + separators).encode(), (lowercase + spaces).encode()
    )


# Translation tables for splitting. Each lowercases A-Z and replaces the separators with spaces.
SPLIT_ON_WHITESPACE = _make_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the 64-bit value starting at each byte except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. At least eight bytes must follow the last range."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    range_ids, block_indices = expand_runs((lengths[long_ranges] - 1) // 8)
    range_ids = long_ranges[range_ids]
    offsets = 8 * (block_indices + 1)
    tail_blocks = (
        blocks[starts[range_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive word hashes at each start into one n-gram hash."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        combined = combined * GOLDEN_GAMMA + hashes[offset:][starts]
    return combined


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    ``original`` holds the concatenated texts with a space before each; ``folded`` is the same
    buffer lowercased, with separators replaced by spaces. Text ``i`` contains the words from
    ``first[i]`` up to, but not including, ``first[i + 1]``.
    """

    original: np.ndarray
    folded: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words. A null text has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b" ".join([b"", *encoded, b" " * 8])
        folded = np.frombuffer(joined.translate(translation_table), np.uint8)
        is_word_byte = folded != _SPACE
        start, end = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_start = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        first_word = np.searchsorted(start, text_start)
        return cls(
            np.frombuffer(joined, np.uint8), folded, text_start, start, end, first_word
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every lowercased word."""
        return hash_ranges(self.folded, self.start, self.end)

    def spelling(self, word_indices: np.ndarray) -> pa.Array:
        """Return the lowercased bytes of the given words."""
        return substrings(
            self.folded,
            self.start[word_indices],
            self.end[word_indices] - self.start[word_indices],
        )
