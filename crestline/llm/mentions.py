"""Extract candidate name and identifier words from text and build a skip-chain graph.

Only words that start with a capital letter or contain a digit are candidates. All others are
treated as non-entities and excluded from the graph, but still contribute context features.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crestline.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64
from crestline.llm.skip_chain import Graph
from crestline.llm.words import SPLIT_ON_PUNCTUATION, Words, hash_ranges

# Typographic quotes, dashes and spaces, treated as word delimiters like ASCII punctuation.
_TYPOGRAPHY_PATTERN = r"[\x{2000}-\x{206F}\x{A0}«»¿¡]"
_MIN_STEM_BYTES = 4
_SUFFIX_BYTES = (1, 2)
_GAP_BYTES = 3
_MAX_WORD_BYTES = 34


def _build_uppercase_lookup() -> np.ndarray:
    """Build a lookup from a word's first two bytes to whether it starts with a 1-2 byte capital."""
    table = np.zeros((256, 256), bool)
    for capital in filter(str.isupper, map(chr, range(0x800))):
        table[tuple(capital.encode())] = True
    return table


_STARTS_WITH_CAPITAL = _build_uppercase_lookup()


class Mentions:
    """Candidate entity words in a batch of texts. ``row`` holds each mention's text index."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(
            pc.replace_substring_regex(texts, _TYPOGRAPHY_PATTERN, "'"),
            SPLIT_ON_PUNCTUATION,
        )
        data = words.original
        has_digit = np.zeros(len(words.start), bool)
        has_digit[
            np.searchsorted(words.end, np.flatnonzero(data - ord("0") < 10), "right")
        ] = True
        is_capitalised = _STARTS_WITH_CAPITAL[data[words.start], data[words.start + 1]]

        is_short = words.end - words.start <= _MAX_WORD_BYTES
        self._words = words
        self._word = np.flatnonzero((has_digit | is_capitalised) & is_short)
        self._start, self._end = words.start[self._word], words.end[self._word]
        self.row = words.text_of(self._word)
        last_char_start = self._end - 1 - (data[self._end - 1] >= 0x80)
        ends_in_capital = _STARTS_WITH_CAPITAL[
            data[last_char_start], data[last_char_start + 1]
        ]
        self._shape = (
            has_digit[self._word] + 2 * is_capitalised[self._word] + 4 * ends_in_capital
        )
        self._follows = ~run_start_mask(
            self._word - np.arange(len(self._word))
        ) & ~run_start_mask(self.row)
        is_adjacent = self._start == np.roll(self._end, 1) + 1
        self._continues = (
            self._follows & is_adjacent & np.isin(data[self._start - 1], list(b" -'"))
        )

    def graph(self) -> Graph:
        """Build the graph of features, neighbour edges, and equal or similar words in each text.

        Two words are similar if stripping a short suffix from one gives the other.
        """
        word_hashes = self._nearby(0)
        text_ids = self.row.astype(np.uint64)
        unique_keys, first_idx, key_ids = np.unique(
            word_hashes + text_ids, return_index=True, return_inverse=True
        )

        def edges_to_previous(is_linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.flatnonzero(is_linked) - 1, np.flatnonzero(is_linked)

        inflected = np.repeat(first_idx, len(_SUFFIX_BYTES))
        stem_end = self._end[inflected] - np.resize(_SUFFIX_BYTES, len(inflected))
        has_stem = stem_end - self._start[inflected] >= _MIN_STEM_BYTES
        inflected = inflected[has_stem]
        stem_end = stem_end[has_stem]
        stem_hashes = hash_ranges(self._words.folded, self._start[inflected], stem_end)
        stem_ids = pc.index_in(
            pa.array(stem_hashes + text_ids[inflected]), pa.array(unique_keys)
        )
        similar_pairs = (
            stem_ids.drop_null().to_numpy(),
            key_ids[inflected[stem_ids.is_valid().to_numpy(False)]],
        )
        neighbour_edges = edges_to_previous(self._continues), edges_to_previous(
            self._follows & ~self._continues
        )
        return Graph(
            self._features(word_hashes),
            self._word,
            key_ids,
            neighbour_edges,
            similar_pairs,
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each mention within its text."""
        continuation_offsets = np.flatnonzero(self._words.original & 0xC0 == 0x80)
        byte_offsets = np.array(
            [self._words.text_start[self.row], self._start, self._end]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, end - text_start

    def entities(self, labels: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Return ``(row, label, start, end)`` for each run of words sharing a non-zero label."""
        is_run_start = run_start_mask(labels) | ~self._continues
        first = np.flatnonzero(is_run_start)
        last = np.flatnonzero(np.roll(is_run_start, -1))
        start, end = self.code_points()
        runs = np.column_stack(
            [self.row[first], labels[first], start[first], end[last]]
        )
        return map(tuple, runs[labels[first] > 0].tolist())

    def _in_same_text(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index at ``offset`` (or the mention's own) and an in-bounds mask."""
        target_idx = self._word + offset
        first_word_idx = self._words.first
        in_bounds = (target_idx >= first_word_idx[self.row]) & (
            target_idx < first_word_idx[self.row + 1]
        )
        return np.where(in_bounds, target_idx, self._word), in_bounds

    def _nearby(self, offset: int) -> np.ndarray:
        words, (target_idx, in_bounds) = self._words, self._in_same_text(offset)
        return (
            hash_ranges(words.folded, words.start[target_idx], words.end[target_idx])
            * in_bounds
        )

    def _features(self, word_hashes: np.ndarray) -> np.ndarray:
        words = self._words
        shape = self._shape.astype(np.uint64)
        (prev_idx, _), (next_idx, _) = self._in_same_text(-1), self._in_same_text(1)
        gap_start = np.clip(words.end[prev_idx], self._start - _GAP_BYTES, self._start)
        gap_end = np.clip(words.start[next_idx], self._end, self._end + _GAP_BYTES)
        gap_before = hash_ranges(words.original, gap_start, self._start)
        gap_after = hash_ranges(words.original, self._end, gap_end)
        prev_hashes = self._nearby(-1)
        next_hashes = self._nearby(1)
        has_digit = shape & 1
        templates = [
            (shape, word_hashes == prev_hashes, word_hashes == next_hashes),
            (word_hashes,),
            (gap_before,),
            (shape, gap_before),
            (shape, gap_after),
            (has_digit, prev_hashes),
            (has_digit, prev_hashes, gap_before),
            (has_digit, prev_hashes, self._nearby(-2)),
            (has_digit, next_hashes, gap_after),
        ]
        features = np.zeros((len(templates), len(word_hashes)), np.uint64)
        for i, parts in enumerate(templates):
            for part in parts:
                features[i] = mix64((features[i] + (i + 1)) * GOLDEN_GAMMA + part)
        return features
