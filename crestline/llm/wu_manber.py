"""Wu-Manber multi-pattern search over word sequences.

From Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), using words instead of
characters. A cursor reads the last *block* of words in a window. The shift table gives how far the
window can advance before any pattern could end there. When the shift is zero, the patterns ending
in that block are filtered by a hash of their prefix, and then compared word by word.

The text is split into lanes with one cursor each. The cursors advance in lockstep so that NumPy can
vectorize the scan.
"""

import numpy as np
import pyarrow.compute as pc

from crestline.llm.arrays import run_start_mask, expand_runs
from crestline.llm.words import Words, hash_ngrams

_BLOCK_WORDS = 2
_LANE_WORDS = 128
# Shift table slots per pattern block. Hash collisions only shorten the shifts.
_SLOTS_PER_BLOCK = 4
_MAX_SLOT_BITS = 25


class PatternTable:
    """An index of fixed-length patterns: the ``length``-word n-grams at ``starts`` in ``source``.

    Identical n-grams are deduplicated. Pattern ``p`` occurs at ``starts[bounds[p]:bounds[p + 1]]``.
    """

    def __init__(self, source: Words, starts: np.ndarray, length: int) -> None:
        hashes = source.hashes()
        self.length, self._source = length, source
        self._block = min(_BLOCK_WORDS, length)
        num_blocks = length - self._block + 1
        self._bits = min(
            (_SLOTS_PER_BLOCK * num_blocks * len(starts)).bit_length(), _MAX_SLOT_BITS
        )

        self._shift = np.full(
            1 << self._bits, num_blocks, np.min_scalar_type(num_blocks)
        )
        for offset in range(num_blocks):
            self._shift[self._slot(hashes, starts + offset)] = num_blocks - 1 - offset

        # Sorting by key groups the patterns by suffix bucket, ordered by prefix hash within each.
        keys = self._key(hashes, starts)
        pattern_hashes = hash_ngrams(hashes, starts, length)
        order = np.lexsort([pattern_hashes, keys])
        is_new_pattern = run_start_mask(keys[order]) | run_start_mask(
            pattern_hashes[order]
        )
        self.starts = starts[order]
        self._keys = keys[order][is_new_pattern]
        self.bounds = np.append(np.flatnonzero(is_new_pattern), len(starts))

    def _slot(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return hash_ngrams(hashes, block_starts, self._block) >> np.uint64(
            64 - self._bits
        )

    def _key(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys with the suffix bucket in the high bits and the prefix hash in the low bits."""
        prefix_words = self.length - self._block
        bits = np.uint64(self._bits)
        bucket = self._slot(hashes, starts + prefix_words)
        return bucket << (64 - bits) | hash_ngrams(hashes, starts, prefix_words) >> bits

    def stops(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return the start indices of the candidate windows that the shift table cannot skip."""
        window_counts = np.maximum(words.counts() - self.length + 1, 0)
        text_indices, lane_indices = expand_runs(
            (window_counts + _LANE_WORDS - 1) // _LANE_WORDS
        )
        cursor = words.first[text_indices] + lane_indices * _LANE_WORDS
        lane_end = np.minimum(
            cursor + _LANE_WORDS,
            words.first[text_indices] + window_counts[text_indices],
        )
        candidates = [cursor[:0]]
        while len(cursor):
            shift = self._shift[
                self._slot(hashes, cursor + (self.length - self._block))
            ]
            candidates.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            cursor, lane_end = cursor[cursor < lane_end], lane_end[cursor < lane_end]
        return np.concatenate(candidates)

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and pattern id of every match, given the texts' word hashes."""
        candidates = self.stops(words, hashes)
        keys = self._key(hashes, candidates)
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        candidate_indices, pattern_offsets = expand_runs(high - low)
        starts = candidates[candidate_indices]
        pattern_ids = low[candidate_indices] + pattern_offsets
        for offset in range(self.length):
            expected = self._source.spelling(
                self.starts[self.bounds[pattern_ids]] + offset
            )
            is_match = pc.equal(words.spelling(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids
