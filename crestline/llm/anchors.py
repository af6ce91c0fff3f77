"""Minimizer-based text segmentation that gives identical windows the same key.

A *window* is a fixed-length byte string. Its *anchor* (a minimizer) is the minimum hash over its
substrings of a given shorter length, so it depends only on the window's content. Adjacent windows
usually share an anchor, so each such run is stored once as a *segment*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from crestline.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64, expand_runs
from crestline.llm.words import LOW_BYTE_MASKS, sliding_uint64_view

# Number of windows hashed per chunk, regardless of text length.
_STRIDE = 1 << 17


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's text index, byte offset, byte length and anchor key."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray


def _hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    word_hashes = (
        sliding_uint64_view(np.pad(data, (0, 7))) & LOW_BYTE_MASKS[min(length, 8)]
    )
    word_hashes *= GOLDEN_GAMMA
    word_hashes ^= word_hashes >> 29
    hashes = word_hashes[: len(data) - length + 1]
    for offset in range(8, length, 8):
        hashes = hashes * GOLDEN_GAMMA
        hashes += word_hashes[min(offset, length - 8) :][: len(hashes)]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_size: int
) -> Iterator[Segments]:
    """Assign every window of the texts delimited by ``offsets`` to exactly one segment.

    A segment holds at most ``window`` windows, so they all overlap.
    """
    bounds = np.concatenate([offsets, offsets - window + 1])
    for base in range(0, len(data) - window + 1, _STRIDE):
        chunk = data[base : base + _STRIDE + window - 1]
        anchors = _sliding_minimum(
            _hash_byte_windows(chunk, anchor_size), window - anchor_size + 1
        )
        is_start = run_start_mask(anchors)
        is_start[bounds[(bounds >= base) & (bounds < base + len(is_start))] - base] = (
            True
        )
        starts = np.flatnonzero(is_start)
        run_idx, pos = expand_runs(
            (np.diff(starts, append=len(is_start)) + window - 1) // window
        )
        starts = starts[run_idx] + pos * window
        sizes = np.diff(starts, append=len(is_start)) + window - 1
        text_idx = np.searchsorted(offsets, base + starts, "right") - 1
        valid = base + starts + sizes <= offsets[text_idx + 1]
        yield Segments(
            text_idx[valid],
            base + starts[valid],
            sizes[valid],
            mix64(anchors[starts[valid]]),
        )
