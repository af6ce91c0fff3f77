"""Suffix arrays and longest previous factors (LPF) for the text within a single task.

The method is from Crochemore and Ilie, "Computing Longest Previous Factor in linear time and
applications" (2008): of all earlier suffixes, the one with the longest common prefix (LCP) is the
nearest earlier one on either side in suffix order.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crestline.llm.arrays import lengths_to_offsets, slice_by_size

# Approximate number of suffixes per comparison sort, chosen so that a block fits in the CPU cache.
_BLOCK_SIZE = 8192


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Returns the sort order and the LCP array,
    which holds the length of the prefix that each rank shares with the previous rank.
    """
    prefixes = sliding_window_view(data, depth)
    bucket_keys = data[starts].astype(np.uint16) << 8 | data[starts + min(1, depth - 1)]
    order = np.argsort(bucket_keys, kind="stable")
    lcp = np.zeros(len(starts), np.int32)
    bucket_sizes = np.bincount(bucket_keys)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    for bucket_slice in slice_by_size(bucket_sizes, _BLOCK_SIZE):
        low = bucket_offsets[bucket_slice.start]
        high = bucket_offsets[bucket_slice.stop]
        block = prefixes[starts[order[low:high]]].view(f"S{depth}").ravel()
        order[low:high] = order[low:high][np.argsort(block)]
        previous_rank = max(low - 1, 0)
        sorted_prefixes = prefixes[starts[order[previous_rank:high]]]
        is_mismatch = sorted_prefixes[1:] != sorted_prefixes[:-1]
        first_mismatch = is_mismatch.argmax(axis=1)
        lcp[previous_rank + 1 : high] = np.where(
            (first_mismatch > 0) | is_mismatch[:, 0], first_mismatch, depth
        )
    return order, lcp


def _match_with_previous_smaller(
    order_keys: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each rank's LCP length with the nearest lower rank that has a smaller order key.

    All ranks are searched in parallel by pointer jumping. A search stops once its match is shorter
    than ``min_length``.
    """
    previous = np.arange(-1, len(order_keys) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[order_keys[previous[active]] >= order_keys[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    order_keys: np.ndarray,
    depth: int,
    min_length: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix that has a strictly smaller order key.

    Lengths are capped at ``depth``, and those below ``min_length`` are reported as 0.
    """
    suffix_order, lcp = build_suffix_array(data, starts, depth)
    order_keys = order_keys[suffix_order]
    left_lcp = _match_with_previous_smaller(order_keys, lcp, min_length)
    right_lcp = _match_with_previous_smaller(
        order_keys[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    factors = np.zeros(len(starts), np.int32)
    factors[suffix_order] = np.maximum(left_lcp, right_lcp[::-1])
    return factors
