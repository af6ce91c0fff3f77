"""NumPy and Arrow helpers for working with ragged arrays inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices that each fit ``budget``, excluding their last item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // budget)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return integer codes and the distinct values, numbered in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum integer value for each group id in ``range(num_groups)``."""
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort and merge overlapping or adjacent spans per group. Spans must end below 2**31."""
    unique_ids, codes = np.unique(group_ids, return_inverse=True)
    start_keys = np.sort(codes << 32 | start)
    end_keys = np.sort(codes << 32 | end)
    is_first = np.ones(len(start_keys), bool)
    is_first[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_first]
    end_keys = end_keys[np.roll(is_first, -1)]
    return (
        unique_ids[start_keys >> 32],
        start_keys.astype(np.int32),
        end_keys.astype(np.int32),
    )


def build_list_array(values, lengths) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def build_span_array(
    start: np.ndarray, end: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build an ``array<struct<start, end>>`` column from flat spans and per-row span counts."""
    return build_list_array(
        pa.StructArray.from_arrays([start, end], ["start", "end"]), lengths
    )


def binary_array_from_offsets(data, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ascending offsets into ``data``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    offsets = lengths_to_offsets(length)
    return binary_array_from_offsets(
        data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)], offsets
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
