"""Test passage deduplication against a brute-force index of all windows."""

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crestline.llm import anchors, parcels, repeats
from crestline.llm.arrays import lengths_to_offsets
from crestline.llm.suffixes import longest_previous_factors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    make_near_duplicate,
    generate_text,
)


def brute_force_repeats(texts: dict, window: int = 50) -> dict:
    seen, rows = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for start, window_bytes in enumerate(windows):
            if window_bytes in seen:
                removed_mask[start : start + window] = True
        seen.update(windows)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": start, "end": end} for start, end in spans],
            "kept": np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        }
    return rows


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(b"\x00a\xff"), st.integers(0, 5))),
    st.integers(1, 9),
)
def test_longest_previous_factors(bytes_and_times, depth):
    data = bytes(value for value, _ in bytes_and_times) + b"z" * depth
    times = np.array([time for _, time in bytes_and_times], int)
    prefixes = [data[start : start + depth] for start in range(len(times))]
    starts = np.arange(len(times))
    lengths = longest_previous_factors(
        np.frombuffer(data, np.uint8), starts, times, depth
    )
    for prefix, current_time, length in zip(prefixes, times, lengths, strict=True):
        earlier_prefixes = (prefixes[start] for start in starts[times < current_time])
        assert length == max(
            (len(commonprefix([prefix, other])) for other in earlier_prefixes),
            default=0,
        )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5), st.integers(1, 30))
def test_segments_cover_each_window_once_with_consistent_keys(texts, window):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets([len(text) for text in texts])
    key_by_window = {}
    starts = []
    anchor_size = window // 2 + 1
    for segments in anchors.split_into_segments(
        np.frombuffer(data, np.uint8), offsets, window, anchor_size
    ):
        for segment_start, size, key in zip(
            segments.start, segments.size, segments.key
        ):
            for start in range(segment_start, segment_start + size - window + 1):
                assert (
                    key_by_window.setdefault(data[start : start + window], key) == key
                )
                starts.append(start)
    assert starts == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - window + 1)
    ]


def test_matches_brute_force_on_duplicates_and_edge_cases(spark):
    base_text = generate_text(300, 1)
    long_text = generate_text(60_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(make_near_duplicate(base_text, edits, edits) for edits in (9, 0, 3, 0, 40)),
        *("q" * size for size in (49, 49, 50, 51)),
        "é" * 30 + "è",
        "é" * 30 + "ê",
        base_text[:25],
        base_text[25:50],
        "only here " * 40,
        long_text,
        generate_text(50, 3)
        + long_text[150_000:290_000]
        + generate_text(50, 4)
        + long_text[-50:],
    ]
    ids = [(index * 7919) % 101 - 50 for index in range(len(texts))]
    docs = documents(
        spark,
        texts,
        ids,
        **make_conflicting_columns(len(texts), "spans", "start", "kept"),
    )
    assert collect_by_id(repeats.remove_repeated_passages(docs)) == brute_force_repeats(
        dict(zip(ids, texts))
    )


def test_common_phrase_does_not_cause_bucket_skew(spark, monkeypatch):
    phrase = "all rights reserved by the publisher of this"
    texts = [
        f"{generate_text(5, seed)} {phrase} {generate_text(5, seed % 200)}"
        for seed in range(600)
    ]
    rebalance = repeats._without_crowded_buckets
    max_bucket_sizes = []

    def rebalance_spy(*args):
        result = rebalance(*args)
        for segments_df in (args[0], result[0]):
            max_bucket_sizes.append(
                segments_df.groupBy("bucket")
                .sum("size")
                .agg(F.max("sum(size)"))
                .first()[0]
            )
        return result

    monkeypatch.setattr(repeats, "_without_crowded_buckets", rebalance_spy)
    monkeypatch.setattr(parcels, "FAN_OUT", 32)
    deduplicated_df = repeats.remove_repeated_passages(
        documents(spark, texts), bucket_bytes=12_000
    )
    assert collect_by_id(deduplicated_df) == brute_force_repeats(dict(enumerate(texts)))
    assert max_bucket_sizes[0] > 24_000 >= max_bucket_sizes[1]


def test_handles_duplicate_and_null_ids(spark):
    text_a = "a" + generate_text(30, 1)
    text_b = "b" + generate_text(30, 2)
    docs = documents(
        spark, [text_a, text_a, text_b, text_a, text_b], [1, 1, None, 2, 2]
    )
    assert collect_by_id(repeats.remove_repeated_passages(docs)) == brute_force_repeats(
        {1: text_a, 2: text_b}
    )


def test_accepts_empty_input_and_rejects_invalid_window(spark):
    assert repeats.remove_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="window"):
        repeats.remove_repeated_passages(documents(spark, []), window=0)
