"""Test benchmark contamination detection against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestline.llm.decontamination import find_contamination
from crestline.llm.words import SPLIT_ON_PUNCTUATION, Words
from crestline.llm.wu_manber import PatternTable
from tests.compare import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text: str | None, items: list[tuple]) -> dict:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        if size := min(len(item_words := split_words(item_text)), 10):
            ngrams = {
                tuple(item_words[i : i + size])
                for i in range(len(item_words) - size + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + size]) in ngrams:
                    hit_positions.update(range(i, i + size))
                    matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "contaminated": bool(hit_positions),
    }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def split(*texts):
    return Words.of(pa.array(texts, pa.string()), SPLIT_ON_PUNCTUATION)


@settings(deadline=None)
@given(
    st.text("abc", min_size=6, max_size=12),
    st.text("abc", max_size=400),
    st.integers(1, 6),
)
def test_search_finds_all_occurrences(source, text, length):
    table = PatternTable(
        split(" ".join(source)), np.arange(len(source) - length + 1), length
    )
    words = split(" ".join(text))
    starts, _ = table.search(words, words.hashes())
    positions = range(len(text) - length + 1)
    assert sorted(starts) == [i for i in positions if text[i : i + length] in source]


def test_search_skips_most_positions():
    table = PatternTable(split(generate_text(200, 1)), np.arange(191), 10)
    words = split(generate_text(20_000, 2))
    assert len(table.stops(words, words.hashes())) < 1000


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_matches_brute_force_on_passages_short_items_and_edge_cases(spark, block_bytes):
    question = generate_text(40, 1)
    passage_words = generate_text(60, 2).replace("\n", " ").split(" ")
    items = [
        (9, question),
        (10, question),
        (9, question),
        (2, " ".join(passage_words)),
        (3, "Solo-Élan"),
    ]
    items += [(4, None), (5, "?!"), (None, "nameless item here"), (6, "x")]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"{generate_text(30, 3)} {question.replace(' ', ' -- ')} {generate_text(9, 4)}"
        ]
        * 2,
        *(" ".join(passage_words[5:end]) for end in (14, 15, 16)),
        " ".join(passage_words[20:25]),
        " ".join(passage_words[25:30]),
        "SOLO Élan, solo élan; a NAMELESS item here",
        f"{generate_text(30_000, 5)} {' '.join(passage_words[-10:])}",
    ]
    ids = [None, *(i // 2 for i in range(1, len(texts)))]
    docs_df = documents(
        spark,
        texts,
        ids,
        **make_conflicting_columns(len(texts), "N_Words", "hits", "digest"),
    )
    rows = records(
        find_contamination(docs_df, benchmark(spark, items), block_bytes=block_bytes)
    )
    assert len(rows) == len(texts) and sum(row["contaminated"] for row in rows) == 7
    for row in rows:
        assert row == row | brute_force_contamination(row["text"], items) | {
            "hits": "mine"
        }


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert collect_sorted_tuples(result_df, "n_words", "contaminated") == [(2, False)]
