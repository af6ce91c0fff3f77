"""Benchmark contamination detection using word n-gram matching."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    flatten,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from crestline.llm.arrays import (
    build_list_array,
    merge_spans,
    build_span_array,
    expand_runs,
)
from crestline.llm.frames import columns_except, make_text_udf
from crestline.llm.words import SPLIT_ON_PUNCTUATION, Words
from crestline.llm.wu_manber import PatternTable
from crestline.operators.skew import salted_join
from crestline.storage.scratch import materialize

_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: int, end: int>>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Search each ``text`` for every n-gram of ``window`` words in the ``benchmark`` texts.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Items shorter
    than ``window`` words are matched in full. Adds the columns ``n_words``, ``hit_words`` (the
    positions of matched words), ``item_ids`` (the matched items, sorted as strings) and
    ``contaminated``.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one pass over the
    documents per block. A null text has no words. Duplicate items count once, and items with a null
    ``item_id`` are matched but not listed. Every row of ``docs`` produces one output row, including
    duplicates and rows without an id.
    """
    search_cols = (
        _build_search_column(block, window) for block in _blocks(benchmark, block_bytes)
    )
    hits_df = docs.select(struct("*").alias("row"), inline(array(next(search_cols))))
    if extra_dfs := [
        materialize(_find_hits_by_digest(docs, col)) for col in search_cols
    ]:
        hits_df = _merge_block_hits(hits_df, reduce(DataFrame.union, extra_dfs))

    hit_positions = transform("hits", lambda hit: sequence(hit.start, hit.end - 1))
    new_cols = {
        "n_words": F.col("n_words"),
        "hit_words": sort_array(array_distinct(flatten(hit_positions))),
        "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
        "contaminated": size("hits") > 0,
    }
    input_cols = (f"row.{name}" for name in columns_except(docs, new_cols))
    return hits_df.select(
        *input_cols, *(col.alias(name) for name, col in new_cols.items())
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into one or more blocks, collected to the driver one at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        isnotnull("text")
    )
    num_bytes = items.select(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = (num_bytes or 0) // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return (items.filter(block_id == i).distinct().toArrow() for i in range(num_blocks))


def _build_search_column(items: pa.Table, window: int) -> Column:
    """Build a column that searches ``text`` for the n-grams of one benchmark block.

    Each pattern length gets its own table, so short items do not reduce the Wu-Manber shift
    distances of longer patterns.
    """
    words = Words.of(items["text"].combine_chunks(), SPLIT_ON_PUNCTUATION)
    counts = words.counts()
    item_idx, offset = expand_runs(np.maximum(counts - window + 1, counts > 0))
    starts = words.first[item_idx] + offset
    lengths = np.minimum(counts, window)[item_idx]
    tables = [
        PatternTable(words, starts[lengths == n], n)
        for n in np.unique(lengths).tolist()
    ]
    search = partial(_search_texts, tables, words, items["item_id"].combine_chunks())
    return make_text_udf(search, _MATCH_SCHEMA)("text")


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.sort(np.unique(a << 32 | b)), 1 << 32)


def _search_texts(
    tables: list[PatternTable], items: Words, item_ids: pa.Array, texts: pa.Array
) -> dict:
    words = Words.of(texts, SPLIT_ON_PUNCTUATION)
    hashes = words.hashes()
    hits = [np.empty((3, 0), int)]
    item_matches = [np.empty((2, 0), int)]
    for table in tables:
        start, pattern = table.search(words, hashes)
        row = words.text_of(start)
        start = start - words.first[row]
        hits.append([row, start, start + table.length])
        row, pattern = _distinct_pairs(row, pattern)
        pair_idx, offset = expand_runs(
            table.bounds[pattern + 1] - table.bounds[pattern]
        )
        pattern_starts = table.starts[table.bounds[pattern][pair_idx] + offset]
        item_matches.append([row[pair_idx], items.text_of(pattern_starts)])

    hit_row, start, end = merge_spans(*np.hstack(hits))
    item_row, item_idx = _distinct_pairs(*np.hstack(item_matches))
    return {
        "n_words": words.counts(),
        "hits": build_span_array(
            start, end, np.bincount(hit_row, minlength=len(texts))
        ),
        "item_ids": build_list_array(
            item_ids.take(item_idx), np.bincount(item_row, minlength=len(texts))
        ),
    }


def _find_hits_by_digest(docs: DataFrame, search_col: Column) -> DataFrame:
    hits_df = docs.select(sha2("text", 256).alias("digest"), inline(array(search_col)))
    return hits_df.filter(size("hits") > 0).dropDuplicates(["digest"])


def _merge_block_hits(hits_df: DataFrame, extra_df: DataFrame) -> DataFrame:
    """Merge in the remaining blocks' hits. ``extra_df`` has at most one row per block and text."""
    array_cols = ("hits", "item_ids")
    aggs = (flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
    hashed_df = materialize(hits_df.withColumn("digest", sha2("row.text", 256)))
    joined_df = salted_join(
        hashed_df, extra_df.groupBy("digest").agg(*aggs), ["digest"], "left"
    )
    return joined_df.withColumns(
        {name: coalesce(concat(name, f"more_{name}"), name) for name in array_cols}
    )
