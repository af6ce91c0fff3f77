"""Cluster index members by return correlation to reveal concentration risk among picks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, zeroifnull

from crestline.operators.calendar import filter_latest_date
from crestline.operators.components import connected_components, label_local_components
from crestline.operators.skew import salted_join
from crestline.operators.tiles import compare_in_tiles
from crestline.plans.correlated_pairs import find_lsh_pairs
from crestline.plans.return_series import (
    correlate,
    to_dense_returns,
    build_return_series,
)
from crestline.storage.scratch import materialize

# Tiles are correlated in square chunks of this many series per side. Intermediate matrix size is
# then independent of tile size, so tiles can be large and each series is replicated to only a few.
_CHUNK_SIZE = 384


def _iter_return_chunks(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and dense returns of each chunk in a block."""
    for offset in range(0, len(block), _CHUNK_SIZE):
        chunk = block.slice(offset, _CHUNK_SIZE)
        yield offset, to_dense_returns(chunk["ages"], chunk["returns"])


def _find_exact_links(
    series: DataFrame, min_correlation: float, min_common_days: int, block_size: int
) -> DataFrame:
    """Return each linked symbol's degree (``links``) and component label (``reaches``) per tile."""

    def find_tile_links(left: pa.Table, right: pa.Table, same_block: bool) -> pa.Table:
        symbols = np.concatenate(
            [left["symbol"].to_numpy(), right["symbol"].to_numpy()]
        )
        nodes, node_ids = np.unique(symbols, return_inverse=True)
        labels = np.arange(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        right_chunks = list(_iter_return_chunks(right))
        for left_offset, left_returns in (
            right_chunks if same_block else _iter_return_chunks(left)
        ):
            first_chunk = left_offset // _CHUNK_SIZE if same_block else 0
            for right_offset, right_returns in right_chunks[first_chunk:]:
                common_days, correlation = correlate(
                    left_returns, right_returns, np.inner
                )
                is_link = (common_days >= min_common_days) & (
                    correlation >= min_correlation
                )
                a, b = np.nonzero(
                    np.triu(is_link, 1)
                    if same_block and right_offset == left_offset
                    else is_link
                )
                a = node_ids[left_offset + a]
                b = node_ids[len(left) + right_offset + b]
                labels = label_local_components(len(nodes), labels[a], labels[b])[
                    labels
                ]
                degrees += np.bincount(np.concatenate([a, b]), minlength=len(nodes))
        result = pa.table({"symbol": nodes, "reaches": nodes[labels], "links": degrees})
        return result.filter(degrees > 0)

    schema = "symbol string, reaches string, links bigint"
    return compare_in_tiles(series, ["industry"], find_tile_links, schema, block_size)


def _find_lsh_links(
    series: DataFrame, min_correlation: float, min_common_days: int
) -> DataFrame:
    """Return the links found by LSH, with the same columns as ``_find_exact_links``."""
    pairs = find_lsh_pairs(
        series, min_correlation, min_common_days, within=["industry"]
    )
    return pairs.select(
        explode(array("symbol_a", "symbol_b")).alias("symbol"),
        col("symbol_a").alias("reaches"),
        lit(1).alias("links"),
    )


def find_comoving_groups(
    bars: DataFrame,
    snapshots: DataFrame,
    min_correlation: float = 0.8,
    min_common_days: int = 120,
    exact: bool = True,
    block_size: int = 8192,
) -> DataFrame:
    """Group the latest snapshot's members into connected components of correlated industry peers.

    The exact search compares each industry in tiles. A tile emits one row per symbol rather than
    per link, so pairs are never materialized, even for a fully correlated industry. Compute cost is
    still quadratic in industry size. For industries with millions of symbols, ``exact=False`` uses
    locality-sensitive hashing (LSH), which may miss a few links.
    """
    members = (
        filter_latest_date(snapshots, "updatedat")
        .select("symbol", "industry")
        .distinct()
    )
    series = materialize(
        build_return_series(bars, min_common_days).join(members.dropna(), "symbol")
    )
    if exact:
        links = materialize(
            _find_exact_links(series, min_correlation, min_common_days, block_size)
        )
    else:
        links = materialize(_find_lsh_links(series, min_correlation, min_common_days))

    roots = connected_components(links, "symbol", "reaches").withColumnRenamed(
        "node", "symbol"
    )
    grouped_members = (
        members.join(
            links.groupBy("symbol").agg(F.sum("links").alias("links")), "symbol", "left"
        )
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
    )
    non_root_counts = roots.groupBy(col("root").alias("group_symbol")).count()
    return salted_join(
        grouped_members, non_root_counts, ["group_symbol"], "left", non_root_counts
    ).select(
        "symbol",
        "industry",
        "group_symbol",
        (zeroifnull("count") + 1).alias("group_size"),
        zeroifnull("links").alias("link_count"),
    )
