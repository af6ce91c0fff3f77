"""Connected components of documents linked within groups, without materializing all pairs.

Pairs are compared inside tasks, which emit only the edges needed to connect each local component.
A group too large for one task is first compared within random blocks, which connects a large
cluster of near-duplicates at linear cost. Members outside the group's largest component are then
compared with all other members, one pair of blocks at a time, so no link is missed.

A *tile* is a set of rows compared together: a small group, a block or a pair of blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crestline.llm.arrays import run_start_mask, lengths_to_offsets, slice_by_size
from crestline.operators.components import connected_components, label_local_components
from crestline.operators.skew import broadcast_or_salted_join
from crestline.storage.scratch import materialize

# Takes a batch and returns a vectorized predicate for whether pairs of row indices are linked.
Comparer = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def find_connected_components(
    members_df: DataFrame, features_df: DataFrame, comparer: Comparer, block_load: int
) -> DataFrame:
    """Return each linked document (``node``) with the smallest id in its component (``root``).

    ``members_df`` has the columns ``group``, ``doc_id`` and ``load`` (the document's processing
    cost). Each block has a total load of about ``block_load``. ``features_df`` holds the columns
    the comparer needs, keyed by ``doc_id``.
    """

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        df = tiles_df.join(features_df, "doc_id").repartition("tile")
        find_links = partial(_find_links_in_tiles, comparer, 4 * block_load)
        return df.sortWithinPartitions("tile", "doc_id").mapInArrow(
            find_links, "a long, b long"
        )

    sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum("load") / block_load).alias("blocks")
    )
    large_groups_df = materialize(sizes_df.filter(col("blocks") > 1))
    sized_df = broadcast_or_salted_join(
        members_df, large_groups_df, ["group"], how="left"
    )
    components_df = connected_components(
        find_edges(_assign_random_blocks(sized_df)), "a", "b"
    )
    if large_groups_df.isEmpty():
        return components_df
    labels_df = components_df.select(col("node").alias("doc_id"), "root")
    labelled_df = sized_df.filter(isnotnull("blocks")).join(labels_df, "doc_id", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", coalesce("root", "doc_id"))
    )
    # Members are replicated once per paired block, so larger blocks reduce shuffle volume.
    remaining_edges_df = find_edges(_assign_block_pairs(labelled_df, 4 * block_load))
    return connected_components(remaining_edges_df.union(components_df), "a", "b")


def _hash_block_id(seed: int, num_blocks_col: str) -> Column:
    return pmod(xxhash64(lit(seed), "group", "doc_id"), col(num_blocks_col))


def _assign_random_blocks(sized_df: DataFrame) -> DataFrame:
    """Assign each small group one tile. Hash large groups into blocks twice, so blocks overlap."""
    block_ids = array(
        _hash_block_id(1, "blocks"), col("blocks") + _hash_block_id(2, "blocks")
    )
    block = explode(when(isnull("blocks"), array(lit(0))).otherwise(block_ids))
    return sized_df.withColumn("block", block).select(
        xxhash64("group", "block").alias("tile"),
        "doc_id",
        "load",
        col("doc_id").alias("label"),
        col("doc_id").alias("side"),
    )


def _assign_block_pairs(labelled_df: DataFrame, block_load: int) -> DataFrame:
    """Assign tiles so that each outlier is paired with every member of its group.

    An outlier is a member outside its group's largest component.
    """
    components_df = labelled_df.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    groups_df = components_df.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load") / block_load).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / block_load).alias("stray_blocks"),
    )
    joined_df = broadcast_or_salted_join(
        labelled_df, materialize(groups_df.filter("stray_blocks > 0")), ["group"]
    )

    is_outlier = col("label") != col("main")
    outlier_blocks = col("stray_blocks")
    block_id = when(is_outlier, _hash_block_id(3, "stray_blocks")).otherwise(
        outlier_blocks + _hash_block_id(3, "main_blocks")
    )
    num_pairs = when(is_outlier, outlier_blocks + col("main_blocks")).otherwise(
        outlier_blocks
    )
    blocks_df = joined_df.withColumn("own", block_id)
    return blocks_df.withColumn(
        "partner", explode(sequence(lit(0), num_pairs - 1))
    ).select(
        xxhash64("group", least("own", "partner"), greatest("own", "partner")).alias(
            "tile"
        ),
        "doc_id",
        "load",
        "label",
        when(col("own") == col("partner"), col("doc_id"))
        .otherwise(block_id)
        .alias("side"),
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], load: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into batches of complete tiles totalling about ``load`` each."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(rows["tile"].to_numpy()))
        bounds = np.append(starts, len(rows))
        slices = slice_by_size(
            np.diff(lengths_to_offsets(rows["load"].to_numpy())[bounds]), load
        )
        *complete, last = (
            rows[bounds[tiles.start] : bounds[tiles.stop]] for tiles in slices
        )
        yield from complete
        pending = [last]
    yield from pending


def _outside_largest_component(tile_start: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Flag rows whose label is not their tile's most common. Labels must be below the row count."""
    n = len(label)
    _, inverse, sizes = np.unique(
        tile_start * n + label, return_inverse=True, return_counts=True
    )
    rank = sizes[inverse] * n + label
    max_rank = np.zeros(n, np.int64)
    np.maximum.at(max_rank, tile_start, rank)
    return rank < max_rank[tile_start]


def _find_links_in_tiles(
    comparer: Comparer, load: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges by comparing rows in each tile that differ in ``side`` and are not yet connected.

    Any unconnected pair includes an outlier (a row outside the tile's largest component), so
    candidate pairs are generated only from outliers. The outliers are recomputed each time the
    distance between compared rows doubles.
    """
    for rows in _rebatch_by_tile(batches, load):
        are_linked = comparer(rows)
        tile = rows["tile"].to_numpy()
        side = rows["side"].to_numpy()
        labels, codes = np.unique(rows["label"].to_numpy(), return_inverse=True)
        start = np.searchsorted(tile, tile)
        end = np.searchsorted(tile, tile, "right")
        root = np.arange(len(labels))
        for distance in count(1):
            if distance.bit_count() == 1:
                is_outlier = _outside_largest_component(start, root[codes])
                outliers = np.flatnonzero(is_outlier)
            has_next = outliers + distance < end[outliers]
            has_prev = outliers - distance >= start[outliers]
            prev_idx = outliers[has_prev] - distance
            left = np.concatenate([outliers[has_next], prev_idx[~is_outlier[prev_idx]]])
            if not len(outliers := outliers[has_next | has_prev]):
                break
            right = left + distance
            left = left[
                (root[codes[left]] != root[codes[right]]) & (side[left] != side[right])
            ]
            left = left[are_linked(left, left + distance)]
            if len(left):
                endpoints = root[codes[left]], root[codes[left + distance]]
                root = label_local_components(len(labels), *endpoints)[root]
        edges = pa.record_batch({"a": labels, "b": labels[root]})
        yield edges.filter(labels != labels[root])
