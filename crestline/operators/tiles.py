"""Tiled pairwise comparison of the symbols in a group, without creating a row per pair.

Each group is hashed into blocks of bounded size, and every pair of blocks forms a tile that one
task processes as a matrix product. Regardless of group size, the work is distributed across the
cluster, and each task holds only two blocks and emits only the comparison results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crestline.operators.skew import salted_join

# (left block, right block, whether they are the same block) -> comparison results.
TileComparison = Callable[[pa.Table, pa.Table, bool], pa.Table]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: TileComparison,
    schema: str,
    block_size: int,
) -> DataFrame:
    """Apply ``compare`` to all tiles of each group, covering every symbol pair exactly once."""
    group_sizes = df.groupBy(*group_cols).count().filter(col("count") > 1)
    block_counts = group_sizes.select(
        *group_cols, ceil(col("count") / block_size).alias("_blocks")
    )
    tiled_df = (
        salted_join(
            df, block_counts, group_cols, counts=group_sizes, rows_per_task=block_size
        )
        .withColumn("_own", pmod(xxhash64("symbol"), col("_blocks")))
        .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .select(
            *df.columns,
            least("_own", "_other").alias("_tile_row"),
            greatest("_own", "_other").alias("_tile_column"),
            (col("_own") <= col("_other")).alias("_left"),
            (col("_own") >= col("_other")).alias("_right"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["_left"])
        right = tile.filter(tile["_right"])
        if not (len(left) and len(right)):
            return pa.table({})
        return compare(left, right, tile["_tile_row"][0] == tile["_tile_column"][0])

    return tiled_df.groupBy(*group_cols, "_tile_row", "_tile_column").applyInArrow(
        compare_tile, schema
    )
