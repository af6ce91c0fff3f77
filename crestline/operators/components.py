"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
paths shrink geometrically, and a hub's neighbours are aggregated with ``min``, never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from crestline.operators.skew import salted_join, get_rows_per_task
from crestline.storage.scratch import materialize


def label_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each 0-indexed node of an in-memory graph with the smallest node in its component."""
    labels = np.arange(node_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, labels[src], labels[dst])
        np.minimum.at(labels, labels[dst], labels[src])
        labels = labels[labels]
    return labels


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star per local component to reduce iterations."""
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[name] for name in ("node", "root") for batch in batches]
        )
        node_ids, indices = np.unique(
            endpoints.to_numpy(zero_copy_only=False), return_inverse=True
        )
        roots = node_ids[label_local_components(len(node_ids), *np.split(indices, 2))]
        star_edges = {
            "node": pa.array(node_ids, endpoints.type),
            "root": pa.array(roots, endpoints.type),
        }
        yield pa.record_batch(star_edges).filter(node_ids != roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    # An edge is only two IDs, so a task can handle ten times the usual number of rows.
    num_partitions = edges.count() // (10 * get_rows_per_task(edges.sparkSession)) + 1
    return edges.repartition(num_partitions).mapInArrow(
        _contract_partition, edges.schema
    )


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(of)).agg(
        F.min("root").alias("smallest")
    )
    return salted_join(edges, min_neighbours, [of], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = _with_min_neighbour(edges, of="root")
    return joined_df.select(
        "node", coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined_df = _with_min_neighbour(edges, of="node")
    return joined_df.select(
        relinked_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    oriented_edges = df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(_contract_edges(materialize(oriented_edges.distinct())))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges
