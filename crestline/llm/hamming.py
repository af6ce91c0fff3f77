"""A multi-index Hamming join of signatures with one byte per symbol.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Signatures are split into chunks. By the pigeonhole principle, two signatures that differ in fewer
than ``chunks * (errors + 1)`` symbols have a chunk with at most ``errors`` differences. Each chunk
is indexed once for every way to mask that many symbols, so the two are guaranteed to share a key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crestline.llm import parcels
from crestline.llm.arrays import GOLDEN_GAMMA, get_bytes_and_offsets, mix64
from crestline.llm.linking import find_connected_components
from crestline.storage.scratch import materialize

_KEY_RECORD_BYTES = 20
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Index over ``chunks`` chunks of ``width`` symbols, allowing ``errors`` mismatches in each."""

    chunks: int
    width: int
    errors: int = 1

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        """The number of index keys generated for each signature."""
        return self.chunks * comb(self.width, self.errors)

    def miss_rate(self, p: float) -> float:
        """Return the probability that a pair's Hamming distance exceeds the radius.

        Assumes each symbol differs independently with probability ``p``.
        """
        n = self.symbols
        distances = range(self.radius + 1, self.symbols + 1)
        return sum(comb(n, k) * p**k * (1 - p) ** (n - k) for k in distances)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each chunk of each signature once per combination of masked symbols."""
        salts = np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN_GAMMA
        hashes = mix64(signatures + salts).reshape(
            len(signatures), self.chunks, self.width
        )
        masks = combinations(range(self.width), self.errors)
        chunk_hashes = hashes.sum(axis=2)
        return np.hstack(
            [chunk_hashes - hashes[:, :, list(mask)].sum(axis=2) for mask in masks]
        )

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the ``signature`` column as a matrix with one row per signature."""
        return get_bytes_and_offsets(batch["signature"])[0].reshape(
            len(batch), self.symbols
        )

    def within_radius(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row index pairs whose Hamming distance is within the radius."""
        return (signatures[a] != signatures[b]).sum(
            axis=1, dtype=np.uint16
        ) <= self.radius


def _find_shared_keys(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return ``group, doc_id`` for index entries whose key is shared by multiple signatures."""
    num_entries = signatures.count() * index.keys_per_signature
    num_buckets = parcels.compute_bucket_count(num_entries * _KEY_RECORD_BYTES)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                rows = batch.slice(start, _BATCH_ROWS)
                doc_id = np.repeat(rows["doc_id"].to_numpy(), index.keys_per_signature)
                yield pa.table(
                    {"key": index.keys(index.matrix(rows)).ravel(), "doc_id": doc_id}
                )

    def build_bucketed_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        tables = parcels.coalesce_tables(build_entries(batches))
        return (parcels.assign_buckets_by_key(table, num_buckets) for table in tables)

    def find_collisions(bucket: pa.Table) -> pa.Table:
        collisions = parcels.repeated(bucket)
        return pa.table({"group": collisions["key"], "doc_id": collisions["doc_id"]})

    shuffled_df = parcels.shuffle_to_buckets(
        signatures.sortWithinPartitions("doc_id"), build_bucketed_entries, num_buckets
    )
    return parcels.map_buckets(shuffled_df, find_collisions, "group long, doc_id long")


def find_hamming_components(
    signatures: DataFrame, index: MultiIndex, block_rows: int = 2048
) -> DataFrame:
    """Find connected components by linking all pairs of signatures within the index's radius.

    ``signatures`` should hold materialized ``doc_id, signature`` rows. Returns each linked document
    (``node``) with the smallest id in its component (``root``).
    """

    def comparer(batch: pa.RecordBatch) -> Callable:
        return partial(index.within_radius, index.matrix(batch))

    members_df = materialize(_find_shared_keys(signatures, index)).withColumn(
        "load", lit(1)
    )
    return find_connected_components(members_df, signatures, comparer, block_rows)
