"""Batched shuffle for billions of small records.

Spark's per-row overhead is several times the size of a hash or position. Each task therefore
serializes its records for a ``bucket`` into one row of compressed Arrow columns (a *parcel*), and
each bucket is read as one table. Callers must choose a bucket count so that each fits in memory.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from crestline.llm.arrays import run_start_mask, mix64, factorize, lengths_to_offsets

# Target uncompressed size of a bucket, and of the records a task buffers before serializing.
BUCKET_BYTES = 16 << 20
# Maximum destinations per task, which keeps parcels large. Higher bucket counts use a multi-stage
# shuffle.
FAN_OUT = 1024

_PARCEL_SCHEMA = "bucket long, size long, body binary"

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]


def compute_bucket_count(size: float, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return the number of buckets needed for ``size`` bytes of records."""
    return int(size // bucket_bytes) + 1


def hash_to_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    """Hash each integer to a uniformly distributed bucket id."""
    return (mix64(values.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def with_bucket(records: pa.Table, bucket: np.ndarray) -> pa.Table:
    """Append the destination ``bucket`` column."""
    return records.append_column("bucket", pa.array(bucket.astype(np.int32)))


def coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables, flushing at ``BUCKET_BYTES`` and at the end of the input."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BUCKET_BYTES:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _pack(records: pa.Table, width: int) -> pa.Table:
    """Serialize records into one parcel per non-empty range of ``width`` buckets."""
    range_ids = records["bucket"].to_numpy() // width
    codes, unique_ranges = factorize(pa.array(range_ids, pa.int64()))
    order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_ranges))), kind="stable"
    )
    offsets = lengths_to_offsets(np.bincount(codes))
    sizes = []
    payloads = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in zip(offsets, offsets[1:]):
        part = records.take(order[start:end])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
            writer.write_table(part)
        sizes.append(part.nbytes)
        payloads.append(sink.getvalue().to_pybytes())
    sizes = pa.array(sizes, pa.int64())
    payloads = pa.array(payloads, pa.binary())
    return pa.table({"bucket": unique_ranges, "size": sizes, "body": payloads})


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize each parcel into a table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["body"]:
            yield pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def _unpack_bucket(parcels: pa.Table) -> pa.Table:
    return (
        pa.concat_tables(unpack(parcels.to_batches()))
        .drop_columns("bucket")
        .combine_chunks()
    )


def _produce_and_pack(
    produce: Producer, width: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for records in produce(batches):
        yield from _pack(records, width).to_batches()


def _plan_shuffle_widths(buckets: int) -> list[int]:
    """Return the number of buckets per parcel at each shuffle stage, ending with 1."""
    widths = [1]
    while widths[0] * FAN_OUT < buckets:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _shuffle_in_stages(parcels: DataFrame, widths: list[int]) -> DataFrame:
    """Repartition into successively narrower ranges, salting a range of n buckets n ways."""
    for width, next_width in zip(widths, widths[1:]):
        salted = parcels.withColumn("lane", spark_partition_id() % width)
        shuffled = salted.repartition("bucket", "lane").sortWithinPartitions("bucket")
        repack = partial(
            _produce_and_pack,
            lambda batches: coalesce_tables(unpack(batches)),
            next_width,
        )
        parcels = shuffled.mapInArrow(repack, _PARCEL_SCHEMA)
    return parcels


def shuffle_to_buckets(rows: DataFrame, produce: Producer, buckets: int) -> DataFrame:
    """Apply ``produce`` to each partition and serialize its bucketed tables into parcels.

    If a record's bucket depends on other records in its table, the input order must be
    deterministic so that a retried task assigns every record to the same bucket.
    """
    widths = _plan_shuffle_widths(buckets)
    return _shuffle_in_stages(
        rows.mapInArrow(partial(_produce_and_pack, produce, widths[0]), _PARCEL_SCHEMA),
        widths,
    )


def map_buckets(
    parcels: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``transform`` to each bucket's records and return the resulting rows."""

    def process_bucket(parcels: pa.Table) -> pa.Table:
        return transform(_unpack_bucket(parcels))

    return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)


def forward(
    parcels: DataFrame, transform: Callable[[pa.Table], pa.Table], buckets: int
) -> DataFrame:
    """Apply ``transform`` to each bucket and serialize its re-bucketed records into parcels."""
    widths = _plan_shuffle_widths(buckets)
    packed = map_buckets(
        parcels, lambda records: _pack(transform(records), widths[0]), _PARCEL_SCHEMA
    )
    return _shuffle_in_stages(packed, widths)


def _is_duplicate_key(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occur more than once. Sorting uses a tenth of the memory of hashing them all."""
    sorted_keys = np.sort(keys)
    duplicate_keys = pc.unique(pa.array(sorted_keys[~run_start_mask(sorted_keys)]))
    return pc.is_in(pa.array(keys), duplicate_keys).to_numpy(zero_copy_only=False)


def assign_buckets_by_key(records: pa.Table, buckets: int) -> pa.Table:
    """Bucket records with a hash ``key`` and a ``doc_id`` so ``repeated`` can find duplicate keys.

    Keys duplicated within this table are flagged as ``known``. To avoid skew from hot keys, only
    the first record goes to the key's bucket and the rest are distributed by ``doc_id``. Keys are
    truncated to their bucket id plus 32 bits, which causes a few false positives per ten thousand.
    """
    key = records["key"].to_numpy()
    key_bucket = hash_to_bucket(key, buckets)
    is_duplicate = _is_duplicate_key(key)
    is_first = np.ones(len(key), bool)
    is_first[is_duplicate] = run_start_mask(
        np.maximum.accumulate(factorize(pa.array(key[is_duplicate]))[0])
    )
    bucket = np.where(
        is_first, key_bucket, hash_to_bucket(records["doc_id"].to_numpy(), buckets)
    )
    records = records.drop_columns("key")
    records = records.append_column(
        "key", pa.array(key_bucket << 32 | key.astype(np.uint32))
    )
    records = records.append_column("known", pa.array(is_duplicate))
    return with_bucket(records, bucket)


def repeated(records: pa.Table) -> pa.Table:
    """Return the records with duplicate keys in a bucket built by ``assign_buckets_by_key``."""
    return records.filter(
        _is_duplicate_key(records["key"].to_numpy()) | records["known"].to_numpy()
    )
