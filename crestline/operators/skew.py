"""Utilities for bounding task size on large inputs and skewed keys."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from crestline.functions.columns import quoted
from crestline.storage.scratch import materialize

# Keys with a row count at or below this setting are never split.
ROWS_PER_TASK_SETTING = "spark.crestline.rowsPerTask"
# Maximum row count for broadcasting a table with a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000

Transformation = Callable[[DataFrame], DataFrame]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the configured number of rows per key that a task can process without splitting."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "100000"))


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _split_scan_by_key(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Split a scan into tasks of at most roughly ``max_rows`` rows, without a shuffle.

    Several tasks read each input split, and each keeps one hash bucket of the keys. The bucket
    count is derived from the largest split, so it does not grow with the number of splits.
    """
    max_split_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    num_buckets = math.ceil((max_split_rows or 0) / max_rows)
    if num_buckets <= 1:
        return df
    bucket = pmod(xxhash64(key), num_buckets)
    return reduce(DataFrame.union, (df.filter(bucket == i) for i in range(num_buckets)))


def limit_task_size(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition ``row_count`` rows ahead of window functions over small groups of ``key``.

    Spark sizes tasks by compressed shuffle bytes, but price data needs many times that much memory
    across several window sorts. Large inputs are therefore partitioned by row count, at five times
    ``get_rows_per_task`` rows per task. Inputs that fit in one wave of tasks are left unchanged.

    A map task that writes to many shuffle partitions buffers all its rows first, and one file split
    can contain many millions. These rows are buffered once rather than once per sort, so map tasks
    are allowed up to eight times as many.
    """
    spark = df.sparkSession
    rows_per_partition = 5 * get_rows_per_task(spark)
    num_partitions = row_count // rows_per_partition + 1
    default_partitions = _get_shuffle_partitions(spark)
    if num_partitions <= min(default_partitions, spark.sparkContext.defaultParallelism):
        return df
    # Spark removes a shuffle identical to the previous one and then coalesces the partitions again.
    if num_partitions == default_partitions:
        num_partitions += 1
    if num_partitions > int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    ):
        df = _split_scan_by_key(df, key, 8 * rows_per_partition)
    return df.repartition(num_partitions, key)


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    small: Transformation,
    large: Transformation,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Apply ``large`` to groups larger than an average shuffle partition and ``small`` to the rest.

    Group sizes come from ``counts`` (a precomputed ``count`` of rows per group) if provided,
    otherwise from an aggregation that reads only the grouping columns.
    """
    spark = df.sparkSession
    key = struct(*(group_cols or [lit(0).alias("all")]))
    if counts is None:
        counts = df.groupBy(key.alias("_big")).count()
    else:
        counts = counts.select(key.alias("_big"), "count")
    row_count, max_group_size = counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max(
        (row_count or 0) // _get_shuffle_partitions(spark), get_rows_per_task(spark)
    )
    if (max_group_size or 0) <= threshold:
        return small(df)
    # There are fewer oversized groups than partitions, so their keys are safe to broadcast.
    large_keys = counts.filter(col("count") > threshold).select("_big").toArrow()
    large_keys_df = broadcast(spark.createDataFrame(large_keys))
    is_large = key == col("_big")
    small_result_df = small(df.join(large_keys_df, is_large, "left_anti"))
    return small_result_df.unionByName(
        large(materialize(df.join(large_keys_df, is_large, "left_semi")))
    )


def _find_hot_keys(
    counts: DataFrame, keys: list[str], rows_per_task: int | None
) -> DataFrame:
    """Return the hot keys and the number of salt buckets for each.

    A hot key fills more than a tenth of an average partition, so there are fewer than ten per
    partition and the result is safe to broadcast.
    """
    spark, count = counts.sparkSession, col("count")
    rows_per_task = rows_per_task or get_rows_per_task(spark)
    avg_partition_rows = counts.select(F.sum(count)).scalar() / _get_shuffle_partitions(
        spark
    )
    hot_keys = counts.filter(
        (count > rows_per_task) & (count > avg_partition_rows / 10)
    )
    return hot_keys.select(
        struct(keys).alias("_hot"), ceil(count / rows_per_task).alias("_parts")
    )


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str, every: bool
) -> DataFrame:
    """Assign each row one salt value, or replicate it across all salt values if ``every`` is set.

    The salt is a hash of the row's content and input partition ID, which also spreads duplicate
    rows and is deterministic across task retries.
    """
    num_salts = coalesce("_parts", lit(1))
    hashable_cols = (quoted(name) for name, dtype in df.dtypes if "map<" not in dtype)
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    single_salt = when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    salt = explode(sequence(lit(0), num_salts - 1)) if every else single_salt
    joined_df = df.join(broadcast(hot_keys), struct(keys) == col("_hot"), "left")
    return joined_df.select("*", salt.alias(salt_col)).drop("_hot", "_parts")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join to a lookup table (inner or any left join), salting hot keys across many tasks.

    A hot key's rows are split into salt buckets of about ``rows_per_task``, and its lookup rows are
    replicated to each bucket. ``counts`` is an optional precomputed ``count`` of rows per key.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(
        df.groupBy(keys).count() if counts is None else counts, keys, rows_per_task
    )
    salted_df = _with_salt(df, hot_keys, keys, "_part", every=False)
    replicated_df = _with_salt(lookup_df, hot_keys, keys, "_part", every=True)
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")


def grid_join(
    a: DataFrame, b: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on either or both sides.

    Each side salts its own hot keys and is replicated across the other side's salt values.
    """
    keys = list(keys)
    hot_a, hot_b = (
        _find_hot_keys(df.groupBy(keys).count(), keys, rows_per_task) for df in (a, b)
    )
    a = _with_salt(
        _with_salt(a, hot_a, keys, "_a", every=False), hot_b, keys, "_b", every=True
    )
    b = _with_salt(
        _with_salt(b, hot_b, keys, "_b", every=False), hot_a, keys, "_a", every=True
    )
    return a.join(b, [*keys, "_a", "_b"]).drop("_a", "_b")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized lookup if its row count is small, else use a salted join."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, counts)
