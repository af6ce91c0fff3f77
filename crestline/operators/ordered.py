"""Exact running aggregates, row numbers, ranks and medians within groups of any size.

A window sends each group to a single task, which fails under skew, e.g. when one date covers the
whole market or one symbol is a third of the feed. These operators check group sizes first and use a
plain window only for groups that fit in one task. Larger groups are range-partitioned into slices
of similar size, which are scanned in parallel and merged with the aggregate of preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from crestline.functions.columns import ColumnLike, as_column
from crestline.operators.folds import Fold, sum_fold
from crestline.operators.skew import apply_by_group_size, salted_join
from crestline.storage.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def _with_sliced_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnLike],
    folds: Mapping[str, Fold],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned_df = rows.repartitionByRange(*group, *order_by)
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_key = struct("_slice", *group)

    slice_window = (
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    prefix_aggs = (
        fold.aggregate(name).over(slice_window).alias(name)
        for name, fold in folds.items()
    )
    prefix_df = (
        sliced_df.groupBy(*group, "_slice")
        .agg(*(fold.aggregate(fold.value).alias(name) for name, fold in folds.items()))
        .select(
            slice_key.alias("_piece"),
            struct(*prefix_aggs).alias("_carried"),
            count("*").over(slice_window).alias("_earlier_slices"),
        )
        .filter(col("_earlier_slices") > 0)
    )

    row_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    running_aggs = (
        fold.merge(
            fold.aggregate(fold.value).over(row_window), col("_carried")[name]
        ).alias(name)
        for name, fold in folds.items()
    )
    # Only a slice's first group can span earlier slices, so at most one row per slice is broadcast.
    joined_df = sliced_df.join(broadcast(prefix_df), slice_key == col("_piece"), "left")
    return joined_df.select(*rows.columns, *running_aggs)


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnLike],
    counts: DataFrame | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold with its aggregate over the preceding rows in the group.

    Within a group, only exact duplicates may tie on ``order_by``. ``counts`` optionally supplies a
    precomputed row ``count`` per group; it is only used to decide which groups to slice.
    """
    preceding_window = (
        Window.partitionBy(*group).orderBy(*order_by).rowsBetween(*_PRECEDING_FRAME)
    )
    window_aggs = {
        name: fold.merge(fold.aggregate(fold.value).over(preceding_window), lit(None))
        for name, fold in folds.items()
    }
    return apply_by_group_size(
        rows,
        group,
        small=lambda df: df.withColumns(window_aggs),
        large=lambda df: _with_sliced_running_aggregates(df, group, order_by, folds),
        counts=counts,
    )


def with_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must define a unique ordering."""
    numbered_df = with_preceding_aggregates(
        rows, group, order_by, **{output_col: sum_fold(lit(1))}
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1)


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    value: ColumnLike,
    output_col: str,
    mean_of_ties: bool = False,
) -> DataFrame:
    """Rank each group's distinct rows by a non-null value in ascending order.

    Ties get their minimum rank and leave a gap, as in SQL ``RANK``, or get their average rank if
    ``mean_of_ties`` is set.
    """
    keys = [*group, "_value"]

    def rank_small_groups(df: DataFrame) -> DataFrame:
        value_window = Window.partitionBy(*group).orderBy("_value")
        count_below = rank().over(value_window).cast("long") - 1
        return df.withColumns(
            {
                "_equal": count("*").over(value_window) - count_below,
                "_below": count_below,
            }
        )

    def rank_large_groups(df: DataFrame) -> DataFrame:
        value_counts = df.groupBy(keys).count()
        running_counts = _with_sliced_running_aggregates(
            value_counts, group, ["_value"], {"_below": sum_fold("count")}
        )
        return salted_join(
            df,
            running_counts.withColumnRenamed("count", "_equal"),
            keys,
            counts=running_counts,
        )

    input_df = rows.withColumn("_value", as_column(value))
    ranked_df = apply_by_group_size(
        input_df, group, rank_small_groups, rank_large_groups
    )
    rank_offset = (col("_equal") + 1) / 2 if mean_of_ties else lit(1)
    return ranked_df.select(
        *rows.columns, (col("_below") + rank_offset).alias(output_col)
    )


def exact_median(
    rows: DataFrame, group: Sequence[str], value: ColumnLike, output_col: str
) -> DataFrame:
    """Compute each group's median of a non-null value, averaging the middle two for even counts."""
    value_counts = rows.groupBy(*group, as_column(value).alias("_value")).agg(
        count("*").alias("_equal")
    )
    running_counts = with_preceding_aggregates(
        value_counts, group, ["_value"], _below=sum_fold("_equal")
    )
    group_sizes = running_counts.groupBy(*group).agg(F.sum("_equal").alias("count"))
    count_below = col("_below")
    count_at_or_below = col("_below") + col("_equal")
    return (
        salted_join(running_counts, group_sizes, group, counts=group_sizes)
        .filter(col("count").between(2 * count_below, 2 * count_at_or_below))
        .groupBy(*group)
        .agg(avg("_value").alias(output_col))
    )
