"""Operators for deduplicating rows and merging them by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
)

from crestline.operators.skew import limit_task_size, get_rows_per_task
from crestline.storage.scratch import materialize


def collect_histories(rows: DataFrame) -> DataFrame:
    """Collect the distinct rows for each ``symbol`` into a sorted ``history`` array.

    Use only for daily or weekly series, where a symbol has at most about 250 distinct rows a year.
    Duplicates are removed map-side before the shuffle, however many there are.
    """
    row_struct = struct(*(name for name in rows.columns if name != "symbol"))
    return rows.groupBy("symbol").agg(
        sort_array(collect_set(row_struct)).alias("history")
    )


def _deduplicate_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Deduplicate the rows for a small set of symbols without shuffling the remaining rows."""
    broadcast_symbols = broadcast(
        materialize(symbols.select(col("symbol").alias("_listed")))
    )
    join_condition = col("symbol").eqNullSafe(col("_listed"))
    deduplicated_df = rows.join(
        broadcast_symbols, join_condition, "left_semi"
    ).distinct()
    return rows.join(broadcast_symbols, join_condition, "left_anti").union(
        deduplicated_df
    )


def deduplicate_series(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate a daily or weekly series and partition it by ``symbol``.

    Downstream windows over ``symbol`` need no further shuffle and receive nearly sorted input.
    Collecting histories sorts all rows in a task, so large inputs are first repartitioned to bound
    the task size. Symbols with too many duplicates for one task are deduplicated before that.

    Computing those sizes requires a scan. Pass an upper bound as ``row_count`` to skip it for data
    stored without duplicates, where the number of dates bounds the rows per symbol.
    """
    if row_count is None:
        counts = rows.groupBy("symbol").count()
        rows_per_task = get_rows_per_task(rows.sparkSession)
        row_count, max_count = counts.agg(F.sum("count"), F.max("count")).first()
        if (max_count or 0) > rows_per_task:
            rows = _deduplicate_symbols(
                rows, counts.filter(col("count") > rows_per_task)
            )
    histories = collect_histories(limit_task_size(rows, "symbol", row_count or 0))
    return histories.select("symbol", inline("history"))


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    ``extra_aggs`` are computed over all rows for each key and added as columns in the same pass.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_winner"), *agg_exprs
    )
    return latest_df.select(*keys, "_winner.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace target rows that match an update on ``keys`` and insert the remaining updates."""
    unchanged_df = target_df.join(updates_df, list(keys), "left_anti")
    return unchanged_df.unionByName(updates_df).select(target_df.columns)


def find_missing_rows(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the rows not present in ``reference_df``, using null-safe equality."""
    reference_structs = reference_df.select(struct(*rows.columns).alias("_known"))
    return rows.join(
        reference_structs, struct(*rows.columns) == col("_known"), "left_anti"
    )


def lookup_join(
    small_df: DataFrame, large_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a small table to a large one in which rows sharing a key are exact duplicates.

    A left join cannot broadcast its left side, so a semi join first filters the large table by key.
    Catalyst pushes the semi join below the deduplication if the small table can be broadcast.
    """
    materialized_df = materialize(small_df)
    matched_df = large_df.distinct().join(materialized_df, list(keys), "left_semi")
    return materialized_df.join(matched_df, list(keys), "left")
