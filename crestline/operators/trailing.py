"""Per-symbol trailing window aggregates whose cost is independent of the window length.

Spark re-aggregates a sliding frame for every row, about 250 steps per bar for a one-year window.
These operators use only running aggregates. They expect one row per symbol and day, so the number
of dates bounds the size of a symbol's history.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lag,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from crestline.functions.columns import ColumnLike, as_column, explode_literals
from crestline.operators.folds import Fold

_COARSE_UNIT = 2.0**-30
_FINE_UNIT = 2.0**-70


def trailing_before(
    rows: DataFrame,
    day: str,
    days: int,
    previous: Mapping[str, ColumnLike] | None = None,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the symbol's preceding rows less than ``days`` days old.

    Uses the van Herk/Gil-Werman algorithm, which splits time into blocks of ``days`` days. Each
    window is a prefix of the current block plus a suffix of the previous block, whose rows are
    replicated into the current one.

    ``previous`` adds lag columns from the symbol's preceding row, regardless of its age. They reuse
    the block sort; a separate window would buffer all of a task's rows again.
    """
    epoch_day = unix_date(day)
    is_replica = col("_echo")
    block_window = Window.partitionBy("symbol", "_block")
    preceding_frame = (Window.unboundedPreceding, -1)
    prefix_window = block_window.orderBy("_offset").rowsBetween(*preceding_frame)
    suffix_window = block_window.orderBy(desc("_offset"), "_echo").rowsBetween(
        *preceding_frame
    )
    symbol_window = Window.partitionBy("symbol").orderBy("_block", "_offset")
    lag_cols = {
        name: lag(value).over(symbol_window) for name, value in (previous or {}).items()
    }
    prefix_aggs = {
        name: fold.aggregate(fold.value).over(prefix_window)
        for name, fold in folds.items()
    }
    merged_aggs = {
        name: fold.merge(
            col(name), fold.aggregate(when(is_replica, fold.value)).over(suffix_window)
        )
        for name, fold in folds.items()
    }
    return (
        rows.withColumns(
            {"_block": floor(epoch_day / days), "_offset": pmod(epoch_day, days)}
        )
        .withColumns(lag_cols | prefix_aggs)
        .withColumn("_echo", explode_literals([False, True]))
        .withColumn("_block", col("_block") + is_replica.cast("int"))
        .withColumns(merged_aggs)
        .filter(~is_replica)
        .drop("_echo", "_block", "_offset")
    )


def with_rolling_sum(
    rows: DataFrame, day: str, value: ColumnLike, window_size: int, output_col: str
) -> DataFrame:
    """Add the rolling sum of a small double, such as a squared return, over ``window_size`` rows.

    The sum is the difference of two running totals. These are stored in fixed point as two
    integers, so the subtraction is exact and identical windows give identical sums regardless of
    earlier rows.
    """
    symbol_window = Window.partitionBy("symbol").orderBy(day)
    running_window = symbol_window.rowsBetween(Window.unboundedPreceding, 0)
    coarse = floor(as_column(value) / _COARSE_UNIT)
    fine = floor((as_column(value) - coarse * _COARSE_UNIT) / _FINE_UNIT)
    totals = {
        "_coarse": F.sum(coarse).over(running_window),
        "_fine": F.sum(fine).over(running_window),
    }
    coarse_sum, fine_sum = (
        col(name) - zeroifnull(lag(name, window_size).over(symbol_window))
        for name in totals
    )
    rolling_sum = coarse_sum * _COARSE_UNIT + fine_sum * _FINE_UNIT
    return rows.withColumns(totals).withColumn(output_col, rolling_sum).drop(*totals)
