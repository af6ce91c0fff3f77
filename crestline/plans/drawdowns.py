"""Maximum drawdowns of stocks from their running peaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from crestline.functions.money import ratio_sort_key, safe_divide
from crestline.plans.bars import bar_window, clean_bars

# Ratios within this floating-point tolerance of the minimum are compared again as exact fractions.
_FLOAT_TOLERANCE_FACTOR = 1 + 1e-12


def worst_drawdowns(bars: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and recovery date, breaking ties by earliest trough."""
    close = col("close_price")
    trade_date = col("trade_date")
    symbol_window = Window.partitionBy("symbol")
    running_window = bar_window().rowsBetween(Window.unboundedPreceding, 0)
    is_trough_candidate = (close < col("peak")) & (
        col("kept") <= col("least_kept") * _FLOAT_TOLERANCE_FACTOR
    )
    drawdown = struct(
        ratio_sort_key(close, "peak"), "trade_date", "peak_date", "peak", "kept"
    )
    peaks_and_troughs = (
        clean_bars(bars, close)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn(
            "peak_date",
            F.max(when(close == col("peak"), trade_date)).over(running_window),
        )
        .withColumn("kept", safe_divide(close, "peak"))
        .withColumn("least_kept", F.min("kept").over(symbol_window))
        .filter(is_trough_candidate | (close == col("peak")))
        .withColumn(
            "trough", F.min(when(is_trough_candidate, drawdown)).over(symbol_window)
        )
    )
    is_recovered = (trade_date > col("trough.trade_date")) & (
        close >= col("trough.peak")
    )
    return peaks_and_troughs.groupBy("symbol").agg(
        zeroifnull(1 - F.max("trough.kept")).alias("max_drawdown"),
        F.max("trough.peak_date").alias("peak_date"),
        F.max("trough.trade_date").alias("trough_date"),
        F.min(when(is_recovered, trade_date)).alias("recovery_date"),
    )
