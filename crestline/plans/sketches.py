"""Market-wide summaries from mergeable sketches, whose size is independent of the input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from crestline.functions.columns import explode_literals
from crestline.functions.dates import utc_date
from crestline.operators.calendar import join_calendar
from crestline.plans.bars import get_closes
from crestline.plans.momentum import trailing_return
from crestline.rules import NAIVE
from crestline.sources.records import (
    record_gap_percent,
    filter_not_null,
    is_near_high,
    filter_positive_quotes,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.1% of the rows.
TRACKED_SYMBOLS = 3_000

_STRENGTH_BITS = 7


def estimate_momentum_percentiles(
    bars: DataFrame, lookback: int = NAIVE.lookback
) -> DataFrame:
    """Estimate each stock's daily momentum percentile (``strength``, inclusive) to within 0.01."""
    num_buckets = 2**_STRENGTH_BITS
    scores = get_closes(bars).select(
        "trade_date", "symbol", trailing_return(lookback).alias("momentum")
    )
    scores = filter_not_null(scores, "momentum")
    levels = lit([bucket / num_buckets for bucket in range(1, num_buckets)])
    cut_points = scores.groupBy("trade_date").agg(
        percentile_approx("momentum", levels, QUANTILE_ACCURACY).alias("cuts")
    )
    # A binary search counts the day's cut points at or below the stock's momentum.
    bucketed = join_calendar(scores, cut_points, "trade_date").withColumn(
        "passed", lit(0)
    )
    for bit in reversed(range(_STRENGTH_BITS)):
        probe_index = col("passed") + 2**bit
        meets_cut_point = element_at("cuts", probe_index) <= col("momentum")
        bucketed = bucketed.withColumn(
            "passed", when(meets_cut_point, probe_index).otherwise(col("passed"))
        )
    return bucketed.select(
        *scores.columns, ((col("passed") + 0.5) / num_buckets).alias("strength")
    )


def gap_quantiles(
    records: DataFrame, levels: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate daily percentiles of the quotes' percentage gap to the high."""
    quotes = filter_positive_quotes(records).select(
        "record_id",
        utc_date("quoted_at").alias("quote_date"),
        record_gap_percent().alias("gap"),
    )
    estimates = percentile_approx(
        "gap", [level / 100 for level in levels], QUANTILE_ACCURACY
    )
    return (
        quotes.distinct()
        .groupBy("quote_date")
        .agg(count("*").alias("quote_count"), estimates.alias("gap_percent"))
        .withColumn("percent_level", lit(list(levels)))
        .select(
            "quote_date",
            "quote_count",
            inline(arrays_zip("percent_level", "gap_percent")),
        )
        .select("quote_date", "percent_level", "quote_count", "gap_percent")
    )


def active_symbols(records: DataFrame) -> DataFrame:
    """Estimate distinct counts of quoted symbols and near-high symbols per day, week and month.

    Daily HyperLogLog sketches are built once, then merged for the weekly and monthly estimates.
    """
    symbol_hash = xxhash64("symbol")
    daily_sketches = (
        filter_positive_quotes(records)
        .groupBy(utc_date("quoted_at").alias("day"))
        .agg(
            hll_sketch_agg(symbol_hash, HLL_PRECISION).alias("symbol"),
            hll_sketch_agg(when(is_near_high(), symbol_hash), HLL_PRECISION).alias(
                "near"
            ),
        )
    )
    rollup_grains = ("week", "month")
    period_starts = (
        when(col("grain") == grain, trunc("day", grain)) for grain in rollup_grains
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("symbol", "near")
    )
    return (
        daily_sketches.withColumn("grain", explode_literals(["day", *rollup_grains]))
        .groupBy("grain", coalesce(*period_starts, "day").alias("period_start"))
        .agg(*estimates)
    )


def busiest_symbols(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every symbol that accounts for at least ``min_share`` of a day's feed rows.

    False positives are possible, but none has a share below half of ``min_share``.
    """
    if min_share < 0.005:
        raise ValueError("the sketch cannot tell apart shares below 0.5%")
    share_threshold = 0.75 * min_share
    frequent_symbols = call_function(
        "approx_top_k", col("symbol"), lit(int(2 / min_share)), lit(TRACKED_SYMBOLS)
    )
    return (
        filter_not_null(records, "symbol")
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(frequent_symbols.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "received_date",
            inline("frequent").alias("symbol", "row_estimate"),
            "total_rows",
        )
        .filter(col("row_estimate") >= share_threshold * col("total_rows"))
    )
