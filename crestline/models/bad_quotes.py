"""Anomaly scoring for feed quotes.

Each quote is compared with its stock's pre-session reference price. The model learns the typical
drift from that price for each hour of the day, and each stock's volatility relative to the market.
Both are based on quantiles, so they are robust to bad quotes in the training data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    sqrt,
    when,
)

from crestline.functions.dates import time_slot, utc_date
from crestline.functions.money import safe_divide
from crestline.operators.skew import broadcast_or_salted_join
from crestline.plans.audits import with_previous_close
from crestline.sources.records import filter_not_null

# A quote at this multiple of the normal drift scores 0.5, the cutoff for flagging it as suspect.
OUTLIER_DRIFT_THRESHOLD = 10.0

_NORMAL_QUANTILE = 0.9
_QUANTILE_ACCURACY = 200
# Tick size and bid-ask spread cause this much drift even at the open.
_MIN_DRIFT = 0.002
# Fallback drift for hours of the day missing from the training data.
_DEFAULT_DRIFT = 0.03
# A stock's own volatility has the same weight as the market prior after this many training days.
_PRIOR_DAYS = 3

_SYMBOL_DAY_KEYS = ["symbol", "quote_date"]


def get_scorable_quotes(records: DataFrame) -> DataFrame:
    """Return records with a non-null symbol, timestamp and price, adding ``quote_date``."""
    return filter_not_null(records, "symbol", "quoted_at", "ltp").select(
        "record_id",
        "symbol",
        "quoted_at",
        "ltp",
        utc_date("quoted_at").alias("quote_date"),
    )


def compute_expected_prices(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the quote ``count`` and two reference prices per symbol and quote date.

    ``by_close`` is the previous close and ``by_feed`` the median price on the previous quote date,
    both adjusted for a split on the day. If both are missing, the current day's median is used.
    """
    median = percentile_approx(
        when(col("ltp") > 0, col("ltp")), 0.5, _QUANTILE_ACCURACY
    )
    daily_stats = quotes.groupBy(_SYMBOL_DAY_KEYS).agg(
        count("*").alias("count"), median.alias("median")
    )
    splits = (
        bars.filter(col("split_ratio") > 0)
        .select("symbol", col("trade_date").alias("quote_date"), "split_ratio")
        .distinct()
    )
    symbol_window = Window.partitionBy("symbol").orderBy("quote_date")
    split_ratio = coalesce("split_ratio", lit(1))
    by_close = safe_divide("close_price", split_ratio)
    by_feed = safe_divide("previous_median", split_ratio)
    return (
        with_previous_close(daily_stats, bars)
        .withColumn("previous_median", lag("median").over(symbol_window))
        .join(splits, _SYMBOL_DAY_KEYS, "left")
        .select(
            *_SYMBOL_DAY_KEYS,
            "count",
            coalesce(by_close, by_feed, "median").alias("by_close"),
            coalesce(by_feed, by_close, "median").alias("by_feed"),
        )
    )


def measure(quotes: DataFrame, expected_prices: DataFrame) -> DataFrame:
    """Deduplicate quotes and add ``expected_price`` and ``drift``, the absolute log deviation.

    The closer reference price is used so that one bad close does not flag an entire session.
    """
    close_drift, feed_drift = (
        F.abs(log(safe_divide("ltp", name))) for name in ("by_close", "by_feed")
    )
    closest_price = when(feed_drift < close_drift, col("by_feed")).otherwise(
        col("by_close")
    )
    return broadcast_or_salted_join(
        quotes.distinct(), expected_prices, _SYMBOL_DAY_KEYS, counts=expected_prices
    ).withColumns(
        {
            "hour": pmod(time_slot("quoted_at", 60), 24),
            "expected_price": closest_price,
            "drift": least(close_drift, feed_drift),
        }
    )


def fit_hourly_drift(training_df: DataFrame) -> DataFrame:
    """Estimate the market-wide ``normal_drift`` per UTC ``hour`` (at most 24 rows)."""
    normal_drift = percentile_approx("drift", _NORMAL_QUANTILE, _QUANTILE_ACCURACY)
    by_hour = filter_not_null(training_df, "drift").groupBy("hour")
    return by_hour.agg(greatest(normal_drift, lit(_MIN_DRIFT)).alias("normal_drift"))


def fit_relative_volatility(
    training_df: DataFrame, hourly_drift: DataFrame
) -> DataFrame:
    """Estimate per-stock relative volatility (``liveliness``), shrunk to 1 for short histories."""
    relative_drift = col("drift") / col("normal_drift")
    daily_drift = (
        filter_not_null(training_df, "drift")
        .join(broadcast(hourly_drift), "hour")
        .groupBy("symbol", "quote_date")
        .agg(
            percentile_approx(
                relative_drift, _NORMAL_QUANTILE, _QUANTILE_ACCURACY
            ).alias("day")
        )
    )
    sum_of_squares = F.sum(F.pow(least("day", lit(OUTLIER_DRIFT_THRESHOLD)), 2))
    relative_volatility = sqrt(
        (sum_of_squares + _PRIOR_DAYS) / (count("*") + _PRIOR_DAYS)
    )
    return daily_drift.groupBy("symbol").agg(relative_volatility.alias("liveliness"))


def score(
    quotes: DataFrame,
    expected_prices: DataFrame,
    hourly_drift: DataFrame,
    symbol_volatility: DataFrame,
) -> DataFrame:
    """Compute each quote's ``bad_score``, from 0 (expected price) to 1 (non-positive price)."""
    expected_drift = coalesce("normal_drift", lit(_DEFAULT_DRIFT)) * coalesce(
        "liveliness", lit(1.0)
    )
    bad_score = coalesce(
        col("drift") / (col("drift") + OUTLIER_DRIFT_THRESHOLD * expected_drift),
        lit(1.0),
    )
    return (
        measure(quotes, expected_prices.join(symbol_volatility, "symbol", "left"))
        .join(broadcast(hourly_drift), "hour", "left")
        .select(
            "record_id",
            "symbol",
            "quoted_at",
            "ltp",
            "expected_price",
            bad_score.alias("bad_score"),
            (bad_score > 0.5).alias("is_suspect"),
        )
    )
