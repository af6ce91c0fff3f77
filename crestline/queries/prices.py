"""Queries over the daily price history."""

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs.momentum import (
    build_scores,
    clean_prices,
    merge_bar_updates,
    refresh_scores,
)
from crestline.plans import bars, breakouts, drawdowns, momentum, ranges, sketches
from crestline.plans.comovement import find_comoving_groups
from crestline.plans.correlated_pairs import find_correlated_pairs
from crestline.sources.landed import load, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder

_BARS_DATASET = "daily_bars"


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected bars into the price history and return the result."""
    history_path, updates_path = get_dataset_paths(
        data_dir, _BARS_DATASET, "bar_updates"
    )
    return merge_bar_updates(
        spark, updates_path, create_scratch_folder(spark), history_path
    )


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices for stock splits."""
    return bars.adjust_for_splits(load(spark, data_dir, _BARS_DATASET))


def rebalance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive monthly and weekly run dates from the trading calendar."""
    return bars.build_run_calendar(load(spark, data_dir, _BARS_DATASET))


def daily_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's close-to-close log returns."""
    return bars.log_returns(load(spark, data_dir, _BARS_DATASET))


def annual_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualised volatility over the trailing year."""
    return bars.trailing_volatility(load(spark, data_dir, _BARS_DATASET))


def snapshot_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive weekend snapshots of last price, day high and 52-week range from daily bars."""
    return ranges.weekend_snapshots(load(spark, data_dir, _BARS_DATASET))


def daily_52_week_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 52-week range per trading day, flagging new highs and lows."""
    return ranges.daily_ranges(load(spark, data_dir, _BARS_DATASET))


def market_breadth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners, new highs and new lows per day."""
    return ranges.compute_market_breadth(load(spark, data_dir, _BARS_DATASET))


def symbol_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery."""
    return drawdowns.worst_drawdowns(load(spark, data_dir, _BARS_DATASET))


def daily_momentum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 250-day return, volatility and their ratio per trading day."""
    return momentum.daily_scores(load(spark, data_dir, _BARS_DATASET))


def momentum_scores_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily scores table, then refresh it with new and corrected bars."""
    history_path, updates_path = get_dataset_paths(
        data_dir, _BARS_DATASET, "bar_updates"
    )
    output_dir = create_scratch_folder(spark)
    build_scores(spark, history_path, output_dir)
    return refresh_scores(spark, history_path, updates_path, output_dir)


def approx_momentum_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's daily cross-sectional momentum percentile."""
    return sketches.estimate_momentum_percentiles(load(spark, data_dir, _BARS_DATASET))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of current members with strongly correlated returns, per industry."""
    return find_comoving_groups(
        load(spark, data_dir, _BARS_DATASET), load(spark, data_dir, "company_snapshots")
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock pairs with strongly correlated daily returns market-wide. A few may be missed."""
    return find_correlated_pairs(load(spark, data_dir, _BARS_DATASET))


def clean_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's corrected, despiked and split-adjusted close per trading day."""
    input_paths = get_dataset_paths(
        data_dir, _BARS_DATASET, "bar_updates", "quote_records"
    )
    return clean_prices(spark, *input_paths, create_scratch_folder(spark))


def new_high_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock and market returns over the week, month and quarter after a breakout."""
    return breakouts.run_event_study(load(spark, data_dir, _BARS_DATASET))
