"""Queries for the momentum strategies."""

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs import momentum
from crestline.plans import luck, monthly, monthly_backtest, risk
from crestline.rules import VOL_ADJUSTED, MomentumRules
from crestline.sources.landed import load, get_dataset_path, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder

_BARS_DATASET = "daily_bars"
_SNAPSHOTS_DATASET = "company_snapshots"


def naive_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's top 20 index members by return from the 52-week low."""
    input_paths = get_dataset_paths(data_dir, "member_lines", "exchange_quotes")
    return momentum.list_by_rise_from_low(spark, *input_paths)


def vol_adjusted_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's top 30 index members by volatility-adjusted return from the low."""
    input_paths = get_dataset_paths(
        data_dir, "member_lines", "exchange_quotes", _BARS_DATASET
    )
    return momentum.list_by_rise_per_volatility(spark, *input_paths)


def monthly_rebalance_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trades for an equal-weight portfolio of the top 30 by 250-day return."""
    return momentum.rebalance_monthly(
        spark, get_dataset_path(data_dir, _BARS_DATASET), create_scratch_folder(spark)
    )


def monthly_rebalance_vol_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trades for the top 30 stocks by volatility-adjusted 250-day return."""
    bars_path = get_dataset_path(data_dir, _BARS_DATASET)
    return momentum.rebalance_monthly(
        spark, bars_path, create_scratch_folder(spark), rules=VOL_ADJUSTED
    )


def monthly_rebalance_split_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility-adjusted monthly trades using split-adjusted prices."""
    rules = MomentumRules(vol_adjusted=True, split_adjusted=True)
    return monthly.rebalance(load(spark, data_dir, _BARS_DATASET), rules)


def buffered_monthly_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trades, retaining each holding while it ranks in the top 45."""
    return monthly.buffered_rebalance(load(spark, data_dir, _BARS_DATASET))


def point_in_time_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each month's momentum portfolio using point-in-time index membership."""
    snapshots = load(spark, data_dir, _SNAPSHOTS_DATASET)
    return monthly.build_member_portfolios(
        load(spark, data_dir, _BARS_DATASET), snapshots
    )


def portfolio_industry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly portfolio's industry exposure relative to the index."""
    snapshots = load(spark, data_dir, _SNAPSHOTS_DATASET)
    return monthly.compute_industry_exposure(
        load(spark, data_dir, _BARS_DATASET), snapshots
    )


def industry_momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top three stocks by momentum per industry, with the industry mean."""
    return monthly.find_industry_leaders(
        load(spark, data_dir, _BARS_DATASET), load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def strategy_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the three strategies select each stock in each month."""
    return monthly.compute_consensus(
        load(spark, data_dir, _BARS_DATASET), load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def restated_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the monthly picks that change after new and corrected bars are merged."""
    return monthly.restatements(
        load(spark, data_dir, _BARS_DATASET), load(spark, data_dir, "bar_updates")
    )


def monthly_portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly return, turnover and growth for both portfolios and all scored stocks."""
    return monthly_backtest.compute_monthly_performance(
        load(spark, data_dir, _BARS_DATASET)
    )


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly strategies on return, volatility, drawdown and turnover."""
    return monthly_backtest.build_scorecard(
        monthly_portfolio_performance(spark, data_dir)
    )


def momentum_decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-month forward return for each decile of past return."""
    return monthly_backtest.compute_decile_returns(load(spark, data_dir, _BARS_DATASET))


def momentum_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rank correlation between momentum and one-month forward returns."""
    return monthly_backtest.rank_correlation(load(spark, data_dir, _BARS_DATASET))


def lookback_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative lookback periods and portfolio sizes."""
    return monthly_backtest.sweep_lookbacks(load(spark, data_dir, _BARS_DATASET))


def rebalance_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the naive portfolio's whole-share orders, costs and cash with 1,000,000 in capital."""
    return momentum.place_orders(
        spark, get_dataset_path(data_dir, _BARS_DATASET), create_scratch_folder(spark)
    )


def portfolio_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volatility and value at risk per portfolio, and beta and risk contribution per holding."""
    return risk.build_risk_report(load(spark, data_dir, _BARS_DATASET))


def approx_random_portfolio_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of random portfolios that each month's portfolios outperform."""
    return luck.compare_with_random_portfolios(load(spark, data_dir, _BARS_DATASET))
