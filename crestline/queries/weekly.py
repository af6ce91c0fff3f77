"""Queries for the weekly near-high strategies."""

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs import ten_stock, weekly
from crestline.plans import ranges, screen, weekly_backtest
from crestline.plans.snapshot import deduplicate_prices
from crestline.plans.ten_stock import latest_signals
from crestline.plans.weekly_list import build_current_list, get_list_signals
from crestline.sources.landed import load, get_dataset_path, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder

_SNAPSHOTS_DATASET = "company_snapshots"


def rank_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each date's eligible stocks by distance from their 52-week high."""
    snapshots_path = get_dataset_path(data_dir, _SNAPSHOTS_DATASET)
    return weekly.update_rank_history(
        spark, snapshots_path, create_scratch_folder(spark)
    )


def ranked_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rank history, newest first, as the temp view ``ranked_history`` and query it."""
    snapshots = deduplicate_prices(load(spark, data_dir, _SNAPSHOTS_DATASET), "company")
    screen.ranked_history(snapshots).createOrReplaceTempView("ranked_history")
    return spark.sql("SELECT * FROM ranked_history")


def percent_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ranks by percentage gap and by absolute price gap to the high."""
    return screen.rank_by_percent_gap(
        deduplicate_prices(load(spark, data_dir, _SNAPSHOTS_DATASET))
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's week-over-week rank change."""
    return screen.compute_rank_changes(
        deduplicate_prices(load(spark, data_dir, _SNAPSHOTS_DATASET))
    )


def industry_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly fraction of near-high stocks per industry and for the whole index."""
    snapshots = deduplicate_prices(
        load(spark, data_dir, _SNAPSHOTS_DATASET), "industry"
    )
    return screen.compute_industry_breadth(snapshots)


def near_high_screen_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekend's top 20 from daily bars, without a quote provider."""
    return ranges.screen_from_bars(load(spark, data_dir, "daily_bars"))


def weekly_list_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stocks to buy on the initial load of the weekly list."""
    snapshots_path = get_dataset_path(data_dir, _SNAPSHOTS_DATASET)
    return weekly.update_weekly_list(
        spark, snapshots_path, create_scratch_folder(spark)
    )


def weekly_list_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly list after applying the next run's sell and buy signals."""
    snapshots_path, entries_path = get_dataset_paths(
        data_dir, _SNAPSHOTS_DATASET, "list_entries"
    )
    return weekly.update_weekly_list(
        spark, snapshots_path, create_scratch_folder(spark), entries_path
    )


def weekly_list_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sell and buy signals that the next run would merge into the stored list."""
    snapshots = deduplicate_prices(load(spark, data_dir, _SNAPSHOTS_DATASET), "company")
    return get_list_signals(
        load(spark, data_dir, "list_entries"), build_current_list(snapshots)
    )


def weekly_list_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weekly list by replaying every archived week."""
    snapshots_path = get_dataset_path(data_dir, _SNAPSHOTS_DATASET)
    return weekly.replay_weekly_list(
        spark, snapshots_path, create_scratch_folder(spark)
    )


def weekend_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekend job on every week's raw downloads and return the weekly list."""
    input_paths = get_dataset_paths(data_dir, "member_lines", "quote_pages")
    return weekly.run_weekend(spark, *input_paths, create_scratch_folder(spark))


def list_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the weekly list with one version per entry."""
    entries_path = get_dataset_path(data_dir, "list_entries")
    return weekly.track_list_entries(spark, entries_path, create_scratch_folder(spark))


def list_history_with_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the weekly list that includes buy-to-sell transitions."""
    return weekly.track_list_flips(
        spark,
        get_dataset_path(data_dir, _SNAPSHOTS_DATASET),
        create_scratch_folder(spark),
    )


def weekly_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the buys, holds and sells needed to track each weekly snapshot's top 20."""
    return weekly_backtest.compute_weekly_changes(
        load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def holding_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and return of each holding period in the weekly top 20."""
    return weekly_backtest.compute_round_trips(
        load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def weekly_list_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly and compounded returns of the top 20 with those of the index."""
    return weekly_backtest.compute_weekly_performance(
        load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def screen_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative list sizes, gap thresholds and sort orders."""
    return weekly_backtest.sweep_screen_parameters(
        load(spark, data_dir, _SNAPSHOTS_DATASET)
    )


def retain_and_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ten-stock strategy's signals for the latest snapshot."""
    snapshots_path, signal_log_path = get_dataset_paths(
        data_dir, _SNAPSHOTS_DATASET, "signal_log"
    )
    return ten_stock.update_signals(
        spark, snapshots_path, create_scratch_folder(spark), signal_log_path
    )


def retain_and_top_up_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ten-stock strategy's signals for every archived week."""
    return ten_stock.replay_signals(
        spark,
        get_dataset_path(data_dir, _SNAPSHOTS_DATASET),
        create_scratch_folder(spark),
    )


def weekend_ten_stock_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the ten-stock strategy's signals from every week's raw downloads."""
    members_path, pages_path, signal_log_path = get_dataset_paths(
        data_dir, "member_lines", "quote_pages", "signal_log"
    )
    return ten_stock.run_ten_stock_weekend(
        spark, members_path, pages_path, create_scratch_folder(spark), signal_log_path
    )


def latest_signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged signals with display labels and prices as monetary values."""
    return latest_signals(load(spark, data_dir, "signal_log"))


def database_open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both weekly strategies' open positions from a database and value them at latest prices."""
    datasets = ("company_snapshots", "list_entries", "signal_log")
    snapshots_path, entries_path, signal_log_path = get_dataset_paths(
        data_dir, *datasets
    )
    return weekly.value_open_positions(
        spark, snapshots_path, entries=entries_path, signals=signal_log_path
    )
