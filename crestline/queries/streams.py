"""Queries that run a streaming job over all landed data and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from crestline.sources.landed import get_dataset_path, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder
from crestline.streaming import alerts, cross_check, quotes, rollups, routing

_RECORDS_DATASET = "quote_records"


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each symbol."""
    return quotes.keep_latest_quotes(
        spark,
        get_dataset_path(data_dir, _RECORDS_DATASET),
        create_scratch_folder(spark),
    )


def stream_live_top_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stocks whose latest quote is closest to their 52-week high."""
    return quotes.keep_live_list(
        spark,
        get_dataset_path(data_dir, _RECORDS_DATASET),
        create_scratch_folder(spark),
    )


def stream_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and archive the feed's quotes."""
    return quotes.archive_quotes(
        spark,
        get_dataset_path(data_dir, _RECORDS_DATASET),
        create_scratch_folder(spark),
    )


def stream_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and ignored raw messages per sync."""
    messages_path = get_dataset_path(data_dir, "feed_messages")
    return routing.route_messages(spark, messages_path, create_scratch_folder(spark))


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday quotes into daily OHLC bars."""
    return rollups.build_daily_bars(
        spark,
        get_dataset_path(data_dir, _RECORDS_DATASET),
        create_scratch_folder(spark),
    )


def stream_industry_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of near-high quotes per industry over 30-minute sliding windows."""
    input_paths = get_dataset_paths(data_dir, _RECORDS_DATASET, "company_snapshots")
    return rollups.track_industry_breadth(
        spark, *input_paths, create_scratch_folder(spark)
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's quotes into sessions separated by halts and outages."""
    return rollups.track_sessions(
        spark,
        get_dataset_path(data_dir, _RECORDS_DATASET),
        create_scratch_folder(spark),
    )


def stream_near_high_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes at which a stock entered or exited the zone within 5% of its high."""
    records_path = get_dataset_path(data_dir, _RECORDS_DATASET)
    return alerts.alert_on_zone_crossings(
        spark, records_path, create_scratch_folder(spark)
    )


def stream_holding_exit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first quote per day at which a holding was more than 5% below its high."""
    input_paths = get_dataset_paths(data_dir, _RECORDS_DATASET, "list_entries")
    return alerts.alert_on_holding_exits(
        spark, *input_paths, create_scratch_folder(spark)
    )


def stream_provider_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join quote pages to exchange quotes from the same hour and flag price mismatches."""
    input_paths = get_dataset_paths(data_dir, "quote_pages", "exchange_quotes")
    return cross_check.cross_check_prices(
        spark, *input_paths, create_scratch_folder(spark)
    )
