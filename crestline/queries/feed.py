"""Batch queries over the quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from crestline.functions.labels import QUOTE_PAGE_BASE_URL
from crestline.jobs import feed
from crestline.plans import sketches
from crestline.sources.feed import parse_messages
from crestline.sources.landed import load, get_dataset_path, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder


def quote_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export JSON quote records from each run's member list and quote pages."""
    input_paths = get_dataset_paths(data_dir, "member_lines", "quote_pages")
    return feed.export_feed(spark, *input_paths, create_scratch_folder(spark))


def quote_feed_run_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, bookmark and final STATE message of each weekly export."""
    input_paths = get_dataset_paths(data_dir, "member_lines", "quote_pages")
    return feed.run_extractor(
        spark, *input_paths, QUOTE_PAGE_BASE_URL, create_scratch_folder(spark)
    )


def feed_record_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw feed messages against the record schema, returning one row per violation."""
    messages = parse_messages(load(spark, data_dir, "feed_messages"))
    return messages.select(
        "message_id", "sync_id", explode("violations").alias("violation")
    )


def quote_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid feed records and return the current quote for each symbol."""
    return feed.load_feed(
        spark, get_dataset_path(data_dir, "feed_messages"), create_scratch_folder(spark)
    )


def quote_feed_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily incremental syncs of records newer than the bookmark and return the sync log."""
    return feed.sync_records(
        spark, get_dataset_path(data_dir, "quote_records"), create_scratch_folder(spark)
    )


def feed_to_weekly_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly snapshots and rankings from raw feed messages and return each week's top 20."""
    messages_path = get_dataset_path(data_dir, "feed_messages")
    return feed.build_lists_from_feed(
        spark, messages_path, create_scratch_folder(spark)
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the quotes' gap to the high, to calibrate the 5% threshold."""
    return sketches.gap_quantiles(load(spark, data_dir, "quote_records"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of quoted and near-high symbols per day, week and month."""
    return sketches.active_symbols(load(spark, data_dir, "quote_records"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent symbols in each day's feed."""
    return sketches.busiest_symbols(load(spark, data_dir, "quote_records"))
