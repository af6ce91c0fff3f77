"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs.weekly import run_data_tests
from crestline.plans import audits, feed_bars, membership, ranges
from crestline.sources.landed import load, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder


def declared_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten declared data tests on the snapshots and weekly list and return a summary."""
    input_paths = get_dataset_paths(data_dir, "company_snapshots", "list_entries")
    return run_data_tests(spark, *input_paths, create_scratch_folder(spark)).summary


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows and duplicate keys for each failed data test, for remediation."""
    input_paths = get_dataset_paths(data_dir, "company_snapshots", "list_entries")
    return run_data_tests(spark, *input_paths, create_scratch_folder(spark)).failures


def snapshot_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the provider's weekly price and high with the daily bars."""
    snapshots = load(spark, data_dir, "company_snapshots")
    return ranges.reconcile_with_bars(snapshots, load(spark, data_dir, "daily_bars"))


def stale_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are unchanged for three or more consecutive snapshots."""
    return membership.find_stale_prices(load(spark, data_dir, "company_snapshots"))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, incomplete or inconsistent daily bars, and price jumps without a split."""
    return audits.find_bar_issues(load(spark, data_dir, "daily_bars"))


def bar_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days to backfill in each stock's history."""
    return audits.missing_days(load(spark, data_dir, "daily_bars"))


def quote_spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed quotes that deviate more than 20% from the stock's previous close."""
    records = load(spark, data_dir, "quote_records")
    return audits.find_quote_spikes(records, load(spark, data_dir, "daily_bars"))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late, duplicate and out-of-order feed records per day."""
    return audits.profile_lateness(load(spark, data_dir, "quote_records"))


def feed_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bars derived from the quote feed with the stored bars."""
    records, bars = (
        load(spark, data_dir, name) for name in ("quote_records", "daily_bars")
    )
    return feed_bars.reconcile_feed_bars(records, bars)
