"""Queries that fit a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs import learning
from crestline.sources.landed import get_dataset_path, get_dataset_paths
from crestline.storage.scratch import create_scratch_folder


def learned_near_high_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each near-high stock's next-week zone exit probability for the latest 12 weeks."""
    snapshots_path = get_dataset_path(data_dir, "company_snapshots")
    return learning.learn_near_high_exits(
        spark, snapshots_path, create_scratch_folder(spark)
    )


def learned_forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's one-month forward return from earlier months."""
    bars_path = get_dataset_path(data_dir, "daily_bars")
    return learning.learn_forward_returns(
        spark, bars_path, create_scratch_folder(spark)
    )


def learned_stock_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into five styles by return, volatility and distance from their high."""
    return learning.learn_styles(
        spark, get_dataset_path(data_dir, "daily_bars"), create_scratch_folder(spark)
    )


def learned_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's loadings on the top three common factors of daily returns."""
    return learning.learn_factors(
        spark, get_dataset_path(data_dir, "daily_bars"), create_scratch_folder(spark)
    )


def learned_bad_quote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed quote an anomaly score from 0 to 1, relative to its stock's baseline."""
    input_paths = get_dataset_paths(data_dir, "quote_records", "daily_bars")
    return learning.learn_bad_quotes(spark, *input_paths, create_scratch_folder(spark))
