"""Jobs that fit a model, persist it, and score with the persisted model."""

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crestline.jobs.warehouse import Warehouse
from crestline.models import bad_quotes, factors, forward_return, near_high_exit, styles
from crestline.operators.calendar import filter_date_range, collect_distinct_dates
from crestline.plans.monthly import monthly_scores
from crestline.plans.return_series import build_return_series
from crestline.rules import NAIVE, NEAR_HIGH, MomentumRules, ScreenRules
from crestline.sources import schemas
from crestline.sources.landed import read_landed
from crestline.storage.scratch import materialize


def learn_near_high_exits(
    spark: SparkSession,
    snapshots: str,
    output: str,
    held_out_weeks: int = 12,
    rules: ScreenRules = NEAR_HIGH,
) -> DataFrame:
    """Train with the latest weeks held out, then store holdout scores and evaluation metrics."""
    if held_out_weeks < 1:
        raise ValueError("held_out_weeks must be at least 1")
    warehouse = Warehouse(spark, output)
    archive = read_landed(spark, snapshots, schemas.COMPANY_SNAPSHOTS)
    examples = materialize(near_high_exit.examples(archive, rules))
    is_holdout = col("updatedat").isin(
        collect_distinct_dates(examples, "updatedat")[-held_out_weeks:]
    )

    model = near_high_exit.fit(examples.filter(~is_holdout))
    model_path = None
    if model is not None:
        model_path = f"{warehouse.location}/exit_models/{uuid4().hex}"
        model.save(model_path)
        model = LogisticRegressionModel.load(model_path)

    warehouse["exit_scores"].replace(
        near_high_exit.score(model, examples.filter(is_holdout))
    )
    scored = warehouse["exit_scores"].read()
    metrics = near_high_exit.quality(scored).withColumn(
        "model", lit(model_path).cast("string")
    )
    warehouse["exit_model_quality"].replace(metrics)
    return scored


def learn_forward_returns(
    spark: SparkSession, bars: str, output: str, lookback: int = NAIVE.lookback
) -> DataFrame:
    """Fit and store a walk-forward regression for each month, and predict that month's returns."""
    history = read_landed(spark, bars, schemas.DAILY_BARS)
    scores = materialize(monthly_scores(history, MomentumRules(lookback=lookback)))
    coefficients = Warehouse(spark, output)["return_coefficients"]
    coefficients.replace(forward_return.fit(scores))
    return forward_return.predict(coefficients.read(), scores)


def learn_styles(
    spark: SparkSession, bars: str, output: str, style_count: int = 5
) -> DataFrame:
    """Store the style centroids with their feature scaling, and assign each stock to a cluster."""
    features = materialize(
        styles.features(read_landed(spark, bars, schemas.DAILY_BARS))
    )
    centroids = Warehouse(spark, output)["style_centres"]
    centroids.replace(styles.fit(features, style_count))
    return styles.assign(centroids.read(), features)


def learn_factors(
    spark: SparkSession,
    bars: str,
    output: str,
    factor_count: int = 3,
    min_returns: int = 120,
) -> DataFrame:
    """Store the common return factors by date, and compute each stock's factor loadings."""
    returns = materialize(
        build_return_series(read_landed(spark, bars, schemas.DAILY_BARS), min_returns)
    )
    factor_table = Warehouse(spark, output)["factor_values"]
    factor_table.replace(factors.fit(returns, factor_count))
    return factors.compute_loadings(factor_table.read(), returns)


def learn_bad_quotes(
    spark: SparkSession,
    records: str,
    bars: str,
    output: str,
    train_through: date | None = None,
) -> DataFrame:
    """Fit and store market-wide and per-symbol baselines, and score every quote for anomalies.

    The model is trained on all dates, or only on those up to ``train_through`` if it is set.
    """
    warehouse = Warehouse(spark, output)
    drift_table = warehouse["normal_drift_by_hour"]
    volatility_table = warehouse["liveliness_by_symbol"]
    quotes = bad_quotes.get_scorable_quotes(
        read_landed(spark, records, schemas.QUOTE_RECORDS)
    )
    history = read_landed(spark, bars, schemas.DAILY_BARS)
    expected_prices = materialize(bad_quotes.compute_expected_prices(quotes, history))

    training_quotes = filter_date_range(quotes, "quote_date", through=train_through)
    drifts = bad_quotes.measure(training_quotes, expected_prices).select(
        "symbol", "quote_date", "hour", "drift"
    )
    training_data = materialize(drifts)
    drift_table.replace(bad_quotes.fit_hourly_drift(training_data))
    volatility_table.replace(
        bad_quotes.fit_relative_volatility(training_data, drift_table.read())
    )
    return bad_quotes.score(
        quotes, expected_prices, drift_table.read(), volatility_table.read()
    )
