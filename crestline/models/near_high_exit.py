"""Logistic regression predicting which stocks will exit the near-high zone by next week."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    log,
    log1p,
    signum,
    try_divide,
    zeroifnull,
)

from crestline.functions import prices
from crestline.functions.money import decimal_literal, safe_divide
from crestline.plans.screen import filter_qualifying
from crestline.plans.weekly_backtest import with_next_week
from crestline.rules import NEAR_HIGH, ScreenRules

FEATURES = ["headroom", "headroom_in_swings", "last_move"]

_VOLATILITY_WEEKS = 12
# Prior weekly volatility, assumed for a stock without history and weighted as one observed week.
_DEFAULT_VOLATILITY = 0.03
# Larger weekly returns are mostly price entry errors and must not dominate a feature.
_MAX_ABS_RETURN = 0.2
_PROBABILITY_STEPS = 10_000


def _clip_return(log_return: Column) -> Column:
    return signum(log_return) * least(F.abs(log_return), lit(_MAX_ABS_RETURN))


def examples(snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Build point-in-time features and ``exited`` labels for qualifying rows with next-week data.

    ``headroom`` is how far the price can fall before it leaves the zone. ``headroom_in_swings`` is
    that distance in multiples of the stock's recent weekly volatility, log-scaled.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("updatedat")
    rolling_window = symbol_window.rowsBetween(1 - _VOLATILITY_WEEKS, 0)
    abs_return_sum = zeroifnull(F.sum(F.abs("move")).over(rolling_window))
    weekly_df = (
        with_next_week(snapshots)
        .withColumn(
            "move",
            _clip_return(log(safe_divide("ltp", lag("ltp").over(symbol_window)))),
        )
        .withColumn(
            "swing",
            (abs_return_sum + _DEFAULT_VOLATILITY)
            / (count("move").over(rolling_window) + 1),
        )
    )
    next_gap = col("next_yearlyhigh") - col("next_ltp")
    headroom = (rules.max_gap_percent - prices.gap_percent()) / 100
    return (
        filter_qualifying(weekly_df, rules)
        .filter((col("next_ltp") > 0) & isnotnull("next_yearlyhigh"))
        .select(
            "symbol",
            "updatedat",
            (
                next_gap * 100
                > col("next_ltp") * decimal_literal(rules.max_gap_percent)
            ).alias("exited"),
            headroom.alias("headroom"),
            log1p(headroom / col("swing")).alias("headroom_in_swings"),
            zeroifnull("move").alias("last_move"),
        )
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def fit(training_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model, or return None if the training data does not contain both classes."""
    if training_df.select("exited").distinct().count() < 2:
        return None
    labelled_df = _assemble_features(training_df).withColumn(
        "label", col("exited").cast("double")
    )
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled_df)


def score(model: LogisticRegressionModel | None, df: DataFrame) -> DataFrame:
    """Predict each example's ``exit_probability``, defaulting to 0.5 if there is no model."""
    probability = lit(0.5)
    if model is not None:
        df = model.transform(_assemble_features(df))
        probability = vector_to_array(col("probability"))[1]
    return df.select(
        "symbol", "updatedat", "exited", probability.alias("exit_probability")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the exit rate, Brier score and ROC AUC.

    AUC is computed over a fixed number of probability bins to avoid sorting the examples.
    """
    probability = col("exit_probability")
    exited = col("exited")
    bins = predictions.groupBy(
        floor(probability * _PROBABILITY_STEPS).alias("step")
    ).agg(
        count_if(exited).cast("double").alias("exits"),
        count_if(~exited).cast("double").alias("stays"),
        F.sum(F.pow(probability - exited.cast("double"), 2)).alias("squared_error"),
    )
    negatives_below = F.sum("stays").over(Window.orderBy("step")) - col("stays") / 2
    positives = F.sum("exits")
    negatives = F.sum("stays")
    return bins.withColumn("right_pairs", col("exits") * negatives_below).agg(
        zeroifnull(positives + negatives).cast("long").alias("examples"),
        try_divide(positives, positives + negatives).alias("exit_rate"),
        try_divide(F.sum("squared_error"), positives + negatives).alias("brier_score"),
        try_divide(F.sum("right_pairs"), positives * negatives).alias("area_under_roc"),
    )
