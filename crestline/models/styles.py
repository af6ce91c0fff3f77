"""Stock styles: k-means clustering on return, volatility and distance from the high."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
)

from crestline.plans.bars import annualise, get_closes, log_return, filter_trailing_year

FEATURES = ("year_return", "volatility", "below_high")

_SEED = 52


def features(bars: DataFrame, min_bars: int = 120) -> DataFrame:
    """Compute ``FEATURES`` for each stock with at least ``min_bars`` bars in the trailing year."""
    first_close = min_by("close", "trade_date")
    last_close = max_by("close", "trade_date")
    return (
        get_closes(filter_trailing_year(bars))
        .withColumn("log_return", log_return())
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            (last_close / first_close - 1).alias("year_return"),
            annualise(stddev_samp("log_return")).alias("volatility"),
            (1 - last_close / F.max("close")).alias("below_high"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]


def fit(features_df: DataFrame, num_styles: int = 5) -> DataFrame:
    """Fit k-means and return each ``style`` with its standardised ``centre`` and scaling stats."""
    means, stddevs, row_count = features_df.agg(
        array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES)), count("*")
    ).first()
    centres = []
    if row_count:
        feature_vector = array_to_vector(array(*_standardise_features(means, stddevs)))
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=num_styles, seed=_SEED, maxIter=100, tol=1e-3, solver="row")
        centres = kmeans.fit(
            features_df.select(feature_vector.alias("features"))
        ).clusterCenters()
    centres_array = array(*map(lit, centres)).cast("array<array<double>>")
    return features_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(centres_array).alias("style", "centre"),
        lit(means).cast("array<double>").alias("means"),
        lit(stddevs).cast("array<double>").alias("deviations"),
    )


def assign(centres: DataFrame, features_df: DataFrame) -> DataFrame:
    """Label each stock with the ``style`` of the nearest cluster centre."""
    candidates = []
    for cluster in centres.collect():
        coordinate_pairs = zip(
            _standardise_features(cluster.means, cluster.deviations), cluster.centre
        )
        distance = sum(
            F.pow(feature - centre, 2) for feature, centre in coordinate_pairs
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster.style).alias("style"))
        )
    nearest = array_min(
        array(*candidates).cast("array<struct<distance: double, style: int>>")
    )
    return features_df.withColumn("style", nearest["style"])
