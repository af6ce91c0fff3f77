"""Trailing twelve-month daily returns as one row per symbol, for linear algebra on executors.

A row holds at most 366 returns. ``ages`` gives each return's offset in days before the latest bar.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    date_add,
    datediff,
    log,
    size,
    zip_with,
)

from crestline.functions.columns import evaluate_once
from crestline.operators.merge import collect_histories
from crestline.plans.bars import filter_trailing_year

MAX_SERIES_DAYS = 366

# Variance this small relative to the mean square is floating-point noise: the series is constant.
_CONSTANT_SERIES_TOLERANCE = 1e-12


def build_return_series(bars: DataFrame, min_returns: int) -> DataFrame:
    """Build ``symbol, as_of, ages, returns`` rows, skipping short or constant log-return series."""
    close = col("close_price").cast("double").alias("close")
    age = datediff("as_of", "trade_date").cast("short").alias("age")
    histories = collect_histories(
        filter_trailing_year(bars).select("symbol", "trade_date", age, close)
    )
    history = col("history")
    return_count = size("history") - 1
    prev_bars = F.slice(history, 1, return_count)
    curr_bars = F.slice(history, 2, return_count)
    returns = zip_with(
        curr_bars["close"], prev_bars["close"], lambda curr, prev: log(curr / prev)
    )
    series = histories.filter(return_count >= min_returns).select(
        "symbol",
        date_add(history[0]["trade_date"], history[0]["age"]).alias("as_of"),
        curr_bars["age"].alias("ages"),
        evaluate_once(returns).alias("returns"),
    )
    return series.filter(array_min("returns") < array_max("returns"))


def to_dense_returns(ages: pa.Array, returns: pa.Array) -> np.ndarray:
    """Build a matrix with one row per series and one column per age; missing returns are NaN."""
    matrix = np.full((len(ages), MAX_SERIES_DAYS), np.nan)
    row_indices = np.repeat(np.arange(len(ages)), pc.list_value_length(ages).to_numpy())
    matrix[row_indices, pc.list_flatten(ages).to_numpy()] = pc.list_flatten(
        returns
    ).to_numpy()
    return matrix


def to_unit_vectors(ages: pa.Array, returns: pa.Array) -> np.ndarray:
    """Mean-centre each series, fill missing returns with zero and normalise to unit length."""
    matrix = to_dense_returns(ages, returns)
    centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def correlate(
    left: np.ndarray,
    right: np.ndarray,
    dot: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlapping day counts and Pearson correlations over those days (NaN if undefined).

    Pass ``numpy.inner`` as ``dot`` for all pairs of rows, or ``numpy.vecdot`` for row-wise pairs.
    """
    day_mask = ~(np.isnan(left).all(axis=0) | np.isnan(right).all(axis=0))
    x = np.nan_to_num(left[:, day_mask])
    y = np.nan_to_num(right[:, day_mask])
    has_x = 1.0 - np.isnan(left[:, day_mask])
    has_y = 1.0 - np.isnan(right[:, day_mask])
    overlap_days = dot(has_x, has_y)
    sum_x = dot(x, has_y)
    sum_y = dot(has_x, y)
    squares_x = overlap_days * dot(x * x, has_y)
    squares_y = overlap_days * dot(has_x, y * y)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    has_variance = (scaled_var_x > _CONSTANT_SERIES_TOLERANCE * squares_x) & (
        scaled_var_y > _CONSTANT_SERIES_TOLERANCE * squares_y
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    return overlap_days, np.clip(
        (overlap_days * dot(x, y) - sum_x * sum_y) / denominator, -1, 1
    )
