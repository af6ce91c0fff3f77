"""Walk-forward regression of next month's return on momentum and volatility.

Least squares needs only sums of products. These are aggregated per month and then summed
cumulatively, so all monthly models are fitted in a single pass over the scores.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crestline.operators.calendar import join_calendar

_TERMS = {"m": "momentum", "v": "volatility", "y": "forward_return"}
# A variance or determinant below this relative size is floating-point noise: the fit is not unique.
_SINGULARITY_TOLERANCE = 1e-12


def _comoment(pair: str) -> Column:
    return col(pair) - col(pair[0]) * col(pair[1]) / col("training_rows")


def fit(scores: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit coefficients for each rebalance date, training on strictly earlier dates.

    Dates with too few training examples or no unique solution are omitted.
    """
    sums = {"training_rows": count("*")}
    sums |= {term: F.sum(name) for term, name in _TERMS.items()}
    for a, b in combinations_with_replacement(_TERMS, 2):
        sums[a + b] = F.sum(col(_TERMS[a]) * col(_TERMS[b]))
    preceding_window = Window.orderBy("rebalance_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_sums = (
        scores.groupBy("rebalance_date")
        .agg(
            *(
                F.sum(monthly_sum).over(preceding_window).alias(name)
                for name, monthly_sum in sums.items()
            )
        )
        .filter(col("training_rows") >= min_examples)
    )

    mm, mv, vv, my, vy = map(_comoment, ("mm", "mv", "vv", "my", "vy"))
    determinant = mm * vv - mv * mv
    is_nonsingular = (
        (mm > _SINGULARITY_TOLERANCE * col("mm"))
        & (vv > _SINGULARITY_TOLERANCE * col("vv"))
        & (determinant > _SINGULARITY_TOLERANCE * mm * vv)
    )
    slopes = {
        "momentum_slope": (my * vv - vy * mv) / determinant,
        "volatility_slope": (vy * mm - my * mv) / determinant,
    }
    feature_contribution = col("momentum_slope") * col("m") + col(
        "volatility_slope"
    ) * col("v")
    intercept = (col("y") - feature_contribution) / col("training_rows")
    return (
        cumulative_sums.filter(is_nonsingular)
        .withColumns(slopes)
        .select(
            "rebalance_date", intercept.alias("intercept"), *slopes, "training_rows"
        )
    )


def predict(coefficients: DataFrame, scores: DataFrame) -> DataFrame:
    """Predict each stock's forward return using the coefficients for its rebalance date."""
    predicted_return = (
        col("intercept")
        + col("momentum_slope") * col("momentum")
        + col("volatility_slope") * col("volatility")
    )
    return join_calendar(scores, coefficients, "rebalance_date").select(
        "rebalance_date",
        "symbol",
        predicted_return.alias("predicted_return"),
        "forward_return",
        "training_rows",
    )
