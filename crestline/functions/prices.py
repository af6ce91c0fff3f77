"""Predicates and metrics on the last traded price (``ltp``) and 52-week high (``yearlyhigh``).

Percentage checks cross-multiply exact decimals. In floating point, about half of the pairs that are
exactly 5% apart, such as 20.20 and 21.21, would fall on the wrong side of the threshold.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

from crestline.functions.money import decimal_literal, safe_divide
from crestline.rules import NEAR_HIGH, ScreenRules


def gap() -> Column:
    """Return the 52-week high minus the price."""
    return col("yearlyhigh") - col("ltp")


def gap_percent() -> Column:
    """Return the gap as a percentage of the price."""
    return safe_divide(gap(), "ltp") * 100


def in_price_band(rules: ScreenRules = NEAR_HIGH) -> Column:
    """Check whether the price is strictly between the configured minimum and maximum."""
    return (col("ltp") > decimal_literal(rules.min_price)) & (
        col("ltp") < decimal_literal(rules.max_price)
    )


def below_high() -> Column:
    """Check whether the price is strictly below the 52-week high."""
    return col("yearlyhigh") > col("ltp")


def within_percent(price: Column, high: Column, percent: float) -> Column:
    """Check whether ``high`` exceeds the price by at most ``percent`` of the price."""
    return high * 100 <= price * (decimal_literal(percent) + 100)


def near_by_price(percent: float = NEAR_HIGH.max_gap_percent) -> Column:
    """Check whether the gap is at most ``percent`` of the price."""
    return within_percent(col("ltp"), col("yearlyhigh"), percent)


def near_by_high(percent: float = NEAR_HIGH.max_gap_percent) -> Column:
    """Check whether the gap is strictly less than ``percent`` of the 52-week high."""
    return gap() * 100 < col("yearlyhigh") * decimal_literal(percent)
