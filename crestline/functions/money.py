"""Cast, parse and compare monetary amounts as fixed-point decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    replace,
    split_part,
    struct,
    translate,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from crestline.functions.columns import ColumnLike, as_column

MONEY = DecimalType(19, 2)

# A quoted price with commas removed. Digits past the third decimal cannot affect rounding to cents.
_PRICE_PATTERN = r"(?U)\A\s*+([0-9]{1,15}+(?![0-9])(?:\.[0-9]{1,3})?)[0-9]*+\s*+\z"
# A currency string with commas removed, such as -$1234.50.
_MONEY_PATTERN = r"\A *+-?\$?[0-9]{1,15}(?:\.[0-9]{1,2})? *+\z"


def to_money(value: ColumnLike) -> Column:
    """Cast to ``MONEY``, rounding half up to cents; return null on invalid input or overflow."""
    return as_column(value).try_cast(MONEY)


def decimal_literal(number: float) -> Column:
    """Create a decimal literal so that monetary arithmetic never falls back to floating point."""
    return lit(Decimal(str(number)))


def parse_price(text: ColumnLike) -> Column:
    """Parse an unsigned price with any digit grouping, such as ``1,23,456.50``; null if invalid."""
    return to_money(regexp_extract(replace(text, lit(",")), _PRICE_PATTERN, 1))


def parse_range_high(text: ColumnLike) -> Column:
    """Parse the upper bound of a ``low - high`` range; null if invalid."""
    return parse_price(split_part(text, lit("-"), lit(2)))


def parse_money_text(text: ColumnLike) -> Column:
    """Parse a currency string such as ``-$1,234.50``; null if invalid."""
    normalized = replace(text, lit(","))
    return when(
        normalized.rlike(_MONEY_PATTERN), to_money(translate(normalized, "$ ", ""))
    )


def differs_by_more_than(value: ColumnLike, base: ColumnLike, percent: float) -> Column:
    """Check whether ``value`` deviates from ``base`` by more than ``percent``, compared exactly."""
    base = as_column(base)
    return F.abs(as_column(value) - base) * 100 > base * decimal_literal(percent)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide in double precision; return null for a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_sort_key(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Build a sort key that orders ratios of positive amounts as exact fractions.

    Distinct ratios of 19-digit amounts differ by more than 1e-38, so the integer part and 39
    decimal places distinguish them. The decimals come from long division, 13 digits at a time.
    """
    remainder = as_column(numerator)
    denominator = as_column(denominator)
    digit_groups = []
    for index in range(4):
        digit_groups.append(
            call_function("div", remainder, denominator).alias(f"digits_{index}")
        )
        remainder = remainder % denominator * decimal_literal(10**13)
    return struct(*digit_groups)
