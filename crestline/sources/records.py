"""Filters and price expressions for typed intraday quote records, batch or streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from crestline.functions.money import safe_divide, to_money
from crestline.functions.prices import within_percent
from crestline.rules import NEAR_HIGH

# Order quotes by event time, breaking ties by arrival order.
QUOTE_ORDER = ("quoted_at", "record_id")


def filter_not_null(records: DataFrame, *columns: str) -> DataFrame:
    """Drop records with a null in any of ``columns``; the filter is pushed down to Parquet."""
    for column in columns:
        records = records.filter(isnotnull(column))
    return records


def filter_complete_quotes(records: DataFrame) -> DataFrame:
    """Keep records that have a symbol, a timestamp and both prices."""
    return filter_not_null(records, "symbol", "quoted_at", "ltp", "yearlyhigh")


def round_prices_to_cents(quotes: DataFrame) -> DataFrame:
    """Round ``ltp`` and ``yearlyhigh`` half up to cents, as the decimal money type."""
    return quotes.withColumns({name: to_money(name) for name in ("ltp", "yearlyhigh")})


def filter_positive_quotes(records: DataFrame) -> DataFrame:
    """Keep complete records whose price rounds to at least one cent, with no upper bound."""
    return filter_complete_quotes(records).filter(col("ltp") >= 0.005)


def is_near_high(max_gap_percent: float = NEAR_HIGH.max_gap_percent) -> Column:
    """Return whether the gap to the 52-week high is at most ``max_gap_percent`` of the price.

    The comparison is exact in cents, falling back to double precision for amounts that overflow
    the money type.
    """
    is_within_gap = within_percent(
        to_money("ltp"), to_money("yearlyhigh"), max_gap_percent
    )
    return coalesce(is_within_gap, record_gap_percent() <= max_gap_percent)


def record_gap_percent() -> Column:
    """Return the gap to the 52-week high as a percentage of the price.

    Amounts are rounded to cents first, unless they overflow the money type.
    """
    price, high = (coalesce(to_money(name), name) for name in ("ltp", "yearlyhigh"))
    return (
        safe_divide(
            coalesce(to_money("yearlyhigh") - to_money("ltp"), high - price), price
        )
        * 100
    )
