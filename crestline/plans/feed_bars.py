"""Daily bars aggregated from the intraday quote feed and reconciled against the stored bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from crestline.functions.columns import first_matching_label
from crestline.functions.dates import utc_date
from crestline.functions.money import differs_by_more_than, to_money
from crestline.plans.bars import BAR_KEY
from crestline.sources.records import QUOTE_ORDER, filter_not_null
from crestline.storage.scratch import materialize

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def filter_bar_quotes(records: DataFrame) -> DataFrame:
    """Keep quotes with a symbol, timestamp and positive price, for batch or streaming bars."""
    timestamped = filter_not_null(records, "symbol", "quoted_at")
    return timestamped.filter(col("ltp") > 0).select("symbol", *QUOTE_ORDER, "ltp")


def merge_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars; ``opened`` and ``closed`` are their first and last quotes' sort keys."""
    return parts.groupBy(*BAR_KEY).agg(
        min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        F.sum("quote_count").alias("quote_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def partial_bars(quotes: DataFrame) -> DataFrame:
    """Build mergeable bars per symbol and UTC day from deduplicated ``filter_bar_quotes`` rows."""
    single_quote_bars = quotes.select(
        "symbol",
        utc_date("quoted_at").alias("trade_date"),
        *(col("ltp").alias(name) for name in _PRICE_COLUMNS),
        lit(1).alias("quote_count"),
        *(struct(*QUOTE_ORDER).alias(name) for name in ("opened", "closed")),
    )
    return merge_bars(single_quote_bars)


def finalise_bars(merged: DataFrame) -> DataFrame:
    """Select the output columns of merged bars and cast their prices to the money type."""
    return merged.select(
        *BAR_KEY,
        *(to_money(name).alias(name) for name in _PRICE_COLUMNS),
        "quote_count",
    )


def reconcile_feed_bars(
    records: DataFrame, bars: DataFrame, tolerance_percent: float = 1
) -> DataFrame:
    """Compare feed and stored bars over the feed's date range, adding a ``verdict`` to each row."""
    price_fields = ("close", "high", "low")

    def alias_prices(prefix: str) -> list[Column]:
        return [
            col(f"{field}_price").alias(f"{prefix}_{field}") for field in price_fields
        ]

    def is_price_mismatch(field: str) -> Column:
        # A feed price that overflows the money type is null here and counts as a mismatch.
        exceeds_tolerance = differs_by_more_than(
            f"feed_{field}", f"bar_{field}", tolerance_percent
        )
        return coalesce(exceeds_tolerance, lit(True))

    feed_bars = finalise_bars(partial_bars(filter_bar_quotes(records).distinct()))
    feed_prices = materialize(
        feed_bars.select(*BAR_KEY, "quote_count", *alias_prices("feed"))
    )
    date_range = feed_prices.agg(F.min("trade_date"), F.max("trade_date")).first()
    stored_prices = bars.filter(col("trade_date").between(*date_range)).select(
        *BAR_KEY, *alias_prices("bar")
    )
    is_usable = (col("bar_close") > 0) & (col("bar_high") > 0) & (col("bar_low") > 0)
    verdict = first_matching_label(
        {
            "feed_only": isnull("is_usable"),
            "stored_only": isnull("quote_count"),
            "stored_unusable": ~col("is_usable"),
            **{f"{field}_differs": is_price_mismatch(field) for field in price_fields},
            "agrees": lit(True),
        }
    )
    flagged_prices = stored_prices.distinct().withColumn(
        "is_usable", is_usable.eqNullSafe(True)
    )
    return (
        feed_prices.join(flagged_prices, list(BAR_KEY), "full")
        .withColumns({"verdict": verdict, "quote_count": zeroifnull("quote_count")})
        .drop("is_usable")
    )
