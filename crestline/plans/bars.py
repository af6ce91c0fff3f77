"""Daily price history: cleaning, upserts, split adjustment, returns and volatility.

These functions accept raw bars, which may contain duplicates and invalid closes.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    log,
    max_by,
    product,
    stddev_samp,
    struct,
    trunc,
    when,
)

from crestline.functions.columns import explode_literals
from crestline.functions.dates import saturday_after
from crestline.functions.money import safe_divide
from crestline.operators.calendar import (
    match_dates_forward,
    join_calendar,
    get_latest_date,
)
from crestline.operators.merge import deduplicate_series, get_latest_by_key
from crestline.rules import TRADING_DAYS_PER_YEAR

BAR_KEY = ("symbol", "trade_date")
BAR_COLUMNS = (*BAR_KEY, "close_price", "high_price", "low_price", "split_ratio")
UPDATE_ORDER = ("issued_at", "update_id")


def bar_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def filter_traded(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close. Only these count as traded."""
    return bars.filter(col("close_price") > 0)


def clean_bars(
    bars: DataFrame, *columns: str | Column, row_count: int | None = None
) -> DataFrame:
    """Return one row per symbol and traded day with the given columns, partitioned by symbol."""
    return deduplicate_series(filter_traded(bars).select(*BAR_KEY, *columns), row_count)


def get_closes(bars: DataFrame, row_count: int | None = None) -> DataFrame:
    """Return each clean bar's ``close`` as a double.

    See ``deduplicate_series`` for ``row_count``.
    """
    return clean_bars(
        bars, col("close_price").cast("double").alias("close"), row_count=row_count
    )


def log_return(close_col: str = "close") -> Column:
    """Compute the log return from the previous close. Expects clean bars."""
    return log(safe_divide(close_col, lag(close_col).over(bar_window())))


def annualise(daily_stddev: Column) -> Column:
    """Annualise a standard deviation of daily returns."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)


def filter_trailing_year(bars: DataFrame) -> DataFrame:
    """Keep the last twelve months of traded bars and add the latest trading day as ``as_of``."""
    as_of = lit(get_latest_date(filter_traded(bars), "trade_date")).cast("date")
    recent_bars = filter_traded(bars).filter(col("trade_date") > add_months(as_of, -12))
    return recent_bars.withColumn("as_of", as_of)


def resample_bars(bars: DataFrame, cutoffs: DataFrame, date_col: str) -> DataFrame:
    """Resample each symbol's bars into intervals ending on the ``date_col`` dates of ``cutoffs``.

    Each row has the last bar's ``trade_date`` and ``close_price`` and the maximum ``high_price``.
    This is enough for queries as of those dates and allows partial aggregation before the shuffle.
    """
    calendar = match_dates_forward(bars, "trade_date", cutoffs, date_col)
    return (
        join_calendar(filter_traded(bars), calendar, "trade_date")
        .groupBy("symbol", date_col)
        .agg(
            F.max("trade_date").alias("trade_date"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.max("high_price").alias("high_price"),
        )
    )


def log_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's log return since the symbol's previous bar, regardless of any gap."""
    return clean_bars(bars, "close_price").select(
        *BAR_KEY,
        lag("trade_date").over(bar_window()).alias("previous_date"),
        "close_price",
        log_return("close_price").alias("log_return"),
    )


def trailing_volatility(bars: DataFrame) -> DataFrame:
    """Compute each symbol's annualised volatility over the last twelve months."""
    recent_bars = clean_bars(
        filter_trailing_year(bars), "as_of", col("close_price").cast("double")
    )
    return (
        recent_bars.withColumn("log_return", log_return("close_price"))
        .groupBy("symbol", "as_of")
        .agg(
            count("log_return").alias("return_count"),
            annualise(stddev_samp("log_return")).alias("volatility"),
        )
    )


def cumulative_split_factor() -> Column:
    """Return the product of the split ratios on a symbol's later rows."""
    descending_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    later_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    split_factor = product(when(col("split_ratio") > 0, col("split_ratio"))).over(
        later_window
    )
    return coalesce(split_factor, lit(1.0))


def _with_split_factor(bars: DataFrame, *price_cols: str) -> DataFrame:
    """Deduplicate bars, including those without prices, and add the cumulative split factor."""
    double_cols = (col(name).cast("double") for name in price_cols)
    deduplicated_bars = deduplicate_series(
        bars.select(*BAR_KEY, "split_ratio", *double_cols)
    )
    return deduplicated_bars.withColumn("split_factor", cumulative_split_factor())


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Divide prices by the cumulative split factor to make them comparable with current prices."""
    aliases = {
        f"{price}_price": f"adjusted_{price}" for price in ("close", "high", "low")
    }
    adjusted_cols = (
        safe_divide(raw, "split_factor").alias(name) for raw, name in aliases.items()
    )
    return _with_split_factor(bars, *aliases).select(
        *BAR_KEY, "split_factor", *adjusted_cols
    )


def get_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Return split-adjusted closes with the same schema as ``get_closes``."""
    close = safe_divide("close_price", "split_factor").alias("close")
    return filter_traded(_with_split_factor(bars, "close_price")).select(
        *BAR_KEY, close
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently issued update for each bar."""
    return get_latest_by_key(
        updates.select(*BAR_COLUMNS, *UPDATE_ORDER), BAR_KEY, UPDATE_ORDER
    )


def upsert_closes(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the updates into the history and return its closes, as ``get_closes`` would.

    Updates are unioned with the history and share its single shuffle, which avoids a join.
    """

    def tag_closes(df: DataFrame, is_update: bool) -> DataFrame:
        close = col("close_price").cast("double").alias("close")
        return df.select(*BAR_KEY, close, lit(is_update).alias("is_update"))

    versions = tag_closes(filter_traded(bars), False).unionByName(
        tag_closes(get_latest_updates(updates), True)
    )
    has_update = bool_or("is_update").over(Window.partitionBy(*BAR_KEY))
    return (
        deduplicate_series(versions)
        .withColumn("is_current", col("is_update") == has_update)
        .filter(col("is_current") & (col("close") > 0))
        .select(*BAR_KEY, "close")
    )


def to_stored_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and convert them to the stored history schema, with null update metadata."""
    return (
        bars.select(*BAR_COLUMNS)
        .distinct()
        .withColumns(
            {
                "issued_at": lit(None).cast("timestamp"),
                "update_id": lit(None).cast("long"),
                "origin": lit("kept"),
            }
        )
    )


def to_stored_updates(updates: DataFrame) -> DataFrame:
    """Convert each bar's latest update to the stored history schema, marked as inserted."""
    return get_latest_updates(updates).withColumn("origin", lit("inserted"))


def settle_updates(versions: DataFrame) -> DataFrame:
    """Merge each bar's stored rows and updates, keeping the most recently issued version.

    ``origin`` is ``replaced`` if the bar was part of the initial load, and ``inserted`` otherwise.
    """
    in_initial_load = bool_or(col("origin") != "inserted")
    value_cols = [name for name in BAR_COLUMNS if name not in BAR_KEY]
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.max(struct(*UPDATE_ORDER, *value_cols)).alias("winner"),
            when(in_initial_load, "replaced").otherwise("inserted").alias("origin"),
        )
        .select(*BAR_KEY, "winner.*", "origin")
    )


def build_run_calendar(bars: DataFrame) -> DataFrame:
    """Return the strategy run dates: each month's first trading day and each Saturday."""
    is_monthly = col("cadence") == "monthly"
    period = when(is_monthly, trunc("trade_date", "month")).otherwise(
        saturday_after("trade_date")
    )
    return (
        filter_traded(bars)
        .select("trade_date")
        .distinct()
        .withColumn("cadence", explode_literals(["monthly", "weekly"]))
        .withColumn("span", period)
        .groupBy("cadence", "span")
        .agg(
            F.min(greatest("trade_date", "span")).alias("run_date"),
            F.max("trade_date").alias("last_trading_day"),
            count("*").alias("trading_days"),
        )
        .drop("span")
    )
