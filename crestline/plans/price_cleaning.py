"""Build one clean close per symbol and trading day from raw bars, corrections and feed quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from crestline.functions.columns import all_matching_labels
from crestline.functions.dates import utc_date
from crestline.functions.money import decimal_literal, safe_divide, to_money
from crestline.operators.calendar import join_calendar
from crestline.operators.merge import deduplicate_series
from crestline.operators.skew import limit_task_size
from crestline.plans.bars import (
    BAR_KEY,
    bar_window,
    cumulative_split_factor,
    filter_traded,
    get_latest_updates,
)
from crestline.plans.feed_bars import filter_bar_quotes
from crestline.rules import MAX_BAR_AGE_DAYS
from crestline.sources.records import QUOTE_ORDER
from crestline.storage.scratch import materialize


def merged_history(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one close and split ratio per bar, preferring the latest update if there is one."""
    columns = [*BAR_KEY, "close_price", "split_ratio"]
    base_bars = bars.select(*columns, lit(False).alias("is_update"))
    versions = base_bars.union(get_latest_updates(updates).select(*columns, lit(True)))
    has_update = bool_or("is_update").over(Window.partitionBy(*BAR_KEY))
    flagged = deduplicate_series(versions).withColumn(
        "is_current", col("is_update") == has_update
    )
    return flagged.filter("is_current").select(columns)


def trading_days(history: DataFrame) -> DataFrame:
    """Return the distinct dates on which at least one symbol has a positive close."""
    return filter_traded(history).select("trade_date").distinct()


def _with_feed_closes(history: DataFrame, records: DataFrame) -> DataFrame:
    """Return the days that are ``in_history`` or have a ``feed_close``, partitioned by symbol.

    Feed closes are unioned with the history to share its single shuffle and avoid a join.
    """
    last_quote = to_money(max_by("ltp", struct(*QUOTE_ORDER))).alias("feed_close")
    quotes_by_day = filter_bar_quotes(records).groupBy(
        "symbol", utc_date("quoted_at").alias("trade_date")
    )
    daily_closes = join_calendar(
        quotes_by_day.agg(last_quote), trading_days(history), "trade_date"
    )
    feed_closes = materialize(daily_closes.filter(col("feed_close") > 0))
    flagged_history = history.withColumn("in_history", lit(True))
    combined = flagged_history.unionByName(feed_closes, allowMissingColumns=True)

    day_window = Window.partitionBy(*BAR_KEY)
    day_aggs = {"feed_close": F.max("feed_close"), "has_bar": bool_or("in_history")}
    return (
        limit_task_size(combined, "symbol", combined.count())
        .withColumns({name: agg.over(day_window) for name, agg in day_aggs.items()})
        .filter(col("in_history") | isnull("has_bar"))
        .drop("has_bar")
    )


def build_price_observations(
    history: DataFrame, records: DataFrame, spike_factor: float = 1.5
) -> DataFrame:
    """Add each day's ``price``, ``price_source`` and ``is_spike`` flag to the history.

    A trading day without a valid close falls back to the last feed quote. A spike is a price above
    both adjacent prices, or below both, by a factor of more than ``spike_factor``.
    """
    daily_prices = _with_feed_closes(history, records)
    has_close = col("close_price") > 0
    price = col("price")

    def get_adjacent_price(order: Column) -> Column:
        window = Window.partitionBy("symbol").orderBy(order)
        return last(price, True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    prev_price = col("before")
    next_price = col("after")
    factor = decimal_literal(spike_factor)
    is_peak = (price > prev_price * factor) & (price > next_price * factor)
    is_dip = (price * factor < prev_price) & (price * factor < next_price)
    return (
        daily_prices.withColumn(
            "price", coalesce(when(has_close, col("close_price")), "feed_close")
        )
        .withColumns(
            {
                "price_source": when(has_close, "history").otherwise("feed"),
                "has_history": bool_or("in_history").over(Window.partitionBy("symbol")),
                "before": get_adjacent_price(asc("trade_date")),
                "after": get_adjacent_price(desc("trade_date")),
                "split_factor": cumulative_split_factor(),
            }
        )
        .filter("has_history")
        .withColumn("is_spike", (is_peak | is_dip).eqNullSafe(True))
        .drop("feed_close", "split_ratio", "has_history", "before", "after")
    )


def rejected_closes(observations: DataFrame) -> DataFrame:
    """Return spikes and invalid closes from ``build_price_observations``, with a ``reason``."""
    reasons = all_matching_labels(
        {
            "missing_close": col("in_history") & isnull("close_price"),
            "not_positive": col("close_price") <= 0,
            "spike": col("is_spike"),
        }
    )
    rejected_price = when(col("reason") == "spike", col("price")).otherwise(
        col("close_price")
    )
    rejected = observations.withColumn("reason", explode(reasons))
    return rejected.select(*BAR_KEY, rejected_price.alias("close_price"), "reason")


def forward_fill_closes(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill valid prices across trading days, up to an age of ``MAX_BAR_AGE_DAYS``."""
    valid_prices = observations.filter(isnotnull("price") & ~col("is_spike"))
    day_before_next_price = date_sub(lead("trade_date").over(bar_window()), 1)
    fill_end_date = least(
        day_before_next_price, date_add("trade_date", MAX_BAR_AGE_DAYS)
    )
    filled = (
        limit_task_size(valid_prices, "symbol", observations.count())
        .withColumn("last_day", fill_end_date)
        .withColumnRenamed("trade_date", "price_date")
        .withColumn("trade_date", explode(sequence("price_date", "last_day")))
    )
    is_filled = col("price_date") < col("trade_date")
    return join_calendar(filled, calendar, "trade_date").select(
        *BAR_KEY,
        "price_date",
        when(is_filled, "carried").otherwise(col("price_source")).alias("price_source"),
        col("price").alias("close_price"),
        safe_divide("price", "split_factor").alias("adjusted_close"),
    )
