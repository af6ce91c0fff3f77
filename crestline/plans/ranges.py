"""52-week highs and lows derived from daily bars."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from crestline.functions.columns import first_matching_label
from crestline.functions.dates import saturday_after, week_ending
from crestline.functions.money import differs_by_more_than, decimal_literal, to_money
from crestline.operators.calendar import join_calendar
from crestline.operators.folds import highest, lowest, sum_fold
from crestline.operators.trailing import trailing_before
from crestline.plans.bars import (
    BAR_KEY,
    bar_window,
    clean_bars,
    resample_bars,
    filter_traded,
)
from crestline.plans.screen import filter_eligible, build_weekly_buy_lists
from crestline.plans.snapshot import deduplicate_prices
from crestline.rules import DAYS_IN_52_WEEKS, MAX_BAR_AGE_DAYS, NEAR_HIGH, ScreenRules
from crestline.storage.scratch import materialize

# Spark stores decimals of up to 18 digits as longs, which sort and compare much faster than MONEY.
_COMPACT_MONEY = "decimal(18,2)"
_COMPACT_LIMIT = 10**16 - 1


def compact_bars(bars: DataFrame, *price_cols: str) -> DataFrame:
    """Clean bars, downcasting prices if they all fit. Parquet statistics make that check cheap."""
    range_checks = (
        col(name).between(
            decimal_literal(-_COMPACT_LIMIT), decimal_literal(_COMPACT_LIMIT)
        )
        for name in price_cols
    )
    if bars.filter(~reduce(Column.__and__, range_checks)).count():
        return clean_bars(bars, *price_cols)
    return clean_bars(bars, *(col(name).cast(_COMPACT_MONEY) for name in price_cols))


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def daily_ranges(bars: DataFrame) -> DataFrame:
    """Compute each bar's 52-week high and low, and flag bars that set a new high or low."""
    with_ranges = trailing_before(
        compact_bars(bars, "close_price", "high_price", "low_price"),
        "trade_date",
        DAYS_IN_52_WEEKS,
        earlier_high=highest("high_price"),
        earlier_low=lowest("low_price"),
    )
    return with_ranges.select(
        *BAR_KEY,
        to_money("close_price").alias("close_price"),
        to_money(greatest("high_price", "earlier_high")).alias("yearlyhigh"),
        to_money(least("low_price", "earlier_low")).alias("low52"),
        _is_true(col("high_price") > col("earlier_high")).alias("is_new_high"),
        _is_true(col("low_price") < col("earlier_low")).alias("is_new_low"),
    )


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count daily advancers, decliners and new 52-week closing highs and lows."""
    close = col("close_price")
    with_ranges = trailing_before(
        compact_bars(bars, "close_price"),
        "trade_date",
        DAYS_IN_52_WEEKS,
        previous={"previous_close": close},
        highest=highest(close),
        lowest=lowest(close),
    )
    daily_counts = with_ranges.groupBy("trade_date").agg(
        count("*").alias("symbol_count"),
        count_if(close > col("previous_close")).alias("advancers"),
        count_if(close < col("previous_close")).alias("decliners"),
        count_if(close > col("highest")).alias("new_highs"),
        count_if(close < col("lowest")).alias("new_lows"),
    )
    net_advancers = F.sum(col("advancers") - col("decliners"))
    return daily_counts.withColumn(
        "advance_decline_line", net_advancers.over(Window.orderBy("trade_date"))
    )


def weekend_snapshots(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest prices and 52-week range on the Saturday after each trading week.

    A symbol that stops trading is included until its last bar is 52 weeks old.
    """
    weekly_bars = (
        compact_bars(bars, "close_price", "high_price", "low_price")
        .groupBy("symbol", week_ending("trade_date").alias("week"))
        .agg(
            F.max("trade_date").alias("last_trade_date"),
            max_by("close_price", "trade_date").alias("ltp"),
            max_by("high_price", "trade_date").alias("day_high"),
            F.max("high_price").alias("week_high"),
            F.min("low_price").alias("week_low"),
            count("*").alias("week_bars"),
        )
    )
    # Forward-fill weeks without trades; filled rows do not contribute to the trailing aggregates.
    next_week = lead("week").over(Window.partitionBy("symbol").orderBy("week"))
    fill_end_date = date_sub(least(next_week, date_add("week", DAYS_IN_52_WEEKS)), 7)
    masked_aggs = {
        name: when(col("as_of") == col("week"), col(name))
        for name in ("week_high", "week_low", "week_bars")
    }
    weekends = (
        filter_traded(bars)
        .select(saturday_after("trade_date").alias("as_of"))
        .distinct()
    )
    filled_weeks = weekly_bars.withColumn("until", fill_end_date).withColumn(
        "as_of", explode(sequence("week", "until", expr("INTERVAL 7 DAYS")))
    )
    required_weeks = (
        join_calendar(
            filled_weeks, weekends.withColumn("reported", lit(True)), "as_of", "left"
        )
        .filter(col("reported") | (col("as_of") == col("week")))
        .withColumns(masked_aggs)
    )
    with_ranges = trailing_before(
        required_weeks,
        "as_of",
        DAYS_IN_52_WEEKS,
        earlier_high=highest("week_high"),
        earlier_low=lowest("week_low"),
        earlier_bars=sum_fold("week_bars"),
    )
    return with_ranges.filter("reported").select(
        "symbol",
        "as_of",
        "last_trade_date",
        to_money("ltp").alias("ltp"),
        to_money("day_high").alias("day_high"),
        to_money(greatest("week_high", "earlier_high")).alias("yearlyhigh"),
        to_money(least("week_low", "earlier_low")).alias("low52"),
        (zeroifnull("week_bars") + col("earlier_bars")).alias("bar_count"),
    )


def screen_from_bars(bars: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Build each weekend's near-high list using prices and highs derived from the bars."""
    active = weekend_snapshots(bars).filter(
        datediff("as_of", "last_trade_date") <= MAX_BAR_AGE_DAYS
    )
    snapshots = active.select(
        col("as_of").alias("updatedat"), "symbol", "ltp", "yearlyhigh"
    )
    return build_weekly_buy_lists(
        materialize(filter_eligible(snapshots, rules)), rules
    ).drop("list_position")


def reconcile_with_bars(
    snapshots: DataFrame, bars: DataFrame, tolerance_percent: float = 1
) -> DataFrame:
    """Compare each snapshot row with the last close and 52-week high derived from the bars.

    To avoid a range join, bars are resampled at the window boundaries and merged with the
    snapshots into one timeline per symbol.
    """
    snapshot_date = col("updatedat")
    window_bounds = explode(
        array(snapshot_date, date_sub(snapshot_date, DAYS_IN_52_WEEKS))
    ).alias("updatedat")
    resampled = resample_bars(bars, snapshots.select(window_bounds), "updatedat")
    snapshot_prices = deduplicate_prices(snapshots).withColumn("quoted", lit(True))
    timeline = snapshot_prices.join(resampled, ["symbol", "updatedat"], "full")
    bar = struct("trade_date", "close_price")
    with_ranges = trailing_before(
        timeline,
        "updatedat",
        DAYS_IN_52_WEEKS,
        earlier_bar=highest(bar),
        earlier_high=highest("high_price"),
    )
    match_status = first_matching_label(
        {
            "unpriced": isnull("ltp") | isnull("yearlyhigh"),
            "no_bars": isnull("bar_close") | isnull("bar_high"),
            "price_differs": differs_by_more_than(
                "ltp", "bar_close", tolerance_percent
            ),
            "high_differs": differs_by_more_than(
                "yearlyhigh", "bar_high", tolerance_percent
            ),
            "agrees": lit(True),
        }
    )
    comparison = with_ranges.filter("quoted").select(
        "symbol",
        "updatedat",
        "ltp",
        "yearlyhigh",
        greatest(bar, "earlier_bar")["close_price"].alias("bar_close"),
        greatest("high_price", "earlier_high").alias("bar_high"),
    )
    return comparison.withColumn("verdict", match_status)
