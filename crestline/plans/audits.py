"""Data quality audits for screen inputs: invalid bars, missing days, spikes and late quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    max_by,
    struct,
    unix_micros,
    when,
)

from crestline.functions.columns import all_matching_labels
from crestline.functions.dates import MICROS_PER_SECOND, utc_date
from crestline.functions.money import (
    differs_by_more_than,
    decimal_literal,
    safe_divide,
    to_money,
)
from crestline.operators.calendar import build_calendar, join_calendar
from crestline.operators.checks import AcceptedValues, NotNull, Unique
from crestline.operators.folds import highest
from crestline.operators.ordered import with_preceding_aggregates
from crestline.operators.skew import broadcast_or_salted_join
from crestline.plans.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    bar_window,
    clean_bars,
    resample_bars,
    filter_traded,
)
from crestline.sources.records import filter_not_null
from crestline.storage.scratch import materialize

DECLARED_TESTS = (
    Unique("company_snapshots", "symbol", within=("updatedat",)),
    NotNull("company_snapshots", "symbol"),
    NotNull("company_snapshots", "company"),
    NotNull("list_entries", "symbol"),
    NotNull("list_entries", "company"),
    NotNull("list_entries", "ltp"),
    NotNull("list_entries", "yearlyhigh"),
    NotNull("list_entries", "updatedat"),
    NotNull("list_entries", "buyorsell"),
    AcceptedValues("list_entries", "buyorsell", ("buy", "sell")),
)


def find_bar_issues(bars: DataFrame, jump_factor: float = 1.5) -> DataFrame:
    """Return one row per bar and ``issue``.

    A close that moves by more than ``jump_factor`` is flagged unless the bar has a split ratio.
    """
    close = col("close_price")
    high = col("high_price")
    low = col("low_price")
    preceding_window = bar_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_close = last(when(close > 0, close), ignorenulls=True).over(
        preceding_window
    )
    has_null_price = close.isNull() | high.isNull() | low.isNull()
    is_jump = greatest(close, "previous") > least(close, "previous") * decimal_literal(
        jump_factor
    )
    issues = all_matching_labels(
        {
            "repeated": col("count") > 1,
            "missing_price": has_null_price,
            "not_positive": least(close, high, low) <= 0,
            "outside_range": ~has_null_price & ((close > high) | (close < low)),
            "jump": (close > 0) & isnull("split_ratio") & is_jump,
        }
    )
    return (
        bars.groupBy(*BAR_COLUMNS)
        .count()
        .withColumn("previous", previous_close)
        .select(*BAR_KEY, explode(issues).alias("issue"), close)
    )


def missing_days(bars: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing from each symbol's history after its first bar."""
    date_window = Window.orderBy("trade_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day = struct("period", "trade_date")
    calendar = build_calendar(filter_traded(bars), "trade_date").withColumns(
        {
            "day_before": lag(day).over(date_window),
            "last_day": F.max(day).over(full_window),
        }
    )
    gap_end = coalesce("resumed_after", "last_day")
    return (
        join_calendar(clean_bars(bars), calendar, "trade_date")
        .withColumn("resumed_after", lead("day_before").over(bar_window()))
        .filter(gap_end["period"] > col("period"))
        .select(
            "symbol",
            col("next_date").alias("first_missing"),
            gap_end["trade_date"].alias("last_missing"),
            (gap_end["period"] - col("period")).cast("long").alias("missing_days"),
            isnull("resumed_after").alias("is_trailing"),
        )
    )


def with_previous_close(quote_days: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the previous ``close_date`` and ``close_price`` to rows unique by ``symbol, quote_date``.

    Both are null if the symbol has no earlier bar. This as-of join unions the bars and the quote
    dates, shifted back one day, into a single timeline per symbol.
    """
    cutoffs = quote_days.withColumn("eve", date_sub("quote_date", 1))
    timeline = cutoffs.unionByName(
        resample_bars(bars, cutoffs, "eve"), allowMissingColumns=True
    )
    running_window = Window.partitionBy("symbol").orderBy("eve")
    return timeline.select(
        *quote_days.columns,
        F.max("trade_date").over(running_window).alias("close_date"),
        max_by("close_price", "trade_date").over(running_window).alias("close_price"),
    ).filter(isnotnull("quote_date"))


def find_quote_spikes(
    records: DataFrame, bars: DataFrame, limit_percent: float = 20
) -> DataFrame:
    """Return feed quotes that deviate from the previous close by more than ``limit_percent``.

    Each symbol's daily minimum and maximum are checked first, so quotes are joined only to the few
    days that may contain a spike.
    """
    keys = ["symbol", "quote_date"]
    quotes = filter_not_null(records, "symbol", "quoted_at", "ltp").select(
        "record_id",
        "symbol",
        "quoted_at",
        "ltp",
        utc_date("quoted_at").alias("quote_date"),
    )
    daily_ranges = quotes.groupBy(keys).agg(
        count("*").alias("count"),
        F.min("ltp").alias("lowest"),
        F.max("ltp").alias("highest"),
    )

    def is_spike(price_col: str) -> Column:
        # Fall back to double precision for prices that do not fit the money type.
        prices = (to_money(price_col), price_col)
        return coalesce(
            *(differs_by_more_than(p, "close_price", limit_percent) for p in prices)
        )

    is_within_limit = (is_spike("lowest") | is_spike("highest")).eqNullSafe(False)
    days_with_close = filter_not_null(
        with_previous_close(daily_ranges, bars), "close_price"
    )
    candidate_days = materialize(days_with_close.filter(~is_within_limit))
    return (
        broadcast_or_salted_join(quotes, candidate_days, keys, counts=candidate_days)
        .filter(is_spike("ltp"))
        .select(
            "record_id",
            "symbol",
            "quoted_at",
            to_money("ltp").alias("ltp"),
            col("close_date").alias("reference_date"),
            col("close_price").alias("reference_close"),
            (safe_divide(coalesce(to_money("ltp"), "ltp"), "close_price") - 1).alias(
                "price_move"
            ),
        )
        .distinct()
    )


def profile_lateness(records: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Count duplicate, missing-timestamp, late and out-of-order records per arrival date."""
    arrivals = records.groupBy(
        "record_id", "symbol", "quoted_at", "received_at"
    ).count()
    ordered_df = with_preceding_aggregates(
        arrivals, ["symbol"], ["record_id"], newest_seen=highest("quoted_at")
    )
    delay_micros = unix_micros("received_at") - unix_micros("quoted_at")
    is_out_of_order = isnotnull("symbol") & (col("quoted_at") < col("newest_seen"))
    return ordered_df.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("record_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        count_if(isnull("quoted_at")).alias("untimed_count"),
        count_if(delay_micros > late_after_seconds * MICROS_PER_SECOND).alias(
            "late_count"
        ),
        count_if(is_out_of_order).alias("out_of_order_count"),
        (F.max(delay_micros) / MICROS_PER_SECOND).alias("max_delay_seconds"),
    )
