"""Momentum scores: trailing returns from bars and return from the 52-week low in exchange quotes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from crestline.functions.columns import explode_literals
from crestline.operators.calendar import collect_distinct_dates, join_calendar
from crestline.operators.merge import get_latest_by_key
from crestline.operators.top import top_k
from crestline.operators.trailing import with_rolling_sum
from crestline.plans.bars import BAR_KEY, annualise, bar_window, get_closes, log_return
from crestline.rules import NAIVE
from crestline.sources.members import listed_symbols

SCORE_COLUMNS = (*BAR_KEY, "momentum", "volatility", "score")


def score_order(score_col: str = "score") -> list[Column]:
    """Return the sort order for all momentum rankings: score descending, then symbol."""
    return [desc(score_col), asc("symbol")]


def trailing_return(lookback: int) -> Column:
    """Compute the ``close`` return over a symbol's last ``lookback`` bars; null if it has fewer."""
    return col("close") / lag("close", lookback).over(bar_window()) - 1


def with_scores(daily_closes: DataFrame, lookback: int = NAIVE.lookback) -> DataFrame:
    """Add ``momentum`` and ``volatility`` over the lookback window, and their ratio ``score``."""
    returns = daily_closes.withColumns(
        {
            "_square": F.pow(log_return(), 2),
            "momentum": trailing_return(lookback),
            # Log returns sum to the window's total log return, so only squares need a rolling sum.
            "_sum": log(col("close") / lag("close", lookback).over(bar_window())),
        }
    )
    sum_sq_deviations = greatest(
        col("_squares") - F.pow("_sum", 2) / lookback, lit(0.0)
    )
    variance = when(
        isnotnull("momentum"), try_divide(sum_sq_deviations, lit(lookback - 1))
    )
    return (
        with_rolling_sum(returns, "trade_date", "_square", lookback, "_squares")
        .select(
            *daily_closes.columns,
            "momentum",
            annualise(sqrt(variance)).alias("volatility")
        )
        .withColumn("score", try_divide("momentum", "volatility"))
    )


def _compute_daily_scores(daily_closes: DataFrame, lookback: int) -> DataFrame:
    return (
        with_scores(daily_closes, lookback)
        .filter(isnotnull("momentum"))
        .select(*SCORE_COLUMNS)
    )


def daily_scores(bars: DataFrame, lookback: int = NAIVE.lookback) -> DataFrame:
    """Compute scores for every bar with at least ``lookback`` preceding bars."""
    return _compute_daily_scores(get_closes(bars), lookback)


def get_first_change_dates(updates: DataFrame) -> DataFrame:
    """Return each symbol's earliest updated date as ``changed_from``. Earlier scores stay valid."""
    return updates.groupBy("symbol").agg(F.min("trade_date").alias("changed_from"))


def _join_changes(scores: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    renamed_changes = changes.withColumnRenamed("symbol", "changed_symbol")
    same_symbol = col("symbol") == col("changed_symbol")
    return scores.join(
        renamed_changes, same_symbol & (col("trade_date") >= col("changed_from")), how
    )


def filter_unaffected_scores(stored_scores: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep stored scores that predate their symbol's first change or whose symbol is unchanged."""
    return _join_changes(stored_scores, changes, "left_anti")


def recompute_scores(
    updated_closes: DataFrame, changes: DataFrame, lookback: int = NAIVE.lookback
) -> DataFrame:
    """Recompute scores from ``updated_closes``, starting at each symbol's first change."""
    scores = _compute_daily_scores(
        updated_closes.join(changes, "symbol", "left_semi"), lookback
    )
    return _join_changes(scores, changes, "left_semi")


def _get_member_quotes(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the latest valid exchange quote for each run and member."""
    keys = ["run_date", "symbol"]
    order_by = ["fetched_at", "quote_id"]
    valid_quotes = payloads.filter(isnull("error")).select(
        *keys, *order_by, "day_high", "low52", "return_from_low"
    )
    return get_latest_by_key(valid_quotes, keys, order_by).join(
        listed_symbols(members), keys, "left_semi"
    )


def compute_trailing_volatility(
    bars: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute each symbol's trailing 12-month annualised volatility as of each ``run_date``."""
    min_date, max_date = (
        lit(agg_fn(run_dates, default=None)).cast("date") for agg_fn in (min, max)
    )
    bars_in_range = bars.filter(
        col("trade_date").between(add_months(min_date, -12), max_date)
    )
    returns = get_closes(bars_in_range).withColumns(
        {
            "previous_date": lag("trade_date").over(bar_window()),
            "log_return": log_return(),
        }
    )
    lookback_calendar = (
        bars.sparkSession.range(1)
        .select(explode_literals(run_dates).alias("run_date"))
        .select(col("run_date").cast("date"))
        .withColumn("first_day", date_add(add_months("run_date", -12), 1))
        .withColumn("trade_date", explode(sequence("first_day", "run_date")))
    )
    return (
        join_calendar(returns, lookback_calendar, "trade_date")
        .filter(col("previous_date") >= col("first_day"))
        .groupBy("symbol", "run_date")
        .agg(annualise(stddev_samp("log_return")).alias("volatility"))
    )


def top_by_rise_from_low(
    members: DataFrame, payloads: DataFrame, size: int = 20
) -> DataFrame:
    """Select each run's top members by return from the 52-week low to the day high."""
    scored = _get_member_quotes(members, payloads).withColumnRenamed(
        "return_from_low", "score"
    )
    return top_k(scored, ["run_date"], score_order(), size).select(
        "run_date", "list_position", "symbol", "day_high", "low52", "score"
    )


def top_by_rise_per_volatility(
    members: DataFrame, payloads: DataFrame, bars: DataFrame, size: int = 30
) -> DataFrame:
    """Select each run's top members by volatility-adjusted return from the 52-week low."""
    volatility = compute_trailing_volatility(
        bars, collect_distinct_dates(members, "run_date")
    )
    scored = (
        _get_member_quotes(members, payloads)
        .join(volatility.filter(col("volatility") > 0), ["run_date", "symbol"])
        .withColumn("score", col("return_from_low") / col("volatility"))
    )
    return top_k(scored, ["run_date"], score_order(), size).select(
        "run_date", "list_position", "symbol", "return_from_low", "volatility", "score"
    )
