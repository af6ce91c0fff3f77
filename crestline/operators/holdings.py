"""Operators for portfolio holdings over time, indexed by calendar ``period`` number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    explode,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from crestline.functions.columns import all_matching_labels


def spell(keys: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive periods within a key (gaps and islands)."""
    return col("period") - dense_rank().over(
        Window.partitionBy(*keys).orderBy("period")
    )


def is_previously_held(keys: Sequence[str]) -> Column:
    """Return whether the key also has a row in the previous period."""
    previous_period = lag("period").over(Window.partitionBy(*keys).orderBy("period"))
    return previous_period.eqNullSafe(col("period") - 1)


def with_equal_weights(holdings: DataFrame) -> DataFrame:
    """Add ``weight`` as 1 / the number of holdings in the period, which is expected to be small."""
    return holdings.withColumn(
        "weight", 1 / count("*").over(Window.partitionBy("period"))
    )


def derive_trade_actions(holdings: DataFrame) -> DataFrame:
    """Derive buy, hold and sell actions from one row per ``period`` and held ``symbol``.

    A sell is recorded in the first period without the symbol, with nulls in all other columns. The
    final holdings are sold in a period beyond the calendar, so joining it drops those rows.
    """
    next_period = lead("period").over(Window.partitionBy("symbol").orderBy("period"))
    flagged_df = holdings.withColumns(
        {
            "_held": is_previously_held(["symbol"]),
            "_stays": next_period.eqNullSafe(col("period") + 1),
        }
    )
    actions = all_matching_labels(
        {"buy": ~col("_held"), "hold": col("_held"), "sell": ~col("_stays")}
    )
    is_sell = col("trade_action") == "sell"
    value_cols = [name for name in holdings.columns if name not in ("period", "symbol")]
    return flagged_df.withColumn("trade_action", explode(actions)).select(
        (col("period") + is_sell.cast("int")).alias("period"),
        "symbol",
        "trade_action",
        *(when(~is_sell, col(name)).alias(name) for name in value_cols),
    )


def simulate_holdings(
    shortlists: DataFrame,
    portfolio_size: int,
    keep: Column,
    held_at_start: Column | None = None,
) -> DataFrame:
    """Simulate rebalancing over all periods and return the held ``period, symbol`` pairs.

    Each period retains the holdings for which ``keep`` is true, then fills up to ``portfolio_size``
    with the top symbols by ``list_position`` that were not previously held.

    Each period depends on the previous one, so this is a sequential fold. It only processes the
    shortlists, a fixed number of rows per period already selected from the market in parallel.
    """
    is_initially_held = lit(False) if held_at_start is None else held_at_start
    periods_df = shortlists.groupBy("period").agg(
        sort_array(collect_list(struct("list_position", "symbol")))["symbol"].alias(
            "ranked"
        ),
        collect_list(when(keep, col("symbol"))).alias("keepable"),
        collect_list(when(is_initially_held, col("symbol"))).alias("opening"),
    )

    def rebalance(history: Column, current: Column) -> Column:
        previous = try_element_at(history, lit(-1))
        is_consecutive = previous["period"] == current["period"] - 1
        held = when(is_consecutive, previous["symbols"]).otherwise(current["opening"])
        retained = array_intersect(current["keepable"], held)
        symbols = F.slice(
            concat(retained, array_except(current["ranked"], held)), 1, portfolio_size
        )
        entry = struct(current["period"].alias("period"), symbols.alias("symbols"))
        return concat(history, array(entry))

    empty_history = array().cast("array<struct<period: int, symbols: array<string>>>")
    sorted_periods = periods_df.agg(
        sort_array(collect_list(struct(*periods_df.columns))).alias("steps")
    )
    holdings = sorted_periods.select(
        inline(aggregate("steps", empty_history, rebalance))
    )
    return holdings.select("period", explode("symbols").alias("symbol"))
