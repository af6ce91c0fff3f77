"""Backtest the weekly buy lists: trades, returns and parameter sweeps.

The functions accept the raw snapshot archive, including duplicate rows.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    when,
)

from crestline.functions import prices
from crestline.functions.columns import explode_literals
from crestline.functions.money import ratio_sort_key, safe_divide
from crestline.operators.calendar import build_calendar, join_calendar
from crestline.operators.holdings import is_previously_held, spell, derive_trade_actions
from crestline.operators.merge import deduplicate_series, lookup_join
from crestline.operators.top import top_k
from crestline.plans.screen import filter_qualifying, select_weekly_top
from crestline.plans.snapshot import SNAPSHOT_KEY, deduplicate_prices
from crestline.rules import NEAR_HIGH, ScreenRules

_PRICE_COLUMNS = (*SNAPSHOT_KEY, "ltp", "yearlyhigh")


def compute_weekly_changes(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Return each week's buy, hold and sell actions with that week's date and prices."""
    calendar = build_calendar(snapshots, "updatedat").drop("next_date")
    weekly_lists = join_calendar(
        select_weekly_top(deduplicate_prices(snapshots), rules), calendar, "updatedat"
    )
    actions = derive_trade_actions(
        weekly_lists.select("period", "symbol", "list_position")
    )
    dated_actions = join_calendar(actions, calendar, "period")
    return lookup_join(
        dated_actions, snapshots.select(*_PRICE_COLUMNS), SNAPSHOT_KEY
    ).select(
        "updatedat", "symbol", "trade_action", "list_position", "ltp", "yearlyhigh"
    )


def compute_round_trips(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Return one row per continuous holding period, with its duration and trade return."""
    calendar = build_calendar(snapshots, "updatedat")
    weekly_lists = join_calendar(
        select_weekly_top(deduplicate_prices(snapshots), rules), calendar, "updatedat"
    )
    holding_periods = (
        weekly_lists.withColumn("spell", spell(["symbol"]))
        .groupBy("symbol", "spell")
        .agg(
            F.min("updatedat").alias("entry_date"),
            max_by("next_date", "period").alias("exit_date"),
            count("*").alias("weeks_held"),
            min_by("ltp", "period").alias("entry_price"),
        )
    )
    exit_prices = snapshots.filter(col("ltp") > 0).select(
        "symbol", col("updatedat").alias("exit_date"), col("ltp").alias("exit_price")
    )
    return lookup_join(holding_periods, exit_prices, ["symbol", "exit_date"]).select(
        "symbol",
        "entry_date",
        "exit_date",
        "weeks_held",
        "entry_price",
        "exit_price",
        (safe_divide("exit_price", "entry_price") - 1).alias("trade_return"),
    )


def with_next_week(snapshots: DataFrame) -> DataFrame:
    """Deduplicate prices and add calendar columns, the next date's prices and ``forward_return``."""
    calendar = build_calendar(snapshots, "updatedat")
    weekly_prices = join_calendar(
        deduplicate_series(snapshots.select(*_PRICE_COLUMNS)), calendar, "updatedat"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("updatedat")
    in_next_snapshot = lead("updatedat").over(symbol_window) == col("next_date")
    next_prices = {
        f"next_{name}": when(in_next_snapshot, lead(name).over(symbol_window))
        for name in ("ltp", "yearlyhigh")
    }
    has_valid_prices = (col("ltp") > 0) & (col("next_ltp") > 0)
    return weekly_prices.withColumns(next_prices).withColumn(
        "forward_return", when(has_valid_prices, safe_divide("next_ltp", "ltp") - 1)
    )


def compute_weekly_performance(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Compute weekly forward returns and compounded equity curves for the list and the index."""
    weekly_prices = with_next_week(snapshots).filter(isnotnull("next_date"))
    index_returns = weekly_prices.groupBy("updatedat").agg(
        avg("forward_return").alias("index_return")
    )
    list_returns = (
        select_weekly_top(weekly_prices, rules)
        .groupBy("updatedat")
        .agg(
            count("*").alias("list_size"),
            count("forward_return").alias("measured"),
            avg("forward_return").alias("list_return"),
        )
    )
    cumulative_window = Window.orderBy("updatedat")
    equity_curves = {
        f"{name}_equity": product(1 + col(f"{name}_return")).over(cumulative_window)
        for name in ("list", "index")
    }
    return (
        list_returns.join(index_returns, "updatedat", "right")
        .fillna(0)
        .withColumns(equity_curves)
    )


def sweep_screen_parameters(
    snapshots: DataFrame,
    sizes: Sequence[int] = (10, 20, 30),
    gap_limits: Sequence[int] = (2, 5, 10),
    rules: ScreenRules = NEAR_HIGH,
) -> DataFrame:
    """Compute pick count, entry count and mean return per list size, gap limit and gap measure."""
    param_cols = ["list_size", "max_gap_percent", "gap_measure"]
    gap_measures = explode_literals(["absolute", "percent"])
    tightest_limit = least(
        lit(None), *(when(prices.near_by_price(limit), limit) for limit in gap_limits)
    )
    gap_denominator = when(col("gap_measure") == "percent", col("ltp")).otherwise(1)
    candidates = (
        filter_qualifying(
            with_next_week(snapshots), replace(rules, max_gap_percent=max(gap_limits))
        )
        .withColumn("gap_measure", gap_measures)
        .withColumns(
            {
                "tightest": tightest_limit,
                "distance": ratio_sort_key(prices.gap(), gap_denominator),
            }
        )
    )
    # Take the top k per tightest matching limit first, so only shortlists are exploded by limit.
    sort_keys = ["distance", "symbol"]
    shortlists = (
        top_k(candidates, ["period", "gap_measure", "tightest"], sort_keys, max(sizes))
        .withColumn("max_gap_percent", explode_literals(gap_limits))
        .filter(col("tightest") <= col("max_gap_percent"))
    )
    picks = (
        top_k(
            shortlists,
            ["period", "gap_measure", "max_gap_percent"],
            sort_keys,
            max(sizes),
        )
        .withColumn("list_size", explode_literals(sizes))
        .filter(col("list_position") <= col("list_size"))
        .select(
            *param_cols,
            "forward_return",
            (~is_previously_held([*param_cols, "symbol"])).alias("is_entry"),
        )
    )
    param_grid = (
        snapshots.sparkSession.range(1)
        .select(explode_literals(sizes).alias("list_size"))
        .withColumn("max_gap_percent", explode_literals(gap_limits))
        .withColumn("gap_measure", gap_measures)
    )
    return (
        picks.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(param_cols)
        .agg(
            count("is_entry").alias("pick_count"),
            count_if("is_entry").alias("entry_count"),
            count("forward_return").alias("measured_count"),
            avg("forward_return").alias("mean_forward_return"),
        )
    )
