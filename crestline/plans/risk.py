"""Risk metrics for each monthly portfolio as of its rebalance date."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_samp,
    get,
    inline,
    lag,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    zeroifnull,
)

from crestline.operators.calendar import join_calendar
from crestline.plans.bars import BAR_KEY, annualise, bar_window, get_closes
from crestline.plans.monthly import build_strategy_portfolios, monthly_scores
from crestline.rules import NAIVE, MomentumRules
from crestline.storage.scratch import materialize

_PORTFOLIO_KEY = ["strategy", "rebalance_date"]


def build_risk_report(
    bars: DataFrame,
    rules: MomentumRules = NAIVE,
    lookback_days: int = 250,
    tail_percent: float = 5,
) -> DataFrame:
    """Compute each holding's beta and risk share, plus portfolio volatility and value at risk.

    All metrics cover the last ``lookback_days`` trading days. The market is aggregated to one return
    per day and stock returns are filtered to holdings, so the data size is bounded by the calendar.
    """
    stock_return = col("close") / lag("close").over(bar_window()) - 1
    returns = materialize(get_closes(bars).select(*BAR_KEY, stock_return.alias("own")))
    portfolios = build_strategy_portfolios(monthly_scores(bars, rules), rules.size)
    weight = 1 / count("*").over(Window.partitionBy(_PORTFOLIO_KEY))
    holdings = materialize(
        portfolios.select(*_PORTFOLIO_KEY, "symbol", weight.alias("weight"))
    )

    market_returns = returns.groupBy("trade_date").agg(
        zeroifnull(avg("own")).alias("market")
    )
    lookback_window = Window.orderBy("trade_date").rowsBetween(1 - lookback_days, 0)
    lookbacks = market_returns.select(
        col("trade_date").alias("rebalance_date"),
        collect_list(struct("trade_date", "market"))
        .over(lookback_window)
        .alias("days"),
    )
    holding_returns = returns.join(broadcast(holdings), "symbol", "left_semi")
    daily_returns = (
        join_calendar(lookbacks, holdings, "rebalance_date")
        .select(*holdings.columns, inline("days"))
        .join(holding_returns, list(BAR_KEY), "left")
        .fillna({"own": 0.0})
        .withColumn(
            "whole", avg("own").over(Window.partitionBy(*_PORTFOLIO_KEY, "trade_date"))
        )
    )

    def compute_beta(benchmark_col: str) -> Column:
        return try_divide(covar_samp("own", benchmark_col), var_samp(benchmark_col))

    tail_count = math.ceil(lookback_days * tail_percent / 100)
    return daily_returns.groupBy(*_PORTFOLIO_KEY, "symbol").agg(
        compute_beta("market").alias("market_beta"),
        (F.max("weight") * compute_beta("whole")).alias("risk_share"),
        annualise(stddev_samp("whole")).alias("portfolio_volatility"),
        (0 - get(sort_array(collect_list("whole")), tail_count - 1)).alias(
            "value_at_risk"
        ),
    )
