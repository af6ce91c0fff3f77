"""Monthly momentum backtests: realised returns, deciles, rank correlation and parameter sweeps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    product,
    signum,
    sqrt,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
)

from crestline.functions.columns import explode_literals
from crestline.operators.calendar import join_calendar
from crestline.operators.holdings import is_previously_held
from crestline.operators.ordered import with_row_number, with_rank
from crestline.operators.top import top_k
from crestline.plans.bars import get_closes
from crestline.plans.momentum import score_order, trailing_return
from crestline.plans.monthly import (
    MONTH_KEY,
    align_to_rebalance_dates,
    build_strategy_portfolios,
    monthly_scores,
    build_rebalance_calendar,
)
from crestline.rules import NAIVE, MomentumRules
from crestline.storage.scratch import materialize

MONTHS_PER_YEAR = 12


def realised_scores(
    bars: DataFrame, rules: MomentumRules, *extra_cols: str
) -> DataFrame:
    """Return the monthly scores with a known forward return, materialized for reuse."""
    scores = monthly_scores(bars, rules).filter(isnotnull("forward_return"))
    return materialize(
        scores.select(*MONTH_KEY, "momentum", "forward_return", *extra_cols)
    )


def compute_monthly_performance(
    bars: DataFrame, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Compute return, turnover and equity curve for both portfolios and the scored ``universe``."""
    scores = realised_scores(bars, rules, "period", "score")
    holdings = build_strategy_portfolios(scores, rules.size).unionByName(
        scores.withColumn("strategy", lit("universe")), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("strategy").orderBy("rebalance_date")
    return (
        holdings.withColumn("is_new", ~is_previously_held(["strategy", "symbol"]))
        .groupBy("strategy", "rebalance_date")
        .agg(
            count("*").alias("holdings"),
            avg("forward_return").alias("period_return"),
            (count_if("is_new") / count("*")).alias("turnover"),
        )
        .withColumn("equity", product(1 + col("period_return")).over(cumulative_window))
    )


def build_scorecard(performance: DataFrame) -> DataFrame:
    """Summarise the output of ``compute_monthly_performance`` in one row per strategy."""
    cumulative_window = Window.partitionBy("strategy").orderBy("rebalance_date")
    peak_equity = greatest(F.max("equity").over(cumulative_window), lit(1.0))
    final_equity = max_by("equity", "rebalance_date")
    month_count = count("*")
    return (
        performance.withColumn("drawdown", 1 - col("equity") / peak_equity)
        .groupBy("strategy")
        .agg(
            month_count.alias("month_count"),
            (final_equity - 1).alias("total_return"),
            (F.pow(final_equity, MONTHS_PER_YEAR / month_count) - 1).alias(
                "annual_return"
            ),
            (stddev("period_return") * math.sqrt(MONTHS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
            avg("turnover").alias("mean_turnover"),
        )
    )


def compute_decile_returns(bars: DataFrame, rules: MomentumRules = NAIVE) -> DataFrame:
    """Compute monthly forward returns by momentum decile; decile 1 has the highest momentum."""
    scores = realised_scores(bars, rules)
    ranked = with_row_number(
        scores, ["rebalance_date"], score_order("momentum"), "position"
    )
    universe_sizes = scores.groupBy("rebalance_date").count()
    decile = call_function("div", (col("position") - 1) * 10, col("count")) + 1
    return (
        join_calendar(ranked, universe_sizes, "rebalance_date")
        .groupBy("rebalance_date", decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("symbol_count"),
            avg("momentum").alias("mean_momentum"),
            avg("forward_return").alias("mean_forward_return"),
            count_if(col("forward_return") > 0).alias("gainers"),
        )
    )


def rank_correlation(bars: DataFrame, rules: MomentumRules = NAIVE) -> DataFrame:
    """Compute each month's Spearman correlation between momentum and forward return."""
    scores = realised_scores(bars, rules)
    is_momentum = col("measure") == "momentum"
    value = when(is_momentum, col("momentum")).otherwise(col("forward_return"))
    stacked = scores.withColumn(
        "measure", explode_literals(["momentum", "forward_return"])
    )
    ranks = (
        with_rank(
            stacked, ["rebalance_date", "measure"], value, "rank", mean_of_ties=True
        )
        .groupBy(MONTH_KEY)
        .agg(
            F.max(when(is_momentum, col("rank"))).alias("past"),
            F.max(when(~is_momentum, col("rank"))).alias("next"),
        )
    )
    stddev_product = sqrt(var_pop("past") * var_pop("next"))
    pearson_corr = try_divide(covar_pop("past", "next"), stddev_product)
    clamped_corr = signum(pearson_corr) * least(F.abs(pearson_corr), lit(1.0))
    return ranks.groupBy("rebalance_date").agg(
        count("*").alias("symbol_count"),
        when(count("*") >= 3, clamped_corr).alias("rank_correlation"),
    )


def sweep_lookbacks(
    bars: DataFrame,
    lookbacks: Sequence[int] = (60, 125, 250),
    sizes: Sequence[int] = (10, 20, 30),
) -> DataFrame:
    """Compute mean, worst and total return for every lookback and portfolio size in one pass."""
    daily = get_closes(bars).withColumns(
        {f"over_{n}": trailing_return(n) for n in lookbacks}
    )
    score_structs = (
        struct(lit(n).alias("lookback"), col(f"over_{n}").alias("score"))
        for n in lookbacks
    )
    scores = (
        align_to_rebalance_dates(daily, build_rebalance_calendar(bars))
        .select("period", "symbol", "forward_return", inline(array(*score_structs)))
        .dropna()
    )
    return (
        top_k(scores, ["lookback", "period"], score_order(), max(sizes))
        .withColumn("portfolio_size", explode_literals(sizes))
        .filter(col("list_position") <= col("portfolio_size"))
        .groupBy("lookback", "portfolio_size", "period")
        .agg(avg("forward_return").alias("period_return"))
        .groupBy("lookback", "portfolio_size")
        .agg(
            count("*").alias("month_count"),
            avg("period_return").alias("mean_return"),
            F.min("period_return").alias("worst_return"),
            (product(1 + col("period_return")) - 1).alias("total_return"),
        )
    )
