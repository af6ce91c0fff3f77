"""Monte Carlo comparison of the momentum portfolios against random portfolios."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crestline.operators.calendar import join_calendar
from crestline.operators.ordered import with_row_number
from crestline.operators.skew import broadcast_or_salted_join
from crestline.plans.monthly import build_strategy_portfolios
from crestline.plans.monthly_backtest import realised_scores
from crestline.rules import NAIVE, MomentumRules
from crestline.storage.scratch import materialize

# This sample size estimates a proportion with a standard error of at most 0.0025.
NUM_RANDOM_PORTFOLIOS = 40_000

_TIE_TOLERANCE = 1e-9
_PERCENTILES = {"rival_p05": 5, "rival_p50": 50, "rival_p95": 95}


def compare_with_random_portfolios(
    bars: DataFrame, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Compute each strategy's monthly win rate against random portfolios and their percentiles."""
    scores = realised_scores(bars, rules, "period", "score")
    strategy_returns = materialize(
        build_strategy_portfolios(scores, rules.size)
        .groupBy("strategy", "rebalance_date")
        .agg(count("*").alias("holdings"), avg("forward_return").alias("period_return"))
    )
    excess_return = col("period_return") - col("rival_return")
    win_score = when(F.abs(excess_return) <= _TIE_TOLERANCE, 0.5).otherwise(
        (excess_return > 0).cast("double")
    )
    percentiles = (
        expr(
            f"percentile_disc({level / 100}) WITHIN GROUP (ORDER BY rival_return)"
        ).alias(name)
        for name, level in _PERCENTILES.items()
    )
    return (
        simulate_random_returns(scores, strategy_returns)
        .join(broadcast(strategy_returns), ["rebalance_date", "holdings"])
        .groupBy(*strategy_returns.columns)
        .agg(avg(win_score).alias("beaten_share"), *percentiles)
    )


def simulate_random_returns(scores: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Simulate equal-weighted random portfolio returns for each month and ``holdings`` count."""
    group_keys = ["rebalance_date", "holdings"]
    join_keys = ["rebalance_date", "position"]
    universe_sizes = scores.groupBy("rebalance_date").agg(count("*").alias("stocks"))
    months = join_calendar(
        portfolios.select(group_keys).distinct(), universe_sizes, "rebalance_date"
    )
    dates_by_size = months.groupBy("stocks", "holdings").agg(
        collect_list("rebalance_date").alias("days")
    )
    samples = (
        scores.sparkSession.range(NUM_RANDOM_PORTFOLIOS)
        .toDF("rival")
        .crossJoin(broadcast(dates_by_size))
        .withColumn("position", explode(_sample_positions()))
        .select(
            explode("days").alias("rebalance_date"), "holdings", "rival", "position"
        )
    )
    ranked = with_row_number(
        scores, ["rebalance_date"], ["forward_return", "symbol"], "position"
    )
    holdings = broadcast_or_salted_join(
        samples, materialize(ranked.select(*join_keys, "forward_return")), join_keys
    )
    return holdings.groupBy(*group_keys, "rival").agg(
        avg("forward_return").alias("rival_return")
    )


def _sample_positions() -> Column:
    """Sample ``holdings`` distinct positions from 1 to ``stocks`` using Floyd's algorithm."""

    def append_sample(acc: Column, upper_bound: Column) -> Column:
        candidate = pmod(xxhash64("rival", upper_bound), upper_bound) + 1
        return concat(
            acc,
            array(
                when(array_contains(acc, candidate), upper_bound).otherwise(candidate)
            ),
        )

    upper_bounds = sequence(col("stocks") - col("holdings") + 1, "stocks")
    return aggregate(upper_bounds, array().cast("array<long>"), append_sample)
