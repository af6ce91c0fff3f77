"""Monthly momentum portfolios, computed for all months in a single query plan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from crestline.functions.columns import explode_literals
from crestline.operators.calendar import (
    build_calendar,
    join_calendar,
    match_dates_backward,
)
from crestline.operators.holdings import (
    simulate_holdings,
    derive_trade_actions,
    with_equal_weights,
)
from crestline.operators.merge import lookup_join
from crestline.operators.top import with_population_rank, top_k
from crestline.plans.bars import (
    get_adjusted_closes,
    bar_window,
    get_closes,
    filter_traded,
    upsert_closes,
)
from crestline.plans.momentum import score_order, with_scores
from crestline.plans.screen import UNKNOWN_INDUSTRY, select_weekly_top
from crestline.plans.snapshot import deduplicate_prices
from crestline.rules import (
    MAX_BAR_AGE_DAYS,
    NAIVE,
    NEAR_HIGH,
    MomentumRules,
    ScreenRules,
)
from crestline.storage.scratch import materialize

MONTH_KEY = ["rebalance_date", "symbol"]


def _build_month_start_calendar(daily: DataFrame) -> DataFrame:
    months = daily.select("trade_date").distinct().groupBy(trunc("trade_date", "month"))
    return build_calendar(
        months.agg(F.min("trade_date").alias("rebalance_date")), "rebalance_date"
    )


def build_rebalance_calendar(bars: DataFrame) -> DataFrame:
    """Build a calendar with each month's first trading day as ``rebalance_date``."""
    return _build_month_start_calendar(filter_traded(bars))


def align_to_rebalance_dates(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each symbol's latest bar as of every rebalance date, with its ``forward_return``.

    Bars older than ``MAX_BAR_AGE_DAYS`` are dropped. The forward return runs to the last close on or
    before the next rebalance date and is null on the final date. The as-of join is implemented as
    an equi-join by exploding the calendar into all candidate bar dates.
    """
    period_start = date_add(
        lag("rebalance_date").over(Window.orderBy("rebalance_date")), 1
    )
    candidate_dates = calendar.withColumn(
        "trade_date", least(period_start, date_sub("rebalance_date", MAX_BAR_AGE_DAYS))
    ).withColumn("trade_date", explode(sequence("trade_date", "rebalance_date")))
    bars_with_next_date = daily.withColumn(
        "_following", lead("trade_date").over(bar_window())
    )
    latest_bars = join_calendar(
        bars_with_next_date, candidate_dates, "trade_date"
    ).filter(isnull("_following") | (col("_following") > col("rebalance_date")))

    symbol_window = Window.partitionBy("symbol").orderBy("period")
    next_close = when(
        lead("period").over(symbol_window) == col("period") + 1,
        lead("close").over(symbol_window),
    ).otherwise(col("close"))
    forward_return = when(isnotnull("next_date"), next_close / col("close") - 1)
    return (
        latest_bars.withColumn("forward_return", forward_return)
        .filter(datediff("rebalance_date", "trade_date") <= MAX_BAR_AGE_DAYS)
        .drop("_following", "trade_date", "close", "next_date")
    )


def _compute_rebalance_scores(
    daily_closes: DataFrame, calendar: DataFrame, lookback: int
) -> DataFrame:
    aligned_scores = align_to_rebalance_dates(
        with_scores(daily_closes, lookback), calendar
    )
    return aligned_scores.filter(isnotnull("momentum"))


def monthly_scores(bars: DataFrame, rules: MomentumRules = NAIVE) -> DataFrame:
    """Compute momentum, volatility, score and forward return per month and scored symbol."""
    daily_closes = (
        get_adjusted_closes(bars) if rules.split_adjusted else get_closes(bars)
    )
    return _compute_rebalance_scores(
        daily_closes, build_rebalance_calendar(bars), rules.lookback
    )


def _select_candidates(scores: DataFrame, vol_adjusted: Column) -> DataFrame:
    """Set ``score`` to the strategy's ranking metric and drop rows where it is null."""
    ranking_metric = when(vol_adjusted, col("score")).otherwise(col("momentum"))
    return scores.withColumn("score", ranking_metric).filter(isnotnull("score"))


def build_portfolios(scores: DataFrame, rules: MomentumRules = NAIVE) -> DataFrame:
    """Select each month's top rows from ``monthly_scores``, adding ranks and equal weights."""
    candidates = _select_candidates(scores, lit(rules.vol_adjusted))
    return with_equal_weights(top_k(candidates, ["period"], score_order(), rules.size))


def build_strategy_portfolios(scores: DataFrame, size: int = NAIVE.size) -> DataFrame:
    """Build the ``naive`` and ``vol_adjusted`` portfolios in one pass, labelled by ``strategy``."""
    stacked = scores.withColumn("strategy", explode_literals(["naive", "vol_adjusted"]))
    candidates = _select_candidates(stacked, col("strategy") == "vol_adjusted")
    return top_k(candidates, ["strategy", "period"], score_order(), size)


def _build_dated_trades(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    trades = join_calendar(
        derive_trade_actions(holdings), build_rebalance_calendar(bars), "period"
    )
    return trades.fillna({"weight": 0.0})


def rebalance(bars: DataFrame, rules: MomentumRules = NAIVE) -> DataFrame:
    """Return each month's holdings as buys and holds, and exited positions as zero-weight sells."""
    holdings = build_portfolios(monthly_scores(bars, rules), rules)
    detail_cols = ["list_position", "score", "weight"]
    trades = _build_dated_trades(
        holdings.select("period", "symbol", *detail_cols), bars
    )
    return trades.select(*MONTH_KEY, "trade_action", *detail_cols)


def buffered_rebalance(
    bars: DataFrame, rules: MomentumRules = NAIVE, max_hold_rank: int = 45
) -> DataFrame:
    """Rebalance with less turnover: sell a holding only when its rank exceeds ``max_hold_rank``."""
    join_keys = ["period", "symbol"]
    candidates = _select_candidates(
        monthly_scores(bars, rules), lit(rules.vol_adjusted)
    )
    scores = materialize(candidates.select(*join_keys, "score"))
    top_candidates = top_k(
        scores, ["period"], score_order(), max(max_hold_rank, 2 * rules.size)
    )
    holdings = simulate_holdings(
        top_candidates, rules.size, keep=col("list_position") <= max_hold_rank
    )
    trades = lookup_join(
        _build_dated_trades(with_equal_weights(holdings), bars), scores, join_keys
    )
    # A sold stock may be far outside the top candidates, so rank against all of the month's scores.
    sort_key = when(isnotnull("score"), struct(-col("score"), "symbol"))
    return with_population_rank(
        trades, scores, ["period"], sort_key, "momentum_position"
    ).select(*MONTH_KEY, "trade_action", "momentum_position", "weight")


def get_snapshots_at_rebalance(snapshots: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest snapshot as of each ``rebalance_date``, deduplicated by symbol."""
    date_pairs = match_dates_backward(
        build_rebalance_calendar(bars), "rebalance_date", snapshots, "updatedat"
    )
    return join_calendar(snapshots, date_pairs, "updatedat").dropDuplicates(MONTH_KEY)


def build_member_portfolios(
    bars: DataFrame, snapshots: DataFrame, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Build portfolios from point-in-time index members to avoid survivorship bias."""
    members = get_snapshots_at_rebalance(snapshots, bars).select(
        *MONTH_KEY, col("updatedat").alias("member_date")
    )
    return build_portfolios(
        monthly_scores(bars, rules).join(members, MONTH_KEY), rules
    ).select(
        "rebalance_date", "member_date", "symbol", "list_position", "momentum", "weight"
    )


def compute_industry_exposure(
    bars: DataFrame, snapshots: DataFrame, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Compare each industry's weight in ``build_member_portfolios`` to its share of index members."""
    group_keys = ["rebalance_date", "industry"]
    members = get_snapshots_at_rebalance(snapshots, bars).select(
        *MONTH_KEY, coalesce("industry", lit(UNKNOWN_INDUSTRY)).alias("industry")
    )
    exposure = (
        build_portfolios(monthly_scores(bars, rules).join(members, MONTH_KEY), rules)
        .groupBy(group_keys)
        .agg(count("*").alias("holdings"), F.sum("weight").alias("portfolio_weight"))
    )
    industry_sizes = members.groupBy(group_keys).count()
    index_sizes = industry_sizes.groupBy("rebalance_date").agg(
        F.sum("count").alias("index_size")
    )
    index_weight = col("count") / col("index_size")
    return join_calendar(
        exposure.join(industry_sizes, group_keys), index_sizes, "rebalance_date"
    ).select(
        *exposure.columns,
        index_weight.alias("index_weight"),
        (col("portfolio_weight") - index_weight).alias("active_weight"),
    )


def find_industry_leaders(
    bars: DataFrame, snapshots: DataFrame, top_n: int = 3, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Return the top stocks by momentum per month and industry, with the industry's mean."""
    group_keys = ["rebalance_date", "industry"]
    industries = (
        get_snapshots_at_rebalance(snapshots, bars)
        .select(*MONTH_KEY, "industry")
        .dropna()
    )
    scores = monthly_scores(bars, rules).join(industries, MONTH_KEY)
    industry_stats = scores.groupBy(group_keys).agg(
        avg("momentum").alias("industry_momentum"), count("*").alias("industry_size")
    )
    top_stocks = top_k(scores, group_keys, score_order("momentum"), top_n)
    return top_stocks.select(*group_keys, "symbol", "list_position", "momentum").join(
        industry_stats, group_keys
    )


def compute_consensus(
    bars: DataFrame,
    snapshots: DataFrame,
    rules: MomentumRules = NAIVE,
    screen_rules: ScreenRules = NEAR_HIGH,
) -> DataFrame:
    """Flag which of the three strategies select each stock in each month."""
    momentum_portfolios = build_strategy_portfolios(
        monthly_scores(bars, rules), rules.size
    )
    date_pairs = match_dates_backward(
        build_rebalance_calendar(bars), "rebalance_date", snapshots, "updatedat"
    )
    snapshot_prices = deduplicate_prices(
        join_calendar(snapshots, date_pairs, "updatedat", "left_semi")
    )
    near_high = join_calendar(
        select_weekly_top(snapshot_prices, screen_rules), date_pairs, "updatedat"
    )
    selections = momentum_portfolios.select(*MONTH_KEY, "strategy").unionByName(
        near_high.select(*MONTH_KEY, lit("near_high").alias("strategy"))
    )
    flags = (
        bool_or(col("strategy") == name).alias(f"in_{name}")
        for name in ("naive", "vol_adjusted", "near_high")
    )
    return selections.groupBy(MONTH_KEY).agg(*flags, count("*").alias("votes"))


def restatements(
    bars: DataFrame, updates: DataFrame, rules: MomentumRules = NAIVE
) -> DataFrame:
    """Return the portfolio ranks that change after upserting ``updates`` into the price history."""
    if rules.split_adjusted:
        raise ValueError("restatements compare unadjusted closes")

    def compute_ranks(
        daily_closes: DataFrame, calendar: DataFrame, output_col: str
    ) -> DataFrame:
        holdings = build_portfolios(
            _compute_rebalance_scores(daily_closes, calendar, rules.lookback), rules
        )
        return holdings.select(*MONTH_KEY, col("list_position").alias(output_col))

    updated_closes = upsert_closes(bars, updates)
    before = compute_ranks(
        get_closes(bars), build_rebalance_calendar(bars), "position_before"
    )
    after = compute_ranks(
        updated_closes, _build_month_start_calendar(updated_closes), "position_after"
    )
    is_unchanged = col("position_before").eqNullSafe(col("position_after"))
    return before.join(after, MONTH_KEY, "full").filter(~is_unchanged)
