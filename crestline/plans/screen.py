"""Rank stocks by their distance from the 52-week high.

Input snapshots must have one row per symbol and date (``updatedat``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from crestline.functions import prices
from crestline.functions.columns import explode_literals, first_matching_label
from crestline.functions.labels import row_key
from crestline.functions.money import MONEY, ratio_sort_key
from crestline.operators.calendar import build_calendar, join_calendar
from crestline.operators.ordered import exact_median, with_row_number, with_rank
from crestline.operators.top import with_population_rank, top_k
from crestline.rules import NEAR_HIGH, ScreenRules

RANK_COLUMNS = ("symbol", "company", "ltp", "yearlyhigh", "updatedat", "diff_rank")
UNKNOWN_INDUSTRY = "UNKNOWN"


def filter_eligible(snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Keep rows eligible for ranking: within the price band and strictly below their high."""
    return snapshots.filter(prices.in_price_band(rules) & prices.below_high())


def filter_qualifying(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Keep eligible rows whose gap to the high is within ``rules.max_gap_percent``."""
    return filter_eligible(snapshots, rules).filter(
        prices.near_by_price(rules.max_gap_percent)
    )


def _with_gap_rank(snapshots: DataFrame, rules: ScreenRules) -> DataFrame:
    return with_rank(
        filter_eligible(snapshots, rules), ["updatedat"], prices.gap(), "diff_rank"
    )


def rank_by_gap(snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Rank each date's eligible stocks by absolute price gap; ties share a ``diff_rank``."""
    return _with_gap_rank(snapshots, rules).select(*RANK_COLUMNS)


def select_weekly_top(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Select the qualifying rows with the smallest gaps per date and add ``list_position``."""
    return top_k(
        filter_qualifying(snapshots, rules),
        ["updatedat"],
        [prices.gap(), "symbol"],
        rules.size,
    )


def with_diff_rank(
    selected: DataFrame, snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Add the ``diff_rank`` of ``rank_by_gap`` to selected rows without ranking the whole market."""
    return with_population_rank(
        selected,
        filter_eligible(snapshots, rules),
        ["updatedat"],
        prices.gap(),
        "diff_rank",
    )


def build_weekly_buy_lists(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Build the ranked list for each date and tag its rows as buys."""
    ranked = with_diff_rank(select_weekly_top(snapshots, rules), snapshots, rules)
    return ranked.withColumn("buyorsell", lit("buy"))


def get_max_gap(quotes: DataFrame) -> Column:
    """Collect the maximum gap in ``quotes`` and return it as a literal column."""
    return lit(quotes.agg(F.max(prices.gap())).first()[0])


def select_candidate_quotes(
    quotes: DataFrame, top_n: int, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Select all eligible quotes up to the largest gap among the best ``top_n`` qualifying ones."""
    top_quotes = filter_qualifying(quotes, rules).orderBy(prices.gap()).limit(top_n)
    return filter_eligible(quotes, rules).filter(
        prices.gap() <= get_max_gap(top_quotes)
    )


def live_list(candidates: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Build the ranked list from the current quotes returned by ``select_candidate_quotes``."""
    sort_keys = [prices.gap(), "symbol"]
    ranked = with_rank(candidates, [], prices.gap(), "diff_rank")
    selected = filter_qualifying(ranked, rules).orderBy(*sort_keys).limit(rules.size)
    position = row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return selected.select(position.alias("list_position"), "*")


def ranked_history(snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH) -> DataFrame:
    """Return all rankings for display, with ``sort_position`` ordered by latest date, then rank."""
    sort_keys = [desc("updatedat"), "diff_rank", "symbol"]
    return with_row_number(
        rank_by_gap(snapshots, rules), [], sort_keys, "sort_position"
    ).select(
        "sort_position",
        row_key().alias("row_key"),
        "symbol",
        "company",
        "ltp",
        "yearlyhigh",
        prices.gap().cast(MONEY).alias("gap"),
        prices.gap_percent().alias("gap_percent"),
        "updatedat",
        "diff_rank",
    )


def rank_by_percent_gap(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Rank stocks by both percentage gap and absolute gap; the latter favours low-priced stocks."""
    with_absolute_rank = _with_gap_rank(snapshots, rules)
    ranked = with_rank(
        with_absolute_rank,
        ["updatedat"],
        ratio_sort_key(prices.gap(), "ltp"),
        "relative_rank",
    )
    return ranked.select(
        "updatedat",
        "symbol",
        prices.gap_percent().alias("gap_percent"),
        "diff_rank",
        "relative_rank",
        prices.near_by_price(rules.max_gap_percent).alias("near_by_price"),
        prices.near_by_high(rules.max_gap_percent).alias("near_by_high"),
    )


def compute_rank_changes(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Compare each stock's rank with its rank on the previous date, including entries and exits."""
    calendar = build_calendar(snapshots, "updatedat").drop("next_date")
    ranks = join_calendar(_with_gap_rank(snapshots, rules), calendar, "updatedat")
    period_offset = col("age")
    rank = col("diff_rank")
    rank_pairs = (
        ranks.withColumn("age", explode_literals([0, 1]))
        .groupBy("symbol", (col("period") + period_offset).alias("period"))
        .agg(
            F.max(when(period_offset == 0, rank)).alias("diff_rank"),
            F.max(when(period_offset == 1, rank)).alias("previous_rank"),
        )
    )
    rank_gain = col("previous_rank") - rank
    movement = first_matching_label(
        {
            "entered": isnull("previous_rank"),
            "left": rank.isNull(),
            "up": rank_gain > 0,
            "down": rank_gain < 0,
            "same": rank_gain == 0,
        }
    )
    return join_calendar(
        rank_pairs.filter(col("period") > 1), calendar, "period"
    ).select(
        "updatedat",
        "symbol",
        "diff_rank",
        "previous_rank",
        rank_gain.alias("places_gained"),
        movement.alias("movement"),
    )


def compute_industry_breadth(
    snapshots: DataFrame, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Compute the share of stocks near their high per date, by industry and for the whole index."""
    group_keys = ["updatedat", "breadth_level", "industry"]
    industry = when(col("breadth_level") == "index", "ALL").otherwise(
        coalesce("industry", lit(UNKNOWN_INDUSTRY))
    )
    members = snapshots.withColumn(
        "breadth_level", explode_literals(["industry", "index"])
    ).withColumn("industry", industry)
    is_priced = (col("ltp") > 0) & isnotnull("yearlyhigh")
    counts = members.groupBy(group_keys).agg(
        count("*").alias("member_count"),
        count_if(is_priced).alias("priced_count"),
        count_if(is_priced & prices.near_by_price(rules.max_gap_percent)).alias(
            "near_count"
        ),
    )
    medians = exact_median(
        members.filter(is_priced),
        group_keys,
        prices.gap_percent(),
        "median_gap_percent",
    )
    breadth = counts.withColumn("near_share", try_divide("near_count", "priced_count"))
    return breadth.join(medians, group_keys, "left")
