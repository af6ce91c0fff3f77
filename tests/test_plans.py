"""Tests for the physical plan properties that performance at scale depends on."""

import contextlib
import io
import re

import pytest

from crestline.plans import bars, momentum, monthly, ranges, screen
from crestline.plans.drawdowns import worst_drawdowns
from crestline.plans.snapshot import deduplicate_prices, update_prices
from crestline.sources.exchange import parse_payloads
from crestline.sources.feed import accepted_records, parse_messages
from crestline.sources.landed import load, repartition_small_scan
from crestline.sources.pages import extract_quotes, get_latest_valid_pages


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture
def dataset(spark, awkward_market, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: load(spark, awkward_market, name)


@pytest.mark.parametrize(
    "analysis",
    [
        bars.log_returns,
        bars.trailing_volatility,
        bars.adjust_for_splits,
        momentum.daily_scores,
        ranges.daily_ranges,
        worst_drawdowns,
    ],
)
def test_bars_are_shuffled_once_after_map_side_deduplication(dataset, analysis):
    plan = get_query_plan(analysis(dataset("daily_bars")))
    assert plan.count("Exchange") == 1
    assert (
        "partial_collect_set" in plan.partition("Exchange hashpartitioning(symbol")[2]
    )


@pytest.mark.parametrize(
    "analysis", [momentum.daily_scores, ranges.daily_ranges, ranges.weekend_snapshots]
)
def test_trailing_year_aggregates_avoid_sliding_window_frames(dataset, analysis):
    aggregate_pattern = (
        r"(?:sum|min|max)\([^\]]*? windowspecdefinition\(.*?frame\(\w+, (\w+|-)"
    )
    frame_starts = re.findall(
        aggregate_pattern, get_query_plan(analysis(dataset("daily_bars")))
    )
    assert set(frame_starts) == {"unboundedpreceding"}


def test_volatility_scans_only_one_year_of_close_prices(dataset):
    scan = get_query_plan(bars.trailing_volatility(dataset("daily_bars"))).partition(
        "PushedFilters"
    )[2]
    assert (
        "GreaterThan(trade_date,2022-07-25)" in scan
        and "GreaterThan(close_price,0.00)" in scan
    )
    assert "high_price" not in scan


def test_screen_pushes_down_price_filter_and_limits_groups_before_shuffle(dataset):
    weekly_top_df = screen.select_weekly_top(
        deduplicate_prices(dataset("company_snapshots"))
    )
    plan = get_query_plan(weekly_top_df.select("updatedat", "symbol"))
    pre_shuffle_plan = plan.partition("Exchange hashpartitioning(updatedat")[2]
    assert re.search("WindowGroupLimit .* 20, Partial", pre_shuffle_plan)
    scan = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThan(ltp,20.00), LessThan(ltp,50000.00)" in scan
        and "company" not in scan
    )


def test_plain_momentum_skips_volatility_and_uses_only_broadcast_joins(dataset):
    plan = get_query_plan(monthly.rebalance(dataset("daily_bars")))
    assert "_square" not in plan
    assert set(re.findall(r"\w+Join|Cartesian", plan)) == {"BroadcastHashJoin"}


def test_feed_is_reduced_to_latest_quotes_before_shuffle(dataset):
    plan = get_query_plan(
        update_prices(dataset("company_snapshots"), dataset("quote_records"))
    )
    assert "partial_max" in plan and "Window" not in plan


def test_filters_do_not_duplicate_parsing(dataset):
    pages_plan = get_query_plan(
        get_latest_valid_pages(extract_quotes(dataset("quote_pages")))
    )
    assert pages_plan.count("EvalPython") == 1
    payloads_plan = get_query_plan(
        parse_payloads(dataset("exchange_quotes")).filter("error IS NULL")
    )
    assert payloads_plan.count("from_json") == 1
    messages_plan = get_query_plan(
        accepted_records(parse_messages(dataset("feed_messages")))
    )
    assert messages_plan.count("from_json") == 2 and "Python" not in messages_plan


def test_input_with_enough_partitions_is_not_shuffled(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        repartition_small_scan(spark.range(100, numPartitions=parallelism))
    )
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
