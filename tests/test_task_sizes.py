"""The number of history rows sorted per task stays bounded regardless of the number of stocks."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, spark_partition_id

from crestline.operators.merge import collect_histories, deduplicate_series
from crestline.operators.skew import ROWS_PER_TASK_SETTING, limit_task_size
from crestline.operators.trailing import trailing_before
from crestline.plans import breakouts, price_cleaning, ranges
from crestline.queries import equivalent_sql
from crestline.sources.landed import load
from crestline.storage.scratch import materialize
from tests.compare import assert_same_rows, records, run_sql
from tests.markets import parse_utc_timestamp, write_market

SQL = equivalent_sql()
# The target is 200 of the market's 6,000 bars per task, but hash partitioning is uneven.
MAX_ROWS_PER_TASK = 600
MAX_ROUND_ROBIN_ROWS = 2500


@pytest.fixture(scope="module")
def wide_market(tmp_path_factory):
    """Write 200 stocks with 30 bars each over 33 days, and quotes on days with and without a close."""
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(33)]
    bars, quotes = [], []
    for symbol in (f"S{index}" for index in range(200)):
        for day in rng.sample(days, 30):
            close = rng.randint(60, 140) if rng.random() < 0.95 else 0
            bars.append((symbol, day, close, close + 2, close - 2, None))
        for day in rng.sample(days, 5):
            ts = parse_utc_timestamp(f"{day} 09:00")
            quotes.append(
                (len(quotes), ts, ts, None, symbol, rng.randint(60, 140) + 0.5, 200.0)
            )
    tables = {"daily_bars": bars, "quote_records": quotes}
    return write_market(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture
def bars(spark, wide_market, set_conf):
    set_conf(ROWS_PER_TASK_SETTING, "40")
    return load(spark, wide_market, "daily_bars")


def largest_task(rows: DataFrame) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("shuffle_partitions", ["2", "31", "200"])
def test_deduplication_bounds_task_size_for_any_shuffle_partitions(
    bars, set_conf, shuffle_partitions
):
    set_conf("spark.sql.shuffle.partitions", shuffle_partitions)
    assert largest_task(deduplicate_series(bars)) <= MAX_ROWS_PER_TASK
    assert_same_rows(deduplicate_series(bars.union(bars)), bars)


def test_deduplication_bounds_task_size_with_known_row_count(bars):
    deduplicated_df = deduplicate_series(bars, row_count=bars.count())
    assert largest_task(deduplicated_df) <= MAX_ROWS_PER_TASK
    assert_same_rows(deduplicated_df, bars)


def test_price_cleaning_bounds_task_size(spark, wide_market, bars):
    updates_df, quotes_df = (
        load(spark, wide_market, name) for name in ("bar_updates", "quote_records")
    )
    merged_df = price_cleaning.merged_history(bars, updates_df)
    history_df = materialize(merged_df)
    observations_df = price_cleaning.build_price_observations(history_df, quotes_df)
    clean_df = price_cleaning.forward_fill_closes(
        materialize(observations_df), price_cleaning.trading_days(history_df)
    )
    assert (
        max(map(largest_task, (merged_df, observations_df, clean_df)))
        <= MAX_ROWS_PER_TASK
    )
    assert_same_rows(clean_df, run_sql(SQL["clean_price_history"], wide_market))


@pytest.fixture
def trailing_tasks(monkeypatch):
    """Record the largest output partition size of each trailing window used in a test."""
    sizes = []

    def spy_trailing_before(rows, *args, **kwargs):
        sizes.append(
            largest_task(windowed_df := trailing_before(rows, *args, **kwargs))
        )
        return windowed_df

    for module in (breakouts, ranges):
        monkeypatch.setattr(module, "trailing_before", spy_trailing_before)
    return sizes


def test_breakouts_bound_window_task_size(bars, trailing_tasks, set_conf):
    def run_study():
        return records(
            breakouts.run_event_study(bars, (1, 5), min_earlier_bars=5, quiet_bars=3)
        )

    small_task_results = run_study()
    assert small_task_results and max(trailing_tasks) <= MAX_ROWS_PER_TASK
    set_conf(ROWS_PER_TASK_SETTING, "100000")
    assert_same_rows(small_task_results, run_study())


def test_daily_ranges_bound_window_task_size(wide_market, bars, trailing_tasks):
    assert_same_rows(
        ranges.daily_ranges(bars), run_sql(SQL["daily_52_week_range"], wide_market)
    )
    assert max(trailing_tasks) <= MAX_ROWS_PER_TASK


def test_market_breadth_bounds_window_task_size(wide_market, bars, trailing_tasks):
    assert_same_rows(
        ranges.compute_market_breadth(bars),
        run_sql(SQL["market_breadth_daily"], wide_market),
    )
    assert max(trailing_tasks) <= MAX_ROWS_PER_TASK


@pytest.fixture
def gathering_tasks(monkeypatch):
    """Record the largest input partition size of each ``collect_histories`` call in a test."""
    sizes = []

    def spy_collect_histories(rows):
        sizes.append(largest_task(rows))
        return collect_histories(rows)

    monkeypatch.setattr(
        "crestline.operators.merge.collect_histories", spy_collect_histories
    )
    return sizes


@pytest.mark.parametrize("symbol", ["BUSY", None])
def test_heavily_duplicated_symbol_does_not_skew_tasks(
    spark, bars, gathering_tasks, symbol
):
    stock_df = bars.filter("symbol = 'S0'").withColumn(
        "symbol", lit(symbol).cast("string")
    )
    duplicates_df = stock_df.crossJoin(spark.range(100)).drop("id")
    assert_same_rows(
        deduplicate_series(bars.union(duplicates_df)), bars.union(stock_df)
    )
    assert max(gathering_tasks) <= MAX_ROWS_PER_TASK


def test_breakouts_bound_history_aggregation_task_size(bars, gathering_tasks):
    assert records(
        breakouts.run_event_study(bars, (1, 5), min_earlier_bars=5, quiet_bars=3)
    )
    assert max(gathering_tasks) <= MAX_ROWS_PER_TASK


def test_daily_ranges_bound_history_aggregation_task_size(
    wide_market, bars, gathering_tasks
):
    assert_same_rows(
        ranges.daily_ranges(bars), run_sql(SQL["daily_52_week_range"], wide_market)
    )
    assert max(gathering_tasks) <= MAX_ROWS_PER_TASK


def test_market_breadth_bounds_history_aggregation_task_size(
    wide_market, bars, gathering_tasks
):
    assert_same_rows(
        ranges.compute_market_breadth(bars),
        run_sql(SQL["market_breadth_daily"], wide_market),
    )
    assert max(gathering_tasks) <= MAX_ROWS_PER_TASK


@pytest.fixture(scope="module")
def one_split_market(tmp_path_factory):
    """Write 4,000 stocks with 4 bars each over two years to a file read as one input split."""
    rng = random.Random(5)
    days = [date(2023, 1, 2) + timedelta(weeks=4 * n) for n in range(26)]
    bars = [
        (f"S{index}", day, close, close + 2, close - 2, None)
        for index in range(4000)
        for day, close in zip(rng.sample(days, 4), rng.choices(range(60, 70), k=4))
    ]
    return write_market(tmp_path_factory.mktemp("one_split"), {"daily_bars": bars})


@pytest.fixture
def split_bars(spark, one_split_market, set_conf):
    """Load 16,000 bars, enough for 321 tasks. Each map task should shuffle at most 2,000."""
    set_conf(ROWS_PER_TASK_SETTING, "10")
    return load(spark, one_split_market, "daily_bars")


@pytest.fixture
def dealing_tasks(split_bars, monkeypatch):
    """Record the largest input partition size of each ``repartition`` call in a test."""
    sizes = []
    original_repartition = type(split_bars).repartition

    def spy_repartition(rows, *args):
        sizes.append(largest_task(rows))
        return original_repartition(rows, *args)

    monkeypatch.setattr(type(split_bars), "repartition", spy_repartition)
    return sizes


def test_large_split_is_repartitioned_in_bounded_tasks_without_row_loss(
    split_bars, dealing_tasks
):
    input_df = split_bars.withColumn("symbol", nullif("symbol", lit("S0"))).union(
        split_bars
    )
    repartitioned_df = limit_task_size(input_df, "symbol", input_df.count())
    actual = records(repartitioned_df.withColumn("task", spark_partition_id()))
    symbol_partition_pairs = {(row["symbol"], row.pop("task")) for row in actual}
    assert len(symbol_partition_pairs) == 4001
    assert_same_rows(actual, input_df)
    assert max(dealing_tasks) <= MAX_ROUND_ROBIN_ROWS


def test_daily_ranges_bound_shuffle_map_task_size(
    one_split_market, split_bars, dealing_tasks
):
    expected = run_sql(SQL["daily_52_week_range"], one_split_market)
    assert_same_rows(ranges.daily_ranges(split_bars), expected)
    assert max(dealing_tasks) <= MAX_ROUND_ROBIN_ROWS


def test_market_breadth_bounds_shuffle_map_task_size(
    one_split_market, split_bars, dealing_tasks
):
    expected = run_sql(SQL["market_breadth_daily"], one_split_market)
    assert_same_rows(ranges.compute_market_breadth(split_bars), expected)
    assert max(dealing_tasks) <= MAX_ROUND_ROBIN_ROWS


def test_previous_closes_require_no_extra_sort(bars, capsys):
    ranges.compute_market_breadth(bars).explain()
    assert capsys.readouterr().out.count("Sort [symbol") == 2
