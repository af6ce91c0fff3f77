"""Tests for the generic operators against plain Python reference results, using skewed data."""

import math
import random
import statistics
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, nullif, spark_partition_id

from crestline.operators import checks, merge, ordered
from crestline.operators.calendar import build_calendar, match_dates_backward
from crestline.operators.components import connected_components, label_local_components
from crestline.operators.folds import highest, lowest, sum_fold
from crestline.operators.holdings import simulate_holdings, derive_trade_actions
from crestline.operators.skew import grid_join, salted_join
from crestline.operators.tiles import compare_in_tiles
from crestline.operators.top import with_population_rank, top_k
from crestline.operators.trailing import trailing_before, with_rolling_sum
from crestline.operators.versions import merge_scd2_history
from tests.compare import collect_sorted_tuples
from tests.markets import make_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(7)
# Skewed data: most rows share one hot key, and most of those tie on the same value.
ROWS = [
    (
        row_id,
        _rng.choice(["hot"] * 6 + ["a", "z"]),
        _rng.choice([5, 5, _rng.randint(0, 60)]),
    )
    for row_id in range(601)
] + [(601, "lone", 3)]


@pytest.fixture
def skewed(spark):
    return make_dataframe(
        spark, "id bigint, team string, value bigint", ROWS
    ).repartition(5)


def get_preceding_values(team, before_id=math.inf):
    return [
        value
        for row_id, row_team, value in ROWS
        if row_team == team and row_id < before_id
    ]


def test_with_preceding_aggregates(skewed):
    null_key_df = skewed.withColumn("team", nullif("team", lit("hot")))
    result_df = ordered.with_preceding_aggregates(
        null_key_df,
        ["team"],
        ["id"],
        most=highest("value"),
        least=lowest("value"),
        sum=sum_fold("value"),
    )
    assert collect_sorted_tuples(result_df, "id", "most", "least", "sum") == [
        (
            row_id,
            max(preceding, default=None),
            min(preceding, default=None),
            sum(preceding),
        )
        for row_id, team, _ in ROWS
        for preceding in [get_preceding_values(team, row_id)]
    ]


def test_row_number_spreads_hot_key_across_partitions(skewed):
    numbered_df = ordered.with_row_number(skewed, ["team"], ["value", "id"], "position")
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("position")
    )
    assert max(
        row_count for _, row_count, _ in collect_sorted_tuples(partition_stats_df)
    ) < 0.7 * len(get_preceding_values("hot"))


def test_tied_values_share_rank(skewed):
    ranked_df = ordered.with_rank(skewed, ["team"], "value", "first")
    ranked_df = ordered.with_rank(
        ranked_df, ["team"], "value", "mean", mean_of_ties=True
    )
    assert collect_sorted_tuples(ranked_df, "id", "first", "mean") == [
        (
            row_id,
            smaller_count + 1,
            smaller_count + (get_preceding_values(team).count(value) + 1) / 2,
        )
        for row_id, team, value in ROWS
        for smaller_count in [
            sum(other < value for other in get_preceding_values(team))
        ]
    ]


@pytest.mark.parametrize("column", ["value", "id"])
def test_exact_median(skewed, column):
    column_index = skewed.columns.index(column)
    assert collect_sorted_tuples(
        ordered.exact_median(skewed, ["team"], column, "median")
    ) == [
        (team, statistics.median(row[column_index] for row in ROWS if row[1] == team))
        for team in ("a", "hot", "lone", "z")
    ]


@pytest.mark.parametrize("largest_pushed_limit", ["1000", "3"])
def test_top_k(skewed, set_conf, largest_pushed_limit):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", largest_pushed_limit)
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    top_df = top_k(skewed, ["team"], [desc("value"), "id"], 7)
    assert collect_sorted_tuples(top_df, "team", "list_position", "id") == [
        (team, index + 1, row[0])
        for team in ("a", "hot", "lone", "z")
        for index, row in enumerate([row for row in sorted_rows if row[1] == team][:7])
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_population_rank_matches_full_rank(skewed, monkeypatch, broadcast_limit):
    monkeypatch.setattr("crestline.operators.skew.MAX_BROADCAST_ROWS", broadcast_limit)
    subset_df = skewed.filter("id < 25")
    actual_df = with_population_rank(subset_df, skewed, ["team"], "value", "rank")
    expected_df = ordered.with_rank(skewed, ["team"], "value", "rank").filter("id < 25")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, skewed, set_conf, how
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = make_dataframe(
        spark, "team string, coach string", [("hot", "x"), ("a", "y"), ("none", "z")]
    )
    joined_df = salted_join(skewed, lookup_df, ["team"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "team", how)
    )
    partition_sizes = collect_sorted_tuples(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 0.5 * len(get_preceding_values("hot"))


def test_grid_join_splits_hot_key_on_either_side(spark, skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_df = make_dataframe(
        spark, "team string, coach int", [("hot", 0), *(("lone", n) for n in range(50))]
    )
    for sides in ((small_df, skewed), (skewed, small_df)):
        joined_df = grid_join(*sides, ["team"], 10)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            sides[0].join(sides[1], "team")
        )
        partition_sizes = collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert max(partition_sizes)[0] < 0.5 * len(get_preceding_values("hot"))


def test_trailing_before(spark):
    rng = random.Random(3)
    rows = [
        (symbol, date(1969, 12, 1) + timedelta(day), rng.choice([None, *range(50)]))
        for symbol in "AB"
        for day in sorted(rng.sample(range(200), 60))
    ]
    series_df = make_dataframe(spark, "symbol string, day date, value bigint", rows)
    trailing_df = trailing_before(
        series_df, "day", 10, most=highest("value"), sum=sum_fold("value")
    )
    assert collect_sorted_tuples(trailing_df, "symbol", "day", "most", "sum") == [
        (symbol, day, max(non_null_values, default=None), sum(non_null_values))
        for symbol, day, _ in rows
        for window_values in [
            [v for s, d, v in rows if s == symbol and 0 < (day - d).days < 10]
        ]
        for non_null_values in [[value for value in window_values if value is not None]]
    ]


def test_rolling_sum_has_no_residual_error_after_large_values_leave_window(spark):
    values = [1900.123, 5.3, 1e-13, 3e-14, 2e-13, 0.0, 0.0, 0.0]
    rows = [("A", *row) for row in enumerate(values)]
    series_df = make_dataframe(spark, "symbol string, n int, x double", rows)
    sums = [
        row[1]
        for row in collect_sorted_tuples(
            with_rolling_sum(series_df, "n", "x", 3, "sum"), "n", "sum"
        )
    ]
    expected = [
        math.fsum(values[max(0, end - 2) : end + 1]) for end in range(len(values))
    ]
    assert sums == pytest.approx(expected, rel=1e-14, abs=1e-20)
    assert sums[-1] == 0


def test_get_latest_by_key_returns_whole_row_and_sorts_nulls_first(spark):
    rows = [
        ("A", None, 9, "untimed"),
        ("A", 1, 1, "old"),
        ("A", 1, 2, None),
        ("B", None, 3, ""),
    ]
    quotes_df = make_dataframe(
        spark, "symbol string, time int, id int, note string", rows
    )
    assert collect_sorted_tuples(
        merge.get_latest_by_key(quotes_df, ["symbol"], ["time", "id"])
    ) == [rows[2], rows[3]]


def test_match_dates_backward(spark):
    target_dates_df = make_dataframe(
        spark, "day date", [("2024-01-01",), ("2024-01-05",), ("2024-01-09",)]
    )
    known_dates_df = make_dataframe(
        spark, "known date", [("2024-01-02",), ("2024-01-05",), ("2024-01-10",)]
    )
    pairs = collect_sorted_tuples(
        match_dates_backward(
            build_calendar(target_dates_df, "day"), "day", known_dates_df, "known"
        )
    )
    assert [(target.day, matched.day) for target, matched in pairs] == [(5, 5), (9, 5)]


def test_derive_trade_actions(spark):
    rows = [(1, "A", 1), (2, "A", 2), (4, "A", 3)]
    holdings_df = make_dataframe(spark, "period int, symbol string, n int", rows)
    assert collect_sorted_tuples(
        derive_trade_actions(holdings_df), "period", "trade_action", "n"
    ) == [
        (1, "buy", 1),
        (2, "hold", 2),
        (3, "sell", None),
        (4, "buy", 3),
        (5, "sell", None),
    ]


def test_sold_holdings_are_not_rebought_in_same_period(spark):
    rows = [
        (period, symbol, index + 1, symbol != "A")
        for period in (1, 2, 3, 5)
        for index, symbol in enumerate("ABC")
    ]
    candidates_df = make_dataframe(
        spark, "period int, symbol string, list_position int, keep boolean", rows
    )
    holdings = collect_sorted_tuples(simulate_holdings(candidates_df, 2, col("keep")))
    symbols_by_period = [
        "".join(symbol for period, symbol in holdings if period == n)
        for n in range(1, 6)
    ]
    assert symbols_by_period == ["AB", "BC", "BC", "", "AB"]


def test_scd2_merge_ignores_duplicates_and_unknown_values(spark):
    schema = "symbol string, name string, valid_from int"
    initial_df = make_dataframe(
        spark, schema, [("A", None, 1), ("A", "x", 2), ("B", "y", 1)]
    )
    updates_df = make_dataframe(
        spark, schema, [("A", "late", 2), ("A", None, 3), ("A", "x", 4), ("A", "X", 5)]
    )
    history_df = merge_scd2_history(None, initial_df, ["name"], null_is_unknown=True)
    assert collect_sorted_tuples(
        merge_scd2_history(history_df, updates_df, ["name"], null_is_unknown=True)
    ) == [
        ("A", None, 1, 2),
        ("A", "X", 5, None),
        ("A", "x", 2, 5),
        ("B", "y", 1, None),
    ]


def test_each_pair_in_group_is_compared_in_exactly_one_bounded_tile(skewed):
    def generate_pairs(left, right, same_block):
        pairs = [
            {"a": min(a, b), "b": max(a, b), "rows": len(left) + len(right)}
            for a in left["symbol"].to_pylist()
            for b in right["symbol"].to_pylist()
            if a < b or not same_block
        ]
        return pa.Table.from_pylist(pairs)

    symbols_df = skewed.filter("id < 90 OR id = 601").withColumnRenamed("id", "symbol")
    actual = collect_sorted_tuples(
        compare_in_tiles(
            symbols_df, ["team"], generate_pairs, "a long, b long, rows long", 4
        )
    )
    expected = [(a[0], b[0]) for a, b in combinations(ROWS[:90], 2) if a[1] == b[1]]
    assert [pair[:2] for pair in actual] == expected
    assert max(pair[2] for pair in actual) <= 24


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), *((99, spoke) for spoke in range(10, 60)), (7, 7)]
    components = collect_sorted_tuples(
        connected_components(make_dataframe(spark, "a int, b int", edges), "a", "b")
    )
    assert components == [(n, 10) for n in (*range(11, 60), 99)] + [
        (n, 100) for n in range(101, 164)
    ]


@pytest.mark.parametrize("link_count", [0, 10, 20, 25, 30, 60])
def test_local_component_label_is_min_node_id(link_count):
    rng = random.Random(link_count)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(link_count)]
    components = [{node} for node in range(30)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        components = [
            merged if node in merged else component
            for node, component in enumerate(components)
        ]
    src, dst = np.array(edges, dtype=int).reshape(-1, 2).T
    assert list(label_local_components(30, src, dst)) == [
        min(component) for component in components
    ]


def test_data_quality_checks_report_failing_rows_and_counts(spark):
    rows = [("A", "buy"), ("A", "hold"), (None, None), (None, "sell")]
    tables = {"list": make_dataframe(spark, "symbol string, side string", rows)}
    quality_checks = [
        checks.Unique("list", "symbol"),
        checks.Unique("list", "side"),
        checks.NotNull("list", "symbol"),
        checks.AcceptedValues("list", "side", ("buy", "sell")),
    ]
    failures_df = checks.find_failing_rows(tables, quality_checks)
    assert collect_sorted_tuples(failures_df, "test_name", "failing_row") == [
        ("accepted_values", '{"symbol":"A","side":"hold"}'),
        ("not_null", '{"symbol":null,"side":"sell"}'),
        ("not_null", '{"symbol":null,"side":null}'),
        ("unique", '{"symbol":"A","count":2}'),
    ]
    assert collect_sorted_tuples(
        checks.summarise(failures_df, quality_checks).drop("table_name")
    ) == [
        ("side", "accepted_values", 1, False),
        ("side", "unique", 0, True),
        ("symbol", "not_null", 2, False),
        ("symbol", "unique", 1, False),
    ]
