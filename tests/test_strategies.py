"""Tests for the trading strategies, using cases small enough to verify by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, month

from crestline.plans import momentum, monthly, ranges, screen, weekly_list
from crestline.rules import MomentumRules, ScreenRules
from crestline.sources import schemas
from crestline.sources.exchange import parse_payloads
from crestline.sources.landed import load
from crestline.storage.scratch import materialize
from tests import by_hand
from tests.compare import assert_same_rows, records, collect_sorted_tuples
from tests.markets import make_dataframe, money, read_rows

WEEKS = [date(2021, 3, 6) + timedelta(weeks=week) for week in range(4)]

BOUNDARY_PRICES = {
    "AAA": (100, 101),
    "BBB": (200, 201),
    "EDGE": (20.20, 21.21),
    "M&X": (100, 105.01),
    "BIG-N": (40_000, 40_040),
    "ATHI": (300, 300),
    "OVER": (310, 300),
    "LOW": (20, 20.50),
    "TOP": (50_000, 50_001),
    "NOQ": (None, None),
}


def make_snapshots(spark, *weekly_quotes):
    rows = [
        (f"{symbol} Ltd.", None, symbol, ltp, high, day)
        for day, quotes in zip(WEEKS, weekly_quotes)
        for symbol, (ltp, high) in quotes.items()
    ]
    return make_dataframe(spark, schemas.COMPANY_SNAPSHOTS, rows)


def bars(spark, days, **closes_by_symbol):
    rows = [
        (symbol, day, close, None, None, None)
        for symbol, closes in closes_by_symbol.items()
        for day, close in zip(days, closes)
    ]
    return make_dataframe(spark, schemas.DAILY_BARS, rows)


def test_ranking_and_current_list_at_boundary_prices(spark):
    snapshots_df = make_snapshots(spark, BOUNDARY_PRICES)
    expected_ranks = [(1, "AAA"), (1, "BBB"), (3, "EDGE"), (4, "M&X"), (5, "BIG-N")]
    assert (
        collect_sorted_tuples(screen.rank_by_gap(snapshots_df), "diff_rank", "symbol")
        == expected_ranks
    )
    expected_ranks.remove((4, "M&X"))
    assert (
        collect_sorted_tuples(
            weekly_list.build_current_list(snapshots_df), "diff_rank", "symbol"
        )
        == expected_ranks
    )


def test_weekly_list_state_over_four_weeks(spark):
    prices = [(100, 200, 300), (90, 201, 301), (100.5, 201, 280), (80, 150, 302)]
    snapshots_df = make_snapshots(
        spark, *(dict(zip("ABC", zip(week, (101, 202, 303)))) for week in prices)
    )
    rules = ScreenRules(size=2)
    stored_df = None
    states = []
    for day in WEEKS:
        current_df = weekly_list.build_current_list(
            snapshots_df.filter(col("updatedat") <= day), rules
        )
        stored_df = materialize(weekly_list.advance_list(stored_df, current_df))
        rows = collect_sorted_tuples(stored_df, "symbol", "updatedat", "buyorsell")
        states.append(
            ", ".join(
                f"{symbol}{entry_date.day} {side}" for symbol, entry_date, side in rows
            )
        )
    assert states == [
        "A6 buy, B6 buy",
        "A6 sell, B6 buy, C13 buy",
        "A6 sell, A20 buy, B6 buy, C13 sell",
        # Only C qualifies, so A's row from the previous week fills the list and A is not sold.
        "A6 sell, A20 buy, B6 sell, C13 sell, C27 buy",
    ]
    assert collect_sorted_tuples(
        stored_df.filter("symbol = 'A' AND buyorsell = 'sell'"), "ltp"
    ) == [(100,)]
    assert collect_sorted_tuples(
        weekly_list.build_current_list(snapshots_df, rules, latest_only=True), "symbol"
    ) == [("C",)]

    buy_lists_df = screen.build_weekly_buy_lists(snapshots_df, rules)
    entries_df = weekly_list.compute_list_entries(
        buy_lists_df, snapshots_df, rules.size
    )
    assert collect_sorted_tuples(
        weekly_list.replay_list(None, entries_df)
    ) == collect_sorted_tuples(stored_df)


def test_replay_from_existing_list(spark, awkward_market):
    snapshots_df = load(spark, awkward_market, "company_snapshots").distinct()
    entries_df = weekly_list.compute_list_entries(
        screen.build_weekly_buy_lists(snapshots_df), snapshots_df
    )
    replayed_df = weekly_list.replay_list(
        load(spark, awkward_market, "list_entries"), entries_df
    )
    existing_rows = read_rows(awkward_market, "list_entries")
    assert_same_rows(
        replayed_df, by_hand.weekly_list(records(snapshots_df), existing_rows)
    )


def test_scores_from_exchange_quotes(spark):
    run_date = WEEKS[0]
    quotes = dict(
        WILD=(110, 88), CALM=(105, 100), FLAT=(51, 50), NEW=(11, 10), ZERO=(5, 0)
    )
    rows = [
        (
            row_id,
            symbol,
            run_date,
            "2021-03-06 10:00",
            f'{{"dayHigh": {high}, "low52": {low}}}',
        )
        for row_id, (symbol, (high, low)) in enumerate(quotes.items())
    ]
    payloads_df = parse_payloads(make_dataframe(spark, schemas.EXCHANGE_QUOTES, rows))
    members_df = make_dataframe(
        spark, "run_date date, symbol string", [(run_date, symbol) for symbol in quotes]
    )
    bars_df = bars(
        spark,
        [date(2021, 3, n) for n in range(1, 5)],
        WILD=[100, 110, 99, 108.9],
        CALM=[100, 101, 103, 104],
        FLAT=[50, 50, 50],
        NEW=[10, 11],
    )
    ranked_by_rise = collect_sorted_tuples(
        momentum.top_by_rise_from_low(members_df, payloads_df),
        "list_position",
        "symbol",
    )
    assert [symbol for _, symbol in ranked_by_rise] == ["WILD", "NEW", "CALM", "FLAT"]
    vol_adjusted_df = momentum.top_by_rise_per_volatility(
        members_df, payloads_df, bars_df
    )
    assert collect_sorted_tuples(
        vol_adjusted_df, "list_position", "symbol", "score"
    ) == [
        (1, "CALM", pytest.approx(0.556364, abs=1e-6)),
        (2, "WILD", pytest.approx(0.135930, abs=1e-6)),
    ]


def test_monthly_rebalance(spark):
    days = ["2021-01-29", "2021-02-01", "2021-02-26", "2021-03-01"]
    closes_by_symbol = {
        "A": [100, 110, 100, 90],
        "B": [100, 105, 100, 120],
        "C": [100, 101, 100, 110],
    }
    bars_df = bars(spark, days, **closes_by_symbol)
    trades_df = monthly.rebalance(bars_df, MomentumRules(size=2, lookback=1))
    assert collect_sorted_tuples(
        trades_df.select(month("rebalance_date"), "symbol", "trade_action", "weight")
    ) == [
        (2, "A", "buy", 0.5),
        (2, "B", "buy", 0.5),
        (3, "A", "sell", 0.0),
        (3, "B", "hold", 0.5),
        (3, "C", "buy", 0.5),
    ]


def test_daily_ranges_preserve_precision_at_decimal_limits(spark):
    max_amount = money("9" * 17 + ".99")
    rows = [
        ("A", "2021-03-01", 1, max_amount, -max_amount, None),
        ("A", "2021-03-02", 2, 3, 1, None),
    ]
    ranges_df = ranges.daily_ranges(make_dataframe(spark, schemas.DAILY_BARS, rows))
    assert (
        collect_sorted_tuples(ranges_df, "yearlyhigh", "low52")
        == [(max_amount, -max_amount)] * 2
    )


def test_rebalance_has_no_lookahead_bias(spark, awkward_market):
    bars_df = load(spark, awkward_market, "daily_bars")
    rules = MomentumRules(vol_adjusted=True)
    point_in_time_df = monthly.rebalance(
        bars_df.filter("trade_date <= '2023-04-01'"), rules
    )
    full_history_df = monthly.rebalance(bars_df, rules).filter(
        "rebalance_date <= '2023-04-01'"
    )
    assert (
        collect_sorted_tuples(point_in_time_df)
        == collect_sorted_tuples(full_history_df)
        != []
    )


@pytest.mark.parametrize(
    ("rules", "settings"),
    [
        (ScreenRules, {"size": 0}),
        (ScreenRules, {"max_price": 5}),
        (MomentumRules, {"lookback": 0}),
    ],
)
def test_invalid_rules_raise_value_error(rules, settings):
    with pytest.raises(ValueError):
        rules(**settings)
