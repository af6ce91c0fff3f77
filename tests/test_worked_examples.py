"""Tests on small markets with hand-calculated expected results. The extreme prices are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from crestline.jobs import learning, momentum
from crestline.jobs.warehouse import Warehouse
from crestline.plans import luck
from crestline.plans.orders import Account, build_rebalance_orders
from crestline.queries import all_queries
from crestline.rules import NAIVE, MomentumRules
from crestline.sources.landed import get_dataset_paths
from crestline.sources.schemas import DAILY_BARS
from tests.compare import collect_sorted_tuples
from tests.markets import make_dataframe, write_market

QUERIES = all_queries()


def quote(
    record_id: int, symbol: str, ltp: float, high: float = 100, day: int = 4
) -> tuple:
    ts = f"2024-06-{day:02} 05:0{record_id}"
    return record_id, ts, ts, None, symbol, ltp, high


def bar(symbol: str, day: str, close: float | None, split: int | None = None) -> tuple:
    return symbol, f"2024-{day}", close, close, close, split


@pytest.fixture(scope="module")
def wild_market(tmp_path_factory) -> str:
    return write_market(
        tmp_path_factory.mktemp("wild"),
        {
            "quote_records": [
                quote(1, "A", 100),
                quote(2, "B", 1e18),
                quote(3, "C", 100, 3.4e38),
            ],
            "daily_bars": [bar(symbol, "06-03", 100) for symbol in "ABC"],
            "list_entries": [
                (symbol, None, 1, 1, "2024-06-01", 1, "buy") for symbol in "ABC"
            ],
        },
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("approx_gap_quantiles", ["quote_count"], [(3,)] * 5),
        ("approx_active_symbols", ["symbol_estimate", "near_estimate"], [(3, 2)] * 3),
        ("quote_spike_check", ["symbol", "ltp", "price_move"], [("B", None, 1e16)]),
        ("stream_industry_breadth", ["quote_count", "near_count"], [(3, 2)] * 2),
        ("stream_near_high_alerts", ["symbol", "ltp"], [("A", 100), ("B", None)]),
        (
            "stream_holding_exit_alerts",
            ["symbol", "ltp", "yearlyhigh"],
            [("C", 100, None)],
        ),
    ],
)
def test_quotes_with_decimal_overflow_are_not_dropped(
    spark, wild_market, name, columns, expected
):
    assert (
        collect_sorted_tuples(QUERIES[name](spark, wild_market), *columns) == expected
    )


def test_learning_includes_newly_quoted_symbol(spark, tmp_path):
    quotes = [
        *(quote(day, "A", 100, day=day) for day in range(3, 8)),
        quote(8, "NEW", 50, day=7),
    ]
    market = write_market(tmp_path, {"quote_records": quotes})
    input_paths = get_dataset_paths(market, "quote_records", "daily_bars")
    learning.learn_bad_quotes(spark, *input_paths, f"{market}/out")
    symbol_stats_df = Warehouse(spark, f"{market}/out")["liveliness_by_symbol"].read()
    assert collect_sorted_tuples(symbol_stats_df, "symbol") == [("A",), ("NEW",)]


def test_rebalance_orders_handle_stock_split_and_holding_change(spark):
    bars = [
        bar("A", "01-31", 10),
        bar("A", "02-01", 30),
        bar("A", "02-20", None, split=2),
    ]
    bars += [bar("A", "03-01", 17.5), bar("B", "02-01", 5), bar("B", "03-01", 7)]
    rules = MomentumRules(size=1, lookback=1)
    orders_df = build_rebalance_orders(
        make_dataframe(spark, DAILY_BARS, bars), Account(capital=1000), rules
    )
    amounts = [Decimal(text) for text in "0.99 9.01 1.16 1.15 1164.01 13.70".split()]
    assert collect_sorted_tuples(orders_df) == [
        (date(2024, 2, 1), "A", 30, 0, 33, 33, amounts[0], 1000, amounts[1]),
        (date(2024, 3, 1), "A", 17.5, 66, 0, -66, amounts[2], *amounts[4:]),
        (date(2024, 3, 1), "B", 7, 0, 164, 164, amounts[3], *amounts[4:]),
    ]
    with pytest.raises(ValueError, match="must cover"):
        Account(cost_rate=0.01)


def test_reconciles_feed_bars_with_stored_bars(spark, tmp_path):
    prices_by_symbol = {
        "EDGE": [101],
        "OFF": [101.01],
        "PEAK": [150, 100],
        "DIP": [50, 100],
        "HUGE": [1e18],
    }
    prices = [
        ("NEW", 1),
        ("BAD", 1),
        *(
            (symbol, ltp)
            for symbol in prices_by_symbol
            for ltp in prices_by_symbol[symbol]
        ),
    ]
    bars = [
        *(bar(symbol, "06-04", 100) for symbol in [*prices_by_symbol, "IDLE"]),
        bar("BAD", "06-04", 0),
    ]
    quotes = [quote(record_id, *price) for record_id, price in enumerate(prices)]
    tables = {
        "quote_records": quotes,
        "daily_bars": [*bars, bar("EARLIER", "06-03", 1)],
    }
    reconciliation_df = QUERIES["feed_bar_reconciliation"](
        spark, write_market(tmp_path, tables)
    )
    assert dict(collect_sorted_tuples(reconciliation_df, "symbol", "verdict")) == {
        "EDGE": "agrees",
        "OFF": "close_differs",
        "HUGE": "close_differs",
        "PEAK": "high_differs",
        "DIP": "low_differs",
        "NEW": "feed_only",
        "IDLE": "stored_only",
        "BAD": "stored_unusable",
    }


def test_cleaning_quarantines_invalid_closes_and_is_idempotent(spark, tmp_path):
    closes = {"06-03": 100, "06-04": None, "06-05": 1000, "06-06": 0, "06-07": 52}
    bars = [
        bar("A", day, close, 2 if day == "06-07" else None)
        for day, close in closes.items()
    ]
    bars += [bar("B", day, 1) for day in closes]
    market = write_market(
        tmp_path, {"daily_bars": bars, "quote_records": [quote(1, "A", 102)]}
    )
    input_paths = get_dataset_paths(
        market, "daily_bars", "bar_updates", "quote_records"
    )
    for _ in range(2):
        clean_df = momentum.clean_prices(spark, *input_paths, f"{market}/out").filter(
            "symbol = 'A'"
        )
    rows = collect_sorted_tuples(
        clean_df, "trade_date", "price_source", "adjusted_close"
    )
    forward_filled = [("carried", 51)] * 2
    assert [row[1:] for row in rows] == [
        ("history", 50),
        ("feed", 51),
        *forward_filled,
        ("history", 52),
    ]
    rejected_df = Warehouse(spark, f"{market}/out")["rejected_closes"].read()
    expected_rejections = [
        (None, "missing_close"),
        (0, "not_positive"),
        (1000, "spike"),
    ]
    assert (
        collect_sorted_tuples(rejected_df, "close_price", "reason")
        == expected_rejections
    )


def make_monthly_scores(spark, num_stocks: int, forward_return_expr: str):
    return spark.range(num_stocks).selectExpr(
        "DATE'2024-01-31' AS rebalance_date",
        "1 AS period",
        "string(id) AS symbol",
        "double(id + 1) AS momentum",
        "double(id + 1) AS score",
        f"double({forward_return_expr}) AS forward_return",
    )


def test_random_portfolios_sample_actual_returns_in_large_universe(spark, monkeypatch):
    monkeypatch.setattr(
        luck, "realised_scores", lambda *_: make_monthly_scores(spark, 32_768, "id")
    )
    comparison_df = luck.compare_with_random_portfolios(None, replace(NAIVE, size=1))
    rows = collect_sorted_tuples(comparison_df, "rival_p05", "rival_p50", "rival_p95")
    assert rows == [pytest.approx((1638, 16_384, 31_130), abs=300)] * 2
    assert all(value.is_integer() for row in rows for value in row)


def test_random_portfolios_sample_uniformly_without_replacement(spark):
    scores_df = make_monthly_scores(spark, 4, "array(0, 2, 4, 8)[id]")
    random_returns_df = luck.simulate_random_returns(
        scores_df, scores_df.selectExpr("rebalance_date", "2L AS holdings")
    )
    means, counts = np.unique(
        random_returns_df.toArrow()["rival_return"], return_counts=True
    )
    assert means.tolist() == [1, 2, 3, 4, 5, 6]
    assert counts / luck.NUM_RANDOM_PORTFOLIOS == pytest.approx([1 / 6] * 6, abs=0.01)
