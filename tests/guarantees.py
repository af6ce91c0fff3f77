"""Checks for queries with no exact expected result: error bounds, optimality, holdout quality."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from crestline.queries import equivalent_sql, expand_sql
from tests import by_hand
from tests.by_hand import group_by_date, select_columns
from tests.compare import assert_same_rows, run_sql


def _load_priced_quotes(data_dir: str) -> list[dict]:
    return run_sql(expand_sql("FROM {{quotes}} WHERE ltp > 0"), data_dir)


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    ranks = pd.Series(scores).rank()
    concordant_pairs = ranks[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * (len(labels) - positives))


def approx_random_portfolio_test(rows: list[dict], data_dir: str) -> None:
    columns = ("strategy", "rebalance_date", "holdings", "period_return")
    monthly_rows = run_sql(equivalent_sql()["monthly_portfolio_performance"], data_dir)
    expected = [
        select_columns(row, *columns)
        for row in monthly_rows
        if row["strategy"] != "universe"
    ]
    assert_same_rows([select_columns(row, *columns) for row in rows], expected)
    scores = run_sql(
        expand_sql("WITH bars AS {{bars}} FROM {{monthly_scores}}"), data_dir
    )
    universes = group_by_date(scores, "rebalance_date")
    rng = np.random.default_rng(1)
    for row in rows:
        returns = [
            stock["forward_return"] for stock in universes[row["rebalance_date"]]
        ]
        shuffled = rng.permuted(np.tile(returns, (30_000, 1)), axis=1)
        simulated_returns = shuffled[:, : row["holdings"]].mean(axis=1)
        excess_signs = np.sign((row["period_return"] - simulated_returns).round(9))
        assert row["beaten_share"] == pytest.approx(
            (excess_signs.mean() + 1) / 2, abs=0.015
        )
        for level in (5, 50, 95):
            low, high = np.percentile(simulated_returns, [level - 1.5, level + 1.5])
            assert low - 1e-9 <= row[f"rival_p{level:02}"] <= high + 1e-9


def approx_correlated_pairs(rows: list[dict], data_dir: str) -> None:
    exact_pairs = by_hand.compute_pair_correlations(data_dir, 200)
    actual = {
        (r["symbol_a"], r["symbol_b"]): (r["common_days"], r["correlation"])
        for r in rows
    }
    assert len(actual) == len(rows)
    for pair, values in actual.items():
        assert values == pytest.approx(exact_pairs[pair], rel=1e-9)
    assert len(exact_pairs) - len(actual) <= math.ceil(len(exact_pairs) / 10)


def approx_momentum_percentiles(rows: list[dict], data_dir: str) -> None:
    exact = run_sql(equivalent_sql()["daily_momentum_scores"], data_dir)
    columns = ("trade_date", "symbol", "momentum")
    assert_same_rows(
        [select_columns(row, *columns) for row in rows],
        [select_columns(row, *columns) for row in exact],
    )
    for day_rows in group_by_date(rows, "trade_date").values():
        momentum, strength = np.array(
            sorted((r["momentum"], r["strength"]) for r in day_rows)
        ).T
        assert (
            strength >= momentum.searchsorted(momentum, "left") / len(day_rows) - 0.01
        ).all()
        assert (
            strength <= momentum.searchsorted(momentum, "right") / len(day_rows) + 0.01
        ).all()
        assert (np.diff(strength) >= 0).all() and 0 <= strength[0] and strength[-1] <= 1
        assert not np.diff(strength)[np.diff(momentum) == 0].any()


def approx_gap_quantiles(rows: list[dict], data_dir: str) -> None:
    quotes_by_date = group_by_date(_load_priced_quotes(data_dir), "quote_date")
    estimates = group_by_date(rows, "quote_date")
    assert estimates.keys() == quotes_by_date.keys()
    for day, quotes in quotes_by_date.items():
        gaps = np.array(
            [float(by_hand.gap(quote) / quote["ltp"] * 100) for quote in quotes]
        )
        quantiles = sorted(
            (row["gap_percent"], row["percent_level"]) for row in estimates[day]
        )
        assert [level for _, level in quantiles] == [5, 25, 50, 75, 95]
        assert {row["quote_count"] for row in estimates[day]} == {len(gaps)}
        for estimate, level in quantiles:
            is_equal = np.isclose(gaps, estimate, rtol=1e-9)
            assert is_equal.any()
            assert 100 * ((gaps < estimate) & ~is_equal).mean() <= level + 1
            assert 100 * ((gaps < estimate) | is_equal).mean() >= level - 1


def approx_active_symbols(rows: list[dict], data_dir: str) -> None:
    quoted_symbols = defaultdict(set)
    near_high_symbols = defaultdict(set)
    for quote in _load_priced_quotes(data_dir):
        day = quote["quote_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            quoted_symbols[period].add(quote["symbol"])
            if quote["is_near"]:
                near_high_symbols[period].add(quote["symbol"])
    assert sorted((row["grain"], row["period_start"]) for row in rows) == sorted(
        quoted_symbols
    )
    for row in rows:
        for column, symbols in (
            ("symbol_estimate", quoted_symbols),
            ("near_estimate", near_high_symbols),
        ):
            exact_count = len(symbols[row["grain"], row["period_start"]])
            assert abs(row[column] - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def approx_busiest_symbols(rows: list[dict], data_dir: str) -> None:
    sql = "SELECT received_at::DATE AS day, symbol FROM quote_records WHERE symbol IS NOT NULL"
    exact_counts = Counter(
        (row["day"], row["symbol"]) for row in run_sql(sql, data_dir)
    )
    totals = Counter(day for day, _ in exact_counts.elements())
    reported = {(row["received_date"], row["symbol"]): row for row in rows}
    assert len(reported) == len(rows)
    assert {
        key for key, n in exact_counts.items() if n * 100 >= totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row["total_rows"] == totals[key[0]]
        assert (
            abs(row["row_estimate"] - exact_counts[key])
            <= 0.005 * totals[key[0]]
            <= exact_counts[key]
        )


def learned_near_high_exit(rows: list[dict], data_dir: str) -> None:
    sql = """
        SELECT DISTINCT r.symbol, r.updatedat, (n.yearlyhigh - n.ltp) * 100 > 5 * n.ltp AS exited,
            r.gap::DOUBLE / r.ltp::DOUBLE AS distance
        FROM {{ranked}} r JOIN {{weeks}} w USING (updatedat)
        JOIN company_snapshots n ON n.symbol = r.symbol AND n.updatedat = w.next_date
        WHERE r.gap * 100 <= 5 * r.ltp AND n.ltp > 0 AND n.yearlyhigh IS NOT NULL
    """
    weeks = list(group_by_date(run_sql(expand_sql(sql), data_dir)).values())
    train_rows = sum(weeks[:-12], [])
    holdout_rows = sum(weeks[-12:], [])
    columns = ("symbol", "updatedat", "exited")
    assert_same_rows(
        [select_columns(row, *columns) for row in rows],
        [select_columns(row, *columns) for row in holdout_rows],
    )

    probabilities = np.array([row["exit_probability"] for row in rows])
    exited = [row["exited"] for row in rows]
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    if len({row["exited"] for row in train_rows}) < 2:
        assert (probabilities == 0.5).all()
    elif min(len(train_rows), len(rows)) >= 200:
        distances, labels = (
            [row[column] for row in holdout_rows] for column in ("distance", "exited")
        )
        baseline_auc = area_under_roc(distances, labels)
        assert area_under_roc(probabilities, exited) >= baseline_auc - 0.1
        base_rate = np.mean([row["exited"] for row in train_rows])
        assert np.mean((probabilities - exited) ** 2) <= 1.1 * np.mean(
            (exited - base_rate) ** 2
        )


def learned_stock_styles(rows: list[dict], data_dir: str) -> None:
    sql = """
        SELECT symbol, arg_max(close, trade_date) / arg_min(close, trade_date) - 1 AS year_return,
            stddev_samp(log_return) * sqrt(252) AS volatility,
            1 - arg_max(close, trade_date) / max(close) AS below_high
        FROM {{year_returns}}
        JOIN (SELECT *, close_price::DOUBLE AS close FROM {{bars}}) USING (symbol, trade_date)
        GROUP BY symbol HAVING count(*) >= 120
    """
    feature_cols = ["year_return", "volatility", "below_high"]
    features = [select_columns(row, "symbol", *feature_cols) for row in rows]
    assert_same_rows(features, run_sql(expand_sql(sql), data_dir))
    assert {row["style"] for row in rows} <= set(range(5))
    if len(rows) < 50:
        return

    stocks = pd.DataFrame(rows).sort_values("year_return")
    scaled = (stocks[feature_cols] - stocks[feature_cols].mean()) / stocks[
        feature_cols
    ].std()

    def compute_inertia(labels: np.ndarray) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(stocks["style"]).mean().to_numpy()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(centroids) == 5
    assert (nearest_centroid == stocks["style"]).mean() >= 0.95
    assert compute_inertia(stocks["style"].to_numpy()) <= compute_inertia(
        np.arange(len(rows)) * 5 // len(rows)
    )


def learned_return_factors(rows: list[dict], data_dir: str) -> None:
    returns = by_hand.year_returns(data_dir)
    counts = {
        s: r.count() for s, r in returns.items() if r.count() >= 120 and r.nunique() > 1
    }
    assert sorted((row["symbol"], row["return_count"]) for row in rows) == sorted(
        counts.items()
    )
    if not rows:
        return

    stocks = pd.DataFrame(rows)
    centred = (returns - returns.mean()).fillna(0)[stocks["symbol"]].to_numpy().T
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(unit_vectors, full_matrices=False)
    expected_loadings = np.pad(left_vectors * singular_values, ((0, 0), (0, 3)))[:, :3]
    loadings = stocks[["loading_1", "loading_2", "loading_3"]].to_numpy()
    assert np.allclose(np.abs(loadings), np.abs(expected_loadings), atol=1e-8)
    assert np.allclose(stocks["explained_share"], (loadings**2).sum(axis=1))


def learned_bad_quote_scores(rows: list[dict], data_dir: str) -> None:
    sql = """
        SELECT DISTINCT record_id, symbol, quoted_at, ltp FROM quote_records
        WHERE symbol IS NOT NULL AND quoted_at IS NOT NULL AND ltp IS NOT NULL
    """
    columns = ("record_id", "symbol", "quoted_at", "ltp")
    assert_same_rows(
        [select_columns(row, *columns) for row in rows], run_sql(sql, data_dir)
    )
    for row in rows:
        assert 0 <= row["bad_score"] <= 1
        assert row["is_suspect"] == (row["bad_score"] > 0.5)
        assert (row["bad_score"] == 1) == (row["ltp"] <= 0)
