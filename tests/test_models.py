"""Tests for models and correlation searches on synthetic markets with known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from crestline.jobs import learning
from crestline.jobs.warehouse import Warehouse
from crestline.models import forward_return, near_high_exit, styles
from crestline.plans import sketches
from crestline.plans.comovement import find_comoving_groups
from crestline.plans.correlated_pairs import choose_lsh_bands, find_lsh_pairs
from crestline.plans.return_series import build_return_series
from crestline.sources.landed import load, get_dataset_path, get_dataset_paths
from crestline.storage.scratch import materialize
from tests import by_hand, guarantees
from tests.compare import assert_same_rows, records, collect_sorted_tuples
from tests.markets import make_dataframe, parse_utc_timestamp, write_market


@pytest.fixture(scope="module")
def clustered_market(tmp_path_factory):
    """Generate 400 stocks, some with missing days, in clusters of five correlated at about 0.8."""
    rng = np.random.default_rng(11)
    days = [date(2023, 1, 1) + timedelta(days=n) for n in range(250)]
    cluster_returns = rng.normal(size=(80, len(days))) + 0.5 * rng.normal(
        size=len(days)
    )
    bars, members = [], []
    for stock_id in range(400):
        returns = cluster_returns[stock_id // 5] + rng.uniform(0.4, 0.65) * rng.normal(
            size=len(days)
        )
        halted_days = range(start := rng.integers(250), start + rng.choice([0, 0, 22]))
        bars += [
            (f"S{stock_id}", day, close, None, None, None)
            for n, (day, close) in enumerate(
                zip(days, 1000 * np.exp(np.cumsum(returns) / 100))
            )
            if n not in halted_days
        ]
        members.append(
            (None, "big" if stock_id % 7 else "small", f"S{stock_id}", 1, 1, days[-1])
        )
    datasets = {"daily_bars": bars, "company_snapshots": members}
    return write_market(tmp_path_factory.mktemp("clustered"), datasets)


def test_lsh_maintains_recall_with_many_buckets(spark, clustered_market):
    series_df = materialize(
        build_return_series(load(spark, clustered_market, "daily_bars"), 200)
    )
    pairs = records(find_lsh_pairs(series_df, 0.8, 200, bucket_size=8))
    assert len(pairs) > 300
    guarantees.approx_correlated_pairs(pairs, clustered_market)


def test_lsh_cost_scales_subquadratically():
    (_, small_band_count), (_, large_band_count) = choose_lsh_bands(
        10**4, 256, 0.75
    ), choose_lsh_bands(10**7, 256, 0.75)
    assert large_band_count / small_band_count < math.sqrt(1000)


def test_comoving_groups_are_independent_of_block_size(spark, clustered_market):
    input_dfs = [
        load(spark, clustered_market, name)
        for name in ("daily_bars", "company_snapshots")
    ]
    expected = by_hand.comovement_groups(clustered_market)
    assert_same_rows(find_comoving_groups(*input_dfs, block_size=40), expected)

    exact_counts = {row["symbol"]: row["link_count"] for row in expected}
    lsh_counts = dict(
        collect_sorted_tuples(
            find_comoving_groups(*input_dfs, exact=False), "symbol", "link_count"
        )
    )
    assert all(lsh_counts[symbol] <= count for symbol, count in exact_counts.items())
    assert sum(lsh_counts.values()) >= 0.95 * sum(exact_counts.values())


@pytest.fixture(scope="module")
def wide_feed(tmp_path_factory):
    """Generate a feed with far more symbols and values per day than the sketches store exactly."""
    rng = random.Random(4)
    rows = [
        (
            record_id,
            timestamp,
            timestamp,
            None,
            symbol,
            100.0,
            100 + rng.expovariate(0.1),
        )
        for record_id in range(120_000)
        for timestamp in [
            parse_utc_timestamp("2024-05-31 09:00") + timedelta(days=record_id % 2)
        ]
        for symbol in [
            f"S{rng.choice([0, int(rng.paretovariate(0.5)), rng.randrange(10**6)])}"
        ]
    ]
    return write_market(tmp_path_factory.mktemp("wide"), {"quote_records": rows})


@pytest.mark.parametrize(
    ("summary", "check"),
    [
        (sketches.active_symbols, guarantees.approx_active_symbols),
        (sketches.busiest_symbols, guarantees.approx_busiest_symbols),
        (sketches.gap_quantiles, guarantees.approx_gap_quantiles),
    ],
)
def test_saturated_sketches_stay_within_error_bounds(spark, wide_feed, summary, check):
    check(
        records(summary(load(spark, wide_feed, "quote_records").repartition(6))),
        wide_feed,
    )


def test_detects_injected_bad_quotes_on_held_out_days(spark, tmp_path):
    rng = random.Random(9)
    quotes, bars, injected_ids = [], [], set()
    for symbol, volatility in {
        "CALM": 1e-4,
        "USUAL": 1e-3,
        "NO-BARS": 1e-3,
        "WILD": 8e-3,
    }.items():
        price = 500.0
        for day in range(10):
            market_open = parse_utc_timestamp("2024-06-03 04:00") + timedelta(days=day)
            split_ratio = 5 if (symbol, day) == ("USUAL", 7) else None
            price /= split_ratio or 1
            for minute in range(0, 360, 30 if symbol == "WILD" else 3):
                price *= math.exp(rng.gauss(0, volatility))
                error_factor = (
                    rng.choice([0, 0.1, 0.6, 10]) if rng.random() < 0.02 else 1
                )
                injected_ids |= {len(quotes)} if error_factor != 1 else set()
                timestamp = market_open + timedelta(minutes=minute)
                quotes.append(
                    (
                        len(quotes),
                        timestamp,
                        timestamp,
                        None,
                        symbol,
                        price * error_factor,
                        None,
                    )
                )
            close = price * 10 if (symbol, day) == ("CALM", 6) else price
            if symbol != "NO-BARS":
                bars.append(
                    (symbol, market_open.date(), close, None, None, split_ratio)
                )
    market = write_market(tmp_path, {"quote_records": quotes, "daily_bars": bars})

    input_paths = get_dataset_paths(market, "quote_records", "daily_bars")
    predictions = records(
        learning.learn_bad_quotes(
            spark, *input_paths, f"{market}/out", date(2024, 6, 7)
        )
    )
    held_out = [row for row in predictions if row["quoted_at"].day > 7]
    expected_ids = {row["record_id"] for row in held_out} & injected_ids
    assert (
        {row["record_id"] for row in held_out if row["is_suspect"]}
        == expected_ids
        != set()
    )
    volatility_by_symbol = dict(
        collect_sorted_tuples(
            Warehouse(spark, f"{market}/out")["liveliness_by_symbol"].read()
        )
    )
    assert (
        volatility_by_symbol["CALM"]
        < volatility_by_symbol["USUAL"]
        < volatility_by_symbol["WILD"]
    )


def test_exit_model_is_saved_with_held_out_metrics(spark, sample_market, tmp_path):
    snapshots_path = get_dataset_path(sample_market, "company_snapshots")
    predictions = records(
        learning.learn_near_high_exits(spark, snapshots_path, str(tmp_path))
    )
    [report] = records(Warehouse(spark, str(tmp_path))["exit_model_quality"].read())
    probabilities, labels = (
        [row[name] for row in predictions] for name in ("exit_probability", "exited")
    )
    expected_auc = guarantees.area_under_roc(probabilities, labels)
    assert report["area_under_roc"] == pytest.approx(expected_auc, abs=1e-3)
    assert report["brier_score"] == pytest.approx(
        np.mean(np.subtract(probabilities, labels) ** 2)
    )
    assert LogisticRegressionModel.load(report["model"]).numFeatures == len(
        near_high_exit.FEATURES
    )


def test_exit_features_have_no_lookahead_bias(spark, awkward_market):
    snapshots_df = load(spark, awkward_market, "company_snapshots")
    cutoff_filter = "updatedat <= '2023-03-25'"
    perturbed_future_df = snapshots_df.withColumn("ltp", snapshots_df.ltp * 2).where(
        f"NOT {cutoff_filter}"
    )
    feature_dfs = [
        near_high_exit.examples(df).where(cutoff_filter).drop("exited")
        for df in (
            snapshots_df,
            snapshots_df.where(cutoff_filter).union(perturbed_future_df),
        )
    ]
    assert_same_rows(*feature_dfs)


def test_factors_are_stored_by_date_and_orthonormal(spark, clustered_market, tmp_path):
    learning.learn_factors(
        spark, get_dataset_path(clustered_market, "daily_bars"), str(tmp_path)
    )
    factors_pdf = Warehouse(spark, str(tmp_path))["factor_values"].read().toPandas()
    factors = factors_pdf[["factor_1", "factor_2", "factor_3"]].to_numpy()
    assert sorted(factors_pdf["trade_date"]) == list(
        by_hand.year_returns(clustered_market).index
    )
    assert np.allclose(factors.T @ factors, np.eye(3))


@pytest.mark.parametrize("volatility", ["0.3", "0.1 + 0.7 * momentum"])
def test_rank_deficient_regression_returns_no_coefficients(spark, volatility):
    rows = [(f"2024-0{n % 2 + 1}-01", n / 7, n % 5 / 10) for n in range(100)]
    scores_df = make_dataframe(
        spark, "rebalance_date date, momentum double, forward_return double", rows
    )
    assert forward_return.fit(
        scores_df.selectExpr("*", f"double({volatility}) volatility")
    ).isEmpty()


def test_style_model_handles_fewer_stocks_than_clusters_and_constant_feature(spark):
    schema = "symbol string, year_return double, volatility double, below_high double"
    rows = [("A", 0.1, 0.2, 0.0), ("B", 0.1, 0.2, 0.0), ("C", 0.9, 0.4, 0.0)]
    stocks_df = make_dataframe(spark, schema, rows)
    style_by_symbol = dict(
        collect_sorted_tuples(
            styles.assign(styles.fit(stocks_df), stocks_df), "symbol", "style"
        )
    )
    assert style_by_symbol["A"] == style_by_symbol["B"] != style_by_symbol["C"]
    single_stock_df = stocks_df.where("symbol = 'A'")
    assert collect_sorted_tuples(
        styles.assign(styles.fit(single_stock_df), single_stock_df), "style"
    ) == [(0,)]
