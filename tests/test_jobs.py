"""Multi-run batch job tests: incremental loads, reruns, and failures between writes."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from crestline.jobs import feed, momentum
from crestline.jobs.warehouse import Warehouse
from crestline.queries import equivalent_sql
from crestline.rules import MomentumRules
from crestline.sources import schemas
from crestline.sources.landed import get_dataset_path
from crestline.sources.table import Table
from tests.compare import records, collect_sorted_tuples
from tests.markets import RUN_DATES, read_rows, make_record_line, write_rows

MIDPOINT_DATE = date(2023, 3, 25)


@pytest.fixture
def at(awkward_market, tmp_path):
    """Return the edge-case market's dataset paths and an empty ``output`` location."""
    paths = {
        name: get_dataset_path(awkward_market, name)
        for name in schemas.SCHEMAS_BY_DATASET
    }
    return SimpleNamespace(**paths, output=str(tmp_path / "output"))


@pytest.fixture
def warehouse(spark, at):
    return Warehouse(spark, at.output)


@pytest.fixture
def part_of(awkward_market, tmp_path_factory):
    """Return a function that writes a filtered subset of a dataset to a new temporary path."""

    def write_subset(dataset, predicate):
        rows = [
            tuple(row.values())
            for row in read_rows(awkward_market, dataset)
            if predicate(row)
        ]
        path = tmp_path_factory.mktemp("part") / "rows.parquet"
        return write_rows(path, schemas.SCHEMAS_BY_DATASET[dataset], rows)

    return write_subset


def test_export_feed_requires_both_inputs(spark, at):
    with pytest.raises(ValueError, match="pages"):
        feed.export_feed(spark, at.member_lines, "", at.output)
    with pytest.raises(ValueError, match="members"):
        feed.export_feed(spark, None, at.quote_pages, at.output)


@pytest.mark.parametrize("job", [feed.load_feed, feed.build_lists_from_feed])
def test_raw_sync_load_is_independent_of_order_and_batching(spark, tmp_path, job):
    def make_line(ltp):
        return make_record_line(
            timestamp="2024-06-03T10:00:00Z", symbol="A", ltp=ltp, yearlyhigh=102
        )

    # Synthetic syncs with log lines. The second corrects a price without changing its timestamp.
    (tmp_path / "sync-1.jsonl").write_text(f"log\nlog\n{make_line(100)}")
    (tmp_path / "sync-2.jsonl").write_text(f"{make_line(101)}\nlog")
    for output, load_order in {
        "together": "*",
        "forward": "12",
        "backward": "21",
    }.items():
        for sync in load_order:
            loaded_df = job(
                spark, f"{tmp_path}/sync-{sync}.jsonl", f"{tmp_path}/{output}"
            )
        assert collect_sorted_tuples(loaded_df, "symbol", "ltp") == [("A", 101)]
        assert (
            Warehouse(spark, f"{tmp_path}/{output}")["rejected_messages"].read().count()
            == 3
        )


def test_refresh_scores_scans_merged_history_once(spark, tmp_path, count_reads):
    def make_bar(day, close, high=None):
        return ("A", day, close, high, None, None)

    # Mix valid bars with duplicates, a date with conflicting highs, and null or zero closes.
    existing_rows = 3 * [
        make_bar("2024-05-27", 10),
        make_bar("2024-05-28", None),
        make_bar("2024-05-29", 0),
    ]
    existing_rows += [
        make_bar("2024-05-30", 20, 21),
        make_bar("2024-05-30", 20, 22),
        make_bar("2024-05-31", 30),
    ]
    update_row = (1, *make_bar("2024-06-03", 80), "2024-06-04")
    bars_path = write_rows(tmp_path / "bars.parquet", schemas.DAILY_BARS, existing_rows)
    updates_path = write_rows(
        tmp_path / "updates.parquet", schemas.BAR_UPDATES, 2 * [update_row]
    )
    output_path = str(tmp_path / "output")
    momentum.build_scores(spark, bars_path, output_path, lookback=2)

    rows_scanned = count_reads(Table, "close_price")
    scores_df = momentum.refresh_scores(
        spark, bars_path, updates_path, output_path, lookback=2
    )
    assert collect_sorted_tuples(scores_df, "trade_date", "momentum") == [
        (date(2024, 5, 31), 2.0),
        (date(2024, 6, 3), 3.0),
    ]
    assert rows_scanned.value == len(set(existing_rows)) + 1


def test_split_adjusted_portfolios_use_separate_table(spark, at, warehouse):
    rules = MomentumRules(split_adjusted=True)
    momentum.rebalance_monthly(spark, at.daily_bars, at.output, rules=rules)
    assert warehouse["naive_split_adjusted_portfolios"].exists()
    assert not warehouse["naive_portfolios"].exists()


def test_extractor_commits_state_once_and_only_after_records(
    spark, at, warehouse, monkeypatch
):
    def run(run_date=None, address="https://provider.example/q/"):
        return feed.run_extractor(
            spark, at.member_lines, at.quote_pages, address, at.output, run_date
        )

    with pytest.raises(ValueError, match="address"):
        run(address="")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(feed, "export_feed", lambda *_: 1 / 0)
        run()
    assert not warehouse["feed_states"].exists()

    run(RUN_DATES[1])
    report = records(run())
    assert collect_sorted_tuples(warehouse["feed_states"].read()) == sorted(
        (r["state_line"],) for r in report
    )
    assert warehouse["feed_schemas"].read().count() == len(report)
    assert warehouse["feed_lines"].read().count() == sum(
        row["record_count"] for row in report
    )
    unpriced_rows = collect_sorted_tuples(
        warehouse["unpriced_members"].read(), "page_url", "provider_symbol"
    )
    assert all(
        url == f"https://provider.example/q/{symbol}" for url, symbol in unpriced_rows
    )
