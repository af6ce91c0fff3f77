"""Streaming results are independent of batch boundaries and of a restart before any write."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crestline.operators.skew import ROWS_PER_TASK_SETTING
from crestline.queries import equivalent_sql
from crestline.queries.streams import stream_holding_exit_alerts
from crestline.rules import ScreenRules
from crestline.sources.schemas import SCHEMAS_BY_DATASET, QUOTE_RECORDS
from crestline.streaming import alerts, cross_check, quotes, rollups, routing
from crestline.streaming.outputs import AppendOnlyTable, MergeOnReadTable
from crestline.streaming.runner import TriggerConfig, StreamJob
from crestline.streaming.seen_ids import filter_unseen_records, build_id_bitmaps
from tests import by_hand
from tests.compare import assert_same_rows, records, run_sql, collect_sorted_tuples
from tests.markets import (
    parse_utc_timestamp,
    make_quote_page,
    read_rows,
    write_market,
    write_rows,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(files_per_batch=1)
STREAMED_DATASETS = ("quote_records", "feed_messages", "quote_pages", "exchange_quotes")

STREAMS = {
    "stream_latest_quotes": (quotes.keep_latest_quotes, "quote_records"),
    "stream_live_top_list": (quotes.keep_live_list, "quote_records"),
    "stream_quote_archive": (quotes.archive_quotes, "quote_records"),
    "stream_message_routing": (routing.route_messages, "feed_messages"),
    "stream_daily_bars": (rollups.build_daily_bars, "quote_records"),
    "stream_industry_breadth": (
        rollups.track_industry_breadth,
        "quote_records",
        "company_snapshots",
    ),
    "stream_quote_sessions": (rollups.track_sessions, "quote_records"),
    "stream_near_high_alerts": (alerts.alert_on_zone_crossings, "quote_records"),
    "stream_holding_exit_alerts": (
        alerts.alert_on_holding_exits,
        "quote_records",
        "list_entries",
    ),
    "stream_provider_cross_check": (
        cross_check.cross_check_prices,
        "quote_pages",
        "exchange_quotes",
    ),
}


def write_landing_files(
    market: str, dataset: str, landing_dir: Path, in_order: bool
) -> str:
    """Split a dataset into three files, with duplicate records spread across files."""
    rows = [tuple(row.values()) for row in read_rows(market, dataset)]
    random.Random(2).shuffle(rows)
    chunks = [rows[start::3] for start in range(3)]
    if in_order:
        rows = sorted(set(rows), key=lambda row: row[0])
        chunk_size = len(rows) // 3
        chunks = [
            rows[:chunk_size],
            rows[chunk_size - 50 : 2 * chunk_size],
            rows[2 * chunk_size :] + rows[:100],
        ]
    for index, chunk in enumerate(chunks):
        path = write_rows(
            landing_dir / dataset / f"{index}.parquet",
            SCHEMAS_BY_DATASET[dataset],
            chunk,
        )
        os.utime(path, (1_000 + index, 1_000 + index))
    return str(landing_dir / dataset)


def check_archive(spark, output, market):
    invalid_rows = run_sql(
        "FROM quote_records WHERE symbol IS NULL OR quoted_at IS NULL", market
    )
    quarantine_df = MergeOnReadTable(spark, f"{output}/quote_archive/quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "record_id") == sorted(
        {(row["record_id"],) for row in invalid_rows}
    )


def check_routing(spark, output, market):
    expected_counts = by_hand.stream_message_routing(market)
    for table, count_column in (
        ("records", "accepted_count"),
        ("dead_letters", "rejected_count"),
    ):
        stored_df = AppendOnlyTable(spark, f"{output}/message_routing/{table}").read()
        counts = collect_sorted_tuples(stored_df.groupBy("sync_id").count())
        assert counts == [
            (row["sync_id"], row[count_column]) for row in expected_counts
        ]


SIDE_TABLE_CHECKS = {
    "stream_quote_archive": check_archive,
    "stream_message_routing": check_routing,
}


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes a file of one symbol's quotes and runs the session stream."""

    def ingest_quotes(filename, *input_quotes):
        rows = [
            (record_id, ts, "2024-06-09", None, "A", None, None)
            for record_id, ts in input_quotes
        ]
        write_rows(tmp_path / "feed" / filename, QUOTE_RECORDS, rows)
        return rollups.track_sessions(
            spark, str(tmp_path / "feed"), str(tmp_path / "output")
        )

    return ingest_quotes


def test_batch_without_valid_quotes_leaves_sessions_unchanged(land):
    before = collect_sorted_tuples(land("a.parquet", (1, "2024-06-03 10:00")))
    assert collect_sorted_tuples(land("b.parquet", (2, None))) == before


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (rollups.track_sessions, "quote_sessions/sessions"),
        (quotes.keep_latest_quotes, "latest_quotes/quotes"),
        (quotes.keep_live_list, "live_list/quotes"),
    ],
)
def test_stream_fails_when_output_exists_without_checkpoint(
    spark, awkward_market, tmp_path, job, stored
):
    MergeOnReadTable(spark, f"{tmp_path}/{stored}").add(spark.range(1), 0)
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        job(spark, f"{awkward_market}/quote_records.parquet", str(tmp_path))


def test_small_batch_writes_are_bounded_regardless_of_state_size(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "1")
    start_time = parse_utc_timestamp("2024-06-03 04:00")
    num_small_batches = 20
    holdings = [
        (f"S{index}", None, 1, 1, start_time.date(), 1, "buy") for index in range(1000)
    ]
    write_market(tmp_path, {"list_entries": holdings})
    for batch_id, ids in enumerate(
        [range(1000), *([1000 + n] for n in range(num_small_batches))]
    ):
        # Each batch after the first contains one quote, arriving up to three days late.
        events = [
            (n, f"S{n % 1000}", start_time + timedelta(minutes=4 * (n % 1000)))
            for n in ids
        ]
        rows_by_dataset = {
            "quote_records": [
                (n, ts, ts, str(n), s, 1e4, 11e3 - n % 1000) for n, s, ts in events
            ],
            "quote_pages": [
                (n, f"{s}.NS", ts.date(), ts, make_quote_page()) for n, s, ts in events
            ],
            "exchange_quotes": [
                (n, s, ts.date(), ts, '{"lastPrice":1}') for n, s, ts in events
            ],
            "feed_messages": [(n, n, "a made-up line that is not JSON") for n in ids],
        }
        for dataset, rows in rows_by_dataset.items():
            path = write_rows(
                tmp_path / dataset / f"{batch_id}.parquet",
                SCHEMAS_BY_DATASET[dataset],
                rows,
            )
            os.utime(path, (1_000 + batch_id, 1_000 + batch_id))

    def run_and_count_written_rows(name: str) -> list[int]:
        job, *datasets = STREAMS[name]
        input_paths = (
            f"{tmp_path}/{source}" + ".parquet" * (source not in STREAMED_DATASETS)
            for source in datasets
        )
        job(spark, *input_paths, f"{tmp_path}/{name}", pace=ONE_FILE_PER_TRIGGER)
        files_by_batch = (
            tmp_path.glob(f"{name}/**/batch={n}/*.parquet")
            for n in range(num_small_batches + 1)
        )
        assert not list(tmp_path.glob(f"{name}/**/compacted"))
        return [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in files_by_batch
        ]

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        for initial_count, *incremental_counts in pool.map(
            run_and_count_written_rows, STREAMS
        ):
            assert initial_count > 250 and 0 < max(incremental_counts) <= 110


def test_live_list_is_refilled_when_shortlist_is_exhausted(spark, tmp_path):
    def process_batch(batch_id: int, gaps: dict) -> list[tuple]:
        ts = f"2024-06-03 05:0{batch_id}"
        rows = [
            (100 * batch_id + n, ts, ts, None, f"S{n}", 1000, 1000 + gaps[n])
            for n in gaps
        ]
        write_rows(tmp_path / "feed" / f"{batch_id}.parquet", QUOTE_RECORDS, rows)
        live_list_df = quotes.keep_live_list(
            spark, f"{tmp_path}/feed", str(tmp_path), ScreenRules(1)
        )
        return collect_sorted_tuples(live_list_df, "symbol")

    assert process_batch(0, {n: n for n in range(1, 9)}) == [("S1",)]
    assert process_batch(1, {1: 7, 8: 1.5}) == [("S8",)]
    assert process_batch(2, dict.fromkeys([2, 3, 4, 8], 5.5)) == [("S5",)]


def test_id_bitmaps_support_full_int64_range(spark):
    ids = [-(2**63), -32769, -32768, -1, 0, 1, 8, 9, 32768, 32769, 2**63 - 2, 2**63 - 1]

    def make_ids_df(record_ids):
        return spark.createDataFrame(
            [(record_id,) for record_id in record_ids], "record_id long"
        ).coalesce(1)

    bitmaps_df = build_id_bitmaps(make_ids_df(ids[::4])).union(
        build_id_bitmaps(make_ids_df(ids[2::4]))
    )
    assert collect_sorted_tuples(
        filter_unseen_records(make_ids_df(ids), bitmaps_df)
    ) == [(record_id,) for record_id in ids[1::2]]


def test_late_quote_merges_two_sessions_across_midnight(land):
    assert (
        land("a.parquet", (1, "2024-06-03 23:40"), (2, "2024-06-04 00:40")).count() == 2
    )
    [session] = records(
        land("b.parquet", (3, "2024-06-04 00:10"), (2, "2024-06-04 00:40"))
    )
    assert session["quote_count"] == 3
    assert (session["last_quoted_at"] - session["first_quoted_at"]).seconds == 3600


@pytest.fixture
def alerts_after(spark, tmp_path):
    """Return a helper that ingests ``(record_id, minute, symbol, ltp)`` quotes and returns all alerts."""

    def ingest_quotes(filename, input_quotes):
        rows = [
            (
                record_id,
                minute and f"2024-06-03 05:{minute:02}",
                "2024-06-09",
                None,
                symbol,
                ltp,
                100,
            )
            for record_id, minute, symbol, ltp in input_quotes
        ]
        write_rows(tmp_path / "feed" / filename, QUOTE_RECORDS, rows)
        alerts_df = alerts.alert_on_zone_crossings(
            spark, f"{tmp_path}/feed", f"{tmp_path}/output"
        )
        return collect_sorted_tuples(alerts_df, "record_id", "symbol", "alert")

    return ingest_quotes


@pytest.mark.parametrize(("rows_per_task", "passes"), [("1000", 2), ("5", 3)])
def test_zone_alerts_need_third_scan_only_for_skewed_symbol(
    alerts_after, count_reads, set_conf, rows_per_task, passes
):
    set_conf(ROWS_PER_TASK_SETTING, rows_per_task)
    rows_scanned = count_reads(StreamJob, "record_id")
    input_quotes = [(n, n, "A" if n % 5 else "B", 99) for n in range(1, 41)]
    alerts_after("a.parquet", input_quotes[:20])
    assert alerts_after("b.parquet", input_quotes[20:]) == [
        (1, "A", "entered"),
        (5, "B", "entered"),
    ]
    assert rows_scanned.value == passes * len(input_quotes)


@pytest.mark.parametrize("rows_per_task", ["1000", "5"])
def test_duplicate_stale_and_incomplete_quotes_raise_no_alert(
    alerts_after, many_partitions, set_conf, rows_per_task
):
    set_conf(ROWS_PER_TASK_SETTING, rows_per_task)
    initial_quotes = [
        (1, 10, "A", 99),
        (2, 9, "A", 50),
        (3, 10, "A", 50),
        (4, 11, "A", 99),
    ]
    incomplete_quotes = [
        (5, 12, None, 99),
        (6, None, "A", 50),
        (7, 12, "A", None),
        (8, 12, "A", 0),
    ]
    expected_alerts = [(1, "A", "entered"), (3, "A", "left"), (4, "A", "entered")]
    assert (
        alerts_after("a.parquet", 20 * (initial_quotes + incomplete_quotes))
        == expected_alerts
    )
    assert alerts_after("b.parquet", incomplete_quotes) == expected_alerts
    later_quotes = [*initial_quotes, (9, 10, "A", 50), (10, 12, "A", 50)]
    assert alerts_after("c.parquet", 20 * later_quotes) == [
        *expected_alerts,
        (10, "A", "left"),
    ]


def test_exit_alerts_with_too_many_holdings_to_broadcast(
    spark, awkward_market, monkeypatch
):
    monkeypatch.setattr(alerts, "MAX_BROADCAST_ROWS", 0)
    expected = run_sql(equivalent_sql()["stream_holding_exit_alerts"], awkward_market)
    assert_same_rows(stream_holding_exit_alerts(spark, awkward_market), expected)
