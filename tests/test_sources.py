"""Tests for readers, tables, scratch storage and the database. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from crestline.sources import schemas
from crestline.sources.database import URL_SETTING, DatabaseTable, database_url
from crestline.sources.exchange import parse_payloads
from crestline.sources.landed import read_landed, read_lines
from crestline.sources.table import Table
from crestline.storage.files import Folder
from crestline.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    shared_folder,
)
from tests.compare import collect_sorted_tuples
from tests.markets import make_dataframe

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (3, 4, 5))

_FIELDS = st.lists(st.text(' \t",\\#aÉ\U0001f600', max_size=5), min_size=5, max_size=5)
_QUOTING = st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])


def test_read_lines_preserves_order_across_splits_and_files(
    spark, tmp_path, set_conf, many_partitions
):
    set_conf("spark.sql.files.maxPartitionBytes", "300")
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\r\n" for n in range(1, 201))
        )
    assert collect_sorted_tuples(
        read_lines(spark, str(tmp_path)), "line_id", "line_no", "line_text"
    ) == [
        (200 * file_index + n, n, f"{name}{n}")
        for file_index, name in enumerate("ab")
        for n in range(1, 201)
    ]


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, "day date, key string, amount bigint", values
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    partitioned_table = Table(spark, str(tmp_path / "table"), "day")
    assert not partitioned_table.exists() and partitioned_table.read_if_exists() is None
    partitioned_table.replace(
        rows((MONDAY, "a", 1), (TUESDAY, "a", 2), (TUESDAY, None, 3)), MONDAY
    )
    return partitioned_table


def test_replace_periods_preserves_other_partitions(table, rows):
    original_df = table.read()
    monday_paths = table.folders([MONDAY])
    table.replace_periods(rows((WEDNESDAY, "c", 4)), [TUESDAY])
    assert collect_sorted_tuples(table.read()) == [
        (MONDAY, "a", 1),
        (WEDNESDAY, "c", 4),
    ]
    assert table.periods() == [MONDAY, WEDNESDAY]
    assert table.folders([MONDAY]) == monday_paths
    assert table.marker() == MONDAY
    assert original_df.count() == 3


def test_upsert_replaces_or_aggregates_matching_rows(table, rows):
    def sum_amounts(parts):
        return parts.groupBy("day", "key").agg(F.sum("amount").alias("amount"))

    table.upsert(rows((MONDAY, "a", 10), (MONDAY, "b", 20)), ["day", "key"])
    table.upsert(rows((TUESDAY, "a", 100)), ["day", "key"], sum_amounts, marker=0)
    assert collect_sorted_tuples(table.read(), "amount") == [(3,), (10,), (20,), (102,)]
    assert table.marker() == 0


def total_per_key(parts):
    return parts.groupBy("day", "key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_aggregating_upsert_scans_affected_partitions_once(
    table, rows, count_reads, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows_scanned = count_reads(Table, "amount")
    table.upsert(
        rows((TUESDAY, "a", 10), (WEDNESDAY, "a", 20)), ["day", "key"], total_per_key
    )
    assert rows_scanned.value == 2
    assert collect_sorted_tuples(table.read(), "amount") == [(1,), (3,), (12,), (20,)]
    assert table.periods() == [MONDAY, TUESDAY, WEDNESDAY]
    assert [Path(path).parent.name for path in table.obsolete_paths()] == [
        "data",
        "versions",
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_aggregating_upsert_handles_null_keys_duplicates_and_empty_input(
    table, rows, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    unmatched_rows = [(MONDAY, None, 1), (MONDAY, "a", 2), (MONDAY, "a", 2)]
    table.replace(rows(*unmatched_rows, (MONDAY, "b", 3), (MONDAY, "b", 4)))
    null_key_rows = [(None, "b", 5), (MONDAY, None, 0)]
    for updates in ([*null_key_rows, (MONDAY, "b", 10), (MONDAY, "b", 10)], []):
        table.upsert(rows(*updates), ["day", "key"], total_per_key)
        assert collect_sorted_tuples(table.read()) == [
            *null_key_rows,
            *unmatched_rows,
            (MONDAY, "b", 27),
        ]


def test_failed_aggregating_upsert_leaves_table_unchanged(table, rows):
    def fail(parts):
        return parts.withColumn("amount", raise_error("out of disk").cast("long"))

    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="out of disk"):
        table.upsert(rows((TUESDAY, "a", 10)), ["day", "key"], fail)
    assert collect_sorted_tuples(table.read()) == original_rows


def test_row_count_reflects_latest_version_and_preserves_session_conf(
    spark, table, rows
):
    original_conf = spark.conf.getAll
    table.upsert(
        rows((TUESDAY, "a", 10), (WEDNESDAY, None, None)), ["day", "key"], total_per_key
    )
    assert table.row_count() == 4
    table.replace(rows())
    assert table.row_count() == 0
    assert spark.conf.getAll == SparkSession.active().conf.getAll == original_conf


def test_manifest_size_does_not_grow_with_write_count(tmp_path, table, rows):
    for amount in range(3):
        table.upsert(rows((TUESDAY, f"key{amount}", amount)), ["day", "key"])
    assert (
        len({path.stat().st_size for path in tmp_path.glob("table/versions/*.json")})
        == 1
    )


def test_failed_write_leaves_table_unchanged(table):
    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="out of disk"):
        table.replace(
            table.read().withColumn("key", raise_error("out of disk").cast("string"))
        )
    assert collect_sorted_tuples(table.read()) == original_rows


def test_empty_table_preserves_schema_and_reports_obsolete_paths(table):
    old_data_dir = str(Path(table.folders()[0]).parent)
    table.replace(table.read().limit(0))
    assert table.read().dtypes == [
        ("day", "date"),
        ("key", "string"),
        ("amount", "bigint"),
    ]
    assert table.read().isEmpty()
    assert old_data_dir in table.obsolete_paths() and Path(old_data_dir).exists()


def test_second_table_instance_sees_later_commits(spark, tmp_path, table, rows):
    reader = Table(spark, str(tmp_path / "table"))
    assert reader.read().count() == 3
    table.upsert(rows((MONDAY, "b", 4)), ["day", "key"])
    table.replace_periods(rows((TUESDAY, "c", 5)))
    assert collect_sorted_tuples(reader.read(), "amount") == [(1,), (4,), (5,)]
    old_data_dir, *manifest_paths = map(Path, reader.obsolete_paths())
    assert old_data_dir.parent.name == "data" and [
        int(path.stem) for path in manifest_paths
    ] == [1, 2]


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("versions/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("versions/1.json", "second")
    assert folder.read_text("versions/1.json") == "first"


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_own_files(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    with scratch_scope():
        materialized_df = materialize(spark.range(3))
        assert materialized_df.count() == 3
        assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


@pytest.mark.parametrize("locate", [shared_folder, database_url])
def test_cluster_does_not_fall_back_to_local_defaults(locate):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors"):
        locate(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_database_url_is_configurable(spark, set_conf):
    set_conf(URL_SETTING, "jdbc:derby:memory:elsewhere")
    assert database_url(spark) == "jdbc:derby:memory:elsewhere"


def test_reads_snapshots_from_jdbc_or_catalog(spark):
    url = database_url(spark).replace("crestline", "source_test")
    snapshots_df = make_dataframe(
        spark, schemas.COMPANY_SNAPSHOTS, [("Co", None, "A", 1, 2, MONDAY)]
    )
    DatabaseTable(spark, url, "company_snapshots", schemas.COMPANY_SNAPSHOTS).replace(
        snapshots_df
    )
    snapshots_df.select(
        lit(1), *reversed(snapshots_df.columns)
    ).createOrReplaceTempView("archive")
    for location in (url, "table:archive"):
        assert collect_sorted_tuples(
            read_landed(spark, location, schemas.COMPANY_SNAPSHOTS)
        ) == collect_sorted_tuples(snapshots_df)


def test_database_table_replace_is_atomic(spark):
    db_table = DatabaseTable(
        spark, database_url(spark), "replace_test", schemas.COMPANY_SNAPSHOTS
    )

    def make_snapshots(*prices):
        rows = [(None, "", symbol, price, None, MONDAY) for symbol, price in prices]
        return make_dataframe(spark, schemas.COMPANY_SNAPSHOTS, rows)

    db_table.replace(make_snapshots(("OLD", 1)))
    expected_df = make_snapshots(("A", "9" * 17 + ".99"), ("A ", "-0.01"))
    db_table.replace(expected_df.union(expected_df))
    assert collect_sorted_tuples(db_table.read()) == collect_sorted_tuples(expected_df)
    with pytest.raises(Exception, match="duplicate key"):
        db_table.replace(make_snapshots(("B", 1), ("B", 2)))
    assert collect_sorted_tuples(db_table.read()) == collect_sorted_tuples(expected_df)


def test_jdbc_location_reads_requested_table(spark):
    url = database_url(spark).replace("crestline", "named_test")
    for table_name, location in (("signal_log", url), ("desk_two", f"{url}#desk_two")):
        signals_df = make_dataframe(
            spark, schemas.SIGNAL_LOG, [(table_name, None, " $1 ", "buy ", MONDAY)]
        )
        DatabaseTable(spark, url, table_name, schemas.SIGNAL_LOG).replace(signals_df)
        assert collect_sorted_tuples(
            read_landed(spark, location, schemas.SIGNAL_LOG)
        ) == collect_sorted_tuples(signals_df)


def test_materialize_with_cleanup_removes_intermediate_results(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(materialize(spark.range(3)).distinct())
    )
    assert result_df.count() == 3 and len(list(tmp_path.iterdir())) == 1


def parse_prices(spark, payloads) -> list[tuple]:
    parsed_df = parse_payloads(
        spark.createDataFrame(enumerate(payloads), "n int, payload string")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(parsed_df, "n", "day_high", "low52", "error")
    ]


def test_payload_price_fields_are_parsed_independently(spark):
    expected = {
        '{"dayHigh":{"a":1,"a":2},"low52":5}': (None, 5.0, "missing_field"),
        '{"dayHigh":7,"low52":5,"lastPrice":[{"a":1,"a":2}]}': (7.0, 5.0, None),
        '{"dayHigh" :\n"7","low52":5e-1}': (None, 0.5, "missing_field"),
        '{"at:":"9: ","dayHigh":-7.25,"low52":5}': (-7.25, 5.0, None),
        '{"dayHigh":1e999,"low52":5}': (None, 5.0, "missing_field"),
        '{"dayHigh":{"a":1,"a":},"low52":5}': (None, None, "bad_payload"),
        '{"dayHigh":7,"low52":5} 1': (None, None, "bad_payload"),
    }
    assert parse_prices(spark, expected) == list(expected.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(' :"\\,{}-15', max_size=6), min_size=20, max_size=20))
def test_strings_are_rejected_as_prices_without_affecting_other_fields(spark, strings):
    payloads = [
        json.dumps({text: [text], "dayHigh": text, "low52": 5}) for text in strings
    ]
    assert set(parse_prices(spark, payloads)) == {(None, 5.0, "missing_field")}
