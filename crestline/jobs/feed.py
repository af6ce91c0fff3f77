"""Jobs that produce, load and synchronise the quote feed."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from crestline.functions.dates import utc_date, utc_midnight
from crestline.functions.labels import QUOTE_PAGE_BASE_URL
from crestline.jobs.warehouse import Warehouse
from crestline.operators.calendar import filter_by_date, collect_distinct_dates
from crestline.plans import feed, screen
from crestline.plans.snapshot import SNAPSHOT_KEY, unpriced_members
from crestline.plans.weekly_list import tag_side
from crestline.rules import NEAR_HIGH, ScreenRules
from crestline.sources import schemas
from crestline.sources.feed import (
    accepted_records,
    parse_messages,
    read_feed_lines,
    rejected_messages,
    build_schema_message,
)
from crestline.sources.landed import read_landed
from crestline.sources.members import parse_members, read_member_lines
from crestline.sources.pages import extract_quotes, read_pages
from crestline.sources.table import Table
from crestline.storage.files import Folder
from crestline.storage.scratch import materialize, scratch_scope

SCHEMA_FILE = "feed_schema.json"


def export_feed(
    spark: SparkSession,
    members: str,
    pages: str,
    output: str,
    run_date: date | None = None,
    page_address: str = QUOTE_PAGE_BASE_URL,
) -> DataFrame:
    """Write a JSON line per priced member, the record schema, and a table of unpriced members."""
    missing = [
        name for name, path in (("members", members), ("pages", pages)) if not path
    ]
    if missing:
        raise ValueError(f"missing input location: {', '.join(missing)}")
    warehouse = Warehouse(spark, output)
    member_lines = filter_by_date(
        read_member_lines(spark, members, run_date), "run_date", run_date
    )
    raw_pages = filter_by_date(read_pages(spark, pages, run_date), "run_date", run_date)
    run_dates = collect_distinct_dates(member_lines, "run_date")
    parsed_members = parse_members(member_lines)
    quotes = materialize(extract_quotes(raw_pages))

    folder = Folder(spark, warehouse.location)
    if not folder.is_file(SCHEMA_FILE):
        folder.create_text(SCHEMA_FILE, build_schema_message() + "\n")
    records = feed.export_records(parsed_members, quotes)
    warehouse["feed_lines"].replace_periods(
        records.select("run_date", "json_line"), run_dates
    )
    failures = unpriced_members(parsed_members, quotes, page_address)
    warehouse["unpriced_members"].replace_periods(failures, run_dates)
    return records


@scratch_scope()
def run_extractor(
    spark: SparkSession,
    members: str,
    pages: str,
    page_address: str,
    output: str,
    run_date: date | None = None,
) -> DataFrame:
    """Export one or all runs, end each with a STATE message, and return all run states to date.

    A run's export consists of its rows in ``feed_schemas``, ``feed_lines`` and ``feed_states``,
    written in that order. ``page_address`` is the base URL for refetching failed member pages.
    """
    if not page_address:
        raise ValueError("the provider's page address is required")
    warehouse = Warehouse(spark, output)
    member_lines = filter_by_date(
        read_member_lines(spark, members, run_date), "run_date", run_date
    )
    runs = materialize(member_lines.select("run_date").distinct())
    warehouse["feed_schemas"].replace_periods(
        runs.withColumn("json_line", lit(build_schema_message()))
    )

    records = export_feed(spark, members, pages, output, run_date, page_address)
    failures = warehouse["unpriced_members"].read(
        collect_distinct_dates(runs, "run_date")
    )
    warehouse["feed_runs"].upsert(
        feed.compute_run_totals(runs, records, failures), ["run_date"]
    )
    states = feed.build_run_states(warehouse["feed_runs"].read())
    warehouse["feed_states"].replace(states)
    return states


def _parse_and_validate_feed(warehouse: Warehouse, messages: str) -> DataFrame:
    """Parse the feed once, quarantine its invalid lines and return its typed records."""
    parsed = materialize(parse_messages(read_feed_lines(warehouse.spark, messages)))
    warehouse["rejected_messages"].upsert(
        rejected_messages(parsed), ["sync_file", "message_id"]
    )
    return accepted_records(parsed)


@scratch_scope()
def load_feed(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Upsert valid feed records into the current quote table, keeping the latest per symbol."""
    warehouse = Warehouse(spark, output)
    quotes = feed.current_quotes(_parse_and_validate_feed(warehouse, messages))
    warehouse["current_quotes"].upsert(
        quotes, ["symbol"], combine=feed.newest_per_symbol
    )
    return warehouse["current_quotes"].read().drop("sync_file")


@scratch_scope()
def build_lists_from_feed(
    spark: SparkSession, messages: str, output: str, rules: ScreenRules = NEAR_HIGH
) -> DataFrame:
    """Upsert feed records into weekly snapshots and rebuild ranks and lists for affected weeks."""
    warehouse = Warehouse(spark, output)
    snapshots = warehouse["feed_snapshots"]
    ranks = warehouse["feed_ranks"]
    lists = warehouse["feed_lists"]
    records = feed.assign_week_ending(_parse_and_validate_feed(warehouse, messages))
    weeks = collect_distinct_dates(records, "updatedat")

    snapshots.upsert(
        feed.newest_per_week(records), SNAPSHOT_KEY, combine=feed.newest_per_week
    )
    ranks.replace_periods(screen.rank_by_gap(snapshots.read(weeks), rules), weeks)
    lists.replace_periods(
        tag_side(screen.select_weekly_top(ranks.read(weeks), rules), "buy"), weeks
    )
    return lists.read()


def _received_on_or_after(day: date) -> Column:
    return col("received_at") >= utc_midnight(lit(day))


def _get_unsynced_records(
    records: DataFrame, log_table: Table
) -> tuple[DataFrame, Column]:
    """Return the records not yet covered by the sync log, and the bookmark to resume from.

    The last logged day is reprocessed if more records arrived for that day after it was synced.
    """
    last_sync_date = log_table.marker()
    if last_sync_date is None:
        return records, lit(None).cast("timestamp")
    total_records = (
        col("records_passed") + col("records_skipped") + col("records_untimed")
    )
    last_sync = filter_by_date(log_table.read(), "sync_date", last_sync_date)
    logged_count, bookmark_before, bookmark_after = last_sync.select(
        total_records, unix_micros("bookmark_before"), unix_micros("bookmark_after")
    ).first()
    next_date = last_sync_date + timedelta(days=1)
    last_day_records = records.filter(
        _received_on_or_after(last_sync_date) & ~_received_on_or_after(next_date)
    )
    has_late_records = (
        last_day_records.select("record_id").distinct().count() > logged_count
    )
    start_date, bookmark = (
        (last_sync_date, bookmark_before)
        if has_late_records
        else (next_date, bookmark_after)
    )
    return records.filter(_received_on_or_after(start_date)), timestamp_micros(
        lit(bookmark).cast("long")
    )


@scratch_scope()
def sync_records(
    spark: SparkSession, records: str, output: str, through: date | None = None
) -> DataFrame:
    """Run one incremental sync per arrival date up to ``through``, and return the full sync log.

    Each sync copies the records that are newer than the bookmark. The log, which stores the
    bookmark, is written after the records.
    """
    warehouse = Warehouse(spark, output)
    log_table = warehouse["sync_log"]
    target_table = warehouse["synced_records"]
    pending, bookmark = _get_unsynced_records(
        read_landed(spark, records, schemas.QUOTE_RECORDS), log_table
    )
    if through:
        pending = pending.filter(~_received_on_or_after(through + timedelta(days=1)))

    candidates = pending.withColumn("sync_date", utc_date("received_at"))
    bookmarks = materialize(feed.compute_sync_bookmarks(candidates, bookmark))
    sync_dates = collect_distinct_dates(bookmarks, "sync_date")
    if sync_dates or not log_table.exists():
        flagged = feed.with_bookmark_check(candidates, bookmarks)
        target_table.replace_periods(
            flagged.filter("passes").drop("passes").distinct(), sync_dates
        )
        log_entries = feed.sync_log(bookmarks, flagged, target_table.read(sync_dates))
        log_table.upsert(
            log_entries, ["sync_date"], marker=max(sync_dates, default=None)
        )
    return log_table.read()
