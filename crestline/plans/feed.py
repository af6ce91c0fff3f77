"""Batch processing of the quote feed: record export, loading and bookmark-based incremental sync."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    when,
)

from crestline.functions.dates import format_iso_utc, utc_date, week_ending
from crestline.functions.labels import provider_symbol
from crestline.operators.calendar import join_calendar
from crestline.operators.merge import get_latest_by_key
from crestline.sources.feed import build_record_message, build_state_message
from crestline.sources.pages import get_latest_valid_pages
from crestline.sources.records import (
    filter_complete_quotes,
    filter_not_null,
    round_prices_to_cents,
)

_MESSAGE_ORDER = ("quoted_at", "sync_file", "message_id")


def export_records(members: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one feed record per run and member with a valid page, timestamped at fetch time."""
    valid_members = filter_not_null(members, "symbol").select(
        "run_date", "symbol", "line_id", "company"
    )
    return (
        get_latest_by_key(valid_members, ["run_date", "symbol"], ["line_id"])
        .withColumn("provider_symbol", provider_symbol())
        .join(get_latest_valid_pages(quotes), ["run_date", "provider_symbol"])
        .withColumn("record_time", format_iso_utc("fetched_at"))
        .select(
            "run_date",
            "symbol",
            "company",
            "record_time",
            col("ltp").cast("double"),
            col("yearlyhigh").cast("double"),
        )
        .withColumn("json_line", build_record_message(col("record_time")))
    )


def compute_run_totals(
    runs: DataFrame, records: DataFrame, failures: DataFrame
) -> DataFrame:
    """Count members, records and failures per run; ``newest`` is the latest record timestamp."""
    outcomes = runs.unionByName(
        records.select("run_date", "record_time"), True
    ).unionByName(failures.select("run_date", "reason"), True)
    return outcomes.groupBy("run_date").agg(
        (count("record_time") + count("reason")).alias("member_count"),
        count("record_time").alias("record_count"),
        count("reason").alias("failed_count"),
        F.max("record_time").alias("newest"),
    )


def build_run_states(totals: DataFrame) -> DataFrame:
    """Add each run's ``bookmark`` and STATE message, forward-filling the bookmark for empty runs."""
    bookmark = last("newest", ignorenulls=True).over(Window.orderBy("run_date"))
    bookmarked = totals.withColumn("bookmark", bookmark).drop("newest")
    return bookmarked.withColumn("state_line", build_state_message(col("bookmark")))


def newest_per_symbol(quotes: DataFrame) -> DataFrame:
    """Return the latest record for each symbol, breaking timestamp ties by the last message."""
    return get_latest_by_key(quotes, ["symbol"], _MESSAGE_ORDER)


def current_quotes(records: DataFrame) -> DataFrame:
    """Return the current quote for each symbol from the accepted feed records."""
    latest_quotes = newest_per_symbol(
        filter_not_null(records, "symbol", "quoted_at").drop("sync_id")
    )
    return round_prices_to_cents(latest_quotes).select(
        "symbol",
        "company",
        "ltp",
        "yearlyhigh",
        "quoted_at",
        utc_date("quoted_at").alias("updatedat"),
        "message_id",
        "sync_file",
    )


def newest_per_week(quotes: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and week."""
    return get_latest_by_key(quotes, ["symbol", "updatedat"], _MESSAGE_ORDER)


def assign_week_ending(records: DataFrame) -> DataFrame:
    """Return complete records, rounded to cents, with the week-ending Saturday as ``updatedat``."""
    quotes = round_prices_to_cents(filter_complete_quotes(records)).drop("sync_id")
    return quotes.withColumn("updatedat", week_ending(utc_date("quoted_at")))


def compute_sync_bookmarks(incoming: DataFrame, bookmark: Column) -> DataFrame:
    """Compute the bookmark before and after each ``sync_date``, starting from ``bookmark``.

    A skipped record cannot advance the bookmark, so the bookmark is the running maximum of all
    incoming timestamps and the syncs do not need to be processed sequentially.
    """
    sync_window = Window.orderBy("sync_date")
    preceding_window = sync_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        incoming.groupBy("sync_date")
        .agg(F.max("quoted_at").alias("newest"))
        .select(
            "sync_date",
            greatest(F.max("newest").over(preceding_window), bookmark).alias(
                "bookmark_before"
            ),
            greatest(F.max("newest").over(sync_window), bookmark).alias(
                "bookmark_after"
            ),
        )
    )


def with_bookmark_check(incoming: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Add ``passes``: whether a record is newer than its sync's bookmark (null if no timestamp)."""
    is_newer = isnull("bookmark_before") | (col("quoted_at") > col("bookmark_before"))
    passes = when(isnotnull("quoted_at"), is_newer).alias("passes")
    return join_calendar(incoming, bookmarks, "sync_date").select(
        *incoming.columns, passes
    )


def sync_log(bookmarks: DataFrame, checked: DataFrame, copied: DataFrame) -> DataFrame:
    """Return one row per sync with its bookmarks and record counts by outcome.

    Passed records are counted from the target, ``copied``, which is already deduplicated.
    """
    rejected = checked.filter(~col("passes").eqNullSafe(True))
    outcomes = (
        rejected.select("record_id", "sync_date", "passes")
        .distinct()
        .drop("record_id")
        .unionByName(copied.select("sync_date", lit(True).alias("passes")))
    )
    counts = outcomes.groupBy("sync_date").agg(
        count_if("passes").alias("records_passed"),
        count_if(~col("passes")).alias("records_skipped"),
        count_if(isnull("passes")).alias("records_untimed"),
    )
    return join_calendar(bookmarks, counts, "sync_date")
