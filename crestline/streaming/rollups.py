"""Streaming jobs that aggregate quotes into daily bars, sliding windows and sessions.

Partial aggregates are mergeable, so each batch is aggregated independently without reading the
rows it updates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from crestline.functions.dates import MICROS_PER_MINUTE, time_slot, utc_date
from crestline.operators.merge import get_latest_by_key
from crestline.plans.feed_bars import (
    filter_bar_quotes,
    finalise_bars,
    merge_bars,
    partial_bars,
)
from crestline.plans.screen import UNKNOWN_INDUSTRY
from crestline.sources import schemas
from crestline.sources.landed import read_landed
from crestline.sources.records import (
    QUOTE_ORDER,
    filter_not_null,
    is_near_high,
    filter_positive_quotes,
)
from crestline.storage.scratch import materialize
from crestline.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

_WINDOW_KEY = ["window_start", "industry"]


def build_daily_bars(
    spark: SparkSession,
    records: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Build OHLC bars per symbol and UTC day, updating them when late quotes arrive."""
    job = StreamJob(spark, output, "daily_bars", pace)
    bars_table = job.summary("bars", merge=merge_bars, period="trade_date")
    quotes = filter_bar_quotes(job.read(records, schemas.QUOTE_RECORDS))
    return finalise_bars(job.summarise(quotes, bars_table, partial_bars))


def _merge_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy(_WINDOW_KEY).agg(
        F.sum("quote_count").alias("quote_count"),
        F.sum("near_count").alias("near_count"),
        (F.sum("near_count") / F.sum("quote_count")).alias("near_share"),
    )


def track_industry_breadth(
    spark: SparkSession,
    records: str,
    snapshots: str,
    output: str,
    window: str = "30 minutes",
    slide: str = "15 minutes",
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Count total and near-high quotes per industry over sliding windows.

    Each symbol's industry comes from its latest snapshot row at job startup.
    """
    job = StreamJob(spark, output, "industry_breadth", pace)
    windows_table = job.summary(
        "windows", merge=_merge_windows, period=utc_date("window_start")
    )
    company_snapshots = read_landed(spark, snapshots, schemas.COMPANY_SNAPSHOTS)
    industries = materialize(
        get_latest_by_key(
            company_snapshots.select("symbol", "updatedat", "industry"),
            ["symbol"],
            ["updatedat"],
        )
    )
    quotes = filter_positive_quotes(job.read(records, schemas.QUOTE_RECORDS)).select(
        "symbol", *QUOTE_ORDER, is_near_high().alias("is_near")
    )

    def aggregate_windows(batch: DataFrame) -> DataFrame:
        return _merge_windows(
            batch.groupBy(
                "symbol",
                F.window("quoted_at", window, slide).start.alias("window_start"),
            )
            .agg(
                count("*").alias("quote_count"), count_if("is_near").alias("near_count")
            )
            .join(industries, "symbol", "left")
            .fillna({"industry": UNKNOWN_INDUSTRY})
        )

    return job.summarise(quotes, windows_table, aggregate_windows)


def _merge_spans(spans: DataFrame, group_column: str) -> DataFrame:
    merged_spans = spans.groupBy("symbol", group_column).agg(
        F.min("first_quoted_at").alias("first_quoted_at"),
        F.max("last_quoted_at").alias("last_quoted_at"),
        F.sum("quote_count").alias("quote_count"),
    )
    return merged_spans.drop(group_column)


def _aggregate_to_spans(quotes: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate quotes into one span per symbol and time bucket of ``gap_minutes``.

    A bucket cannot contain a session gap, so even the busiest symbol reduces to a few rows per hour.
    """
    single_quote_spans = quotes.select(
        "symbol",
        time_slot("quoted_at", gap_minutes).alias("slot"),
        col("quoted_at").alias("first_quoted_at"),
        col("quoted_at").alias("last_quoted_at"),
        lit(1).alias("quote_count"),
    )
    return _merge_spans(single_quote_spans, "slot")


def _sessionize(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each symbol's spans that overlap or are at most ``gap_minutes`` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_quoted_at")
    max_previous_end = F.max("last_quoted_at").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_quoted_at") - unix_micros(max_previous_end)
    flagged_spans = spans.withColumn(
        "is_break", gap_micros > gap_minutes * MICROS_PER_MINUTE
    )
    session_spans = flagged_spans.withColumn(
        "session", count_if("is_break").over(symbol_window)
    )
    return _merge_spans(session_spans, "session")


def track_sessions(
    spark: SparkSession,
    records: str,
    output: str,
    gap_minutes: int = 30,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Group each symbol's quotes into sessions. A late quote can merge two existing sessions."""
    job = StreamJob(spark, output, "quote_sessions", pace)
    merge_sessions = partial(_sessionize, gap_minutes=gap_minutes)
    sessions_table = job.summary(
        "sessions", merge=merge_sessions, period=utc_date("last_quoted_at")
    )
    valid_records = filter_not_null(
        job.read(records, schemas.QUOTE_RECORDS), "symbol", "quoted_at"
    )
    quotes = valid_records.select("symbol", *QUOTE_ORDER)
    return job.summarise(
        quotes,
        sessions_table,
        lambda batch: merge_sessions(_aggregate_to_spans(batch, gap_minutes)),
    )
