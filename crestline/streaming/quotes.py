"""Streaming jobs that maintain the current market state and the quote archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from crestline.functions.dates import utc_date
from crestline.functions.prices import gap
from crestline.operators.merge import find_missing_rows, get_latest_by_key, upsert
from crestline.plans.screen import (
    select_candidate_quotes,
    live_list,
    filter_qualifying,
    get_max_gap,
)
from crestline.rules import NEAR_HIGH, ScreenRules
from crestline.sources.records import (
    QUOTE_ORDER,
    filter_complete_quotes,
    filter_not_null,
    round_prices_to_cents,
)
from crestline.sources.schemas import QUOTE_RECORDS
from crestline.storage.scratch import materialize
from crestline.streaming.outputs import MergeOnReadTable, filter_by_batch_symbols
from crestline.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

_QUOTE_COLUMNS = ("symbol", "company", "ltp", "yearlyhigh", *QUOTE_ORDER)
_CONTENT_COLUMNS = ("symbol", "quoted_at", "company", "ltp", "yearlyhigh")
_TOP_LIST_BUFFER_FACTOR = 4


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return get_latest_by_key(quotes.select(*_QUOTE_COLUMNS), ["symbol"], QUOTE_ORDER)


def keep_latest_quotes(
    spark: SparkSession,
    records: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the latest record per symbol. Late records never overwrite newer ones."""
    job = StreamJob(spark, output, "latest_quotes", pace)
    quotes_table = job.summary("quotes", merge=_get_latest_quotes)
    valid_quotes = filter_not_null(job.read(records, QUOTE_RECORDS), "symbol")
    job.run(
        _get_latest_quotes(valid_quotes),
        partial(_write_changes, quotes_table),
        mode="update",
    )
    return quotes_table.read()


def keep_live_list(
    spark: SparkSession,
    records: str,
    output: str,
    rules: ScreenRules = NEAR_HIGH,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Republish the near-high list from every symbol's latest complete quote after each batch.

    Each batch incrementally updates a shortlist of all stocks within a gap threshold. The full
    quotes table is rescanned only when too few qualifying candidates remain to fill the list.
    """
    job = StreamJob(spark, output, "live_list", pace)
    quotes_table = job.summary("quotes", merge=_get_latest_quotes)
    shortlists_table = job.log("shortlists")
    lists_table = job.log("lists")

    def get_candidates(batch_id: int) -> DataFrame:
        if batch_id:
            previous_shortlist = shortlists_table.read_last()
            updated_shortlist = upsert(
                previous_shortlist, quotes_table.read_last(), ["symbol"]
            )
            candidates = updated_shortlist.filter(
                gap() <= get_max_gap(previous_shortlist)
            )
            if filter_qualifying(candidates, rules).count() >= rules.size:
                return candidates
        return quotes_table.read()

    def process_batch(changed: DataFrame, batch_id: int) -> None:
        _write_changes(quotes_table, round_prices_to_cents(changed), batch_id)
        if shortlists_table.lacks(batch_id):
            shortlist = select_candidate_quotes(
                get_candidates(batch_id), _TOP_LIST_BUFFER_FACTOR * rules.size, rules
            )
            shortlists_table.add(shortlist, batch_id)
        if lists_table.lacks(batch_id):
            lists_table.add(
                live_list(shortlists_table.read_last(), rules).drop("record_id"),
                batch_id,
            )

    job.run(
        _get_latest_quotes(filter_complete_quotes(job.read(records, QUOTE_RECORDS))),
        process_batch,
        mode="update",
    )
    return lists_table.read_last()


def _write_changes(quotes: MergeOnReadTable, changed: DataFrame, batch_id: int) -> None:
    if quotes.lacks(batch_id):
        quotes.add(changed, batch_id)
    else:
        # Force evaluation: Spark only commits a replayed batch's state if the batch is computed.
        changed.write.save(format="noop", mode="append")


def _find_new_rows(
    table: MergeOnReadTable, df: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return the distinct rows missing from a table partitioned by ``timestamp_column``'s date.

    Only stored rows for the same symbols and within each day's timestamp range are compared.
    """
    df = df.distinct()
    if table.last_batch < 0:
        return df
    df = materialize(df)
    return find_missing_rows(
        df, filter_by_batch_symbols(df, table.parts_near(df, timestamp_column))
    )


def archive_quotes(
    spark: SparkSession,
    records: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Archive deduplicated quotes by date and quarantine those missing a symbol or timestamp."""
    job = StreamJob(spark, output, "quote_archive", pace)
    archive_table = job.summary("quotes", period="quote_date")
    quarantine_table = job.summary("quarantine", period="received_date")
    is_valid = isnotnull("symbol") & isnotnull("quoted_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_quotes = batch.filter(is_valid).select(
            utc_date("quoted_at").alias("quote_date"), *_CONTENT_COLUMNS
        )
        invalid_quotes = batch.filter(~is_valid).withColumn(
            "received_date", utc_date("received_at")
        )
        routes = (
            (archive_table, valid_quotes, "quoted_at"),
            (quarantine_table, invalid_quotes, "received_at"),
        )
        for table, df, timestamp_column in routes:
            if table.lacks(batch_id):
                # Sort by timestamp so later batches can skip most of the stored data.
                table.add(
                    _find_new_rows(table, df, timestamp_column).sortWithinPartitions(
                        timestamp_column
                    ),
                    batch_id,
                )

    job.run(job.read(records, QUOTE_RECORDS), process_batch)
    return archive_table.read()
