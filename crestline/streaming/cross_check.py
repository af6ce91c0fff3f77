"""Streaming job that reconciles provider prices against exchange prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    unix_micros,
    when,
)

from crestline.functions.columns import explode_literals
from crestline.functions.dates import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    time_slot,
    utc_date,
)
from crestline.functions.labels import provider_symbol
from crestline.functions.money import differs_by_more_than, to_money
from crestline.operators.skew import grid_join
from crestline.sources import schemas
from crestline.sources.exchange import parse_payloads
from crestline.sources.landed import repartition_small_scan
from crestline.sources.pages import extract_quotes
from crestline.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

# Exchange prices outside this range are placeholders, not trades.
PLAUSIBLE_PRICE_RANGE = (0.01, 1e9)
# Retries on both sides cause join fan-out, so split a symbol across tasks at a low row count.
_ROWS_PER_TASK = 500


def _extract_price_observations(batch_df: DataFrame) -> DataFrame:
    """Extract a ``price`` from each page or exchange quote, dropping rows without a valid one."""
    parsed_df = extract_quotes(parse_payloads(batch_df).drop("error"))
    exchange_price = when(
        col("last_price").between(*PLAUSIBLE_PRICE_RANGE), to_money("last_price")
    )
    return parsed_df.select(
        coalesce("provider_symbol", provider_symbol()).alias("provider_symbol"),
        "symbol",
        "page_id",
        "quote_id",
        "fetched_at",
        coalesce("ltp", exchange_price).alias("price"),
    ).filter(isnotnull("price"))


def _find_new_matches(
    observations_df: DataFrame, batch_id: int, max_minutes: int
) -> DataFrame:
    """Return page-quote pairs within ``max_minutes`` where at least one side is from this batch.

    The join key includes a time bucket, which limits candidates to the same or adjacent buckets,
    and ``page_is_new``, so new pages join to all quotes but old pages join only to new quotes.
    """
    time_bucket = time_slot("fetched_at", max_minutes)
    is_new = col("batch_id") == batch_id
    pages_df = observations_df.filter(isnotnull("page_id")).select(
        "provider_symbol",
        time_bucket.alias("slot"),
        is_new.alias("page_is_new"),
        "page_id",
        col("price").alias("page_price"),
        unix_micros("fetched_at").alias("page_time"),
    )
    quotes_df = (
        observations_df.filter(isnotnull("quote_id"))
        .drop("page_id")
        .withColumnRenamed("price", "exchange_price")
        .withColumn("slot", explode(sequence(time_bucket - 1, time_bucket + 1)))
        .withColumn("page_is_new", explode_literals([True, False]))
        .filter(col("page_is_new") | is_new)
    )
    time_diff_micros = F.abs(unix_micros("fetched_at") - col("page_time"))
    return (
        grid_join(
            pages_df,
            quotes_df,
            ["provider_symbol", "slot", "page_is_new"],
            _ROWS_PER_TASK,
        )
        .filter(time_diff_micros <= max_minutes * MICROS_PER_MINUTE)
        .select("page_id", "quote_id", "symbol", "page_price", "exchange_price")
    )


def cross_check_prices(
    spark: SparkSession,
    pages: str,
    exchange_quotes: str,
    output: str,
    max_minutes: int = 60,
    tolerance_percent: float = 1,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each matching page and exchange quote pair exactly once, regardless of arrival order.

    Join state is stored in a table partitioned by day, so rows never expire and each batch reads
    only the time ranges around its own rows.
    """
    if not 0 < max_minutes <= MINUTES_PER_DAY:
        raise ValueError("max_minutes must be between one minute and one day")
    job = StreamJob(spark, output, "provider_cross_check", pace)
    observations_table = job.summary("sightings", period=utc_date("fetched_at"))
    matches_table = job.log("matches")
    exceeds_tolerance = differs_by_more_than(
        "page_price", "exchange_price", tolerance_percent
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if observations_table.lacks(batch_id):
            observations_table.add(
                _extract_price_observations(
                    repartition_small_scan(batch_df)
                ).withColumn("batch_id", lit(batch_id)),
                batch_id,
            )
        if matches_table.lacks(batch_id):
            candidates_df = observations_table.parts_near(
                observations_table.read_last(), "fetched_at", max_minutes
            )
            matches_df = _find_new_matches(candidates_df, batch_id, max_minutes)
            matches_table.add(
                matches_df.withColumn("disagrees", exceeds_tolerance), batch_id
            )

    page_stream = job.read(pages, schemas.QUOTE_PAGES)
    quote_stream = job.read(exchange_quotes, schemas.EXCHANGE_QUOTES)
    job.run(
        page_stream.unionByName(quote_stream, allowMissingColumns=True), process_batch
    )
    return matches_table.read()
