"""Streaming jobs that alert when a stock crosses the threshold below its 52-week high."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from crestline.functions.dates import utc_date
from crestline.operators.folds import highest
from crestline.operators.merge import get_latest_by_key
from crestline.operators.ordered import with_preceding_aggregates
from crestline.operators.skew import MAX_BROADCAST_ROWS
from crestline.rules import NEAR_HIGH
from crestline.sources import schemas
from crestline.sources.landed import read_landed
from crestline.sources.records import (
    QUOTE_ORDER,
    round_prices_to_cents,
    is_near_high,
    filter_positive_quotes,
)
from crestline.storage.scratch import materialize
from crestline.streaming.outputs import filter_by_batch_symbols
from crestline.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

_QUOTE_COLUMNS = ("symbol", *QUOTE_ORDER, "ltp", "yearlyhigh")
_BREACH_KEY = ["symbol", "quote_date"]


def _get_latest_states(quotes: DataFrame, **totals: Column) -> DataFrame:
    states_df = quotes.select("symbol", *QUOTE_ORDER, "is_near")
    return get_latest_by_key(states_df, ["symbol"], QUOTE_ORDER, **totals)


def detect_zone_crossings(
    quotes: DataFrame, states: DataFrame | None, counts: DataFrame | None = None
) -> DataFrame:
    """Return the quotes that change their symbol's ``is_near`` state, evaluated in arrival order.

    A symbol's state is its latest quote so far, from ``states`` or the preceding rows. Quotes that
    are not newer than that state are late or duplicates, and are ignored. The scan runs in slices,
    so a skewed symbol is not confined to one task as it would be with a stateful operator.
    ``counts`` optionally provides a precomputed ``count`` of quotes per symbol.
    """
    # Break ties by input partition so a heavily duplicated quote can also be split across slices.
    events_df = quotes.withColumns(
        {"arrived": lit(True), "split": spark_partition_id()}
    )
    arrival_order = ["arrived", "record_id", "split"]
    if states is not None:
        initial_states_df = states.withColumn("arrived", lit(False))
        events_df = events_df.unionByName(initial_states_df, allowMissingColumns=True)
    events_df = events_df.withColumn("state", struct(*QUOTE_ORDER, "is_near")).drop(
        "quoted_at", "is_near"
    )
    state = col("state")
    prev_state = col("before")
    with_prev_state_df = with_preceding_aggregates(
        events_df, ["symbol"], arrival_order, counts, before=highest(state)
    )
    is_newer = col("arrived") & (prev_state.isNull() | (state > prev_state))
    is_crossing = state["is_near"] != prev_state["is_near"].eqNullSafe(True)
    return with_prev_state_df.filter(is_newer & is_crossing).select(
        "record_id",
        "symbol",
        when(state["is_near"], "entered").otherwise("left").alias("alert"),
        "state.quoted_at",
        "ltp",
        "yearlyhigh",
    )


def alert_on_zone_crossings(
    spark: SparkSession,
    records: str,
    output: str,
    max_gap_percent: float = NEAR_HIGH.max_gap_percent,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append an alert whenever a stock enters or leaves the near-high zone.

    Input files must arrive in ``record_id`` order.
    """
    job = StreamJob(spark, output, "near_high_alerts", pace)
    alerts_table = job.log("alerts")
    states_table = job.summary("states", merge=_get_latest_states)
    valid_df = filter_positive_quotes(job.read(records, schemas.QUOTE_RECORDS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each action on a batch rereads its files, so compute per-symbol aggregates in one pass.
        symbol_stats_df = materialize(_get_latest_states(batch_df, count=count("*")))
        # Write alerts first: recomputing them after a restart requires the pre-batch states.
        if alerts_table.lacks(batch_id):
            prev_states_df = (
                _get_latest_states(
                    filter_by_batch_symbols(symbol_stats_df, states_table.parts())
                )
                if batch_id
                else None
            )
            alerts_table.add(
                round_prices_to_cents(
                    detect_zone_crossings(
                        batch_df, prev_states_df, counts=symbol_stats_df
                    )
                ),
                batch_id,
            )
        if states_table.lacks(batch_id):
            states_table.add(symbol_stats_df.drop("count"), batch_id)

    job.run(
        valid_df.select(
            *_QUOTE_COLUMNS, is_near_high(max_gap_percent).alias("is_near")
        ),
        process_batch,
    )
    return alerts_table.read()


def _merge_breaches(parts: DataFrame) -> DataFrame:
    merged_df = parts.groupBy(_BREACH_KEY).agg(
        F.max("entry_date").alias("entry_date"),
        F.min(struct("first_breach_at", "record_id", "ltp", "yearlyhigh")).alias(
            "earliest"
        ),
        F.sum("breach_count").alias("breach_count"),
    )
    return merged_df.select(*_BREACH_KEY, "entry_date", "earliest.*", "breach_count")


def _aggregate_daily_breaches(
    breaches_df: DataFrame, holdings_df: DataFrame
) -> DataFrame:
    """Return one row per held symbol and day, aggregating before the join with holdings."""
    first_breach = F.min(struct(*QUOTE_ORDER, "ltp", "yearlyhigh"))
    return (
        breaches_df.groupBy("symbol", utc_date("quoted_at").alias("quote_date"))
        .agg(first_breach.alias("earliest"), count("*").alias("breach_count"))
        .join(holdings_df, "symbol")
        .select(*_BREACH_KEY, "entry_date", "earliest.*", "breach_count")
        .withColumnRenamed("quoted_at", "first_breach_at")
    )


def alert_on_holding_exits(
    spark: SparkSession,
    records: str,
    entries: str,
    output: str,
    max_gap_percent: float = NEAR_HIGH.max_gap_percent,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Report each holding's first quote per day whose gap to the high exceeds ``max_gap_percent``.

    Holdings are the buys in the weekly list ``entries``, read once at job startup.
    """
    job = StreamJob(spark, output, "holding_exit_alerts", pace)
    alerts_table = job.summary("alerts", merge=_merge_breaches, period="quote_date")
    buys_df = read_landed(spark, entries, schemas.LIST_ENTRIES).filter(
        col("buyorsell") == "buy"
    )
    holdings_df = materialize(
        buys_df.groupBy("symbol").agg(F.max("updatedat").alias("entry_date"))
    )
    quotes_df = filter_positive_quotes(job.read(records, schemas.QUOTE_RECORDS))
    breaches_df = round_prices_to_cents(
        quotes_df.filter(~is_near_high(max_gap_percent))
    ).select(*_QUOTE_COLUMNS)
    if holdings_df.count() <= MAX_BROADCAST_ROWS:
        # Optimization only: filter to held symbols before the daily aggregation.
        breaches_df = breaches_df.join(broadcast(holdings_df), "symbol", "left_semi")
    return job.summarise(
        breaches_df,
        alerts_table,
        lambda batch_df: _aggregate_daily_breaches(batch_df, holdings_df),
    ).drop("record_id")
