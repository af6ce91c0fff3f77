"""Streaming job that validates raw feed messages and routes them to a typed or dead-letter table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from crestline.sources.feed import accepted_records, parse_messages, rejected_messages
from crestline.sources.landed import repartition_small_scan
from crestline.sources.schemas import FEED_MESSAGES
from crestline.storage.scratch import materialize
from crestline.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, StreamJob

_COUNT_COLUMNS = ("accepted_count", "rejected_count", "ignored_count")


def _merge_sync_counts(parts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return parts.groupBy("sync_id").agg(*sum_exprs, F.max("bookmark").alias("bookmark"))


def _count_messages_by_sync(messages: DataFrame) -> DataFrame:
    is_accepted = col("is_accepted")
    is_rejected = array_size("violations") > 0
    count_conditions = zip(
        _COUNT_COLUMNS, (is_accepted, is_rejected, ~(is_accepted | is_rejected))
    )
    per_message_counts = messages.select(
        "sync_id",
        *(condition.cast("long").alias(name) for name, condition in count_conditions),
        when(is_accepted, col("quoted_at")).alias("bookmark"),
    )
    return _merge_sync_counts(per_message_counts)


def route_messages(
    spark: SparkSession,
    messages: str,
    output: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Route each message and return the counts and latest accepted timestamp per sync.

    Each of the three tables tracks its committed batches, so they are consistent after a restart.
    """
    job = StreamJob(spark, output, "message_routing", pace)
    records_table = job.log("records")
    dead_letter_table = job.log("dead_letters")
    counts_table = job.summary("tally", merge=_merge_sync_counts)
    routes = (
        (records_table, accepted_records),
        (dead_letter_table, rejected_messages),
        (counts_table, _count_messages_by_sync),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed_messages = materialize(parse_messages(repartition_small_scan(batch)))
        for table, transform in routes:
            if table.lacks(batch_id):
                table.add(transform(parsed_messages), batch_id)

    job.run(job.read(messages, FEED_MESSAGES), process_batch)
    return counts_table.read()
