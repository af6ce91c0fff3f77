"""Shared streaming job runner with file sources and exactly-once batch processing.

Jobs use no watermark because quotes must be processed however late they arrive. Bounded state, such
as the latest quote per symbol, is kept in Spark's state store. Unbounded state is written per batch
(see ``outputs``), and each batch reads back only the subset that its rows can affect.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crestline.storage.files import Folder
from crestline.storage.scratch import materialize, scratch_scope
from crestline.streaming.outputs import (
    CHECKPOINT_MISMATCH_MESSAGE,
    AppendOnlyTable,
    MergeOnReadTable,
)
from crestline.streaming.seen_ids import (
    filter_unseen_records,
    build_id_bitmaps,
    merge_bitmaps,
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available data in one batch and stops.

    ``every`` sets a processing-time interval, such as ``"1 minute"``, and keeps the stream running.
    ``files_per_batch`` limits the number of files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


DEFAULT_TRIGGER = TriggerConfig()


class StreamJob:
    """A named streaming job that stores its checkpoint and tables under ``<output>/<name>``."""

    def __init__(
        self, spark: SparkSession, output: str, name: str, pace: TriggerConfig
    ) -> None:
        self._spark = spark
        self._home = f"{str(output).rstrip('/')}/{name}"
        self._pace = pace

    def log(self, name: str) -> AppendOnlyTable:
        """Return an append-only output table for this job."""
        return AppendOnlyTable(self._spark, f"{self._home}/{name}")

    def summary(self, name: str, **options) -> MergeOnReadTable:
        """Return a merge-on-read output table, passing ``options`` to ``MergeOnReadTable``."""
        return MergeOnReadTable(self._spark, f"{self._home}/{name}", **options)

    def read(self, path: str, schema: str) -> DataFrame:
        """Read Parquet files as a stream, in arrival order."""
        parent, _, name = str(path).rpartition("/")
        if Folder(self._spark, parent or ".").is_file(name):
            # The file source accepts a directory or glob pattern, but not a single file path.
            path = f"{parent or '.'}/{{{name}}}"
        reader = self._spark.readStream.schema(schema)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        return reader.parquet(path)

    def summarise(
        self,
        records: DataFrame,
        summary_table: MergeOnReadTable,
        aggregate_batch: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write each batch's partial aggregates to the table, counting every ``record_id`` once."""
        seen_ids_table = self.summary("seen_ids", merge=merge_bitmaps)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Write the summary first: retrying it after a failure needs the pre-batch seen IDs.
            if summary_table.lacks(batch_id):
                new_records = batch.distinct()
                if batch_id:
                    new_records = filter_unseen_records(
                        materialize(new_records), seen_ids_table.parts()
                    )
                summary_table.add(aggregate_batch(new_records), batch_id)
            if seen_ids_table.lacks(batch_id):
                seen_ids_table.add(build_id_bitmaps(batch), batch_id)

        self.run(records, process_batch)
        return summary_table.read()

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to ``process_batch`` until the query terminates."""
        job_dir = Folder(self._spark, self._home)
        if set(job_dir.names()) - {"checkpoint"} and not job_dir.names(
            "checkpoint/offsets"
        ):
            raise RuntimeError(CHECKPOINT_MISMATCH_MESSAGE)

        def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch, batch_id)

        interval = self._pace.every
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch_with_cleanup)
            .option("checkpointLocation", f"{self._home}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
