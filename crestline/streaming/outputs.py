"""Incremental streaming sinks. Each micro-batch appends its own rows, regardless of table size."""

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from crestline.functions.columns import ColumnLike, any_of
from crestline.functions.dates import MICROS_PER_MINUTE, utc_date
from crestline.sources.table import Table
from crestline.storage.files import Folder

# Number of batches between compactions. This bounds the number of folders a reader must open.
COMPACT_EVERY = 100
CHECKPOINT_MISMATCH_MESSAGE = (
    "the output is ahead of the checkpoint; start over with a new output"
)

_MAX_FILTER_VALUES = 200
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MergeFunction = Callable[[DataFrame], DataFrame]


class AppendOnlyTable:
    """An append-only Parquet table partitioned by batch, as ``<path>/batch=<id>``.

    Each partition is written to a hidden staging path and then renamed, so it is committed
    atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        batch_ids = (int(name.removeprefix("batch=")) for name in self._folder.names())
        self.last_batch = max(batch_ids, default=-1)

    def lacks(self, batch_id: int) -> bool:
        """Return whether a batch is uncommitted. Spark replays an interrupted batch on restart."""
        if self.last_batch > batch_id:
            raise RuntimeError(CHECKPOINT_MISMATCH_MESSAGE)
        return self.last_batch < batch_id

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch that has not yet been committed."""
        staging_path = f"_drafts/{uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{staging_path}")
        self._folder.rename(staging_path, f"batch={batch_id}")
        self.last_batch = batch_id

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._spark.read.parquet(self._folder.path).drop("batch")

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read_after(self.last_batch - 1)

    def read_after(self, batch_id: int) -> DataFrame:
        """Read all batches after ``batch_id``. At least one must exist."""
        batch_ids = range(batch_id + 1, self.last_batch + 1)
        return self._spark.read.parquet(
            *(f"{self._folder.path}/batch={i}" for i in batch_ids)
        )


class MergeOnReadTable(AppendOnlyTable):
    """A table where each batch appends partial results that ``merge`` combines at read time.

    Batches are periodically compacted into a table partitioned by ``period``. Compaction rewrites
    only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction = lambda df: df,
        period: ColumnLike | None = None,
    ) -> None:
        super().__init__(spark, f"{path}/batches")
        self._compacted = Table(spark, f"{path}/compacted", period)
        self._merge = merge

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append an uncommitted batch's partial results, compacting earlier batches if due."""
        if (
            self.last_batch - (last_compacted_batch := self._compacted_through())
            >= COMPACT_EVERY
        ):
            affected_periods = self._compacted.periods_of(
                self.read_after(last_compacted_batch)
            )
            merged_df = self._merge(self.parts(affected_periods))
            self._compacted.replace_periods(
                merged_df, affected_periods or (), self.last_batch
            )
        super().add(df, batch_id)

    def read(self) -> DataFrame:
        """Read and merge all rows."""
        return self._merge(self.parts())

    def parts(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Return the unmerged union of compacted rows in ``periods`` and all uncompacted batches."""
        last_compacted_batch = self._compacted_through()
        dfs = [self._compacted.read(periods)] if last_compacted_batch >= 0 else []
        dfs += (
            [self.read_after(last_compacted_batch)]
            if last_compacted_batch < self.last_batch
            else []
        )
        return reduce(DataFrame.unionByName, dfs)

    def parts_near(
        self, df: DataFrame, time_col: str, margin_minutes: int = 0
    ) -> DataFrame:
        """Read the unmerged rows within ``margin_minutes`` of each day's time range in ``df``.

        The table must be partitioned by the UTC date of ``time_col``. The time range predicates
        are pushed down to the Parquet scan.
        """
        micros = unix_micros(time_col)
        margin_micros = margin_minutes * MICROS_PER_MINUTE
        ranges_df = df.groupBy(utc_date(time_col)).agg(
            F.min(micros) - margin_micros, F.max(micros) + margin_micros
        )
        days, predicates = set(), []
        for _, *bounds in ranges_df.collect():
            start, end = (_EPOCH + timedelta(microseconds=bound) for bound in bounds)
            days.update(
                map(date.fromordinal, range(start.toordinal(), end.toordinal() + 1))
            )
            predicates.append(col(time_col).between(start, end))
        return self.parts(days).filter(any_of(predicates))

    def _compacted_through(self) -> int:
        marker = self._compacted.marker()
        return -1 if marker is None else marker


def filter_by_batch_symbols(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter existing rows to the symbols in a batch, using null-safe matching.

    A small set of non-null symbols becomes an IN predicate, which enables Parquet data skipping.
    Otherwise a semi join is used.
    """
    symbols_df = batch_df.select(col("symbol").alias("wanted")).distinct()
    symbols = [symbol for (symbol,) in symbols_df.take(_MAX_FILTER_VALUES + 1)]
    if len(symbols) > _MAX_FILTER_VALUES or None in symbols:
        return existing_df.join(
            symbols_df, col("symbol").eqNullSafe(col("wanted")), "left_semi"
        )
    return existing_df.filter(col("symbol").isin(symbols))
