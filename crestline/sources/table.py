"""Versioned output tables with atomic commits.

Overwriting Parquet in place loses the existing rows if the job is interrupted, and fails outright
when the new rows are derived from them. Each write therefore goes to a new folder, and is then
committed by a small manifest file that maps each date partition to its current folder::

    <table>/data/<write>/[period=<date>/]part-*.parquet
    <table>/versions/<number>.json

Files are never modified in place or deleted. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from crestline.functions.columns import ColumnLike, as_column
from crestline.operators.calendar import collect_distinct_dates
from crestline.storage.files import Folder
from crestline.storage.scratch import materialize

Marker = date | int | None

_PARTITION_COLUMN = "period"
_UNPARTITIONED_KEY = "all"
# The subfolder where Spark writes rows with a null partition value.
_NULL_PARTITION = f"{_PARTITION_COLUMN}=__HIVE_DEFAULT_PARTITION__"
# Only Spark's DataSource V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_log = logging.getLogger(__name__)


def _new_data_path() -> str:
    return f"data/{uuid4().hex}"


class Table:
    """A versioned table, optionally partitioned by the date ``period`` to allow partial rewrites.

    Each write can include a progress ``marker``, such as the last week processed. It is committed
    atomically with the rows, so a job can resume without reprocessing data.

    If ``text_column`` is set, only that column is stored, as lines of plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: ColumnLike | None = None,
        text_column: str | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._period = period
        self._text_column = text_column
        self._format = "text" if text_column else "parquet"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folder.names("versions"))

    def marker(self) -> Marker:
        """Return the most recently committed progress marker, if any."""
        marker = self._pointer()["marker"]
        return date.fromisoformat(marker) if isinstance(marker, str) else marker

    def periods(self) -> list[date]:
        """Return the dates of the non-empty partitions in ascending order."""
        return sorted(
            map(
                date.fromisoformat,
                self._pointer()["folders"].keys() - {_UNPARTITIONED_KEY},
            )
        )

    def folders(self, periods: Iterable[date] | None = None) -> list[str]:
        """Return the current version's data folders, for use by external readers."""
        partition_paths = self._pointer()["folders"]
        selected_keys = (
            partition_paths
            if periods is None
            else partition_paths.keys() & {day.isoformat() for day in periods}
        )
        return [
            f"{self._folder.path}/{partition_paths[key]}"
            for key in sorted(selected_keys)
        ]

    def obsolete_paths(self) -> list[str]:
        """Return the paths of old manifests and superseded or uncommitted writes.

        Delete these only while no job is running.
        """
        active_write_ids = {
            path.split("/")[1] for path in self._pointer()["folders"].values()
        }
        obsolete_writes = (
            f"data/{name}"
            for name in self._folder.names("data")
            if name not in active_write_ids
        )
        old_manifests = (
            f"versions/{name}" for name in self._folder.names("versions")[:-1]
        )
        return [
            f"{self._folder.path}/{path}" for path in (*obsolete_writes, *old_manifests)
        ]

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        if (schema := self._pointer()["columns"]) is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return self._spark.read.load(self.folders(periods), self._format, schema)

    def read_if_exists(self) -> DataFrame | None:
        """Read the current snapshot, or return None if nothing has been committed."""
        return self.read() if self.exists() else None

    def row_count(self) -> int:
        """Return the current row count. For Parquet, this reads footers without scanning rows."""
        # A separate session isolates these settings from other queries. Create it in the JVM,
        # because a new Python session would rebind ``RDD.toDF``.
        session = self._spark._jsparkSession.newSession()
        for key, value in _AGGREGATE_PUSHDOWN_SETTINGS.items():
            session.conf().set(key, value)
        reader = session.read().format(self._format).schema(self._pointer()["columns"])
        return reader.load(self._spark._jvm.PythonUtils.toSeq(self.folders())).count()

    def replace(self, rows: DataFrame, marker: Marker = None) -> None:
        """Overwrite the entire table."""
        self.replace_periods(rows, self.periods(), marker)

    def replace_periods(
        self,
        rows: DataFrame,
        periods: Iterable[date] = (),
        marker: Marker = None,
        keeping: DataFrame | None = None,
        begun: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any others listed in ``periods``.

        ``keeping`` holds existing rows to retain in those partitions, copied without a shuffle.
        ``begun`` is the relative path of a staged write that already contains the retained rows;
        the new rows are appended to it before the commit.
        """
        old_manifest = self._pointer()
        dropped_keys = {day.isoformat() for day in periods}
        columns = [self._text_column] if self._text_column else rows.columns
        retained_paths = {
            key: path
            for key, path in old_manifest["folders"].items()
            if key not in dropped_keys
        }
        new_manifest = {
            "number": old_manifest["number"] + 1,
            "marker": old_manifest["marker"] if marker is None else marker,
            "columns": rows.select(columns).schema.toDDL(),
            "folders": retained_paths
            | self._write(rows, keeping, columns, begun or _new_data_path()),
        }
        manifest_json = json.dumps(new_manifest, default=date.isoformat)
        self._folder.create_text(
            f"versions/{new_manifest['number']:012d}.json", manifest_json
        )
        _log.info(
            "published version %d of %s", new_manifest["number"], self._folder.path
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        marker: Marker = None,
    ) -> None:
        """Insert or update one row per key, rewriting only the partitions present in ``rows``.

        ``combine`` merges the existing and incoming rows for each key into one. By default, the
        incoming row replaces the existing row.
        """
        unmatched_df = staging_path = None
        if self.exists():
            rows = materialize(rows)
            existing_df = self.read(self.periods_of(rows))
            if combine and self._period is not None:
                staging_path, matched_df = self._copy_unmatched(existing_df, rows, keys)
            else:
                unmatched_df = existing_df.join(rows, list(keys), "left_anti")
                matched_df = existing_df.join(rows, list(keys), "left_semi")
            if combine:
                rows = combine(matched_df.unionByName(rows))
            rows = rows.select(existing_df.columns)
        self.replace_periods(
            rows, marker=marker, keeping=unmatched_df, begun=staging_path
        )

    def periods_of(self, rows: DataFrame) -> list[date] | None:
        """Return the partition dates in ``rows``, or None (the whole table) if unpartitioned."""
        return (
            None if self._period is None else collect_distinct_dates(rows, self._period)
        )

    def _pointer(self) -> dict:
        if manifest_files := self._folder.names("versions"):
            return json.loads(self._folder.read_text(f"versions/{manifest_files[-1]}"))
        return {"number": 0, "marker": None, "columns": None, "folders": {}}

    def _copy_unmatched(
        self, existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[str, DataFrame]:
        """Stage existing rows with no match in ``rows``; return the staging path and matched rows.

        A single scan and join produce both sets. Matched rows are written to the null partition,
        which is then moved to a separate data folder that is never committed.
        """
        join_conditions = (
            col(f"new.{key}") == col(f"stored.{key}").outer() for key in keys
        )
        has_match = rows.alias("new").filter(reduce(and_, join_conditions)).exists()
        period = when(~has_match, as_column(self._period))
        tagged_df = existing_df.alias("stored").withColumn(_PARTITION_COLUMN, period)

        table_path = self._folder.path
        staging_path = _new_data_path()
        matched_path = _new_data_path()
        tagged_df.write.save(
            f"{table_path}/{staging_path}", self._format, partitionBy=_PARTITION_COLUMN
        )
        if _NULL_PARTITION not in self._folder.names(staging_path):
            return staging_path, existing_df.limit(0)
        self._folder.rename(f"{staging_path}/{_NULL_PARTITION}", matched_path)
        return staging_path, self._spark.read.load(
            f"{table_path}/{matched_path}", self._format, existing_df.schema
        )

    def _write(
        self,
        rows: DataFrame,
        keeping: DataFrame | None,
        columns: list,
        staging_path: str,
    ) -> dict[str, str]:
        """Write to an uncommitted folder and return the relative path of each partition."""
        partition_cols = []
        if self._period is not None:
            columns = [*columns, as_column(self._period).alias(_PARTITION_COLUMN)]
            partition_cols = [_PARTITION_COLUMN]
        output_df = rows.select(columns)
        if partition_cols:
            # Rebalance so a small partition becomes one file and a large one is split across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if keeping is not None:
            output_df = output_df.unionByName(keeping.select(columns))

        path = f"{self._folder.path}/{staging_path}"
        output_df.write.save(
            path, self._format, mode="append", partitionBy=partition_cols
        )
        if not partition_cols:
            return {_UNPARTITIONED_KEY: staging_path}
        return {
            subfolder.partition("=")[2]: f"{staging_path}/{subfolder}"
            for subfolder in self._folder.names(staging_path)
        }
