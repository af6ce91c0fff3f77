"""Readers for landed datasets and raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from crestline.operators.ordered import with_row_number
from crestline.sources import schemas
from crestline.sources.database import DatabaseTable
from crestline.sources.table import Table


def get_dataset_path(data_dir: str, dataset: str) -> str:
    """Return ``<data_dir>/<dataset>.parquet``, which may be a file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{dataset}.parquet"


def get_dataset_paths(data_dir: str, *datasets: str) -> list[str]:
    """Return the path of each dataset under ``data_dir``."""
    return [get_dataset_path(data_dir, dataset) for dataset in datasets]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has at most half that many partitions.

    Larger inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _scan_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    if location.startswith("jdbc:"):
        url, _, table_name = location.partition("#")
        table_name = table_name or next(
            name for name, ddl in schemas.SCHEMAS_BY_DATASET.items() if ddl == schema
        )
        return (
            DatabaseTable(spark, url, table_name, schema)
            .read()
            .to(StructType.fromDDL(schema))
        )
    if location.startswith("table:"):
        return spark.table(location.removeprefix("table:")).to(
            StructType.fromDDL(schema)
        )
    table = Table(spark, location)
    return spark.read.schema(schema).parquet(
        *(table.folders() if table.exists() else [location])
    )


def read_landed(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read an input with an explicit schema.

    ``location`` is a Parquet path, the path of a ``Table`` written by another job, ``table:<name>``
    in the Spark catalog, or a JDBC URL. A JDBC URL may end in ``#<table>``; the table name defaults
    to the dataset name.
    """
    df = _scan_parquet(spark, str(location), schema)
    return repartition_small_scan(df) if schema in schemas.PARSE_HEAVY_SCHEMAS else df


def load(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read a standard dataset by name from ``data_dir``."""
    return read_landed(
        spark, get_dataset_path(data_dir, dataset), schemas.SCHEMAS_BY_DATASET[dataset]
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``path, line_id, file_id, line_no, line_text``.

    ``line_id`` is sequential across all files in path order; ``line_no`` restarts at 1 per file.
    Large files are still split and read in parallel.
    """
    raw_df = spark.read.text(location).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    lines_df = with_row_number(raw_df, [], ["path", "block", "place"], "line_id")
    file_ids_df = lines_df.groupBy("path").agg(F.min("line_id").alias("file_id"))
    line_no = (col("line_id") - col("file_id") + 1).cast("int")
    return lines_df.join(file_ids_df, "path").select(
        "path", "line_id", "file_id", line_no.alias("line_no"), "line_text"
    )
