"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit
from pyspark.sql.types import StructType

from crestline.session import is_local

URL_SETTING = "spark.crestline.database.url"

# Default maximum lengths, in characters, for text columns without an explicit limit.
_MAX_TEXT_LENGTHS = {"symbol": 500}
_DEFAULT_MAX_TEXT_LENGTH = 16_000
# Standard SQL comparisons ignore trailing spaces, so the key includes the length to avoid collisions.
_KEY_COLUMNS = "updatedat, symbol, symbol_length"


def database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to in-memory Derby in local mode."""
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.java.lang.System.setProperty(*disable_log_property)
    return "jdbc:derby:memory:crestline;create=true"


def _encode_nullable_text(name: str) -> dict[str, Column]:
    # Spark binds a null string as a CLOB for some databases, which their VARCHAR columns reject.
    return {name: coalesce(name, lit("")), f"has_{name}": isnotnull(name).cast("int")}


class DatabaseTable:
    """A database table with a declared schema, keyed by ``symbol`` and ``updatedat``."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: str,
        max_connections: int = 8,
    ) -> None:
        if not table.isidentifier():
            raise ValueError(f"not a plain table name: {table!r}")
        self._spark = spark
        self._url = url
        self._table = table
        self._connections = max_connections
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }

    @contextmanager
    def _connection(self) -> Iterator:
        connection = self._spark._jvm.java.sql.DriverManager.getConnection(self._url)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            return metadata.getTables(
                None, connection.getSchema(), normalize_case(self._table), None
            ).next()

    def _definitions(self, max_lengths: Mapping[str, int]) -> str:
        def build_column_ddl(name: str, data_type: str) -> str:
            # Double the width for databases that count UTF-16 code units (up to two per character).
            width = 2 * (_MAX_TEXT_LENGTHS | dict(max_lengths)).get(
                name, _DEFAULT_MAX_TEXT_LENGTH
            )
            constraint = " NOT NULL" if name in ("symbol", "updatedat") else ""
            return f"{name} {f'VARCHAR({width})' if data_type == 'string' else data_type}{constraint}"

        columns = (
            build_column_ddl(name, data_type) for name, data_type in self._types.items()
        )
        return ", ".join([*columns, "symbol_length INTEGER NOT NULL"])

    def replace(
        self, rows: DataFrame, max_lengths: Mapping[str, int] | None = None
    ) -> None:
        """Atomically replace the table's contents, creating the table if needed.

        Executors write to a staging table in parallel, then one transaction swaps the contents.
        Task retries may stage duplicate rows, so the swap deduplicates them.
        """
        table = self._table
        staging_table = f"{self._table}_{uuid4().hex[:12]}"
        columns_ddl = self._definitions(max_lengths or {})
        if not self._exists():
            self._transact(
                f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({_KEY_COLUMNS}))"
            )
        nullable_text_columns = {
            name for name, data_type in self._types.items() if data_type == "string"
        } - {"symbol"}
        flags_ddl = "".join(f", has_{name} INTEGER" for name in nullable_text_columns)
        select_list = ", ".join(
            (
                f"CASE WHEN has_{name} = 1 THEN {name} END"
                if name in nullable_text_columns
                else name
            )
            for name in (*self._types, "symbol_length")
        )
        staging_df = rows.select(*self._types, length("symbol").alias("symbol_length"))
        for name in nullable_text_columns:
            staging_df = staging_df.withColumns(_encode_nullable_text(name))

        self._transact(f"CREATE TABLE {staging_table} ({columns_ddl}{flags_ddl})")
        try:
            writer = staging_df.write.options(
                numPartitions=self._connections, batchsize=10_000
            )
            writer.jdbc(self._url, staging_table, mode="append")
            select_sql = f"SELECT DISTINCT {select_list} FROM {staging_table} ORDER BY {_KEY_COLUMNS}"
            self._transact(f"DELETE FROM {table}", f"INSERT INTO {table} {select_sql}")
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ``updatedat`` range."""
        bounds_query = f"(SELECT MIN(updatedat) AS oldest, MAX(updatedat) AS newest FROM {self._table}) b"
        min_date, max_date = self._spark.read.jdbc(self._url, bounds_query).first()
        reader = self._spark.read.option("fetchsize", 10_000)
        if min_date is not None:
            reader = reader.options(
                partitionColumn="updatedat",
                lowerBound=min_date.isoformat(),
                upperBound=max_date.isoformat(),
                numPartitions=self._connections,
            )
        df = reader.jdbc(self._url, self._table)
        return df.select(*(col(name).alias(name, metadata={}) for name in self._types))
