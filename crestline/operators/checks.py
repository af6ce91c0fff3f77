"""Declarative data quality tests that report failing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    when,
)

_TEST_ID_COLUMNS = ("table_name", "column_name", "test_name")


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    table: str
    column: str
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every non-null value in a column is one of ``values``."""

    table: str
    column: str
    values: tuple[str, ...]
    name = "accepted_values"

    def fails(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique in each group defined by the ``within`` columns."""

    table: str
    column: str
    within: tuple[str, ...] = ()
    name = "unique"

    def repeated(self, df: DataFrame) -> DataFrame:
        counts = (
            df.dropna(subset=self.column).groupBy(*self.within, self.column).count()
        )
        return counts.filter(col("count") > 1)


DataTest = NotNull | AcceptedValues | Unique


def _build_test_id(test: DataTest) -> Column:
    values = (test.table, test.column, test.name)
    return struct(
        *(lit(value).alias(name) for name, value in zip(_TEST_ID_COLUMNS, values))
    )


def _find_row_failures(
    df: DataFrame, conditions: Mapping[DataTest, Column]
) -> DataFrame:
    failed_tests = array(
        *(
            when(condition, _build_test_id(test))
            for test, condition in conditions.items()
        )
    )
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    return df.filter(reduce(Column.__or__, conditions.values())).select(
        inline(array_compact(failed_tests)), row_json.alias("failing_row")
    )


def find_failing_rows(
    tables: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one row per test failure, with the failing row or duplicate key as JSON.

    All row-level tests on a table share a single scan.
    """
    failure_dfs, row_tests = [], {}
    for test in tests:
        if isinstance(test, Unique):
            failure_dfs.append(
                _find_row_failures(test.repeated(tables[test.table]), {test: lit(True)})
            )
        else:
            row_tests.setdefault(test.table, {})[test] = test.fails()
    failure_dfs += [
        _find_row_failures(tables[table], conditions)
        for table, conditions in row_tests.items()
    ]
    return reduce(DataFrame.unionByName, failure_dfs)


def summarise(failures: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test with its failure count, including tests that passed."""
    test_id = struct(*_TEST_ID_COLUMNS)
    counts = (
        _build_test_id(test).withField(
            "failures", count_if(test_id == _build_test_id(test))
        )
        for test in tests
    )
    summary = failures.agg(array(*counts).alias("tests")).select(inline("tests"))
    return summary.withColumn("passed", col("failures") == 0)
