"""Calendars: tables with one row per date.

A calendar grows with time and never with the number of stocks; a century of days is 36,525 rows.
That bound is why calendars may be ordered in one task and broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lead, lit, row_number

from crestline.functions.columns import ColumnLike, as_column


def build_calendar(rows: DataFrame, day: str) -> DataFrame:
    """The distinct values of a date column, numbered from 1 as ``period``, with ``next_date``."""
    in_order = Window.orderBy(day)
    return (
        rows.select(day)
        .distinct()
        .withColumns(
            {
                "period": row_number().over(in_order),
                "next_date": lead(day).over(in_order),
            }
        )
    )


def join_calendar(
    rows: DataFrame, calendar: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a calendar without shuffling ``rows``."""
    return rows.join(broadcast(calendar), on, how)


def _union_distinct_dates(
    asked: DataFrame, day: str, known: DataFrame, other: str
) -> DataFrame:
    return (
        asked.select(day)
        .unionByName(known.select(other), allowMissingColumns=True)
        .distinct()
    )


def match_dates_backward(
    asked: DataFrame, day: str, known: DataFrame, other: str
) -> DataFrame:
    """Pair each distinct ``day`` with the last ``other`` date not after it, if there is one."""
    newest = F.max(other).over(Window.orderBy(coalesce(day, other)))
    return (
        _union_distinct_dates(asked, day, known, other)
        .select(day, newest.alias(other))
        .dropna()
    )


def match_dates_forward(
    asked: DataFrame, day: str, known: DataFrame, other: str
) -> DataFrame:
    """Pair each distinct ``day`` with the first ``other`` date not before it, if there is one."""
    first = F.min(other).over(Window.orderBy(coalesce(day, other).desc()))
    return (
        _union_distinct_dates(asked, day, known, other)
        .select(day, first.alias(other))
        .dropna()
    )


def collect_distinct_dates(rows: DataFrame, day: ColumnLike) -> list[date]:
    """The distinct non-null values of a date, ascending."""
    days = rows.select(as_column(day).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def get_latest_date(rows: DataFrame, day: str) -> date | None:
    """The latest value of a date column. Used as a literal, it prunes later scans."""
    return rows.agg(F.max(day)).first()[0]


def filter_latest_date(rows: DataFrame, day: str) -> DataFrame:
    """The rows of the latest date."""
    return rows.filter(col(day) == lit(get_latest_date(rows, day)))


def filter_date_range(
    rows: DataFrame, day: str, after: date | None = None, through: date | None = None
) -> DataFrame:
    """The rows with ``after < day <= through``; a missing bound does not restrict."""
    if after is not None:
        rows = rows.filter(col(day) > after)
    if through is not None:
        rows = rows.filter(col(day) <= through)
    return rows


def filter_by_date(rows: DataFrame, day: ColumnLike, only: date | None) -> DataFrame:
    """The rows of one date, or all rows when no date is given."""
    return rows if only is None else rows.filter(as_column(day) == only)
