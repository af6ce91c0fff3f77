"""Mergeable aggregates that can be computed per partition and then combined."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, zeroifnull

from crestline.functions.columns import ColumnLike, as_column


class Fold(NamedTuple):
    """An input column, its aggregate function, and a null-safe merge of two partial results."""

    value: Column
    aggregate: Callable[[ColumnLike], Column]
    merge: Callable[[Column, Column], Column]


def highest(value: ColumnLike) -> Fold:
    """Return a max fold, which yields null if there are no non-null values."""
    return Fold(as_column(value), F.max, greatest)


def lowest(value: ColumnLike) -> Fold:
    """Return a min fold, which yields null if there are no non-null values."""
    return Fold(as_column(value), F.min, least)


def sum_fold(value: ColumnLike) -> Fold:
    """Return a sum fold, which yields zero if there are no non-null values."""
    return Fold(as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))
