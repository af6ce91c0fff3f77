"""Helpers for building column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, col, explode, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name so Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters use it.

    Catalyst inlines a projected expression into each filter that it pushes down, which would parse
    the same text repeatedly. Wrapping it in a generator blocks predicate pushdown.
    """
    return explode(array(expr))


def explode_literals(values: list | tuple) -> Column:
    """Explode each input row into one row per literal value."""
    return explode(array(*map(lit, values)))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree that stays shallow for thousands of terms."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    midpoint = len(conditions) // 2
    return any_of(conditions[:midpoint]) | any_of(conditions[midpoint:])


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the label of every true condition."""
    labels = (
        when(condition, label).otherwise("") for label, condition in conditions.items()
    )
    return array_remove(array(*labels), "")
