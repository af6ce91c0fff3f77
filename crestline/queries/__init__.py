"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed datasets as ``<name>.parquet``. If a query's job persists tables, the
query runs it in an empty scratch folder and returns the stored result. To persist tables across
runs, call the job directly with your own output location.

``sql/`` contains equivalent DuckDB SQL for most queries, which the tests use as a reference.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{name}")
        for _, name, _ in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` with the subquery in ``sql/shared/name.sql``."""

    def load_subquery(match: re.Match) -> str:
        return (
            f"(\n{expand_sql((_SQL_DIR / 'shared' / f'{match[1]}.sql').read_text())})"
        )

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, sql)


def equivalent_sql() -> dict[str, str]:
    """Map query names to equivalent DuckDB SQL over views named after the datasets."""
    files = sorted(
        (file for file in _SQL_DIR.iterdir() if file.is_file()),
        key=lambda file: file.name,
    )
    return {
        file.name.removesuffix(".sql"): expand_sql(file.read_text()) for file in files
    }
