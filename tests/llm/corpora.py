"""Small synthetic text corpora and edge-case rows that every operator must handle."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import records

_COMMON_WORDS = "the of and to a in is that it for was on".split()
_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu é".split()


def generate_text(
    num_words: int, seed: int = 0, stopwords: list[str] = _COMMON_WORDS
) -> str:
    """Generate sentences of synthetic words mixed with Zipf-distributed stopwords."""
    rng, parts = Random(seed), []
    weights = [1 / rank for rank in range(1, len(stopwords) + 1)]
    for position in range(num_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        word = (
            rng.choices(stopwords, weights)[0] if rng.random() < 0.4 else synthetic_word
        )
        word = word.capitalize() if position % 12 == 0 else word
        parts.append(word + {11: ". ", 23: ".\n"}.get(position % 24, " "))
    return "".join(parts).strip()


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a copy of the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "x", "a\x00b   😀 ǅ İ ſ", "y" * 70_000]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with optional extra string columns. IDs default to 0, 1, ..."""
    string_columns = {"text": texts, **extra_columns}
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    doc_id = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": doc_id, **columns})).repartition(3)


def make_conflicting_columns(num_rows: int, *names: str) -> dict[str, list]:
    """Build columns that collide with output and intermediate names, plus one needing escaping."""
    return dict.fromkeys([*names, "row", "count", "a.b `c`"], ["mine"] * num_rows)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_sample_dir() -> str:
    """Return the sample corpus directory, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def read_sample_rows(table: str) -> list[dict]:
    """Read a sample corpus table as a list of dicts."""
    return pq.read_table(f"{get_sample_dir()}/{table}.parquet").to_pylist()
