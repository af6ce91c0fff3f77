"""Labelled text spans, with offsets in code points and an exclusive end."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """The kind and character range of a single match."""

    kind: str
    start: int
    end: int


def find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of texts containing ``pattern``. Arrow scans much faster than ``re``."""
    has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    return np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist()


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``kinds``."""
    return sorted(spans, key=lambda span: (span.start, kinds.index(span.kind)))


def coverage_mask(spans: Iterable[Span], length: int) -> np.ndarray:
    """Return a boolean mask of the characters covered by any span."""
    covered = np.zeros(length, bool)
    for span in spans:
        covered[span.start : span.end] = True
    return covered


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each group of overlapping spans with ``mask``, filling any ``{kind}`` placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask.format(kind=span.kind.upper())]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def span_summary_columns(kinds: Sequence[str]) -> list[Column]:
    """Return columns that summarize ``spans``.

    These are a count for each of ``kinds``, a SHA-256 hash of the spans of those kinds, and all
    spans serialized as a string.
    """

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    ]
