"""Detect personal data (PII) with regexes, plus a skip-chain CRF for names and identifiers.

A name often has a clear context cue only once, as in "Dr. Okafor". The tagger links mentions of
the same word, so "Okafor" on its own many paragraphs later gets the same label.
"""

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crestline.llm.frames import make_text_udf, expand_struct
from crestline.llm.mentions import Mentions
from crestline.llm.planted_examples import generate_synthetic_examples
from crestline.llm.skip_chain import SkipChainCRF, fit_crf
from crestline.llm.spans import (
    SPANS_SCHEMA,
    Span,
    coverage_mask,
    sort_spans,
    mask_spans,
    find_matching_rows,
)

# Kinds of personal data detected by regex.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Entity kinds detected by the tagger. Label 0 means outside any entity.
TAGGER_KINDS = ("name", "id")
KINDS = (*PATTERNS, *TAGGER_KINDS)
# Entities are far rarer in a corpus than in training examples, so a 0.5 threshold is too low.
MIN_CONFIDENCE = 0.8

# A match that fails at the start of one of these runs fails at every position in it, so skip the
# whole run. Retrying at each position would take quadratic time.
_SKIP_PATTERNS = {"email": "|[A-Za-z0-9._%+-]+", "ip": "|[0-9]+"}


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCRF:
    """Train a tagger on texts annotated with spans of the kinds in ``TAGGER_KINDS``."""
    mentions = Mentions(pa.array([text for text, _ in examples], pa.string()))
    start, _ = mentions.code_points()
    position_keys = mentions.row << 32 | start
    labels = np.zeros(len(start), int)
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            low, high = np.searchsorted(
                position_keys, [row << 32 | span.start, row << 32 | span.end]
            )
            labels[low:high] = TAGGER_KINDS.index(span.kind) + 1
    return fit_crf(mentions.graph(), labels, len(TAGGER_KINDS) + 1)


def bootstrap_tagger(docs: DataFrame, max_examples: int = 3000) -> SkipChainCRF:
    """Train a tagger on synthetic entities injected into up to ``max_examples`` sampled lines."""
    return fit_tagger(generate_synthetic_examples(docs, max_examples))


def find_personal_data(docs: DataFrame, tagger: SkipChainCRF) -> DataFrame:
    """Add a ``spans`` column of personal data in each ``text``, sorted by start, then ``KINDS``.

    Excludes IP addresses with an octet over 255, card numbers that fail the Luhn check or are not
    12-19 digits, phone numbers that are not 9-15 digits, and tagger spans that overlap a regex
    span. A null or empty text has no spans. Every row gets its own result, including duplicate rows
    and rows without an id.
    """
    spans_udf = make_text_udf(
        lambda texts: {"spans": _find_spans(tagger, texts)}, f"spans {SPANS_SCHEMA}"
    )
    return expand_struct(docs, spans_udf("text"))


def redact_personal_data(
    docs: DataFrame, tagger: SkipChainCRF, mask: str = "[{kind}]"
) -> DataFrame:
    """Mask the spans that ``find_personal_data`` detects in each ``text``, preserving nulls."""
    redact_udf = make_text_udf(partial(_redact, tagger, mask), "text string")
    return docs.withColumn("text", coalesce(redact_udf("text")["text"], "text"))


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        return all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in matched_text.split(".")
        )
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _find_regex_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        regex = re.compile(f"({pattern}){_SKIP_PATTERNS.get(kind, '')}")
        for row in find_matching_rows(texts, pattern):
            matches = (
                match for match in regex.finditer(texts[row].as_py()) if match[1]
            )
            spans_by_row[row] += (
                Span(kind, *match.span())
                for match in matches
                if _is_valid_match(kind, match[0])
            )
    return spans_by_row


def _find_spans(tagger: SkipChainCRF, texts: pa.Array) -> list[list[Span]]:
    spans_by_row = _find_regex_spans(texts)
    mentions = Mentions(texts)
    regex_coverage = {}
    marginals = tagger.marginals(mentions.graph())
    labels = np.where(
        marginals.max(axis=0) >= MIN_CONFIDENCE, marginals.argmax(axis=0), 0
    )
    for row, label, start, end in mentions.entities(labels):
        if row not in regex_coverage:
            regex_coverage[row] = coverage_mask(
                spans_by_row[row], len(texts[row].as_py())
            )
        if not regex_coverage[row][start:end].any():
            spans_by_row[row].append(Span(TAGGER_KINDS[label - 1], start, end))
    return [sort_spans(spans, KINDS) for spans in spans_by_row]


def _redact(tagger: SkipChainCRF, mask: str, texts: pa.Array) -> dict:
    texts_with_spans = zip(texts, _find_spans(tagger, texts))
    return {
        "text": [
            mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in texts_with_spans
        ]
    }
