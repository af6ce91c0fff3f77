"""Credential detection using regex patterns and sliding-window entropy.

A key has high entropy throughout, unlike a long word, path or identifier. Expected entropy depends
on the alphabet, so each character class has its own window size and a threshold derived from the
entropy distribution of random keys with that alphabet and length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from math import factorial, log2, perm, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from crestline.llm.frames import make_text_udf, expand_struct
from crestline.llm.spans import (
    SPANS_SCHEMA,
    Span,
    coverage_mask,
    sort_spans,
    mask_spans,
    find_matching_rows,
)

# Known credential formats. The secret is the last capture group, or else the whole match.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_SECRET_CHARS = 6
KINDS = (*PATTERNS, "entropy")

# Candidates that look random but are public by design.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"sha(1|256|384|512)-.*",
    r"(?i).*(example|placeholder|abcdefghij|0123456789).*",
)
# Prefixes that identify the following candidate as embedded media or a public key.
ALLOWLIST_PREFIXES = (";base64,", "ssh-rsa ", "ssh-ed25519 ")

_CANDIDATE_CHARS = "[A-Za-z0-9+/_=-]"
_ENTROPY_TOLERANCE_BITS = 1e-9


@dataclass(frozen=True)
class CharacterClass:
    """Entropy settings for an alphabet, based on random keys over ``symbols`` distinct characters.

    A finding must also match every pattern in ``needs``, which excludes plain words and numbers.
    At most ``miss_rate`` of random windows fall below the entropy threshold.
    """

    alphabet: str
    window: int
    symbols: int
    needs: tuple[str, ...]
    miss_rate: float = 0.005


CHARACTER_CLASSES = (
    CharacterClass("[0-9A-Fa-f]", 24, 16, ("[0-9]", "[A-Fa-f]")),
    CharacterClass("[A-Z0-9]", 20, 32, ("[0-9][A-Z]+[0-9]",)),
    CharacterClass("[a-z0-9]", 20, 32, ("[0-9][a-z]+[0-9]",)),
    CharacterClass(
        "[A-Za-z0-9+/_-]", 24, 62, ("[0-9][A-Za-z]", "[a-z]", "[A-Z][A-Z0-9]")
    ),
)


@dataclass(frozen=True)
class SecretRules:
    """Character classes and allowlists for the entropy scan. ``PATTERNS`` are always reported."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed: tuple[str, ...] = ALLOWLIST_PATTERNS
    allowed_after: tuple[str, ...] = ALLOWLIST_PREFIXES

    @property
    def shortest(self) -> int:
        """The minimum run length for an entropy check, shared by all character classes."""
        return min(char_class.window for char_class in self.classes)

    @property
    def candidates(self) -> str:
        """A regex matching strings that are long enough for an entropy check."""
        return f"{_CANDIDATE_CHARS}{{{self.shortest},}}"


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add ``spans``, the secrets in each ``text``, ordered by start offset and then by ``KINDS``.

    An ``entropy`` span is omitted if regex matches already cover it. A null or empty text has no
    spans. Each row is scanned separately, even if it is a duplicate or has no ID.
    """
    return expand_struct(
        docs, make_text_udf(partial(_scan, rules), f"spans {SPANS_SCHEMA}")("text")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets in each ``text`` with ``mask``. In assignments, only the value is masked.

    Null texts and texts without secrets are left unchanged.
    """
    redact_udf = make_text_udf(partial(_redact, rules, mask), "text string")
    return docs.withColumn("text", coalesce(redact_udf("text")["text"], "text"))


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window in bits per character, in O(1) per step.

    With counts c, the entropy is log2(n) - sum(c log2 c) / n, and each step updates two counts.
    """
    entropy_terms = [count * log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for index, incoming in enumerate(text):
        if index >= window:
            outgoing = text[index - window]
            counts[outgoing] -= 1
            total -= (
                entropy_terms[counts[outgoing] + 1] - entropy_terms[counts[outgoing]]
            )
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if index >= window - 1:
            yield log2(window) - total / window


def _integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into non-increasing parts of at most ``max_part``."""
    if not total:
        yield ()
    for part in range(1, min(total, max_part) + 1):
        yield from ((part, *rest) for rest in _integer_partitions(total - part, part))


@cache
def _entropy_quantile(length: int, symbols: int, share: float) -> float:
    """Compute the exact ``share`` quantile of the entropy of uniformly random keys."""
    outcomes = []
    for counts in _integer_partitions(length, length):
        symmetry_factor = prod(map(factorial, (*counts, *Counter(counts).values())))
        key_count = factorial(length) * perm(symbols, len(counts)) // symmetry_factor
        outcomes.append(
            (log2(length) - sum(n * log2(n) for n in counts) / length, key_count)
        )
    cumulative_count = 0
    for entropy, key_count in sorted(outcomes):
        cumulative_count += key_count
        if cumulative_count > share * symbols**length:
            break
    return entropy - _ENTROPY_TOLERANCE_BITS


def _find_high_entropy_runs(
    candidate: str, rules: SecretRules
) -> Iterator[tuple[int, int]]:
    """Yield the bounds of each character-class run that contains a high-entropy window.

    A run shorter than the window size is treated as a single window.
    """
    min_length = rules.shortest
    for char_class in rules.classes:
        for run in re.finditer(f"{char_class.alphabet}{{{min_length},}}", candidate):
            if all(re.search(pattern, run[0]) for pattern in char_class.needs):
                window = min(char_class.window, len(run[0]))
                threshold = _entropy_quantile(
                    window, char_class.symbols, char_class.miss_rate
                )
                if any(
                    entropy >= threshold for entropy in window_entropies(run[0], window)
                ):
                    yield run.span()


def _find_entropy_spans(text: str, rules: SecretRules) -> Iterator[Span]:
    for match in re.finditer(rules.candidates, text):
        candidate, offset = match[0], match.start()
        if text.endswith(rules.allowed_after, 0, offset):
            continue
        runs = list(_find_high_entropy_runs(candidate, rules))
        if runs and not any(
            re.fullmatch(pattern, candidate) for pattern in rules.allowed
        ):
            starts, ends = zip(*runs)
            yield Span("entropy", offset + min(starts), offset + max(ends))


def _find_regex_spans(text: str, kind: str, secret_only: bool) -> Iterator[Span]:
    for match in re.finditer(PATTERNS[kind], text, re.ASCII):
        secret_group = match.lastindex or 0
        if len(match[secret_group]) >= MIN_SECRET_CHARS:
            yield Span(kind, *match.span(secret_group if secret_only else 0))


def _find_spans(
    texts: pa.Array, rules: SecretRules, secret_only: bool
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern in PATTERNS.items():
        for row in find_matching_rows(texts, pattern):
            spans_by_row[row] += _find_regex_spans(
                texts[row].as_py(), kind, secret_only
            )
    for row in find_matching_rows(texts, rules.candidates):
        text = texts[row].as_py()
        covered = coverage_mask(spans_by_row[row], len(text))
        entropy_spans = _find_entropy_spans(text, rules)
        spans_by_row[row] += (
            span for span in entropy_spans if not covered[span.start : span.end].all()
        )
    return spans_by_row


def _scan(rules: SecretRules, texts: pa.Array) -> dict:
    spans_by_row = _find_spans(texts, rules, secret_only=False)
    return {"spans": [sort_spans(spans, KINDS) for spans in spans_by_row]}


def _redact(rules: SecretRules, mask: str, texts: pa.Array) -> dict:
    texts_with_spans = zip(texts, _find_spans(texts, rules, secret_only=True))
    return {
        "text": [
            mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in texts_with_spans
        ]
    }
