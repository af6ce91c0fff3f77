"""Test secret scanning. All credentials in this module are fake."""

import re
from collections import Counter
from math import log2
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crestline.llm.secret_scan import (
    SecretRules,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.compare import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)

RANDOM_KEY = "q7ZK2mVx9RbT4wLp8NcY1dGh5JsF3eUa"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"


def by_form(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_for_secrets(spark, texts, **options) -> list[list[tuple]]:
    rows = records(scan_secrets(documents(spark, texts), **options).orderBy("doc_id"))
    return [
        [(s["kind"], row["text"][s["start"] : s["end"]]) for s in row["spans"]]
        for row in rows
    ]


@given(st.text("abcdé01", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * log2(n / window) for n in counts) for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_detects_known_patterns_and_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"😀é \"Token\" : '{HEX_KEY}' PASSWD=12345 apikey=123456 ſecret=abcdefg"] * 2,
        "token=token=abcdefgh password=x secret: abc.def",
        f"AKIA{'A' * 15} AKIA{'B' * 16} {HEX_KEY[:23]} {HEX_KEY[:24]} {'0' * 99}",
        f"{generate_text(40_000)} api_key=at.the.very.end",
    ]
    ids = [None, *(index // 2 for index in range(1, len(texts)))]
    rows = records(
        scan_secrets(
            documents(
                spark, texts, ids, **make_conflicting_columns(len(texts), "Spans")
            )
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            tuple(span.values()) for span in row["spans"] if span["kind"] != "entropy"
        ]
        assert spans == by_form(row["text"])
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_entropy_detects_keys_across_alphabets_and_within_padding(spark):
    keys = [
        RANDOM_KEY,
        HEX_KEY.upper(),
        "JBSWY3DPEHPK3PXP7Q2M",
        "A" * 300 + RANDOM_KEY + "A" * 300,
    ]
    assert scan_for_secrets(spark, [f"é {key}." for key in keys]) == [
        [("entropy", key)] for key in keys
    ]


@pytest.mark.parametrize(
    ("alphabet", "length", "recall"),
    [
        *((ascii_letters + digits, length, 0.93) for length in (20, 22, 23)),
        *((ascii_letters + digits, length, 0.96) for length in (24, 28)),
        (ascii_letters + digits, 32, 0.99),
        (ascii_uppercase + "234567", 20, 0.85),
    ],
)
def test_recall_on_short_random_keys(spark, alphabet, length, recall):
    rng = Random(length)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    (matches,) = scan_for_secrets(spark, [" ".join(keys)])
    assert len({key for _, key in matches} & set(keys)) >= recall * len(keys)


def test_ignores_words_paths_and_allowlisted_strings(spark):
    benign_texts = [
        generate_text(3000),
        "Donaudampfschifffahrtsgesellschaftskapitaen AbstractSingletonProxyFactoryBean2",
        "https://docs.example.org/en/2024/guides/quick-start_for_v2/Windows10",
        "123E4567-E89B-12D3-A456-426614174000",
        f"sha384-{RANDOM_KEY} data:image/png;base64,{RANDOM_KEY} {RANDOM_KEY}EXAMPLE",
    ]
    assert scan_for_secrets(spark, benign_texts) == [[]] * len(benign_texts)
    assert scan_for_secrets(
        spark, [RANDOM_KEY], rules=SecretRules(allowed=("q7ZK.*",))
    ) == [[]]


def test_redaction_removes_all_detected_secrets(spark):
    docs = documents(spark, [f'é token = "{HEX_KEY}" and {RANDOM_KEY}!', "clean", None])
    redacted_df = redact_secrets(docs)
    expected = ['é token = "[REDACTED]" and [REDACTED]!', "clean", None]
    assert collect_sorted_tuples(redacted_df) == list(enumerate(expected))
    assert scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()
