"""Test PII detection and redaction. All names, addresses and numbers here are synthetic."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from crestline.llm import personal_data
from crestline.llm.planted_examples import generate_examples_from_lines
from crestline.llm.skip_chain import propagate_beliefs
from tests.compare import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)

LINES = [generate_text(20, seed) for seed in range(1500)]


def by_form(text: str | None) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger():
    return personal_data.fit_tagger(generate_examples_from_lines(LINES, 3000))


def collect_spans(spark, texts, tagger) -> set[tuple]:
    rows = records(personal_data.find_personal_data(documents(spark, texts), tagger))
    return {(row["doc_id"], *span.values()) for row in rows for span in row["spans"]}


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([[0], [4]], 0.01), ([[0, 1], [4, 3]], 0.05)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_loopy_graphs(
    skips, tolerance
):
    rng = np.random.default_rng(3)
    potentials = rng.normal(size=(3, 5))
    weights = rng.normal(0, 0.6, (2, 3, 3))
    edges = (tuple(np.array([[0, 1, 2], [1, 2, 3]])), tuple(np.array(skips)))
    node_mass = np.zeros((3, 5))
    pair_mass = np.zeros((2, 3, 3))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            table[labels[a], labels[b]].sum() for table, (a, b) in zip(weights, edges)
        )
        mass = np.exp(potentials[labels, range(5)].sum() + edge_score)
        node_mass[labels, range(5)] += mass
        for edge_type, (a, b) in enumerate(edges):
            np.add.at(pair_mass[edge_type], (labels[a], labels[b]), mass)
    marginals, pair_expectations = propagate_beliefs(potentials, edges, weights)
    assert marginals == pytest.approx(node_mass / node_mass.sum(axis=0), abs=tolerance)
    assert pair_expectations == pytest.approx(
        pair_mass / node_mass[:, 0].sum(), abs=2 * tolerance
    )


def test_holdout_accuracy_depends_on_skip_edges(spark, tagger):
    examples = generate_examples_from_lines(
        [generate_text(20, -seed) for seed in range(2000, 2300)], 400, seed=1
    )
    texts = [text for text, _ in examples]
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = collect_spans(spark, texts, tagger)
    assert len(predicted & expected) > 0.9 * len(predicted) and len(
        predicted & expected
    ) > 0.85 * len(expected)
    linear_chain_tagger = replace(
        tagger, edge_weights=tagger.edge_weights * np.c_[[1, 1, 0, 0]][:, None]
    )
    assert len(collect_spans(spark, texts, linear_chain_tagger) & expected) < 0.5 * len(
        expected
    )


def test_labels_propagate_to_distant_and_similar_mentions_only_within_document(
    spark, tagger
):
    uncued_text = f"{generate_text(5000, 7)} and Okafor left Lisbon. We saw Okafors house in Lisbon too."
    texts = [f"😀 We met “Dr. Émile Okafor” there. {uncued_text}", uncued_text]
    predicted = sorted(collect_spans(spark, texts, tagger))
    mentions = [
        (doc_id, kind, texts[doc_id][start:end])
        for doc_id, kind, start, end in predicted
    ]
    assert mentions == [
        (0, "name", "Émile Okafor"),
        (0, "name", "Okafor"),
        (0, "name", "Okafors"),
    ]


@pytest.mark.parametrize(("before", "after"), [(0, 40), (300, 300), (2000, 0)])
@pytest.mark.parametrize(
    ("kind", "cue", "forms"),
    [
        ("name", "Dr.", ["Okafor"]),
        ("name", "Dr.", ["Émile Okafor", "Okafor", "Okafors"]),
        ("id", "passport number", ["K48213"]),
    ],
)
def test_single_cue_labels_all_mentions(spark, tagger, kind, cue, forms, before, after):
    uncued_mentions = [forms[i % len(forms)] for i in range(before + after)]
    lines = [
        f"{generate_text(20, seed)} and {form} left Lisbon."
        for seed, form in enumerate(uncued_mentions)
    ]
    text = " ".join(
        [*lines[:before], f"We saw {cue} {forms[0]} there.", *lines[before:]]
    )
    predicted = sorted(collect_spans(spark, [text, " ".join(lines)], tagger))
    expected = [
        (0, kind, form)
        for form in [*uncued_mentions[:before], forms[0], *uncued_mentions[before:]]
    ]
    assert [
        (doc_id, label, text[start:end]) for doc_id, label, start, end in predicted
    ] == expected


def test_pattern_spans_match_reference_including_edge_cases(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        *["é😀 a@b.c_d@e.f x@y 1.2.3.4@h.io 256.1.1.1.1 001.02.3.0255 1.2.3"] * 2,
        "4111 1111 1111 1111, 4111-1111-1111-1112, 0000000000 0, 4111111111111111 0000",
        "+1 (555) 010-0199. +12 345 678, +1234567890123456, +4111 1111 1117",
        f"{generate_text(40_000)} last@example.org",
    ]
    ids = [None, *(i // 2 for i in range(1, len(texts)))]
    docs_df = documents(
        spark, texts, ids, **make_conflicting_columns(len(texts), "spans")
    )
    rows = records(personal_data.find_personal_data(docs_df, tagger))
    assert len(rows) == len(texts)
    for row in rows:
        spans = [tuple(span.values()) for span in row["spans"]]
        assert [span for span in spans if span[0] in personal_data.PATTERNS] == by_form(
            row["text"]
        )


def test_scans_long_character_runs_in_linear_time(spark, tagger):
    text = f"{'a' * 500_000} {'1' * 500_000} {'9' * 5000}.1.1.1 a@b.c"
    assert collect_spans(spark, [text], tagger) == {
        (0, "email", len(text) - 5, len(text))
    }


def test_redaction(spark, tagger):
    docs_df = documents(
        spark, ["write to Mrs Quill at quill@example.org", "clean", None]
    )
    redacted_df = personal_data.redact_personal_data(docs_df, tagger)
    assert collect_sorted_tuples(redacted_df) == [
        (0, "write to Mrs [NAME] at [EMAIL]"),
        (1, "clean"),
        (2, None),
    ]


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    tagger = personal_data.bootstrap_tagger(empty_df, max_examples=50)
    assert personal_data.find_personal_data(empty_df, tagger).isEmpty()
