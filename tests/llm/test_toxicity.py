"""Test positive-unlabelled learning for toxicity scoring. The "toxic" words are synthetic."""

from random import Random

import numpy as np
import pytest

from crestline.llm.positive_unlabelled import Examples, estimate_risks
from crestline.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import records, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_conflicting_columns,
    documents,
    generate_text,
)

INSULTS = ["grobnik", "snarfle", "zwip", "plonkwit", "drüzel"]


def text_of(seed: int, is_toxic: bool) -> str:
    rng = Random(seed)
    insults = rng.choices(INSULTS, k=2 * is_toxic)
    return " ".join([generate_text(rng.randint(10, 200), seed), *insults])


@pytest.fixture(scope="module")
def model(spark):
    positive_docs = documents(
        spark, [None, *(text_of(seed, True) for seed in range(60))]
    )
    unlabelled_texts = [
        *EDGE_CASE_TEXTS,
        *(text_of(seed, seed % 5 == 0) for seed in range(100, 1100)),
    ]
    return fit_toxicity(
        positive_docs, documents(spark, unlabelled_texts), prior=0.2, shard_rows=400
    )


def test_negative_class_risk_is_recovered_and_clipped_at_zero():
    def make_examples(first_count, second_count):
        return Examples(
            np.array([0]), np.array([0]), np.array([first_count, second_count])
        )

    positive = make_examples(9, 1)
    negative = make_examples(2, 8)
    unlabelled = make_examples(0.3 * 9 + 0.7 * 2, 0.3 + 0.7 * 8)
    weights = np.array([3.0, -1.0])
    positive_risk, negative_risk, gradient = estimate_risks(
        weights, positive, unlabelled, 0.3
    )
    assert negative_risk == pytest.approx(0.7 * negative.positive_rate(weights)[0])
    perturbed_risks = [
        sum(estimate_risks(weights + 1e-6 * step, positive, unlabelled, 0.3)[:2])
        for step in np.eye(2)
    ]
    numerical_gradient = (
        np.array(perturbed_risks) - positive_risk - negative_risk
    ) / 1e-6
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)

    def estimate_unclipped_risk(weights):
        return (
            negative.positive_rate(weights)[0]
            - 0.9 * positive.positive_rate(weights)[0]
        )

    _, clipped_risk, gradient = estimate_risks(weights, positive, negative, 0.9)
    assert estimate_unclipped_risk(
        weights
    ) < clipped_risk == 0 and estimate_unclipped_risk(
        weights - gradient
    ) > estimate_unclipped_risk(
        weights
    )


def test_held_out_accuracy(spark, model):
    texts = [text_of(seed, seed % 2 == 0) for seed in range(2000, 2400)]
    scores = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert (
        sum(
            (row["score"] >= 0.5) == (doc_id % 2 == 0) for doc_id, row in scores.items()
        )
        >= 392
    )


def test_learns_large_vocabulary_of_rare_toxic_words(spark):
    insults = [f"z{index:04}" for index in range(3000)]
    toxic_texts = [f"the {insult}" for insult in insults] * 3
    clean_texts = [f"the c{index % 50}" for index in range(4 * len(toxic_texts))]
    model = fit_toxicity(
        documents(spark, toxic_texts),
        documents(spark, toxic_texts + clean_texts),
        prior=0.2,
    )
    scored_df = score_toxicity(documents(spark, insults + clean_texts[:50]), model)
    assert (
        sorted(
            text
            for text, in collect_sorted_tuples(scored_df.filter("score >= 0.5"), "text")
        )
        == insults
    )


def test_scores_untruncated_texts_and_edge_cases(spark, model):
    texts = [*EDGE_CASE_TEXTS, *[f"{'the ' * 300_000} GROBNIK, zwip!"] * 2]
    docs = documents(
        spark,
        texts,
        [None, 1, 2, 3, 4, 5, 6, 6],
        **make_conflicting_columns(8, "score"),
    )
    rows = records(score_toxicity(docs, model))
    assert len(rows) == 8 and all(0 <= row["score"] <= 1 for row in rows)
    assert all((row["score"] >= 0.5) == (row["doc_id"] == 6) for row in rows)


@pytest.mark.parametrize("confirmed", [[], ["nothing in common"]])
def test_insufficient_training_data_yields_low_scores(spark, confirmed):
    docs = documents(spark, ["a", None])
    model = fit_toxicity(documents(spark, confirmed), docs, prior=0.1)
    assert all(
        0 <= score < 0.11
        for score, in collect_sorted_tuples(score_toxicity(docs, model), "score")
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
