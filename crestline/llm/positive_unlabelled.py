"""A sparse linear classifier trained on positive and unlabelled examples (PU learning).

From Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). With a
class prior p, unlabelled data is a mixture of p positives and 1 - p negatives. The negative-class
risk is therefore the risk of classifying unlabelled examples as negative, minus p times the same
risk on positives. Overitting the positives drives this estimate below zero, which is impossible
for a true risk, so training switches to gradient ascent on the estimate whenever it is negative.
"""

from dataclasses import dataclass

import numpy as np

from crestline.llm.optimizer import Adam


@dataclass(frozen=True)
class Examples:
    """Sparse binary features as (``row``, ``feature``) pairs, with sample weights in ``count``."""

    row: np.ndarray
    feature: np.ndarray
    count: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's positive-class probability. The last weight is the bias."""
        margins = (
            np.bincount(self.row, weights[self.feature], len(self.count)) + weights[-1]
        )
        return (1 + np.tanh(margins / 2)) / 2

    def positive_rate(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating all examples as negative."""
        probs = self.probabilities(weights)
        sample_weights = self.count / self.count.sum()
        margin_grads = sample_weights * probs * (1 - probs)
        gradient = np.bincount(self.feature, margin_grads[self.row], len(weights) - 1)
        return sample_weights @ probs, np.append(gradient, margin_grads.sum())


def estimate_risks(
    weights: np.ndarray, positive: Examples, unlabelled: Examples, prior: float
) -> tuple[float, float, np.ndarray]:
    """Return the positive- and negative-class risk estimates and the gradient for the next step."""
    positive_rate, positive_grad = positive.positive_rate(weights)
    unlabelled_rate, unlabelled_grad = unlabelled.positive_rate(weights)
    negative_risk = unlabelled_rate - prior * positive_rate
    negative_grad = unlabelled_grad - prior * positive_grad
    gradient = (
        negative_grad - prior * positive_grad if negative_risk >= 0 else -negative_grad
    )
    return prior * (1 - positive_rate), max(negative_risk, 0.0), gradient


def fit_weights(
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    l1_costs: np.ndarray,
    steps: int = 400,
) -> np.ndarray:
    """Minimise the non-negative risk and return the feature weights followed by the bias.

    Feature weights are constrained to be non-negative. ``l1_costs`` gives each feature's penalty
    per unit of weight, measured in missed positives, which leaves most weights at zero.
    """
    weights = np.append(np.zeros(len(l1_costs)), np.log(prior / (1 - prior)))
    penalty = np.append(l1_costs * prior / positive.count.sum(), 0.0)
    optimizer = Adam(rate=0.15)
    for _ in range(steps):
        *_, gradient = estimate_risks(weights, positive, unlabelled, prior)
        weights -= optimizer.step(gradient + penalty)
        weights[:-1] = np.maximum(weights[:-1], 0.0)
    return weights
