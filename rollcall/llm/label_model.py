"""Estimates labeler accuracies, soft labels and classifier weights from vote pattern counts."""

import numpy as np

from rollcall.llm.optimisation import sigmoid

# Prior for each labeler: a pseudo-count of votes and their accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
# Assume labelers are better than random, which makes the classes identifiable, but never perfect.
ACCURACY_RANGE = 0.55, 0.98
TOLERANCE = 1e-7


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's positive-class probability with EM.

    Row ``i`` of ``votes`` holds 1, -1 or 0 per labeler and was observed ``counts[i]`` times.
    Labeler errors are assumed independent, so accuracies can be inferred from their agreement.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    num_votes = counts @ (votes != 0)
    while True:
        posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        num_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        updated = (num_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            num_votes + PRIOR_VOTES
        )
        updated = updated.clip(*ACCURACY_RANGE)
        if np.abs(updated - accuracies).max() < TOLERANCE:
            return accuracies, posteriors
        accuracies = updated


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float = 0.01
) -> np.ndarray:
    """Fit logistic regression weights to soft targets using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (features.T * counts * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < TOLERANCE * max(np.sqrt(counts.sum()), 1):
            return weights
        # This damping is known to decrease the logistic loss at every step.
        max_logit_change = max(np.abs(features @ step).max(), TOLERANCE)
        weights -= step * np.log1p(max_logit_change) / max_logit_change
