"""Weak supervision from noisy labeling functions (Ratner et al., "Data programming", 2016)."""

import numpy as np

from tillroll.llm.boosting import sigmoid

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20

# Labeling functions are assumed to be better than chance but never perfectly accurate.
RELIABILITY_RANGE = (0.6, 0.99)

EM_ITERATIONS = 100


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, using expectation-maximization.

    ``votes`` has one row per pattern of 1 (positive), -1 (negative) and 0 (abstain), and ``counts``
    holds the number of candidates with each pattern. Only agreement and disagreement are
    informative, so patterns with a single vote are ignored.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    n_votes = counts @ (votes != 0) + PRIOR_VOTES
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_ITERATIONS):
        p_positive = vote_probabilities(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        n_correct += PRIOR_RELIABILITY * PRIOR_VOTES
        reliabilities = (n_correct / n_votes).clip(*RELIABILITY_RANGE)
    return reliabilities


def vote_probabilities(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each row's posterior probability of a positive label, assuming a uniform prior."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def fit_logistic(
    feature_indices: np.ndarray,
    sizes: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    *,
    l2: float = 0.1,
    n_iterations: int = 150,
) -> np.ndarray:
    """Fit logistic regression to soft labels with AdaGrad and return one weight per feature.

    ``feature_indices`` concatenates the active features of all examples, and ``sizes`` holds the
    number of active features in each example.
    """
    example_indices = np.repeat(np.arange(len(sizes)), sizes)
    weights = np.zeros(n_features)
    squared_grad_sum = np.ones(n_features)
    for _ in range(n_iterations):
        errors = (
            sigmoid(np.bincount(example_indices, weights[feature_indices], len(sizes)))
            - targets
        )
        gradient = (
            np.bincount(feature_indices, errors[example_indices], n_features)
            + l2 * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights
