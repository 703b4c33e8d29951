"""Weak supervision label model that estimates voter accuracies from their agreement alone.

Each voter (labelling function) votes yes, votes no or abstains. Voters have individual accuracies
and are conditionally independent (Dawid and Skene 1979; Ratner et al., "Data Programming", 2016).
Identical vote patterns are counted in Spark, so the fit covers every row of a corpus while holding
at most ``3 ** voters`` patterns in memory.
"""

from dataclasses import dataclass

import numpy as np

YES, ABSTAIN, NO = 1, 0, -1

# Smoothing prior: every voter starts with this many pseudo-votes at this accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 5.0, 0.9
# Clip accuracies so that no voter is treated as worse than random or as always correct.
ACCURACY_RANGE = (0.5, 0.99)
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to a probability."""
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log odds."""
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of the positive class, and each voter's accuracy."""

    prior: float
    accuracies: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The log-odds weight of each voter's vote."""
        return logit(self.accuracies)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(logit(self.prior) + votes @ self.weights)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    prior: float = 0.5,
    known_yes: np.ndarray | bool = False,
) -> LabelModel:
    """Estimate voter accuracies by running expectation-maximisation to convergence.

    ``votes`` has one row per pattern and one column per voter, and ``counts`` holds each pattern's
    frequency. Patterns flagged in ``known_yes`` are positive regardless of their votes. A voter
    that always abstains keeps ``PRIOR_ACCURACY``.
    """
    model = LabelModel(prior, np.full(votes.shape[1], PRIOR_ACCURACY))
    total_votes = counts @ (votes != ABSTAIN) + PRIOR_VOTES
    while True:
        positive_counts = counts * np.where(known_yes, 1.0, model.posterior(votes))
        correct_votes = positive_counts @ (votes == YES) + (
            counts - positive_counts
        ) @ (votes == NO)
        accuracies = np.clip(
            (correct_votes + PRIOR_VOTES * PRIOR_ACCURACY) / total_votes,
            *ACCURACY_RANGE
        )
        if np.allclose(accuracies, model.accuracies, rtol=0, atol=TOLERANCE):
            return model
        model = LabelModel(prior, accuracies)
