"""Joint estimate of how reliable overlapping labellers are, without true labels.

Each labeller votes for (1), against (-1) or not at all (0). Two hidden
classes are assumed, with independent votes in each; expectation maximisation
finds how often each labeller, when it votes, votes for in either class. Not
voting says nothing about a class. Only the count
of each combination of votes is needed, so the model is fitted to a whole
corpus from one small aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TURNS = 200


@dataclass(frozen=True)
class LabelModel:
    """``share`` of the positive class and, per class and labeller, the share of its votes that are 1."""

    share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of votes."""
        gains = np.log(self.rates[1] / self.rates[0]), np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        evidence = (votes == 1) @ gains[0] + (votes == -1) @ gains[1]
        odds = np.clip(evidence + np.log(self.share / (1 - self.share)), -50, 50)
        return 1 / (1 + np.exp(-odds))


def fit_labels(votes: np.ndarray, counts: np.ndarray, start: np.ndarray, missed: float = 0.0) -> LabelModel:
    """Fit the model to distinct rows of votes and how often each occurs.

    ``start`` is a first guess at each row's probability; the estimate settles
    at the solution nearest to it. ``missed`` is the least share of negative
    cases that each labeller is taken to miss, for labellers that each look
    for one of several faults.
    """
    counts = counts.astype(float)
    positive = start
    for _ in range(TURNS):
        weights = np.stack(((1 - positive) * counts, positive * counts))
        totals = weights.sum(axis=1)
        rates = (weights @ (votes == 1) + 0.1) / (weights @ (votes != 0) + 0.2)
        rates[0] = np.maximum(rates[0], missed)
        model = LabelModel(float((totals[1] + 1) / (totals.sum() + 2)), rates)
        after = model.posterior(votes)
        if np.abs(after - positive).max(initial=0) < 1e-7:
            break
        positive = after
    return model
