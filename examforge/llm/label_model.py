"""A label model over voting rules: accuracies without labelled rows.

Rules vote 1 (good), -1 (bad) or 0 (abstain). Given the hidden true class, votes are taken
as independent; expectation-maximisation then estimates how often each rule votes each way
for good and for bad texts, and with that the probability that a text is good.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class LabelModel:
    """``prior`` is the log odds of a good text, ``weights`` each rule's log odds by vote."""

    rules: tuple[str, ...]
    prior: float
    weights: np.ndarray
    accuracy: Mapping[str, float]

    def log_odds(self) -> Column:
        """Log odds that a row with vote columns named after the rules is good."""
        total = F.lit(self.prior)
        for rule, row in zip(self.rules, self.weights.tolist(), strict=True):
            total = total + (F.when(F.col(rule) < 0, row[0]).when(F.col(rule) > 0, row[2]).otherwise(row[1]))
        return total

    def probability(self) -> Column:
        """Probability that a row with vote columns named after the rules is good."""
        return 1 / (1 + F.exp(-self.log_odds()))


def fit(votes: DataFrame, rules: Sequence[str], rounds: int = 200) -> LabelModel:
    """Estimate the model from all rows of ``votes``.

    Only the number of rows of each combination of votes is gathered: at most 3 to the
    power of the number of rules, whatever the size of the corpus. Without rows every
    weight is zero and the probability 0.5.
    """
    found = votes.groupBy(*rules).count().collect()
    if not found:
        return LabelModel(tuple(rules), 0.0, np.zeros((len(rules), 3)), dict.fromkeys(rules, 0.5))
    seen = np.array([[row[r] for r in rules] for row in found], dtype=int)
    n = np.array([row["count"] for row in found], dtype=float)
    hot = np.stack([seen == v for v in VOTES], axis=2).astype(float)  # pattern, rule, vote
    # Start from the majority of the votes; a tie leans to the good side.
    good = 1 / (1 + np.exp(-(seen.sum(axis=1) + 0.5)))
    for _ in range(rounds):
        by_class = []
        for share in (good, 1 - good):
            mass = np.einsum("p,prv->rv", n * share, hot) + 0.5
            by_class.append(mass / mass.sum(axis=1, keepdims=True))
        weights = np.log(by_class[0]) - np.log(by_class[1])
        p = (n @ good + 1) / (n.sum() + 2)
        prior = float(np.log(p) - np.log1p(-p))
        after = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", hot, weights), -50, 50)))
        if np.abs(after - good).max() < 1e-6:
            break
        good = after
    right = {r: float((n * (good * hot[:, i, 2] + (1 - good) * hot[:, i, 0])).sum()
                      / max((n * (hot[:, i, 2] + hot[:, i, 0])).sum(), 1e-9)) for i, r in enumerate(rules)}
    return LabelModel(tuple(rules), prior, weights, right)
