"""Estimate rule accuracies from their agreement, without labels (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracy of a vote on good and on bad documents. Most bad documents have only one defect, so
# any single rule often passes them. The prior's weight is a fixed pseudo-count plus a fraction of
# the rows, which keeps the classes separated even if no document is bad.
_PRIOR_ACCURACY = {GOOD: 0.99, BAD: 0.35}
_PRIOR_GOOD_RATE = 0.8
_PRIOR_ROWS = 20
PRIOR_FRACTION = 0.02

_TOLERANCE = 1e-7
_MAX_STEPS = 10_000


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy.

    Abstentions carry no evidence, so only a BAD vote can lower a document's probability.
    """

    good_share: float
    accuracies: Sequence[Mapping[int, float]]

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple, float],
        rules: int,
        belief_share: float = PRIOR_FRACTION,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation on the document count of each vote pattern."""
        pattern_counts = dict(sorted(pattern_counts.items()))
        prior_weight = _PRIOR_ROWS + belief_share * sum(pattern_counts.values())
        model, prev = cls(_PRIOR_GOOD_RATE, [_PRIOR_ACCURACY] * rules), None
        for _ in range(_MAX_STEPS):
            p_good = {votes: model.posterior(votes) for votes in pattern_counts}
            if prev is not None and all(
                abs(p_good[v] - prev[v]) < _TOLERANCE for v in pattern_counts
            ):
                return model
            model, prev = (
                cls._estimate(pattern_counts, p_good, rules, prior_weight),
                p_good,
            )
        raise RuntimeError(f"the label model has not converged in {_MAX_STEPS} steps")

    def accuracy(self, rule: int) -> float:
        """Return the probability that a rule is correct when it does not abstain."""
        class_accuracy = self.accuracies[rule]
        return (
            self.good_share * class_accuracy[GOOD]
            + (1 - self.good_share) * class_accuracy[BAD]
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document with these votes is good."""
        evidence = sum(self._evidence(rule, vote) for rule, vote in enumerate(votes))
        return 1 / (1 + math.exp(-self._prior_log_odds() - evidence))

    def posterior_column(self, votes: Column) -> Column:
        """Return `posterior` as a column expression over an array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule in range(len(self.accuracies)):
            evidence_by_vote = F.lit(
                [self._evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence_by_vote[votes[rule] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        """Return a vote's contribution to the log-odds. Rules no better than chance are ignored."""
        accuracy = self.accuracies[rule]
        return (
            vote * max(0.0, math.log(accuracy[vote] / (1 - accuracy[-vote])))
            if vote
            else 0.0
        )

    @classmethod
    def _estimate(
        cls,
        pattern_counts: Mapping[tuple, float],
        p_good: Mapping[tuple, float],
        rules: int,
        prior_weight: float,
    ) -> LabelModel:
        n_rows = sum(pattern_counts.values())
        expected = {
            GOOD: {
                votes: count * p_good[votes] for votes, count in pattern_counts.items()
            },
            BAD: {
                votes: count * (1 - p_good[votes])
                for votes, count in pattern_counts.items()
            },
        }

        def estimate_accuracy(rule: int, label: int) -> float:
            vote_counts = {
                label: prior_weight * _PRIOR_ACCURACY[label],
                -label: prior_weight * (1 - _PRIOR_ACCURACY[label]),
            }
            for votes, count in expected[label].items():
                if votes[rule] != ABSTAIN:
                    vote_counts[votes[rule]] += count
            return vote_counts[label] / sum(vote_counts.values())

        good_share = (
            sum(expected[GOOD].values()) + prior_weight * _PRIOR_GOOD_RATE
        ) / (n_rows + prior_weight)
        return cls(
            good_share,
            [
                {y: estimate_accuracy(rule, y) for y in (GOOD, BAD)}
                for rule in range(rules)
            ],
        )
