"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

This is the two-class model of Dawid and Skene (1979) with abstentions, as used for weak
supervision by Ratner et al. (2016). A vote is 1 for good, -1 for bad and 0 to abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fitting collects one row per combination of votes, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior (success, failure) pseudo-counts for each estimate. They break the symmetry between the
# classes and keep the estimates stable on a corpus that is tiny or has no bad documents.
_PRIOR_GOOD_SHARE = (8.0, 2.0)
_PRIOR_ON_GOOD = (49.0, 1.0)
_PRIOR_ON_BAD = (2.0, 2.0)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = F.lit(log(self.good_share / (1 - self.good_share)))
        for name, vote in votes.items():
            tpr = self.accuracy_on_good[name]
            tnr = self.accuracy_on_bad[name]
            log_likelihood_ratios = [log((1 - tpr) / tnr), 0.0, log(tpr / (1 - tnr))]
            log_odds += F.get(
                F.lit(log_likelihood_ratios), F.coalesce(vote, F.lit(0)) + 1
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation (EM) over the votes on all rows.

    Rows with identical votes are interchangeable, so one aggregation counts each combination and
    EM iterates on those counts until convergence. A null vote is an abstention. Rules are
    constrained to be no worse than chance, so a vote never favours the opposite class.
    """
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
    vote_cols = [F.coalesce(vote, F.lit(0)).cast("byte") for vote in votes.values()]
    vote_counts = df.groupBy(
        *(vote.alias(f"vote_{n}") for n, vote in enumerate(vote_cols))
    ).count()
    *columns, counts = (column.to_numpy() for column in vote_counts.toArrow().columns)
    voted_good = np.stack(columns, axis=1) > 0
    voted_bad = np.stack(columns, axis=1) < 0

    def m_step(
        n_good: np.ndarray, n_bad: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        tpr = _smoothed_rate(n_good @ voted_good, n_good @ voted_bad, _PRIOR_ON_GOOD)
        tnr = _smoothed_rate(n_bad @ voted_bad, n_bad @ voted_good, _PRIOR_ON_BAD)
        # For a worse-than-chance rule, the constrained optimum has one vote rate for both classes.
        pooled_prior = np.add(_PRIOR_ON_GOOD, _PRIOR_ON_BAD[::-1])
        pooled_rate = _smoothed_rate(
            (n_good + n_bad) @ voted_good, (n_good + n_bad) @ voted_bad, pooled_prior
        )
        is_informative = tpr + tnr > 1
        return (
            _smoothed_rate(n_good.sum(), n_bad.sum(), _PRIOR_GOOD_SHARE),
            np.where(is_informative, tpr, pooled_rate),
            np.where(is_informative, tnr, 1 - pooled_rate),
        )

    def e_step(class_prior: float, tpr: np.ndarray, tnr: np.ndarray) -> np.ndarray:
        log_p_good = (
            np.log(class_prior) + voted_good @ np.log(tpr) + voted_bad @ np.log1p(-tpr)
        )
        log_p_bad = (
            np.log1p(-class_prior)
            + voted_bad @ np.log(tnr)
            + voted_good @ np.log1p(-tnr)
        )
        return np.exp(log_p_good - np.logaddexp(log_p_good, log_p_bad))

    estimates = m_step(0 * counts, 0 * counts)
    delta = 1.0
    while delta > _TOLERANCE:
        posterior = e_step(*estimates)
        prev_estimates = np.hstack(estimates)
        estimates = m_step(counts * posterior, counts * (1 - posterior))
        delta = np.abs(np.hstack(estimates) - prev_estimates).max()
    class_prior, *accuracies = estimates
    return LabelModel(
        float(class_prior), *(dict(zip(votes, rates.tolist())) for rates in accuracies)
    )


def _smoothed_rate(
    successes: np.ndarray, failures: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (successes + prior[0]) / (successes + failures + sum(prior))
