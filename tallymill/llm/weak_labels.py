"""Weak supervision from labeler votes, without ground truth (Ratner et al., "Data Programming", 2016).

Both models are fitted on vote patterns: combinations of votes and features (``traits``), each with its
candidate count across the corpus. The rules bound the number of patterns, so it doesn't grow with the data.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

# The prior gives each labeler 20 pseudo-votes at 85% accuracy.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.995
_HIDDEN_VOTES_WEIGHT = 0.1
_L2_PENALTY = 0.05
_MAX_STEPS, _TOLERANCE = 200, 1e-4


class VotePattern(NamedTuple):
    """``votes`` holds 1 (positive), -1 (negative) or 0 (abstain) per labeler; ``traits`` holds feature values."""

    votes: tuple[int, ...]
    traits: tuple[int, ...]
    count: int


def posterior(votes: Sequence[int], accuracies: Sequence[float]) -> float:
    """Return the probability that a candidate is positive, assuming independent errors and equal class priors."""
    return _sigmoid(
        sum(
            vote * math.log(accuracy / (1 - accuracy))
            for vote, accuracy in zip(votes, accuracies)
        )
    )


def estimate_accuracies(
    patterns: Sequence[VotePattern], num_labelers: int
) -> list[float]:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation."""
    counts_by_votes = Counter()
    for pattern in patterns:
        counts_by_votes[pattern.votes] += pattern.count
    accuracies = [_PRIOR_ACCURACY] * num_labelers
    for _ in range(_MAX_STEPS):
        correct_votes, total_votes = [_PRIOR_ACCURACY * _PRIOR_VOTES] * num_labelers, [
            _PRIOR_VOTES
        ] * num_labelers
        for votes, count in counts_by_votes.items():
            positive_prob = posterior(votes, accuracies)
            for labeler, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler] += count * (
                        positive_prob if vote > 0 else 1 - positive_prob
                    )
                    total_votes[labeler] += count
        previous_accuracies = accuracies
        accuracies = [
            min(max(c / t, _LEAST_ACCURACY), _MOST_ACCURACY)
            for c, t in zip(correct_votes, total_votes)
        ]
        if math.dist(previous_accuracies, accuracies) < _TOLERANCE:
            break
    return accuracies


def train_classifier(
    patterns: Sequence[VotePattern], accuracies: Sequence[float]
) -> Mapping[tuple[int, int], float]:
    """Fit logistic regression to the posteriors using coordinate descent with Newton steps.

    Weights are keyed by (index, value), indexing into the votes followed by the traits. Each pattern also
    adds a down-weighted sample with its votes masked, so the traits can classify spans that no labeler covers.
    """
    targets = []
    sample_weights = []
    rows_by_feature = defaultdict(list)
    for pattern in patterns:
        votes = [(index, vote) for index, vote in enumerate(pattern.votes) if vote]
        traits = list(enumerate(pattern.traits, start=len(pattern.votes)))
        for features, weight_factor in (
            (votes + traits, 1.0),
            (traits, _HIDDEN_VOTES_WEIGHT),
        ):
            for feature in features:
                rows_by_feature[feature].append(len(targets))
            targets.append(posterior(pattern.votes, accuracies))
            sample_weights.append(pattern.count * weight_factor)

    weights = dict.fromkeys(sorted(rows_by_feature), 0.0)
    margins = [0.0] * len(targets)
    for _ in range(_MAX_STEPS):
        max_change = 0.0
        for feature, weight in weights.items():
            gradient = _L2_PENALTY * weight
            hessian = _L2_PENALTY
            for row in rows_by_feature[feature]:
                predicted = _sigmoid(margins[row])
                gradient += sample_weights[row] * (predicted - targets[row])
                hessian += sample_weights[row] * predicted * (1 - predicted)
            step = min(max(-gradient / hessian, -1.0), 1.0)
            weights[feature], max_change = weight + step, max(max_change, abs(step))
            for row in rows_by_feature[feature]:
                margins[row] += step
        if max_change < _TOLERANCE:
            break
    return weights


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
