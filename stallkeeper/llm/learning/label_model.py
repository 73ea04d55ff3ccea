"""Estimate labeler accuracies from their votes alone, using expectation-maximization (Dawid and Skene 1979)."""

from dataclasses import dataclass

import numpy as np

from stallkeeper.llm.learning.optimize import sigmoid

# Prior labeler accuracy and its weight in pseudo-counts. The prior breaks the symmetry between the two classes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Labelers are correlated, so EM would become overconfident when they agree. Clipping lets every labeler contribute.
_ACCURACY_BOUNDS = (0.55, 0.95)
# Clip the class prior so that, in any group, items without votes stay negative and those with strong votes stay positive.
_BASE_RATE_BOUNDS = (0.2, 0.4)


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeler when it does not abstain, and the positive base rate of each group of items."""

    accuracies: np.ndarray
    base_rates: np.ndarray

    def log_odds(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return log_odds(self.base_rates)[groups] + votes @ log_odds(self.accuracies)

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `votes` (1 = positive, -1 = negative, 0 = abstain)."""
        return sigmoid(self.log_odds(groups, votes))


def fit_label_model(
    groups: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    *,
    max_steps: int = 500
) -> LabelModel:
    """Fit the model to the `counts` of items with each pattern of `votes` in each of `num_groups` groups."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_ACCURACY), np.full(num_groups, 0.5)
    )
    num_votes = counts @ (votes != 0)
    group_sizes = np.bincount(groups, counts, num_groups)
    for _ in range(max_steps):
        positives = counts * model.posterior(groups, votes)
        num_correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = (
            (num_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (num_votes + _PRIOR_VOTES)
        ).clip(*_ACCURACY_BOUNDS)
        base_rates = (
            (np.bincount(groups, positives, num_groups) + 1) / (group_sizes + 2)
        ).clip(*_BASE_RATE_BOUNDS)
        converged = np.allclose(accuracies, model.accuracies) and np.allclose(
            base_rates, model.base_rates
        )
        model = LabelModel(accuracies, base_rates)
        if converged:
            break
    return model


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
