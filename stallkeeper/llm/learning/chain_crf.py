"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira 2001)."""

from dataclasses import dataclass

import numpy as np

from stallkeeper.llm.learning.optimize import minimize


@dataclass(frozen=True)
class ChainCrf:
    """A CRF whose sequence score sums `features @ weights` at positions labelled 1 and `transitions[previous][current]`."""

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray) -> list[int]:
        """Return the highest-scoring labels for one sequence using the Viterbi algorithm. Ties resolve to label 0."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        first, *rest = (features @ self.weights).tolist()
        best_0, best_1, backpointers = 0.0, first, []
        for emission in rest:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + emission,
            )
        labels = [int(best_1 > best_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, *, penalty: float
) -> ChainCrf:
    """Fit a CRF by L2-regularized maximum likelihood on the sequences concatenated in `features` and `labels`."""
    parameters = minimize(
        lambda params: negative_log_likelihood(params, features, labels, lengths),
        features.shape[1] + 4,
        penalty=penalty,
    ).tolist()
    return ChainCrf(
        tuple(parameters[:-4]), (tuple(parameters[-4:-2]), tuple(parameters[-2:]))
    )


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with the forward-backward algorithm, vectorized across sequences.

    `parameters` holds the weights followed by the four transition scores. All sequences must be non-empty.
    """
    transitions = parameters[-4:].reshape(2, 2)
    emissions = np.column_stack([np.zeros(len(features)), features @ parameters[:-4]])
    starts = lengths.cumsum() - lengths
    step_indices = [
        starts[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]

    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in step_indices:
        forward[idx] += np.logaddexp(
            forward[idx - 1, :1] + transitions[0], forward[idx - 1, 1:] + transitions[1]
        )
    for idx in reversed(step_indices):
        next_scores = emissions[idx] + backward[idx]
        backward[idx - 1] = np.logaddexp(
            next_scores[:, :1] + transitions[:, 0],
            next_scores[:, 1:] + transitions[:, 1],
        )
    log_z = np.logaddexp(*forward[starts + lengths - 1].T)
    forward -= log_z.repeat(lengths)[:, None]

    non_starts = np.delete(np.arange(len(labels)), starts)
    pair_marginals = np.exp(
        forward[non_starts - 1, :, None]
        + transitions
        + (emissions + backward)[non_starts, None, :]
    )
    transition_counts = np.bincount(
        2 * labels[non_starts - 1] + labels[non_starts], minlength=4
    )
    loss = (
        log_z.sum() - emissions[:, 1] @ labels - transitions.ravel() @ transition_counts
    )
    residuals = np.exp(forward[:, 1] + backward[:, 1]) - labels
    return loss, np.concatenate(
        [residuals @ features, pair_marginals.sum(axis=0).ravel() - transition_counts]
    )
