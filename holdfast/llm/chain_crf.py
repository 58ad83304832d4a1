"""A linear-chain conditional random field (CRF) with binary labels, over ragged sequences of feature vectors."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from holdfast.llm.optimize import minimize


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF that scores ``weights @ features`` for each label 1, plus ``transitions[a, b]`` where b follows a."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence as booleans, breaking ties in favour of label 1."""
        emissions = (features @ self.weights).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        labels = [True] * len(emissions)
        for start, end in pairwise(np.unique(offsets).tolist()):
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_0 + trans_00, score_1 + trans_10),
                    max(score_0 + trans_01, score_1 + trans_11) + emission,
                )
            labels[end - 1] = score_1 >= score_0
            for i in range(end - 2, start - 1, -1):
                labels[i] = backpointers.pop()[labels[i + 1]]
        return np.array(labels, bool)


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood. Weights are zero if a class is missing."""
    num_features = features.shape[1]
    if labels.all() or not labels.any():
        return LinearChainCrf(np.zeros(num_features), np.zeros((2, 2)))
    labels, offsets = labels.astype(np.int64), np.unique(offsets)
    lengths = np.diff(offsets)
    # Vectorize across sequences: each time step holds the flat indices at that distance from their sequence's start.
    step_indices = [
        offsets[:-1][lengths > step] + step for step in range(1, max(lengths.max(), 2))
    ]
    next_indices = np.concatenate(step_indices)
    observed = np.append(
        labels @ features,
        np.bincount(2 * labels[next_indices - 1] + labels[next_indices], minlength=4),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.column_stack(
            [np.zeros(len(labels)), features @ params[:num_features]]
        )
        transitions = params[num_features:].reshape(2, 2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in step_indices:
            forward[idx] += np.logaddexp.reduce(
                forward[idx - 1, :, None] + transitions, axis=1
            )
        for idx in reversed(step_indices):
            backward[idx - 1] = np.logaddexp.reduce(
                transitions + (emissions[idx] + backward[idx])[:, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward[offsets[1:] - 1], axis=1)
        backward -= np.repeat(log_z, lengths)[:, None]
        pair_marginals = np.exp(
            forward[next_indices - 1, :, None]
            + transitions
            + (emissions + backward)[next_indices, None]
        )
        expected = np.append(
            np.exp(forward[:, 1] + backward[:, 1]) @ features,
            pair_marginals.sum(axis=0),
        )
        return (
            log_z.sum() - observed @ params + l2_penalty * params @ params / 2,
            expected - observed + l2_penalty * params,
        )

    best_params = minimize(objective, num_features + 4)
    return LinearChainCrf(
        best_params[:num_features], best_params[num_features:].reshape(2, 2)
    )
