"""Kernel support vector machine (SVM) using a Nystroem approximation with a small set of landmarks.

Examples are projected onto the landmarks using an incomplete Cholesky factorization of the kernel matrix, and a
linear SVM is fitted on the projected features. Landmarks are selected greedily where the support vectors' projection
residual is largest (Keerthi, Chapelle and DeCoste, 2006), so a few are enough to approximate the exact kernel SVM.
"""

from typing import NamedTuple

import numpy as np

_LANDMARKS_PER_FIT = 32
# Skip candidates whose squared distance from the landmarks' span is at most this; they would only add rounding error.
_SPAN_TOLERANCE = 1e-3
_EPSILON = 1e-9


class NystroemSvm(NamedTuple):
    """A fitted SVM whose margin is ``bias`` plus ``weights`` times the kernel values for the ``chosen`` landmarks."""

    chosen: list[int]
    weights: np.ndarray
    bias: float


def fit_nystroem_svm(
    kernel: np.ndarray, labels: np.ndarray, costs: np.ndarray, max_landmarks: int
) -> NystroemSvm:
    """Fit an SVM with squared hinge loss. ``kernel`` has one row per example and one column per landmark candidate.

    The candidates must be the first examples. ``labels`` are 1 or -1, and ``costs`` are per-example loss weights.
    """
    n_candidates, landmarks = kernel.shape[1], []
    # The first column is the bias term.
    features = np.ones((len(kernel), min(max_landmarks, n_candidates) + 1), order="F")
    residual_diag = kernel.diagonal().copy()
    weights = np.zeros(features.shape[1])
    while len(landmarks) < max_landmarks and residual_diag.max() > _SPAN_TOLERANCE:
        n_cols = len(landmarks) + 1
        factor = features[:, 1:n_cols]
        if not landmarks or (
            n_candidates > max_landmarks and len(landmarks) % _LANDMARKS_PER_FIT == 0
        ):
            weights[:n_cols] = fit_linear_svm(
                features[:, :n_cols], labels, costs, weights[:n_cols]
            )
            duals = (
                labels
                * costs
                * np.maximum(1 - labels * (features[:, :n_cols] @ weights[:n_cols]), 0)
            )
            residuals = duals @ kernel - factor[:n_candidates] @ (duals @ factor)
        pivot = np.argmax(
            np.where(
                residual_diag > _SPAN_TOLERANCE,
                residuals**2 / np.maximum(residual_diag, _SPAN_TOLERANCE),
                -1,
            )
        )
        features[:, n_cols] = new_col = (
            kernel[:, pivot] - factor @ factor[pivot]
        ) / np.sqrt(residual_diag[pivot])
        residuals -= (duals @ new_col) * new_col[:n_candidates]
        residual_diag -= new_col[:n_candidates] ** 2
        landmarks.append(int(pivot))
    n_cols = len(landmarks) + 1
    bias, *coefficients = fit_linear_svm(
        features[:, :n_cols], labels, costs, weights[:n_cols]
    )
    return NystroemSvm(
        landmarks,
        np.linalg.solve(features[landmarks, 1:n_cols].T, coefficients),
        float(bias),
    )


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimize the L2-regularized, cost-weighted squared hinge loss with Newton's method, starting from ``weights``."""

    def objective(w: np.ndarray) -> float:
        return w @ w / 2 + costs @ np.maximum(1 - labels * (features @ w), 0) ** 2

    loss, prev_loss = objective(weights), np.inf
    while prev_loss - loss > _EPSILON * loss:
        is_support = labels * (features @ weights) < 1
        row_scales = np.sqrt(2 * costs[is_support])
        scaled = features[is_support] * row_scales[:, None]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + scaled.T @ scaled,
                (row_scales * labels[is_support]) @ scaled,
            )
            - weights
        )
        while (new_loss := objective(weights + step)) > loss * (1 + _EPSILON):
            step = step / 2
        weights, loss, prev_loss = weights + step, new_loss, loss
    return weights
