"""Numerical optimization routines for fitting small models."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int = 300,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting from zero. ``objective`` returns (value, gradient)."""
    x, history = np.zeros(n_params), deque(maxlen=20)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for delta_x, delta_grad in history:
            direction = (
                direction
                + (alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad))
                * delta_x
            )

        for _ in range(60):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        if not value - new_value > 1e-9 * max(abs(value), 1):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x
