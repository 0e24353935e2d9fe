"""Limited-memory BFGS (L-BFGS) for objectives where each evaluation runs a Spark job."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_GRADIENT_TOLERANCE = 1e-5


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Return the best point found within `max_iterations`, counting backtracking steps.

    `objective` must be strictly convex and return its value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = -step_size * _apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(x + step)
        if new_value > value + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
        step_size = 1.0
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ direction) / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (gradient_delta @ direction) / (step @ gradient_delta)
        ) * step
    return direction
