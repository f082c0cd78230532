"""L-BFGS optimiser for fitting this package's small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

HISTORY_SIZE = 6
TOLERANCE = 1e-5


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with backtracking line search.

    `objective` must return the function's value and gradient.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_search_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= TOLERANCE * abs(value) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return x


def _search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
