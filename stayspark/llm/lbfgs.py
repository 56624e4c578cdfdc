"""Limited-memory BFGS (Nocedal, 1980), for convex losses that are expensive to evaluate."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 6
_TOLERANCE = 1e-6

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(objective: Objective, x: np.ndarray, max_iterations: int) -> np.ndarray:
    """Minimise ``objective``, which returns the loss and gradient, starting from ``x``."""
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iterations):
        step = _compute_search_direction(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + 1e-4 * float(gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        gradient_delta = new_gradient - gradient
        if (curvature := float(step @ gradient_delta)) > 1e-20:
            history.append((step, gradient_delta, curvature))
        x = x + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= 0 or (
            improvement < _TOLERANCE and len(history) == _HISTORY_SIZE
        ):
            break
    return x


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction from recent updates using the two-loop recursion."""
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(float(step @ direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / float(gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - float(gradient_delta @ direction) / curvature
        ) * step
    return direction
