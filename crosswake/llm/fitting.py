"""L-BFGS optimisation for the smooth convex losses of the linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logit))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction by the L-BFGS two-loop recursion over recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def minimise(
    loss_fn: LossFunction, n_weights: int, max_steps: int = 300, tolerance: float = 1e-7
) -> np.ndarray:
    """Find the optimal weights with L-BFGS, starting from zero. ``loss_fn`` must return the loss and its gradient."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    loss, gradient = loss_fn(weights)
    for _ in range(max_steps):
        step = _lbfgs_direction(gradient, history)
        if -(gradient @ step) <= tolerance * max(loss, 1.0):
            break
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        weights, (loss, gradient) = weights + step, trial
    return weights
