"""L-BFGS minimization of smooth convex loss functions."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps weights to (loss, gradient).
LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimize(
    loss_fn: LossFunction,
    size: int,
    *,
    penalty: float,
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Find the `size` weights that minimize `loss_fn` plus `penalty` times half their squared L2 norm, using L-BFGS."""

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_fn(weights)
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    weights = np.zeros(size)
    loss, gradient = evaluate_objective(weights)
    history = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := evaluate_objective(weights + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        weights, improvement, grad_delta = (
            weights + step,
            loss - trial[0],
            trial[1] - gradient,
        )
        loss, gradient = trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        history.append((step, grad_delta))
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
