"""Optimizers and numerical helpers shared by the text classifiers."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

LBFGS_HISTORY_SIZE = 6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for parameter, grad, (exp_avg, exp_avg_sq) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.999**self._taken)) + 1e-8
            parameter -= learning_rate * exp_avg / (1 - 0.9**self._taken) / denominator


def minimize_with_l1(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    penalties: np.ndarray,
    hessian_diag: np.ndarray,
    max_evaluations: int,
) -> np.ndarray:
    """Minimize ``objective``, which returns its loss and gradient, plus an L1 term weighted by ``penalties``.

    Uses the orthant-wise quasi-Newton method, OWL-QN (Andrew and Gao, 2007). No coordinate changes sign within a step,
    so the penalty is smooth along it. ``hessian_diag`` is an initial estimate of the Hessian diagonal.
    """
    loss, grad = objective(x)
    loss += _dot(penalties, np.abs(x))
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(max_evaluations - 1):
        pseudo_grad = grad + np.where(
            x != 0, penalties * np.sign(x), -np.clip(grad, -penalties, penalties)
        )
        if not pseudo_grad.any():
            break
        direction = -_lbfgs_two_loop(pseudo_grad, history, hessian_diag)
        if not history:
            direction *= min(1, 0.3 * loss / -_dot(direction, pseudo_grad))
        trial_x = x + step_size * direction
        trial_x[np.sign(trial_x) != np.sign(np.where(x != 0, x, -pseudo_grad))] = 0
        trial_loss, trial_grad = objective(trial_x)
        trial_loss += _dot(penalties, np.abs(trial_x))
        if trial_loss > loss + 1e-4 * min(_dot(pseudo_grad, trial_x - x), 0):
            step_size /= 4
            continue
        changed_idx = np.flatnonzero(trial_x != x)
        delta_x = (trial_x - x)[changed_idx]
        delta_grad = (trial_grad - grad)[changed_idx]
        if _dot(delta_x, delta_grad) > 1e-12:
            history.append((changed_idx, delta_x, delta_grad))
        x = trial_x
        loss = trial_loss
        grad = trial_grad
        step_size = 1.0
    return x


def _lbfgs_two_loop(
    grad: np.ndarray, steps: Sequence[tuple[np.ndarray, ...]], hessian_diag: np.ndarray
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion. Each step holds the changed indices, parameter deltas and gradient deltas."""
    result, alphas = grad.copy(), []
    for changed_idx, delta_x, delta_grad in reversed(steps):
        alphas.append(_dot(delta_x, result[changed_idx]) / _dot(delta_x, delta_grad))
        result[changed_idx] -= alphas[-1] * delta_grad
    result /= hessian_diag
    if steps:
        changed_idx, delta_x, delta_grad = steps[-1]
        result *= _dot(delta_x, delta_grad) / _dot(
            delta_grad, delta_grad / hessian_diag[changed_idx]
        )
    for (changed_idx, delta_x, delta_grad), alpha in zip(steps, reversed(alphas)):
        result[changed_idx] += (
            alpha - _dot(delta_grad, result[changed_idx]) / _dot(delta_x, delta_grad)
        ) * delta_x
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, so the result does not depend on the thread count."""
    return float((left * right).sum())
