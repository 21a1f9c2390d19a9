"""Batched L-BFGS, where several optimisation problems share each pass over the data."""

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

HISTORY_SIZE = 8
MAX_PASSES = 1000
SUFFICIENT_DECREASE = 1e-4

Evaluation = tuple[float, np.ndarray]

# A search yields points, receives the loss and gradient at each, and returns the minimum value and the minimiser.
Search = Generator[np.ndarray, Evaluation, Evaluation]


def search(
    point: np.ndarray, penalties: np.ndarray, curvatures: np.ndarray, tolerance: float
) -> Search:
    """Minimise a convex loss plus the L2 penalty ``penalties @ x**2 / 2``, starting from ``point``.

    ``curvatures`` approximates the loss's Hessian diagonal and is only a preconditioner. The search stops when the
    relative optimality gap, estimated from the gradient and the penalty's curvature, is within ``tolerance``.
    """

    def evaluate(x: np.ndarray) -> Search:
        loss, loss_gradient = yield x
        return loss + penalties @ x**2 / 2, loss_gradient + penalties * x

    history = deque(maxlen=HISTORY_SIZE)
    objective, gradient = yield from evaluate(point)
    while (
        gradient @ gradient / (2 * penalties.max(initial=tolerance))
        > tolerance * objective
    ):
        step = _search_direction(gradient, history, curvatures + penalties)
        new_objective, new_gradient = yield from evaluate(point + step)
        while new_objective > objective + SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 3
            new_objective, new_gradient = yield from evaluate(point + step)
        history.append((step, new_gradient - gradient))
        point = point + step
        objective = new_objective
        gradient = new_gradient
    return objective, point


def run_batched_searches(
    searches: dict[int, Search],
    evaluate: Callable[[dict[int, np.ndarray]], dict[int, Evaluation]],
) -> dict[int, Evaluation]:
    """Advance all unfinished searches with each call to ``evaluate``, and return their results."""
    points = {key: next(generator) for key, generator in searches.items()}
    results = {}
    for _ in range(MAX_PASSES):
        if not points:
            return results
        for key, evaluation in evaluate(points).items():
            try:
                points[key] = searches[key].send(evaluation)
            except StopIteration as stop:
                results[key] = stop.value
                del points[key]
    raise RuntimeError(f"no convergence after {MAX_PASSES} passes")


def _search_direction(
    gradient: np.ndarray, history: deque, curvatures: np.ndarray
) -> np.ndarray:
    """Compute the search direction by two-loop recursion (Nocedal, 1980) over recent steps and gradient deltas."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    direction /= curvatures
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
