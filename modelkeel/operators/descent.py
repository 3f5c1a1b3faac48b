"""Logistic regression on encoded row blocks using L-BFGS (Nocedal and Wright, algorithms 3.5, 3.6 and 7.4).

Spark aggregates the loss and gradient over the blocks, so only those totals reach the driver. A fit that stops early
depends on the optimization path, so initialization, scaling and line search are chosen to reproduce MLlib's model.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from modelkeel.operators.blocks import Block, BlockSummary, EncodedBlocks
from modelkeel.operators.features import Preparation

_LBFGS_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_TOLERANCE = 1e-6

# Constants of the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_LEAST_GAIN, _MOST_SLOPE = 1e-4, 0.9


class _Point(NamedTuple):
    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    length: float
    slope: float
    point: _Point


def fit_weights(
    blocks: EncodedBlocks, preparation: Preparation, max_iter: int
) -> np.ndarray:
    """Minimize mean log loss for up to ``max_iter`` iterations and return the coefficients, then the intercept."""
    (encoder,), n_rows, n_positive = (
        blocks.encoders,
        preparation.n_rows,
        preparation.n_positive,
    )
    x0 = np.zeros(len(preparation.order) + 1)
    if n_positive in (0, n_rows):
        x0[-1] = np.inf if n_positive else -np.inf
        return x0
    x0[-1], positive_rate = (
        np.log(n_positive / (n_rows - n_positive)),
        n_positive / n_rows,
    )

    def compute_block_stats(block: BlockSummary) -> np.ndarray:
        sums, sum_sq = encoder.sums(block)
        return np.array([sums, sum_sq, sums * block.actual, sums * block.copies])

    means, mean_sq, mean_xy, mean_xw = (
        blocks.sum_summaries(compute_block_stats, (4, len(x0))) / n_rows
    )
    stddevs = np.sqrt(np.maximum(mean_sq - means**2, 0) / (1 - mean_xw[-1] / n_rows))

    # The optimizer works on standardized features. This matrix maps its weights back to the model's scale.
    inv_stddevs = np.divide(1, stddevs, out=np.zeros_like(x0), where=stddevs > 0)
    unscale = np.diag(inv_stddevs)
    unscale[-1] = [*(-means * inv_stddevs)[:-1], 1]

    def evaluate_objective(scaled_weights: np.ndarray) -> _Point:
        weights = unscale @ scaled_weights

        def compute_gradient_and_loss(block: Block) -> np.ndarray:
            features = encoder.features(block)
            loss, probabilities = compute_loss_and_probabilities(
                weights @ features, block.actual
            )
            return np.append(features @ (probabilities - block.actual), loss)

        gradient_and_loss = (
            blocks.sum_up(compute_gradient_and_loss, (len(weights) + 1,)) / n_rows
        )
        return _Point(
            scaled_weights, gradient_and_loss[-1], gradient_and_loss[:-1] @ unscale
        )

    initial = _Point(
        x0,
        np.logaddexp(0, x0[-1]) - positive_rate * x0[-1],
        (positive_rate * means - mean_xy) @ unscale,
    )
    return unscale @ _minimize_lbfgs(evaluate_objective, initial, max_iter).weights


def compute_loss_and_probabilities(
    log_odds: np.ndarray, label: bool
) -> tuple[float, np.ndarray]:
    """Return the total log loss and per-row positive-class probabilities for rows with the same label."""
    softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-np.abs(log_odds)))
    return (softplus - log_odds if label else softplus).sum(), np.exp(
        log_odds - softplus
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], _Point], initial: _Point, max_iter: int
) -> _Point:
    """Run L-BFGS. If the line search fails, reset the history and retry with steepest descent before stopping."""
    path, history = [initial], [initial]
    while len(path) <= max_iter and not _has_converged(path):
        direction = _search_direction(history)
        point = _line_search(
            objective,
            path[-1],
            direction,
            1 / np.linalg.norm(direction) if len(path) == 1 else 1.0,
        )
        if point:
            path.append(point)
            history = [*history[-_LBFGS_HISTORY_SIZE:], point]
        elif len(history) > 1:
            history = path[-1:]
        else:
            break
    return path[-1]


def _has_converged(path: Sequence[_Point]) -> bool:
    losses = [point.loss for point in path[1:][-_LOSS_HISTORY_SIZE:]]
    is_stalled = (
        len(losses) == _LOSS_HISTORY_SIZE
        and max(losses) - losses[-1] <= _TOLERANCE * path[0].loss
    )
    return is_stalled or np.linalg.norm(path[-1].gradient) <= max(
        _TOLERANCE * path[-1].loss, 1e-8
    )


def _search_direction(history: Sequence[_Point]) -> np.ndarray:
    """Compute the descent direction at the latest point using the L-BFGS two-loop recursion."""
    corrections = [
        (curr.weights - prev.weights, curr.gradient - prev.gradient)
        for prev, curr in pairwise(history)
    ]
    direction, alphas = -history[-1].gradient, []
    for step, grad_delta in reversed(corrections):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in corrections[-1:]:
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in corrections:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _line_search(
    objective: Callable[[np.ndarray], _Point],
    origin: _Point,
    direction: np.ndarray,
    step_size: float,
) -> _Point | None:
    """Increase the step size until it meets the strong Wolfe conditions or brackets a minimum, then zoom in."""
    slope = origin.gradient @ direction
    best = _Trial(0.0, slope, origin)
    bound = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while trials_left and slope < 0:
        point = objective(origin.weights + step_size * direction)
        trial = _Trial(step_size, point.gradient @ direction, point)
        was_unbracketed = bound is None
        if (
            not point.loss <= origin.loss + _LEAST_GAIN * step_size * slope
            or point.loss >= best.point.loss
        ):
            bound = trial
        elif abs(trial.slope) <= _MOST_SLOPE * -slope:
            return point
        elif trial.slope * (1 if was_unbracketed else bound.length - best.length) >= 0:
            best, bound = trial, best
        else:
            best = trial
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if was_unbracketed and bound else trials_left - 1
        )
        step_size = (
            _cubic_minimum(*sorted([best, bound], key=lambda t: t.length))
            if bound
            else 1.5 * step_size
        )
    return None


def _cubic_minimum(left: _Trial, right: _Trial) -> float:
    """Return the minimizer of the cubic interpolating both trials, clamped to the middle 80% of their interval."""
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.point.loss - left.point.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )
