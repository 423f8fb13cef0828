"""Fit a Bradley-Terry model on a bounded number of examples and calibrate its scores to probabilities."""

from collections.abc import Callable

import numpy as np

# L2 regularization strength, relative to a loss that is summed (not averaged) over the examples.
L2_PENALTY = 0.01

_LinearMap = Callable[[np.ndarray], np.ndarray]


def fit_weights(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that minimize the regularized logistic loss on ``features[winners] - features[losers]``.

    The difference matrix is never materialized, so memory scales with the examples rather than the pairs.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        scores = (features @ weights.astype(features.dtype)).astype(float)
        return scores[winners] - scores[losers]

    def rmatvec(per_pair: np.ndarray) -> np.ndarray:
        per_example = np.bincount(winners, per_pair, len(features)) - np.bincount(
            losers, per_pair, len(features)
        )
        return per_example.astype(features.dtype) @ features

    return _fit_logistic(matvec, rmatvec, np.ones(len(winners)), features.shape[1])


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the scale and shift that map a score to the log-odds of a positive label (Platt, 1999)."""
    inputs = np.column_stack([scores - scores.mean(), np.ones(len(scores))])
    scale, shift = _fit_logistic(inputs.dot, inputs.T.dot, labels.astype(float), 2)
    return float(scale), float(shift - scale * scores.mean())


def _fit_logistic(
    matvec: _LinearMap, rmatvec: _LinearMap, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit a logistic regression by Newton's method with step halving. ``rmatvec`` is the transpose of ``matvec``."""

    def loss(margins: np.ndarray, weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + L2_PENALTY / 2 * weights @ weights

    weights, margins = np.zeros(num_features), np.zeros(len(targets))
    for _ in range(100):
        probs = (1 + np.tanh(margins / 2)) / 2
        gradient, variances = rmatvec(probs - targets) + L2_PENALTY * weights, probs * (
            1 - probs
        )
        step = _solve_newton_step(
            lambda vector: rmatvec(variances * matvec(vector)) + L2_PENALTY * vector,
            gradient,
        )
        current_loss = loss(margins, weights)
        margin_step = matvec(step)
        if gradient @ step < 1e-7 * current_loss:
            break
        while loss(margins - margin_step, weights - step) > current_loss:
            step, margin_step = step / 2, margin_step / 2
        weights, margins = weights - step, margins - margin_step
    return weights


def _solve_newton_step(hessian_matvec: _LinearMap, gradient: np.ndarray) -> np.ndarray:
    """Solve for a Newton step by conjugate gradients, stopping at a relative residual norm of 0.1."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    for _ in range(len(gradient)):
        residual_sq_norm = residual @ residual
        if 100 * residual_sq_norm <= gradient @ gradient:
            break
        hessian_product = hessian_matvec(direction)
        step_size = residual_sq_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_sq_norm * direction
    return step
