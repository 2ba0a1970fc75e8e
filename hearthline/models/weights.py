"""Solve for linear model weights from moments, using small systems with one row per feature."""

import numpy as np

from hearthline.operators.moments import Moments

# Directions with less than this fraction of the largest variance are treated as exactly collinear.
_RANK_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-6
_LASSO_MAX_SWEEPS = 10_000


def normal_equations(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return X'X and X'y for standardised features. The label comes last and is only centred."""
    scale = moments.scale[:-1]
    return (
        moments.scatter[:-1, :-1] / np.outer(scale, scale),
        moments.scatter[:-1, -1] / scale,
    )


def ridge_weights(gram: np.ndarray, xty: np.ndarray, alpha: float) -> np.ndarray:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights.

    Without a penalty, this returns the minimum-norm least squares solution.
    """
    if alpha > 0:
        weights = np.linalg.solve(gram + alpha * np.eye(len(gram)), xty)
    else:
        weights = np.linalg.pinv(gram, rcond=_RANK_TOLERANCE, hermitian=True) @ xty
    return np.where(gram.diagonal() > 0, weights, 0.0)


def lasso_weights(gram: np.ndarray, xty: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise half the sum of squared errors plus ``penalty`` times the L1 norm of the weights.

    Alternates coordinate descent (Friedman, Hastie and Tibshirani, 2010), which selects the active
    set, with an exact solve on that set until the optimality conditions hold.
    """
    weights = np.zeros(len(gram))
    for _ in range(_LASSO_MAX_SWEEPS):
        neg_grad = xty - gram @ weights
        subgrad = np.where(
            weights != 0, penalty * np.sign(weights), neg_grad.clip(-penalty, penalty)
        )
        if np.abs(neg_grad - subgrad).max() <= _LASSO_TOLERANCE * penalty:
            return weights
        for j in np.flatnonzero(gram.diagonal()):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (rho - max(-penalty, min(rho, penalty))) / gram[j, j]
        weights = _solve_active_set(gram, xty - penalty * np.sign(weights), weights)
    raise ArithmeticError(f"The lasso did not converge in {_LASSO_MAX_SWEEPS:,} sweeps")


def _solve_active_set(
    gram: np.ndarray, rhs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Jointly optimise the non-zero weights, dropping any that reach zero from the active set.

    Coordinate descent alone would need millions of sweeps for nearly collinear features.
    """
    weights = weights.copy()
    while (active := np.flatnonzero(weights)).size:
        active_gram = gram[np.ix_(active, active)]
        neg_grad = (rhs - gram @ weights)[active]
        step = ridge_weights(active_gram, neg_grad, _RANK_TOLERANCE * active_gram.max())
        overshoot = -step / weights[active]
        weights[active] += step / max(overshoot.max(), 1)
        if overshoot.max() <= 1:
            break
        weights[active[overshoot.argmax()]] = 0
    return weights
