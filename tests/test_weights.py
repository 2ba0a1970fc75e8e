"""Test the linear model solvers on increasingly collinear features."""

import numpy as np
import pytest

from hearthline.models.weights import lasso_weights, normal_equations
from hearthline.operators.moments import Moments


@pytest.mark.parametrize("own_share", [1, 1e-2, 1e-4, 1e-5, 1e-6, 1e-8, 0])
@pytest.mark.parametrize("strength", [1, 0.3, 0.001])
@pytest.mark.parametrize("rows", [8, 300])
def test_lasso_satisfies_kkt_conditions(own_share, strength, rows):
    for seed in range(10):
        rng = np.random.default_rng(seed)
        duplicated_features = np.repeat(rng.normal(size=(rows, 4)), 3, axis=1)
        features = duplicated_features + own_share * rng.normal(
            size=duplicated_features.shape
        )
        label = features @ rng.normal(size=12) + rng.normal(size=rows)
        matrix = np.column_stack([features, np.full(rows, 0.1), label])
        gram, target = normal_equations(Moments.of(matrix))
        penalty = strength * np.abs(target).max()

        weights = lasso_weights(gram, target, penalty)
        neg_gradient = target - gram @ weights
        selected = weights != 0
        np.testing.assert_allclose(
            neg_gradient[selected], penalty * np.sign(weights[selected]), rtol=1e-5
        )
        assert np.abs(neg_gradient).max() <= penalty * (1 + 1e-5)
        assert selected.any() == (strength < 1) and not selected[-1]


def test_lasso_selects_no_features_for_constant_label():
    matrix = np.column_stack([np.arange(5.0), np.full(5, 0.1)])
    assert not lasso_weights(*normal_equations(Moments.of(matrix)), penalty=0.0).any()
