"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from wetlane.llm.learning import Weights


def assert_gradients(
    loss_fn: Callable[[], float], weights: Weights, gradients: Weights
) -> None:
    """Compare `gradients` with central differences along a random direction for each float64 array in `weights`."""
    rng, eps = np.random.default_rng(1), 1e-6
    for name, values in weights.items():
        direction = rng.normal(size=values.shape)
        values += eps * direction
        loss_plus = loss_fn()
        values -= 2 * eps * direction
        loss_minus = loss_fn()
        values += eps * direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / (2 * eps), rel=1e-4
        ), name
