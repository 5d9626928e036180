"""The NumPy solver that ``robust`` runs on executors over a bounded-size summary of each series.

Inputs are the hours ``x``, the volumes ``y`` and the frequency ``weights`` of the points.
"""

import numpy as np

_BISECTION_ITERATIONS = 200


def least_absolute_line(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of the weighted least absolute deviations (LAD) fit.

    For a given slope the optimal intercept is the weighted median residual, and the resulting loss is
    convex in the slope. The slope is therefore found by bisection on the sign of the derivative.
    """
    half_weight = weights.sum() / 2
    high = float(np.ptp(y))
    low = -high
    for _ in range(_BISECTION_ITERATIONS):
        slope = (low + high) / 2
        residuals = y - slope * x
        order = residuals.argsort()
        sorted_weights = weights[order]
        cumulative_weights = sorted_weights.cumsum()
        weights_above_median = np.minimum(
            np.maximum(cumulative_weights - half_weight, 0), sorted_weights
        )
        derivative = (sorted_weights - 2 * weights_above_median) @ x[order]
        if derivative == 0 or high - low < 1e-6 or slope in (low, high):
            break
        low, high = (low, slope) if derivative > 0 else (slope, high)
    return slope, float(residuals[order[cumulative_weights.searchsorted(half_weight)]])
