"""The linear recurrence used by exponential moving averages and GARCH, evaluated within a task."""

import numpy as np


def decayed_sums(values: np.ndarray, decay: float | np.ndarray) -> np.ndarray:
    """Compute `sums[t] = values[t] + decay * sums[t - 1]` along the last axis.

    This prefix scan doubles its stride on each pass, so a series takes about ten vectorized operations and no
    per-bar loop. `decay` is a scalar, or a column vector with one value per output row.
    """
    sums = values * np.ones_like(decay)
    stride = 1
    while stride < sums.shape[-1]:
        sums[..., stride:] += decay**stride * sums[..., :-stride]
        stride *= 2
    return sums
