"""GARCH(1,1) with variance targeting, fitted to each ticker by maximum likelihood."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.columns import BAR_KEY
from tickerloom.distributed.groups import map_groups
from tickerloom.functions.recursions import decayed_sums
from tickerloom.operators.indicators import BARS_PER_YEAR

MIN_RETURNS = BARS_PER_YEAR
MAX_PERSISTENCE = 0.999

# Outliers give the likelihood several local maxima, so find the best on a coarse grid and refine it on a fine one.
COARSE_GRID = np.arange(0, 100, 5) / 100
FINE_OFFSETS = np.arange(-4, 5) / 100

SCHEMA = (
    "ticker string, observations bigint, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, forecast_volatility_percent double"
)


def fit_garch(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit parameters and forecast next-bar annualised volatility, skipping tickers with too few or constant returns."""

    def fit_ticker(series: pa.RecordBatch) -> dict | None:
        returns = series["daily_return_percent"].to_numpy()
        if len(returns) < min_returns or returns.min() == returns.max():
            return None
        squared_residuals = (returns - returns.mean()) ** 2
        alpha, beta, _, _ = _grid_search(squared_residuals, COARSE_GRID, COARSE_GRID)
        fine_grids = (np.round(centre + FINE_OFFSETS, 2) for centre in (alpha, beta))
        alpha, beta, log_likelihood, variance = _grid_search(
            squared_residuals, *(grid[grid >= 0] for grid in fine_grids)
        )
        return {
            "ticker": series["ticker"][:1],
            "observations": [len(returns)],
            "long_run_variance": [squared_residuals.mean()],
            "alpha": [alpha],
            "beta": [beta],
            "log_likelihood": [log_likelihood],
            "forecast_volatility_percent": [np.sqrt(BARS_PER_YEAR * variance)],
        }

    return map_groups(
        bars.select(*BAR_KEY, "daily_return_percent").dropna(),
        ["ticker"],
        ["date"],
        fit_ticker,
        SCHEMA,
    )


def _grid_search(
    squared_residuals: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, ...]:
    """Return the best feasible alpha and beta, their log-likelihood, and the one-step-ahead variance.

    The conditional variance is the long-run variance plus alpha times a sum of past shocks decayed by beta,
    so the recursion runs once per beta rather than once per (alpha, beta) pair.
    """
    long_run_variance = squared_residuals.mean()
    decayed_shocks = decayed_sums(
        np.append(0.0, squared_residuals - long_run_variance), betas[:, None]
    )
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    variances = long_run_variance + alphas[alpha_idx, None] * decayed_shocks[beta_idx]
    log_likelihoods = -0.5 * (
        np.log(variances[:, :-1]) + squared_residuals / variances[:, :-1]
    ).sum(axis=1)
    best = log_likelihoods.argmax()
    return (
        alphas[alpha_idx[best]],
        betas[beta_idx[best]],
        log_likelihoods[best],
        variances[best, -1],
    )
