"""Naive reference implementations used to compute expected results in tests."""

import numpy as np


def kruskal(ranked_edges):
    """Return the spanning forest edges and each node's connected component, given edges sorted best first."""
    components = {node: {node} for edge in ranked_edges for node in edge[:2]}
    forest = []
    for edge in ranked_edges:
        if edge[1] not in components[edge[0]]:
            forest.append(edge)
            merged = components[edge[0]] | components[edge[1]]
            components.update(dict.fromkeys(merged, merged))
    return forest, components


def evaluate_garch(returns, alpha, beta):
    """Return the GARCH(1,1) log-likelihood and one-step variance forecast. `alpha` and `beta` may be arrays."""
    residuals = np.asarray(returns) - np.mean(returns)
    long_run_variance = variance = np.mean(residuals**2)
    log_likelihood = 0.0
    for residual in residuals:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + residual**2 / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * residual**2
            + beta * variance
        )
    return log_likelihood, variance


def area_under_curve(scores, is_positive):
    """Compute ROC AUC from pandas Series of scores and boolean labels."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
