"""L2-regularized logistic regression on a bounded sample of sparse examples with scaled binary features.

Executors are idle while this runs, so it minimizes passes over the sample: two per Newton iteration. The many
Hessian-vector products needed for the search direction use a weighted subsample that favors high-curvature examples.
The gradient and line search always use all examples, so the fit converges to the optimum of the full sample.
"""

from collections.abc import Callable, Sequence

import numpy as np

from tickerloom.llm.arrays import lengths_to_offsets

# Convergence threshold on the largest absolute component of the gradient.
TOLERANCE = 1e-3
MAX_NEWTON_STEPS = 100
# Maximum number of examples used to approximate the Hessian.
HESSIAN_SAMPLE_SIZE = 2000
# Line search candidates, as multiples of the Newton step. Well-separated classes benefit from long steps.
STEP_LENGTHS = 2.0 ** np.arange(-12, 4.1, 0.25)

# A block of examples in CSR layout: concatenated feature indices and row offsets.
SparseBlock = tuple[np.ndarray, np.ndarray]


def fit_logistic(
    blocks: Sequence[SparseBlock],
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its weights and unregularized intercept.

    `blocks` holds the examples in the order of `labels`, and each feature's value is its entry in `scales`.
    Two featureless pseudo-examples (positive, weight 0.5; negative, 1) keep the intercept finite if a class is absent.
    """
    examples = _Examples(
        [*blocks, (np.zeros(0, np.intp), np.zeros(3, np.intp))], scales
    )
    target = np.append(labels, [1.0, 0.0])
    sample_weights = np.append(np.ones(len(labels)), [0.5, 1.0])
    ridge = np.append(np.full(len(scales), penalty), 0.0)
    squared_norms = examples.margins(np.append(scales, 1.0))
    weights, margins = np.zeros(len(ridge)), np.zeros(len(target))

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            np.sum(sample_weights * np.logaddexp(0, (1 - 2 * target) * margins))
            + np.sum(ridge * weights**2) / 2
        )

    for _ in range(MAX_NEWTON_STEPS):
        probs = logistic(np.clip(margins, -30, 30))
        gradient = examples.totals(sample_weights * (probs - target)) + ridge * weights
        if np.abs(gradient).max() < TOLERANCE:
            break
        curvature = sample_weights * probs * (1 - probs)
        mask, importance_weights = _sample_by_influence(curvature * squared_norms)
        subsample, curvature = examples.only(mask), curvature[mask] * importance_weights
        step = _conjugate_gradients(
            lambda v: subsample.totals(curvature * subsample.margins(v)) + ridge * v,
            gradient,
        )
        margin_step = examples.margins(step)
        step_size = min(
            STEP_LENGTHS,
            key=lambda size: loss(weights - size * step, margins - size * margin_step),
        )
        weights, margins = weights - step_size * step, margins - step_size * margin_step
    return weights[:-1], float(weights[-1])


def feature_sums(
    weights: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sum of the feature weights for each example."""
    sums = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(weights.take(indices), offsets[nonempty_rows])
    return sums


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


class _Examples:
    """A sparse design matrix with one row per example. The last column is an implicit all-ones intercept column."""

    def __init__(self, blocks: Sequence[SparseBlock], scales: np.ndarray):
        self._blocks, self._scales = blocks, scales
        self._ends = np.cumsum([len(offsets) - 1 for _, offsets in blocks])

    def margins(self, weights: np.ndarray) -> np.ndarray:
        scaled_weights = weights[:-1] * self._scales
        return (
            np.concatenate(
                [feature_sums(scaled_weights, *block) for block in self._blocks]
            )
            + weights[-1]
        )

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, `X.T @ row_weights`."""
        totals = np.zeros(len(self._scales))
        for (indices, offsets), block_weights in zip(
            self._blocks, np.split(row_weights, self._ends)
        ):
            totals += np.bincount(
                indices, np.repeat(block_weights, np.diff(offsets)), len(totals)
            )
        return np.append(self._scales * totals, row_weights.sum())

    def only(self, mask: np.ndarray) -> "_Examples":
        blocks = [
            (
                indices[np.repeat(block_mask, np.diff(offsets))],
                lengths_to_offsets(np.diff(offsets)[block_mask]),
            )
            for (indices, offsets), block_mask in zip(
                self._blocks, np.split(mask, self._ends)
            )
        ]
        return _Examples(blocks, self._scales)


def _sample_by_influence(influence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a systematic sample proportional to influence, and return its mask and inverse-probability weights."""
    inclusion_probs = np.minimum(influence * HESSIAN_SAMPLE_SIZE / influence.sum(), 1)
    if len(inclusion_probs) <= HESSIAN_SAMPLE_SIZE:
        inclusion_probs[:] = 1
    mask = np.diff(np.rint(np.cumsum(inclusion_probs)), prepend=0) > 0
    return mask, 1 / inclusion_probs[mask]


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = np.sum(rhs**2)
    for _ in range(30):
        product = matvec(direction)
        step_size = error / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_error, error = error, np.sum(residual**2)
        if error <= 1e-2 * initial_error:
            break
        direction = residual + direction * error / prev_error
    return solution
