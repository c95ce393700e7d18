"""Risk parity weights, under which every member of a watchlist contributes equally to portfolio risk.

A stake is a member's weight scaled by its standard deviation. Given the portfolio's return series, the equal risk
condition determines each stake independently as the root of a quadratic. The solver therefore optimizes only that
series, whose length is bounded by the calendar, and never builds a covariance matrix. The fixed point is the
minimum of a strictly convex function (the dual of Spinu's, 2013).

Each watchlist is partitioned into blocks. Each block is first solved as if all other blocks were identical to it,
and the mean of these solutions is the initial guess. Each iteration evaluates the trial series per block and sums
the contributions to take one solver step. All watchlists iterate together, and each drops out once it converges.
A single-block watchlist converges in the first iteration.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.correlation.pearson import standardize, unpack_returns
from tickerloom.distributed.joins import salted_join
from tickerloom.workspace import materialize, task_count

MIN_DATES = 30

# Shrink off-diagonal covariances by this factor to guarantee a unique solution.
SHRINKAGE = 0.9

# Converge on a small gradient or an even smaller step, since rounding error in the gradient grows with member count.
GRADIENT_TOLERANCE = 1e-11
STEP_TOLERANCE = 1e-13
MAX_STEPS = 2000
HISTORY_SIZE = 20

BLOCK_KEY = ("watchlist_id", "block")
SERIES_TYPE = "array<double>"
SEARCH_SCHEMA = (
    f"trial {SERIES_TYPE}, portfolio {SERIES_TYPE}, gradient {SERIES_TYPE}, steps array<{SERIES_TYPE}>, changes array<{SERIES_TYPE}>, "
    "settled boolean"
)


class _BlockMembers:
    """The unpacked return series of one block, excluding members with constant returns."""

    def __init__(self, block: pa.ListScalar):
        series = pa.RecordBatch.from_struct_array(block.values)
        returns = unpack_returns(series).values[:, 1:]
        non_constant = np.flatnonzero(returns.min(axis=1) < returns.max(axis=1))
        self.tickers = series["ticker"].take(non_constant).to_pylist()
        self.deviations = returns[non_constant].std(axis=1, ddof=1)
        self.shapes = np.sqrt(SHRINKAGE) * standardize(returns[non_constant])

    def stakes(self, portfolio: np.ndarray) -> np.ndarray:
        exposure = self.shapes @ portfolio
        return 2 / (exposure + np.sqrt(exposure**2 + 4 * (1 - SHRINKAGE)))

    def contribution(self, portfolio: np.ndarray) -> np.ndarray:
        return self.stakes(portfolio) @ self.shapes


@dataclass
class _Search:
    """L-BFGS state for the fixed-point search. The gradient is the trial series minus the members' contribution."""

    trial: np.ndarray
    portfolio: np.ndarray | None = None
    gradient: np.ndarray | None = None
    steps: list[np.ndarray] = field(default_factory=list)
    changes: list[np.ndarray] = field(default_factory=list)
    settled: bool = False

    @classmethod
    def of(cls, stored: pa.StructScalar) -> "_Search":
        series = (
            _series_to_numpy(stored[name])
            for name in ("trial", "portfolio", "gradient")
        )
        return cls(
            *series,
            *([*map(_series_to_numpy, stored[name])] for name in ("steps", "changes")),
        )

    def advance(self, contribution: np.ndarray) -> None:
        """Given the members' total contribution at `trial`, choose the next trial or mark the search as converged."""
        gradient = self.trial - contribution
        scale = 1 + np.linalg.norm(self.trial)
        step = None if self.portfolio is None else self.trial - self.portfolio
        # The objective is convex, so the directional derivative at the end of a step detects an overshoot.
        if (
            step is not None
            and gradient @ step > -0.5 * (slope := self.gradient @ step) > 0
        ):
            step = step * np.clip(slope / (slope - gradient @ step), 0.1, 0.5)
        else:
            if step is not None and step @ (gradient - self.gradient) > 0:
                self.steps = [*self.steps, step][-HISTORY_SIZE:]
                self.changes = [*self.changes, gradient - self.gradient][-HISTORY_SIZE:]
            self.portfolio, self.gradient = self.trial, gradient
            step = -self._inverse_curvature_times(gradient)
        relative_norms = np.linalg.norm([gradient, step], axis=1) / scale
        self.settled = not (
            relative_norms[0] > GRADIENT_TOLERANCE
            and relative_norms[1] > STEP_TOLERANCE
        )
        if not self.settled:
            self.trial = self.portfolio + step

    def _inverse_curvature_times(self, vector: np.ndarray) -> np.ndarray:
        history = list(zip(self.steps, self.changes))
        alphas = []
        for step, grad_diff in reversed(history):
            alphas.append((step @ vector) / (step @ grad_diff))
            vector = vector - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            vector = vector * ((step @ grad_diff) / (grad_diff @ grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            vector = vector + (alpha - (grad_diff @ vector) / (step @ grad_diff)) * step
        return vector


def equal_risk_weights(series: DataFrame) -> DataFrame:
    """Compute risk parity weights and portfolio risk from packed watchlist series."""
    members = sort_array(
        collect_list(struct("ticker", "length", "positions", "closes"))
    ).alias("members")
    partitioned = series.where(col("length") > MIN_DATES).repartition(
        task_count(series.sparkSession), *BLOCK_KEY
    )
    blocks = materialize(
        partitioned.groupBy(*BLOCK_KEY).agg(members, F.max("blocks").alias("blocks"))
    )

    guesses = blocks.withColumn(
        "answer", _rowwise_arrow_udf(_initial_guess, SERIES_TYPE)("members", "blocks")
    )
    init_search_udf = _rowwise_arrow_udf(
        lambda answers: asdict(_Search(_sum_block_results(answers) / len(answers))),
        SEARCH_SCHEMA,
    )
    searches = materialize(
        _collect_block_results(guesses).select(
            "watchlist_id", init_search_udf("answers").alias("search")
        )
    )
    contribution_udf = _rowwise_arrow_udf(
        lambda block, trial: _BlockMembers(block).contribution(_series_to_numpy(trial)),
        SERIES_TYPE,
    )
    converged = []
    for _ in range(MAX_STEPS):
        trials = blocks.join(
            searches.select("watchlist_id", "search.trial"), "watchlist_id"
        )
        evaluated = searches.join(
            _collect_block_results(
                trials.withColumn("answer", contribution_udf("members", "trial"))
            ),
            "watchlist_id",
        )
        next_state = _rowwise_arrow_udf(_advance_search, SEARCH_SCHEMA)(
            "search", "answers"
        ).alias("search")
        searches = materialize(evaluated.select("watchlist_id", next_state))
        converged.append(
            searches.where("search.settled").select("watchlist_id", "search.trial")
        )
        searches = searches.where("NOT search.settled")
        if searches.isEmpty():
            return _normalize_weights(
                blocks.join(reduce(DataFrame.union, converged), "watchlist_id")
            )
    raise ArithmeticError(f"The weights did not settle in {MAX_STEPS} steps")


def _initial_guess(block: pa.ListScalar, blocks: pa.Scalar) -> np.ndarray:
    members = _BlockMembers(block)
    search = _Search(np.zeros(members.shapes.shape[1]))
    for _ in range(MAX_STEPS):
        search.advance(blocks.as_py() * members.contribution(search.trial))
        if search.settled:
            break
    return search.trial


def _advance_search(stored: pa.StructScalar, answers: pa.ListScalar) -> dict:
    search = _Search.of(stored)
    search.advance(_sum_block_results(answers))
    return asdict(search)


def _collect_block_results(blocks: DataFrame) -> DataFrame:
    """Collect each watchlist's per-block result series into `answers`, ordered by block."""
    sorted_results = sort_array(collect_list(struct("block", "answer")))
    return blocks.groupBy("watchlist_id").agg(sorted_results["answer"].alias("answers"))


def _normalize_weights(solved: DataFrame) -> DataFrame:
    def compute_raw_weights(
        block: pa.ListScalar, portfolio: pa.ListScalar
    ) -> list[tuple[str, float]]:
        members = _BlockMembers(block)
        return list(
            zip(
                members.tickers,
                members.stakes(_series_to_numpy(portfolio)) / members.deviations,
            )
        )

    block_weights = _rowwise_arrow_udf(
        compute_raw_weights, "array<struct<ticker: string, amount: double>>"
    )("members", "trial")
    raw_weights = materialize(solved.select("watchlist_id", inline(block_weights)))
    totals = raw_weights.groupBy("watchlist_id").agg(
        count("*").alias("count"), F.sum("amount").alias("total")
    )
    # Before the weights are normalized to sum to 1, each member contributes a variance of exactly 1.
    return salted_join(
        raw_weights, totals, "watchlist_id", spread_by="ticker"
    ).selectExpr(
        "watchlist_id",
        "ticker",
        "amount / total AS weight",
        "sqrt(count) / total AS portfolio_risk",
    )


def _rowwise_arrow_udf(function: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a per-row function as an Arrow UDF, for rows that each hold a whole block or search state."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*columns)], arrow_type)

    return arrow_udf(apply_to_batch, return_type)


def _series_to_numpy(values: pa.ListScalar) -> np.ndarray | None:
    return values.values.to_numpy() if values.is_valid else None


def _sum_block_results(answers: pa.ListScalar) -> np.ndarray:
    return sum(map(_series_to_numpy, answers))
