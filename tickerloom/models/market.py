"""Per-ticker market exposure: regression on the median market return, and loadings on the leading factor."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    least,
    lit,
    max_by,
    stddev,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from tickerloom.distributed.groups import flatten, map_groups
from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.medians import exact_median
from tickerloom.workspace import materialize, task_count

MIN_REGRESSION_BARS = 30
MIN_FACTOR_DAYS = 60

# Caps the basis matrix (days x basis vectors), which is broadcast and collected in each iteration, at 32 MB.
MAX_BASIS_CELLS = 4_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-11


def regress_on_market(
    bars: DataFrame, min_bars: int = MIN_REGRESSION_BARS
) -> DataFrame:
    """Compute each ticker's OLS alpha, beta and R-squared against the median market return per UTC day."""
    day = col("date").cast("date").alias("day")
    ticker_return = col("daily_return_percent").alias("own")
    returns = materialize(bars.select("ticker", day, ticker_return).dropna())
    market_returns = exact_median(returns, ["day"], "own", "market")
    # Detect constant series with min and max, since merging partial variances can give a tiny non-zero value.
    market_varies, ticker_varies = (
        F.min(name) < F.max(name) for name in ("market", "own")
    )
    covariance = covar_pop("own", "market")
    slope = try_divide(covariance, var_pop("market"))
    ols_stats = {
        "alpha": when(ticker_varies, avg("own") - slope * avg("market")).otherwise(
            F.min("own")
        ),
        "beta": when(ticker_varies, slope).otherwise(0.0),
        "r_squared": when(
            ticker_varies,
            least(try_divide(slope * covariance, var_pop("own")), lit(1.0)),
        ),
    }
    estimates = (
        when(market_varies, value).alias(name) for name, value in ols_stats.items()
    )
    return (
        returns.join(broadcast_if_small(market_returns), "day")
        .groupBy("ticker")
        .agg(count("*").alias("observations"), *estimates)
        .filter(col("observations") >= min_bars)
    )


def leading_factor(
    bars: DataFrame, min_days: int = MIN_FACTOR_DAYS, max_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Compute each ticker's loading on the first singular vector of the standardised daily returns.

    There are far more tickers than days, so the vector is computed along the day dimension, whose size
    is bounded by the date range. Each ticker's loading is then its projection onto that vector.
    """
    series = materialize(_standardise_returns(bars, min_days))
    day_counts = (
        series.select(explode("days").alias("day")).groupBy("day").count().toArrow()
    )
    days = np.sort(day_counts["day"].to_numpy())
    eigenvalue, factor = (
        _leading_eigenpair(series, days, max_cells) if len(days) else (1.0, days)
    )
    # The squared z-scores of n values sum to n - 1.
    total_sum_squares = day_counts["count"].to_numpy().sum() - series.count()

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loading = _to_dense_matrix(batch, days) @ factor / np.sqrt(eigenvalue)
            yield batch.select(["ticker", "observations"]).append_column(
                "loading", pa.array(loading)
            )

    loadings = materialize(
        series.mapInArrow(
            compute_loadings, "ticker string, observations bigint, loading double"
        )
    )
    sign = loadings.agg(when(F.sum("loading") < 0, -1.0).otherwise(1.0)).scalar()
    explained_variance_ratio = lit(float(eigenvalue / max(total_sum_squares, 1)))
    return loadings.withColumns(
        {"loading": col("loading") * sign, "explained_share": explained_variance_ratio}
    )


def _standardise_returns(bars: DataFrame, min_days: int) -> DataFrame:
    """Return one row per non-constant ticker, with its `days` and the z-scores of each day's last return in `scores`."""
    daily_returns = (
        bars.filter(col("daily_return_percent").isNotNull())
        .groupBy("ticker", unix_date(col("date").cast("date")).alias("day"))
        .agg(max_by("daily_return_percent", "date").alias("change"))
    )
    series = daily_returns.groupBy("ticker").agg(
        count("*").alias("observations"),
        (F.min("change") < F.max("change")).alias("varies"),
        avg("change").alias("mean"),
        stddev("change").alias("deviation"),
        collect_list(struct("day", "change")).alias("entries"),
    )
    z_scores = transform(
        "entries.change", lambda x: (x - col("mean")) / col("deviation")
    )
    return series.filter(col("varies") & (col("observations") >= min_days)).select(
        "ticker",
        "observations",
        col("entries.day").alias("days"),
        z_scores.alias("scores"),
    )


def _to_dense_matrix(series: pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(series), len(days)))
    row_idx, day_values = flatten(series["days"])
    matrix[row_idx, np.searchsorted(days, day_values)] = flatten(series["scores"])[1]
    return matrix


def _leading_eigenpair(
    series: DataFrame, days: np.ndarray, max_cells: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its eigenvector for the days-by-days Gram matrix of the z-scores.

    Uses subspace iteration with as many basis vectors as `max_cells` allows. For up to about five years of data
    the basis spans the full space, so the first iteration is exact.
    """
    n_vectors = int(np.clip(max_cells // len(days), 1, len(days)))
    product = (
        np.eye(n_vectors)
        if n_vectors == len(days)
        else np.random.default_rng(0).standard_normal((len(days), n_vectors))
    )
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(product)[0]
        product = _multiply_gram_matrix(series, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        coefficients = eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ coefficients - eigenvalue * (basis @ coefficients))
            <= TOLERANCE * eigenvalue
        ):
            return eigenvalue, basis @ coefficients
    raise ArithmeticError(
        f"The leading factor did not settle in {MAX_ITERATIONS} passes"
    )


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the days-by-days Gram matrix by `basis`, computing a partial product per partition and summing by day."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            matrix = _to_dense_matrix(batch, days)
            product += matrix.T @ (matrix @ broadcast_basis.value)
        yield pa.record_batch({"day": days, "row": list(product)})

    def sum_partials(rows: pa.RecordBatch) -> dict:
        return {
            "day": rows["day"][:1],
            "row": [flatten(rows["row"])[1].reshape(len(rows), -1).sum(axis=0)],
        }

    schema = "day int, row array<double>"
    partials = series.coalesce(task_count(series.sparkSession)).mapInArrow(
        compute_partial_product, schema
    )
    rows = (
        map_groups(partials, ["day"], [], sum_partials, schema).toArrow().sort_by("day")
    )
    broadcast_basis.unpersist()
    return flatten(rows["row"].combine_chunks())[1].reshape(basis.shape)
