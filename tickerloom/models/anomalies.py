"""Anomaly detection for data errors that pass rule-based validation, such as a price off by a factor of 100.

Each bar has a few scale-invariant features, standardised by its ticker's median and spread. The feature
covariance is estimated from inlier bars across the whole market, and a bar's score is its Mahalanobis
distance under that model. The anomaly threshold is estimated from those scores. Scoring looks ahead to
the next bar, so use it for audits, not for trading.
"""

import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asinh,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tickerloom.columns import BAR_KEY, PRICE_COLUMNS
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize

# Interdecile range of a normal distribution, in standard deviations.
INTERDECILE_SIGMAS = 2.563

# Lower bound (0.1%) on the spread used to standardise near-constant tickers.
MIN_SPREAD = 1e-3

# Bars with any absolute robust z-score above this limit are excluded from the fit.
INLIER_LIMIT = 6.0
RIDGE = 0.01

# Anomaly threshold in standard deviations above the median, under a log-normal fit to the scores.
FLAG_DEVIATIONS = 5.0

# Absolute z-score assigned to a feature whose inputs are invalid.
IMPOSSIBLE_SCORE = 1000.0


def score_bars(bars: DataFrame, flag_deviations: float = FLAG_DEVIATIONS) -> DataFrame:
    """Compute `anomaly_score`, `is_anomaly` and `main_trait` (the most extreme feature) for each cleaned bar.

    A feature that is undefined because of a missing value is treated as normal. One that is undefined because of
    a non-positive price, a negative volume or a high below the low is treated as an extreme outlier.
    """
    z_scores = materialize(_standardise_features(bars))
    features = [name for name in z_scores.columns if name not in BAR_KEY]
    inliers = z_scores.filter(greatest(*map(F.abs, features)) <= INLIER_LIMIT)
    index_pairs = list(combinations_with_replacement(range(len(features)), 2))
    moments = inliers.agg(
        *(zeroifnull(avg(col(features[i]) * col(features[j]))) for i, j in index_pairs)
    )
    covariance = np.zeros((len(features), len(features)))
    for (i, j), moment in zip(index_pairs, moments.first()):
        covariance[i, j] = covariance[j, i] = moment

    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + RIDGE * np.eye(len(features)))
    )
    whitened = (
        reduce(add, (weight * col(name) for weight, name in zip(row, features)))
        for row in whitening.tolist()
    )
    magnitudes = (
        struct(F.abs(name).alias("size"), lit(name).alias("trait")) for name in features
    )
    scored = z_scores.withColumn(
        "anomaly_score", sqrt(reduce(add, (x * x for x in whitened)))
    )
    return scored.select(
        *BAR_KEY,
        "anomaly_score",
        (col("anomaly_score") > _estimate_threshold(scored, flag_deviations)).alias(
            "is_anomaly"
        ),
        greatest(*magnitudes)["trait"].alias("main_trait"),
    )


def _estimate_threshold(scored: DataFrame, deviations: float) -> float:
    """Extrapolate the threshold from the median and 90th percentile log scores, which are robust to rare outliers."""
    in_range = scored.filter(
        col("anomaly_score").between(MIN_SPREAD, IMPOSSIBLE_SCORE / 10)
    )
    # Rounding log scores to two decimals leaves about 1,000 distinct values, so exact percentiles are cheap.
    percentiles = percentile(F.round(log("anomaly_score"), 2), [0.5, 0.9])
    median, p90 = in_range.agg(percentiles).first()[0] or (0, 0)
    threshold = math.exp(
        median + deviations * (p90 - median) / (INTERDECILE_SIGMAS / 2)
    )
    return min(max(threshold, INLIER_LIMIT), IMPOSSIBLE_SCORE / 10)


def _standardise_features(bars: DataFrame) -> DataFrame:
    series = Series()
    # Adjust log prices to the original share basis so that recorded splits do not appear as price moves.
    log_split_factor = zeroifnull(F.sum(log("stock_splits")).over(series.so_far))
    open_, high, low, close = map(col, PRICE_COLUMNS)
    invalid_conditions = {
        "body": least(open_, close) <= 0,
        "range": (least(high, low) <= 0) | (high < low),
        "activity": col("volume") < 0,
    }
    invalid_features = array(
        *(when(condition, name) for name, condition in invalid_conditions.items())
    )
    adjusted = bars.withColumns(
        {"splits": log_split_factor, "faults": invalid_features}
    )
    adjusted = adjusted.withColumns(
        {name: log(name) + col("splits") for name in PRICE_COLUMNS}
    )
    prev_close = series.previous(close)
    next_close = series.following(close)
    features = {
        "spike": _distance_outside_range(close, prev_close, next_close),
        # Compare against the previous two closes so that one bad close does not also flag the next bar.
        "gap": _distance_outside_range(open_, prev_close, series.previous(close, 2)),
        "body": close - open_,
        "upper_wick": high - greatest(open_, close),
        "lower_wick": least(open_, close) - low,
        # asinh behaves like a logarithm for typical ranges but preserves the sign.
        "range": asinh((high - low) / MIN_SPREAD),
        "activity": log("volume"),
    }
    features_df = adjusted.select(
        *BAR_KEY, "faults", *(value.alias(name) for name, value in features.items())
    )
    deciles = {
        f"{name}_deciles": percentile_approx(name, [0.1, 0.5, 0.9]).over(series.whole)
        for name in features
    }

    def standardise(name: str) -> Column:
        p10, median, p90 = (col(f"{name}_deciles")[index] for index in range(3))
        spread = greatest((p90 - p10) / INTERDECILE_SIGMAS, lit(MIN_SPREAD))
        invalid_score = when(array_contains("faults", name), -IMPOSSIBLE_SCORE)
        return coalesce(invalid_score, (col(name) - median) / spread, lit(0.0)).alias(
            name
        )

    return features_df.withColumns(deciles).select(
        *BAR_KEY, *map(standardise, features)
    )


def _distance_outside_range(value: Column, bound_a: Column, bound_b: Column) -> Column:
    """Return the signed distance of `value` outside the range between two bounds, or null if any input is null."""
    clamped = least(
        greatest(value, least(bound_a, bound_b)), greatest(bound_a, bound_b)
    )
    return when((bound_a + bound_b).isNotNull(), value - clamped)
