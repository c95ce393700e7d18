"""Forecasting models trained on all tickers before a cutoff date and scored on bars on or after it.

To avoid leakage, features are backward-looking and training only uses examples whose outcome was known
before the cutoff. Features are bounded or log-scaled, because a price that is off by a factor of 100
would otherwise dominate the fit.
"""

import datetime as dt
import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    signum,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.columns import BAR_KEY
from tickerloom.functions.labels import direction
from tickerloom.functions.numeric import finite, percent_change
from tickerloom.operators.indicators import BARS_PER_YEAR, VOLATILITY_LENGTH
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize

# A daily move above this percentage is more likely a split or a bad price than a predictive signal.
MAX_TYPICAL_MOVE = 15.0
RIDGE = 1e-4
MAX_LOG_FORECAST = 700.0


def forecast_direction(enriched: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict the probability that a ticker's next bar is a gain, using logistic regression."""
    series = Series()
    daily_return = col("daily_return_percent")
    daily_volatility = col("volatility_30d_percent") / math.sqrt(BARS_PER_YEAR)
    features = {
        "last_move": tanh(try_divide(daily_return, 2 * daily_volatility)),
        "last_sign": signum(daily_return),
        "move_before": tanh(
            try_divide(series.previous(daily_return), 2 * daily_volatility)
        ),
        "trend": tanh(
            try_divide(percent_change(col("ma_7"), col("ma_30")), 4 * daily_volatility)
        ),
        "momentum": col("rsi_14") / 50 - 1,
        "gain_share_so_far": avg((daily_return > 0).cast("double")).over(series.so_far),
    }
    required_cols = [
        "daily_return_percent",
        "ma_7",
        "ma_30",
        "volatility_30d_percent",
        "rsi_14",
    ]
    training, scoring = _build_examples(
        enriched, features, required_cols, "daily_return_percent", 1, cutoff
    )
    training = training.withColumn("label", (col("outcome") > 0).cast("double"))
    positive_rate = training.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        probability = lit(0.5 if positive_rate is None else positive_rate)
    else:
        # Avoid `model.transform`: it serializes the session, which fails in Spark 4.1 after an observed write.
        model = LogisticRegression(regParam=RIDGE, maxIter=30, tol=1e-5).fit(training)
        weights = model.coefficients.toArray().tolist()
        scoring = scoring.withColumn("features", vector_to_array(col("features")))
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    return scoring.select(
        *BAR_KEY,
        direction(col("outcome")).alias("actual"),
        probability.alias("gain_probability"),
        direction(probability - 0.5).alias("predicted"),
    )


def forecast_volatility(enriched: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict a ticker's volatility over its next 30 bars, using ridge regression on a log scale."""
    series = Series()
    daily_return = col("daily_return_percent")
    target = "volatility_30d_percent"
    volatility_proxy = when(
        F.abs(daily_return) <= MAX_TYPICAL_MOVE, F.abs(daily_return)
    ) * math.sqrt(BARS_PER_YEAR)
    features = {
        "current": log1p(target),
        "last_week": log1p(series.total(zeroifnull(volatility_proxy), 5) / 5),
        "last_month": log1p(
            series.total(zeroifnull(volatility_proxy), VOLATILITY_LENGTH)
            / VOLATILITY_LENGTH
        ),
        "long_run": log1p(avg(volatility_proxy).over(series.so_far)),
        "long_run_with_jumps": avg(log1p(target)).over(series.so_far),
    }
    training, scoring = _build_examples(
        enriched, features, [target], target, VOLATILITY_LENGTH, cutoff
    )
    training = training.withColumn(
        "label", finite(log1p("outcome") - log1p(target))
    ).dropna(subset="label")
    forecast = col(target)
    if not training.isEmpty():
        scoring = (
            LinearRegression(regParam=RIDGE, solver="normal")
            .fit(training)
            .transform(scoring)
        )
        log_forecast = least(log1p(target) + col("prediction"), lit(MAX_LOG_FORECAST))
        forecast = greatest(expm1(log_forecast), lit(0.0))
    return scoring.select(
        *BAR_KEY,
        col(target).alias("current_volatility"),
        col("outcome").alias("actual_volatility"),
        forecast.alias("forecast_volatility"),
    )


def _build_examples(
    enriched: DataFrame,
    features: Mapping[str, Column],
    required_cols: list[str],
    target: str,
    horizon: int,
    cutoff: dt.date,
) -> tuple[DataFrame, DataFrame]:
    """Build the training and scoring sets, where `outcome` is the value of `target` after `horizon` bars."""
    series = Series()
    features_df = enriched.withColumns(
        {
            **features,
            "outcome": series.following(target, horizon),
            "known_at": series.following("date", horizon),
        }
    )
    feature_array = array(
        *(coalesce(finite(col(name)), lit(0.0)) for name in features)
    ).alias("features")
    examples = features_df.dropna(subset=[*required_cols, "outcome"]).select(
        *BAR_KEY, target, "outcome", "known_at", feature_array
    )
    examples = materialize(examples).withColumn(
        "features", array_to_vector(col("features"))
    )
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    return examples.filter(col("known_at") < cutoff_ts), examples.filter(
        col("date") >= cutoff_ts
    )
