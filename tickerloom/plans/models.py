"""Queries that fit statistical and machine learning models to the full market history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.forecasts import forecast_direction, forecast_volatility
from tickerloom.models.garch import fit_garch
from tickerloom.models.market import leading_factor, regress_on_market
from tickerloom.models.profiles import fit_profiles
from tickerloom.models.sectors import predict_sectors
from tickerloom.operators.indicators import enrich, with_returns
from tickerloom.operators.summary import summarize
from tickerloom.plans.inputs import read_market_series
from tickerloom.sources.landed import read_table

# Default start of the holdout period, which forecasts are scored on but never trained on.
TRAINING_CUTOFF = dt.date(2024, 3, 1)


def next_bar_direction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether the next bar is a gain, training before the cutoff and scoring bars from the cutoff on."""
    return forecast_direction(enrich(read_market_series(spark, data_dir)), cutoff)


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast volatility over the next 30 bars, training before the cutoff and scoring bars from the cutoff on."""
    return forecast_volatility(enrich(read_market_series(spark, data_dir)), cutoff)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each ticker with a year of returns, and forecast its next bar's volatility."""
    return fit_garch(with_returns(read_market_series(spark, data_dir)))


def market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's alpha and beta against the market's median return."""
    return regress_on_market(with_returns(read_market_series(spark, data_dir)))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leading common factor in returns and each ticker's factor loading."""
    return leading_factor(with_returns(read_market_series(spark, data_dir)))


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into four groups by their return, volatility, RSI and volume ranks."""
    return fit_profiles(summarize(read_market_series(spark, data_dir)))


def sector_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ticker's sector from correlated tickers, excluding its own label."""
    return predict_sectors(
        with_returns(read_market_series(spark, data_dir)),
        read_table(spark, data_dir, "listings"),
    )
