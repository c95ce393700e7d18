"""Watchlist queries: bar selection and portfolio-level analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY, OHLCV
from tickerloom.correlation.packing import pack_watchlists
from tickerloom.jobs.sheets import export_combined_prices
from tickerloom.models.risk_parity import equal_risk_weights
from tickerloom.operators.adjustments import adjust_closes
from tickerloom.operators.alignment import align_returns
from tickerloom.operators.risk import compute_historical_risk
from tickerloom.operators.watchlists import (
    compute_coverage,
    compute_equal_weight_index,
    estimate_requested_days,
    select_bars,
)
from tickerloom.plans.inputs import (
    landed_rows,
    read_watchlist_bars,
    read_watchlist_closes,
    read_market_series,
)
from tickerloom.sources.exports import read_ticker_columns
from tickerloom.sources.landed import read_table
from tickerloom.workspace import new_temp_path


def watchlist_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean bars for each watchlist's tickers, filtered to its trailing period."""
    return read_watchlist_bars(spark, data_dir).select(
        "watchlist_id", *BAR_KEY, "list_position", *OHLCV
    )


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each watchlist's tickers loaded, and why the others did not."""
    return compute_coverage(
        landed_rows(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def combined_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot each watchlist's closes and write them as a CSV with one column per ticker."""
    return export_combined_prices(
        read_watchlist_closes(spark, data_dir),
        output_dir or new_temp_path(spark, "prices"),
    ).rows


def sheet_column_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each watchlist's prices and return each ticker's column name, usable in any SQL session."""
    folder = output_dir or new_temp_path(spark, "prices")
    export_combined_prices(read_watchlist_closes(spark, data_dir), folder)
    return read_ticker_columns(spark, f"{folder}/combined_prices", "date")


def aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each watchlist's tickers to a common calendar, forward-fill missing closes, and compute returns."""
    return align_returns(read_watchlist_closes(spark, data_dir))


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight, buy-and-hold index for each watchlist."""
    return compute_equal_weight_index(read_watchlist_bars(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each watchlist's one-day 95 percent historical value at risk and flag the days that breached it."""
    landed = landed_rows(spark, data_dir)
    watchlists = read_table(spark, data_dir, "watchlists")
    bars = select_bars(
        landed, watchlists, adjust_closes(read_market_series(spark, data_dir))
    )
    return compute_historical_risk(bars, row_count=estimate_requested_days(watchlists))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give every ticker in a watchlist an equal risk contribution."""
    return equal_risk_weights(pack_watchlists(read_watchlist_closes(spark, data_dir)))
