"""Queries for per-bar technical indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY, ENRICHED_COLUMNS
from tickerloom.operators import signals
from tickerloom.operators.adjustments import adjust_closes
from tickerloom.operators.backtests import backtest
from tickerloom.operators.indicators import enrich, with_returns
from tickerloom.operators.periods import resample
from tickerloom.operators.smoothing import compute_smoothed_indicators
from tickerloom.plans.inputs import read_market_bars, read_market_series
from tickerloom.sources.landed import read_table


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add daily and cumulative returns, two moving averages, volatility, RSI and range to every bar."""
    return enrich(read_market_series(spark, data_dir)).select(*ENRICHED_COLUMNS)


def unfilled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and compounded returns without forward-filling missing closes."""
    return with_returns(
        read_market_series(spark, data_dir).select(*BAR_KEY, "close"), fill=False
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI, as used by charting tools."""
    return compute_smoothed_indicators(read_market_bars(spark, data_dir))


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for splits and dividends so that these do not appear as price moves."""
    adjusted_df = adjust_closes(read_market_series(spark, data_dir))
    return adjusted_df.select(
        *BAR_KEY, "close", "split_factor", "dividend_factor", "adjusted_close"
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars, with the return for each period."""
    return resample(read_market_bars(spark, data_dir))


def ma_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker's latest 30 bars as bullish or bearish based on its two moving averages."""
    return signals.get_latest_trends(enrich_bars(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bars where the short moving average crosses, touches or separates from the long one."""
    return signals.find_crossovers(enrich_bars(spark, data_dir))


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List runs of consecutive bars in which a ticker stayed overbought or oversold."""
    return signals.find_zone_episodes(enrich_bars(spark, data_dir))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 1-, 7- and 30-bar forward returns for each signal type with the baseline of all bars."""
    return signals.compute_signal_outcomes(enrich_bars(spark, data_dir))


def signal_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's return, risk, signals, liquidity, data quality and watchlist count in one row."""
    listings_df, watchlists_df = (
        read_table(spark, data_dir, name) for name in ("listings", "watchlists")
    )
    return signals.build_screener(
        enrich_bars(spark, data_dir), listings_df, watchlists_df
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker's trend and RSI signals against buy-and-hold."""
    return backtest(enrich_bars(spark, data_dir))
