"""Streaming jobs, backfilled from a data directory in several micro-batches and across a restart."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.columns import BAR_KEY
from tickerloom.jobs.incremental import TRACKED_COLUMNS
from tickerloom.sources.landed import read_table
from tickerloom.streaming import feed, provider
from tickerloom.streaming.replay import replay


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into a bar table incrementally, counting the messages per bar."""
    return replay(spark, data_dir, feed.MessageLoader)


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each ticker's latest price and signals from the feed."""
    return replay(spark, data_dir, feed.SignalBoard)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each watchlist when one of its tickers becomes overbought or oversold on the feed."""
    return replay(
        spark,
        data_dir,
        feed.WatchlistAlerts,
        watchlists=read_table(spark, data_dir, "watchlists"),
    )


def stream_enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators incrementally as rows land, and recompute them for late-arriving bars."""
    return replay(spark, data_dir, provider.EnrichedBars).select(
        *BAR_KEY, *TRACKED_COLUMNS
    )


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows and data quality issues per hour."""
    return replay(spark, data_dir, provider.HourlyQuality)


def stream_fetch_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join successful fetches to the rows that land within an hour to detect overdue deliveries."""
    return replay(spark, data_dir, provider.DeliveryMonitor)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ticker's failed fetches into bursts, using a 30-minute inactivity gap."""
    return replay(spark, data_dir, provider.FailureBursts).drop("last_fetch_id")
