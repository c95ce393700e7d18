"""Data quality and provider reliability queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.loading import load_repaired
from tickerloom.models.anomalies import score_bars
from tickerloom.operators import calls, deliveries, exchanges, quality
from tickerloom.operators.adjustments import explain_jumps
from tickerloom.operators.indicators import with_returns
from tickerloom.operators.selection import get_latest_day
from tickerloom.plans.inputs import (
    landed_rows,
    read_listing_time_zones,
    read_market_bars,
    read_market_series,
)
from tickerloom.sources.landed import read_table
from tickerloom.workspace import new_temp_path


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, bad prices, zero volumes and date gaps per ticker, with the market-wide total."""
    return quality.with_total_issues(
        quality.validate(read_market_bars(spark, data_dir)).drop("bars", "null_cells")
    )


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bars with a missing value, a non-positive open or close, or zero volume."""
    return quality.find_bad_values(read_market_bars(spark, data_dir))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps of more than five full days between a ticker's consecutive bars."""
    return quality.find_gaps(read_market_bars(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List date ranges to backfill, where a ticker has no bars although its exchange was open."""
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return exchanges.find_missing_days(
        read_market_bars(spark, data_dir),
        read_listing_time_zones(spark, data_dir),
        calendar_df,
    )


def repair_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one usable bar per ticker and trading day, from a valid delivery or forward-filled, and flag repairs."""
    landed_df = landed_rows(spark, data_dir)
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return load_repaired(
        landed_df,
        read_listing_time_zones(spark, data_dir),
        calendar_df,
        output_dir or new_temp_path(spark, "repaired"),
    )


def ticker_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trading days each ticker lags the market, which gap checks between bars cannot detect."""
    landed_df = landed_rows(spark, data_dir)
    calendar_df = read_table(spark, data_dir, "trading_calendar")
    return exchanges.freshness(
        landed_df,
        read_listing_time_zones(spark, data_dir),
        calendar_df,
        get_latest_day(landed_df),
    )


def price_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bars with inconsistent OHLC prices or a stale close (unchanged for five bars)."""
    return quality.find_inconsistencies(read_market_bars(spark, data_dir))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List closes that jump by a factor of 1.4 or more, classified as splits, bad prices or other moves."""
    return explain_jumps(read_market_series(spark, data_dir))


def bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List return and volume outliers that exceed five times their baseline over the previous 30 bars."""
    return quality.find_outliers(with_returns(read_market_series(spark, data_dir)))


def learned_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for every bar from its prices, range and volume."""
    return score_bars(read_market_bars(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bars that the provider redelivered with different values, which deduplication hides."""
    return deliveries.find_revisions(landed_rows(spark, data_dir))


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's landed row count, deduplicated bar count, date range and late arrival count."""
    return deliveries.profile_deliveries(landed_rows(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per month, per year and overall, alongside landed row counts."""
    return deliveries.estimate_distinct_counts(landed_rows(spark, data_dir))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of successful provider calls and the rows they returned."""
    return calls.daily_reliability(
        read_table(spark, data_dir, "fetch_calls"), landed_rows(spark, data_dir)
    )
