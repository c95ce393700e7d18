"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.distributed.sizing import repartition_for_size
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.exchanges import ticker_zones
from tickerloom.operators.watchlists import select_bars
from tickerloom.sources.landed import read_table
from tickerloom.workspace import materialize


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provider's raw landed rows, including duplicates."""
    return read_table(spark, data_dir, "price_bars")


def read_market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history of clean bars for all tickers."""
    return clean_bars(landed_rows(spark, data_dir))


def read_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same bars as `read_market_bars`, partitioned by ticker and sized for repeated sorts within a task."""
    landed_df = landed_rows(spark, data_dir)
    return repartition_for_size(clean_bars(landed_df), landed_df.count(), "ticker")


def read_listing_time_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each listed ticker's exchange and time zone."""
    return ticker_zones(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "exchanges"),
    )


def read_watchlist_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each watchlist's clean bars within its period."""
    return select_bars(
        landed_rows(spark, data_dir), read_table(spark, data_dir, "watchlists")
    )


def read_watchlist_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlists' closes, materialized for reuse by operators that also derive a calendar from them."""
    bars_df = read_watchlist_bars(spark, data_dir)
    return materialize(
        bars_df.select("watchlist_id", "ticker", "list_position", "date", "close")
    )
