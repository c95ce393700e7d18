"""Performance and risk queries for tickers, sectors and the market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tickerloom.columns import MOVE_COLUMNS
from tickerloom.functions.numeric import truncated_mean
from tickerloom.operators import exchanges, movers, periods, rankings, risk
from tickerloom.operators.adjustments import adjust_closes, clean_adjusted_closes
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.indicators import enrich, with_returns
from tickerloom.operators.momentum import backtest_momentum
from tickerloom.operators.overview import ticker_overview
from tickerloom.operators.selection import (
    PERIOD_MONTHS,
    explode_by_period,
    get_latest_day,
    filter_trailing_period,
)
from tickerloom.operators.summary import return_sort_order, roll_up_sectors, summarize
from tickerloom.plans.inputs import (
    landed_rows,
    read_listing_time_zones,
    read_market_bars,
    read_market_series,
)
from tickerloom.sinks.clean_store import CleanStore
from tickerloom.sinks.day_archive import DayArchive
from tickerloom.sources.landed import read_table
from tickerloom.workspace import materialize, new_temp_path

# Default benchmark: the fund used as a market proxy.
BENCHMARK = "ZQINDX"


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker's prices, return, volatility, RSI and volume, sorted by descending return."""
    # Materialize first: a global sort samples its input, which would evaluate the window functions twice.
    return materialize(summarize(read_market_series(spark, data_dir))).orderBy(
        *return_sort_order()
    )


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ticker over each of the five trailing periods."""
    landed_df = landed_rows(spark, data_dir)
    as_of = get_latest_day(landed_df)
    longest_period = max(PERIOD_MONTHS, key=PERIOD_MONTHS.get)
    return summarize(
        explode_by_period(
            clean_bars(filter_trailing_period(landed_df, longest_period, as_of)), as_of
        ),
        ["period"],
    )


def archived_month_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the landed rows by day and summarise the latest month, reading only that month's files."""
    archive = DayArchive(spark, output_dir or new_temp_path(spark, "archive")).append(
        landed_rows(spark, data_dir)
    )
    return summarize(clean_bars(archive.read("1mo")))


def stored_bar_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean bars to a bucketed table and join four reports on it without another shuffle."""
    store = CleanStore(spark, output_dir or new_temp_path(spark, "clean")).write(
        read_market_bars(spark, data_dir)
    )
    return ticker_overview(store.read())


def performance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by cumulative return."""
    return rankings.rank_by_return(summarize(read_market_series(spark, data_dir)))


def risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by return per unit of volatility, and assign each a risk quadrant."""
    return rankings.rank_by_risk(summarize(read_market_series(spark, data_dir)))


def rsi_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by their latest RSI, and label them overbought, oversold or neutral."""
    return rankings.rank_by_rsi(summarize(read_market_series(spark, data_dir)))


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by average volume."""
    aggregates = (
        truncated_mean(col("volume")).alias("avg_volume"),
        count("*").alias("trading_days"),
    )
    return rankings.rank_by_volume(
        read_market_bars(spark, data_dir).groupBy("ticker").agg(*aggregates)
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 biggest single-bar moves across all tickers."""
    return movers.biggest_moves(with_returns(read_market_series(spark, data_dir)))


def top_movers_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten biggest single-bar moves, labelled as gains or losses."""
    moves_df = movers.biggest_moves(
        with_returns(read_market_series(spark, data_dir)), keep=movers.MOVERS_REPORTED
    )
    return movers.with_direction(moves_df).select(*MOVE_COLUMNS, "direction", "place")


def adjusted_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 biggest moves after adjusting for splits and dividends and excluding bad prices."""
    moves_df = movers.biggest_moves(
        with_returns(clean_adjusted_closes(read_market_series(spark, data_dir)))
    )
    return moves_df.withColumnRenamed("close", "adjusted_close")


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten biggest moves per UTC day."""
    returns_df = with_returns(read_market_series(spark, data_dir)).dropna(
        subset=["daily_return_percent"]
    )
    daily_df = returns_df.withColumn("utc_day", col("date").cast("date"))
    moves_df = movers.biggest_moves(daily_df, ["utc_day"], movers.MOVERS_REPORTED)
    return movers.with_direction(moves_df).select(
        "utc_day", "place", *MOVE_COLUMNS, "direction"
    )


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's returns and volume by month."""
    return periods.aggregate_by_month(with_returns(read_market_series(spark, data_dir)))


def momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quintile portfolios formed monthly on six-month return and held for the following month."""
    return backtest_momentum(adjust_closes(read_market_series(spark, data_dir)))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ticker performance by exchange, by sector, by both and overall."""
    return roll_up_sectors(
        summarize(read_market_series(spark, data_dir)),
        read_table(spark, data_dir, "listings"),
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers that advanced, declined or triggered a signal per exchange and trading day."""
    return exchanges.breadth(
        enrich(read_market_series(spark, data_dir)),
        read_listing_time_zones(spark, data_dir),
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.compute_max_drawdowns(read_market_bars(spark, data_dir))


def rolling_benchmark_risk(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's rolling 30-bar beta and correlation against a benchmark ticker."""
    return risk.compute_benchmark_exposure(read_market_bars(spark, data_dir), benchmark)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of all daily returns, per month and overall."""
    return risk.compute_return_quantiles(
        with_returns(read_market_series(spark, data_dir))
    )
