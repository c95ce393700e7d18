"""Trend and momentum signals on enriched bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tickerloom.columns import BAR_KEY
from tickerloom.distributed.medians import exact_median
from tickerloom.functions import labels
from tickerloom.functions.numeric import percent_change
from tickerloom.operators.quality import issue_counts, with_gap_days
from tickerloom.operators.rankings import risk_columns
from tickerloom.operators.series import Series
from tickerloom.operators.summary import summarize_enriched
from tickerloom.operators.watchlists import explode_tickers
from tickerloom.workspace import materialize

TREND_BARS_SHOWN = 30
HORIZONS = (1, 7, 30)

TREND_COLUMNS = (*BAR_KEY, "close", "ma_7", "ma_30")
BOARD_COLUMNS = (*BAR_KEY, "close", "daily_return_percent", "ma_7", "ma_30", "rsi_14")


def _trend_signal() -> Column:
    return labels.trend_signal(col("ma_7"), col("ma_30"))


def _with_rsi_zone(enriched_df: DataFrame) -> DataFrame:
    """Add the RSI `zone` and an `enters_zone` flag, set when the previous bar was not in that zone."""
    zone = col("zone")
    zoned_df = enriched_df.withColumn("zone", labels.rsi_zone(col("rsi_14")))
    return zoned_df.withColumn(
        "enters_zone", zone.isNotNull() & ~zone.eqNullSafe(Series().previous(zone))
    )


def drop_warm_up(enriched_df: DataFrame) -> DataFrame:
    """Drop bars where either moving average is null."""
    return enriched_df.dropna(subset=["ma_7", "ma_30"])


def get_latest_trends(
    enriched_df: DataFrame, bars: int = TREND_BARS_SHOWN
) -> DataFrame:
    """Return trend signals for each ticker's latest bars that have both moving averages, newest first."""
    ranked_df = drop_warm_up(enriched_df).withColumn("_age", Series().bars_after())
    recent_df = ranked_df.filter(col("_age") < bars).select(
        *TREND_COLUMNS, _trend_signal().alias("trend_signal")
    )
    return recent_df.sortWithinPartitions("ticker", desc("date"))


def find_crossovers(enriched_df: DataFrame) -> DataFrame:
    """Return bars whose trend signal differs from that of the previous labelled bar."""
    labelled_df = drop_warm_up(enriched_df).select(
        *TREND_COLUMNS,
        Series().previous(_trend_signal()).alias("previous_signal"),
        _trend_signal().alias("trend_signal"),
    )
    return labelled_df.filter(col("trend_signal") != col("previous_signal"))


def find_zone_entries(enriched_df: DataFrame) -> DataFrame:
    """Return bars where a ticker enters the overbought or oversold RSI zone."""
    return (
        _with_rsi_zone(enriched_df)
        .filter("enters_zone")
        .select(*BAR_KEY, "zone", "rsi_14", "close")
    )


def find_zone_episodes(enriched_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive bars in the same RSI zone."""
    series = Series()
    flagged_df = _with_rsi_zone(enriched_df).withColumns(
        {
            "start_date": F.max(when(col("enters_zone"), col("date"))).over(
                series.so_far
            ),
            "is_last": series.following("date").isNull(),
        }
    )
    extreme_rsi = when(col("zone") == "overbought", F.max("rsi_14")).otherwise(
        F.min("rsi_14")
    )
    return (
        flagged_df.filter(col("zone").isNotNull())
        .groupBy("ticker", "start_date", "zone")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            extreme_rsi.alias("extreme_rsi"),
            bool_or("is_last").alias("ongoing"),
        )
        .select(
            "ticker", "start_date", "end_date", "zone", "bars", "extreme_rsi", "ongoing"
        )
    )


def build_signal_board(enriched_df: DataFrame) -> DataFrame:
    """Return each ticker's latest bar with its RSI and trend signals."""
    latest_df = enriched_df.withColumn("_next", Series().following("date")).filter(
        col("_next").isNull()
    )
    rsi_signal = labels.rsi_signal(col("rsi_14"))
    return latest_df.select(
        *BOARD_COLUMNS,
        rsi_signal.alias("rsi_signal"),
        _trend_signal().alias("trend_signal"),
    )


def compute_signal_outcomes(
    enriched_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute forward return statistics per signal and horizon (in bars), with 'any_bar' as the baseline."""
    series = Series()
    close = when(col("close") > 0, col("close"))
    crossover_signal = when(
        _trend_signal() != series.last_known(_trend_signal()), _trend_signal()
    )
    forward_returns = [
        percent_change(series.following(close, horizon), close) for horizon in horizons
    ]
    bars_df = materialize(
        _with_rsi_zone(enriched_df).select(
            crossover_signal.alias("turned"),
            when(col("enters_zone"), col("zone")).alias("entered"),
            array(*forward_returns).alias("forward"),
        )
    )
    signal_conditions = {
        "bullish_cross": col("turned") == labels.BULLISH,
        "bearish_cross": col("turned") == labels.BEARISH,
        "overbought": col("entered") == "overbought",
        "oversold": col("entered") == "oversold",
        "any_bar": lit(True),
    }
    group_keys = ["signal_name", "horizon"]
    triggered_signals = array(
        *(when(condition, name) for name, condition in signal_conditions.items())
    )
    returns_by_horizon = arrays_zip(lit(list(horizons)), "forward")
    events_df = bars_df.select(
        explode(triggered_signals).alias("signal_name"), "forward"
    ).dropna()
    events_df = events_df.select(
        "signal_name", inline(returns_by_horizon).alias("horizon", "change")
    ).dropna()
    stats_df = events_df.groupBy(*group_keys).agg(
        count("*").alias("event_count"),
        avg((col("change") > 0).cast("double")).alias("gain_share"),
        avg("change").alias("mean_return_percent"),
    )
    signal_names_df = enriched_df.sparkSession.range(1).select(
        explode(lit(list(signal_conditions))).alias("signal_name")
    )
    return (
        signal_names_df.withColumn("horizon", explode(lit(list(horizons))))
        .join(stats_df, group_keys, "left")
        .join(
            exact_median(events_df, group_keys, "change", "median_return_percent"),
            group_keys,
            "left",
        )
        .fillna(0, ["event_count"])
    )


def build_screener(
    enriched_df: DataFrame, listings_df: DataFrame, watchlists_df: DataFrame
) -> DataFrame:
    """Compute return, risk, signals, liquidity, data quality and watchlist count per ticker in one pass over the bars."""
    labelled_date = when(_trend_signal().isNotNull(), col("date"))
    extra_aggregates = [
        F.max("date").alias("last_date"),
        *(
            max_by(ma_column, labelled_date).alias(ma_column)
            for ma_column in ("ma_7", "ma_30")
        ),
        *issue_counts(),
    ]
    watchlist_counts_df = (
        explode_tickers(watchlists_df)
        .groupBy("ticker")
        .agg(count("*").alias("watchlist_count"))
    )
    return (
        summarize_enriched(with_gap_days(enriched_df), extra=extra_aggregates)
        .join(listings_df, "ticker", "left")
        .join(watchlist_counts_df, "ticker", "left")
        .select(
            "ticker",
            "sector",
            "last_date",
            "cumulative_return_percent",
            *risk_columns(),
            labels.rsi_signal(col("rsi_14")).alias("rsi_signal"),
            _trend_signal().alias("trend_signal"),
            "avg_volume",
            "issues",
            zeroifnull("watchlist_count").alias("watchlist_count"),
        )
    )
