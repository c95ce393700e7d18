"""Rankings built from the per-ticker summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, try_divide

from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.functions import labels
from tickerloom.functions.numeric import from_fixed_point, in_millions, to_fixed_point


def rank_by(df: DataFrame, measure: str) -> DataFrame:
    """Add `place`, the rank by descending `measure`, with nulls last and ties broken by ticker."""
    return with_global_row_number(df, [desc_nulls_last(measure), "ticker"])


def risk_columns(
    high_risk_threshold: float = labels.HIGH_RISK_THRESHOLD,
) -> list[Column]:
    """Build the Sharpe proxy (return over volatility, rounded half away from zero) and risk category columns."""
    cumulative_return = col("cumulative_return_percent")
    volatility = col("volatility_30d_percent")
    scaled_ratio = F.round(
        try_divide(
            to_fixed_point(cumulative_return, 2) * 100, to_fixed_point(volatility, 2)
        )
    )
    return [
        from_fixed_point(scaled_ratio, 2).alias("sharpe_proxy"),
        labels.risk_category(cumulative_return, volatility, high_risk_threshold).alias(
            "risk_category"
        ),
    ]


def rank_by_return(summary: DataFrame) -> DataFrame:
    """Rank tickers by cumulative return, highest first."""
    return rank_by(
        summary.drop("avg_daily_return_percent", "avg_volume"),
        "cumulative_return_percent",
    )


def rank_by_risk(
    summary: DataFrame, high_risk_threshold: float = labels.HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Rank tickers by risk-adjusted return, highest first."""
    report_columns = ("ticker", "cumulative_return_percent", "volatility_30d_percent")
    return rank_by(
        summary.select(*report_columns, *risk_columns(high_risk_threshold)),
        "sharpe_proxy",
    )


def rank_by_rsi(
    summary: DataFrame,
    overbought_threshold: float = labels.OVERBOUGHT_THRESHOLD,
    oversold_threshold: float = labels.OVERSOLD_THRESHOLD,
) -> DataFrame:
    """Rank tickers by RSI, from most overbought to most oversold."""
    signal = labels.rsi_signal(
        col("rsi_14"), overbought_threshold, oversold_threshold
    ).alias("rsi_signal")
    return rank_by(
        summary.select("ticker", "rsi_14", "cumulative_return_percent", signal),
        "rsi_14",
    )


def rank_by_volume(summary: DataFrame) -> DataFrame:
    """Rank tickers by average volume, highest first."""
    avg_volume_millions = in_millions(col("avg_volume")).alias("avg_volume_millions")
    return rank_by(
        summary.select("ticker", "avg_volume", "trading_days", avg_volume_millions),
        "avg_volume",
    )
