"""Report labels for indicator values."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Thresholds: the RSI bands, and the minimum annualised volatility (in percent) classified as high risk.
OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30
HIGH_RISK_THRESHOLD = 20

# Downstream report consumers match on these exact strings.
LOW_RISK_HIGH_RETURN = "Low Risk / High Return"
HIGH_RISK_HIGH_RETURN = "High Risk / High Return"
LOW_RISK_LOW_RETURN = "Low Risk / Low Return"
HIGH_RISK_LOW_RETURN = "High Risk / Low Return"
OVERBOUGHT = "Overbought - Possible Sell Signal"
OVERSOLD = "Oversold - Possible Buy Signal"
BULLISH = "Bullish (MA7 > MA30)"
BEARISH = "Bearish (MA7 < MA30)"
NEUTRAL = "Neutral"
GAIN = "Gain"
LOSS = "Loss"


def risk_category(
    period_return: Column,
    volatility: Column,
    high_risk_threshold: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Assign a risk/return quadrant. If either metric is null, default to high risk and low return."""
    is_low_risk = volatility < high_risk_threshold
    return (
        when(period_return.isNull() | volatility.isNull(), HIGH_RISK_LOW_RETURN)
        .when(
            period_return > 0,
            when(is_low_risk, LOW_RISK_HIGH_RETURN).otherwise(HIGH_RISK_HIGH_RETURN),
        )
        .otherwise(
            when(is_low_risk, LOW_RISK_LOW_RETURN).otherwise(HIGH_RISK_LOW_RETURN)
        )
    )


def rsi_zone(
    rsi: Column, above: float = OVERBOUGHT_THRESHOLD, below: float = OVERSOLD_THRESHOLD
) -> Column:
    """Return 'overbought' or 'oversold' if the RSI is strictly outside the bands, otherwise null."""
    return when(rsi > above, "overbought").when(rsi < below, "oversold")


def rsi_signal(
    rsi: Column, above: float = OVERBOUGHT_THRESHOLD, below: float = OVERSOLD_THRESHOLD
) -> Column:
    """Map the RSI zone to a trading signal. A null RSI is neutral."""
    zone = rsi_zone(rsi, above, below)
    return (
        when(zone == "overbought", OVERBOUGHT)
        .when(zone == "oversold", OVERSOLD)
        .otherwise(NEUTRAL)
    )


def trend_signal(short_ma: Column, long_ma: Column) -> Column:
    """Label the trend by comparing the short and long moving averages; null if either is null."""
    return (
        when(short_ma > long_ma, BULLISH)
        .when(short_ma < long_ma, BEARISH)
        .when(short_ma == long_ma, NEUTRAL)
    )


def direction(change: Column) -> Column:
    """Label a positive change as a gain and anything else, including zero and null, as a loss."""
    return when(change > 0, GAIN).otherwise(LOSS)
