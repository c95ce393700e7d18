"""Returns, moving averages, volatility and RSI for every bar."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    first,
    product,
    sqrt,
    try_divide,
    when,
)

from tickerloom.functions.numeric import (
    from_fixed_point,
    percent_change,
    round_half_even,
    to_fixed_point,
)
from tickerloom.operators.series import Series

# Indicator window lengths in bars, and the number of bars in a trading year.
AVERAGE_LENGTHS = (7, 30)
VOLATILITY_LENGTH = 30
RSI_LENGTH = 14
BARS_PER_YEAR = 252

RETURN_DIGITS = 4

# Sums a column over the last N bars, returning null if any value is missing. The formulas below take this as
# a parameter so they work both as window expressions on every bar and as aggregates for the last bar only.
RollingSum = Callable[[Column, int], Column]


def moving_average(rolling_sum: RollingSum, close: Column, length: int) -> Column:
    """Return the simple moving average of the last `length` closes."""
    return round_half_even(rolling_sum(close, length) / length, 2)


def covariance(
    rolling_sum: RollingSum, returns: Column, other_returns: Column, length: int
) -> Column:
    """Return the sample covariance of rounded returns. Fixed-point values keep the sums and their difference exact."""
    x = to_fixed_point(returns, RETURN_DIGITS)
    y = to_fixed_point(other_returns, RETURN_DIGITS)
    sum_x = rolling_sum(x, length)
    product_of_sums = (
        sum_x**2 if returns is other_returns else sum_x * rolling_sum(y, length)
    )
    return from_fixed_point(
        (rolling_sum(x * y, length) * length - product_of_sums)
        / (length * (length - 1)),
        2 * RETURN_DIGITS,
    )


def standard_deviation(rolling_sum: RollingSum, returns: Column, length: int) -> Column:
    """Return the sample standard deviation of rounded returns."""
    return sqrt(F.abs(covariance(rolling_sum, returns, returns, length)))


def volatility(
    rolling_sum: RollingSum,
    returns: Column,
    length: int = VOLATILITY_LENGTH,
    bars_per_year: int = BARS_PER_YEAR,
) -> Column:
    """Return the annualised standard deviation of returns."""
    return round_half_even(
        standard_deviation(rolling_sum, returns, length) * math.sqrt(bars_per_year), 2
    )


def rsi(rolling_sum: RollingSum, change: Column, length: int = RSI_LENGTH) -> Column:
    """Return the unsmoothed RSI: gains as a percentage of total absolute change, or null if the price is flat."""
    total_gain = rolling_sum((F.abs(change) + change) / 2, length)
    total_abs_change = rolling_sum(F.abs(change), length)
    return round_half_even(try_divide(100 * total_gain, total_abs_change), 2)


def return_columns(series: Series, fill: bool = True) -> dict[str, Column]:
    """Build the daily and cumulative return columns, in percent.

    With `fill`, null closes are forward-filled. Otherwise, a null close makes both its own return and the next
    one null. The cumulative return is null after a zero close, since it can no longer be compounded.
    """
    close = col("close")
    if fill:
        prev_close = series.last_known(close)
        close = coalesce(close, prev_close)
        cumulative_return = percent_change(
            close, first("close", ignorenulls=True).over(series.earlier)
        )
    else:
        prev_close = series.previous(close)
        growth_factor = try_divide(close, prev_close)
        cumulative_return = when(
            growth_factor.isNotNull(),
            (product(growth_factor).over(series.so_far) - 1) * 100,
        )
    has_prior_zero_close = bool_or(col("close") == 0).over(series.earlier)
    return {
        "daily_return_percent": round_half_even(
            percent_change(close, prev_close), RETURN_DIGITS
        ),
        "cumulative_return_percent": when(
            ~has_prior_zero_close, round_half_even(cumulative_return, RETURN_DIGITS)
        ),
    }


def with_returns(
    bars: DataFrame, scope: Sequence[str] = (), fill: bool = True
) -> DataFrame:
    """Add only the daily and cumulative return columns to clean bars."""
    return bars.withColumns(return_columns(Series(scope), fill))


def enrich(
    bars: DataFrame,
    scope: Sequence[str] = (),
    *,
    fill: bool = True,
    average_lengths: Sequence[int] = AVERAGE_LENGTHS,
    volatility_length: int = VOLATILITY_LENGTH,
    rsi_length: int = RSI_LENGTH,
    bars_per_year: int = BARS_PER_YEAR,
) -> DataFrame:
    """Add all indicators to clean bars. Column names include the window length, such as `ma_7`.

    An indicator is null until it has a full window of non-null values. Moving averages and RSI never
    forward-fill a null close.
    """
    series, close = Series(scope), col("close")
    bars_with_changes = bars.withColumns(
        {**return_columns(series, fill), "_change": close - series.previous(close)}
    )
    returns = col("daily_return_percent")
    return bars_with_changes.withColumns(
        {
            **{
                f"ma_{length}": moving_average(series.total, close, length)
                for length in average_lengths
            },
            f"volatility_{volatility_length}d_percent": volatility(
                series.total, returns, volatility_length, bars_per_year
            ),
            f"rsi_{rsi_length}": rsi(series.total, col("_change"), rsi_length),
            "trading_range": round_half_even(col("high") - col("low"), 2),
        }
    ).drop("_change")
