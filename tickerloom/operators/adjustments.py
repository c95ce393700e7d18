"""Handle price changes that do not affect a holding's value: splits, dividends and bad prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    least,
    lit,
    product,
    row_number,
    shiftright,
    size,
    sort_array,
    when,
    zip_with,
)

from tickerloom.columns import BAR_KEY
from tickerloom.operators.series import Series

# Ratio between consecutive closes, in either direction, that counts as a jump. A 3-for-2 split just exceeds it.
JUMP_FACTOR = 1.4

# Size of the rolling median window that each close is compared with, including the close itself.
NEIGHBOURHOOD = 5


def adjust_closes(bars: DataFrame) -> DataFrame:
    """Back-adjust each close for all later splits and dividends. The last bar's close is unchanged."""
    close = col("close")
    dividend = col("dividends")
    split = col("stock_splits")
    # Sort descending to get an expanding frame. Spark would recompute a shrinking frame for every row.
    later_bars_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ratios = {
        "split_factor": when(split > 0, 1 / split),
        "dividend_factor": when(
            (close > 0) & (dividend > 0), close / (close + dividend)
        ),
    }
    factors = [
        coalesce(product(ratio).over(later_bars_window), lit(1.0)).alias(name)
        for name, ratio in ratios.items()
    ]
    return bars.select("*", *factors).withColumn(
        "adjusted_close", close * col("split_factor") * col("dividend_factor")
    )


def explain_jumps(bars: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Return bad prices and jumps between consecutive positive closes, labeled with the first matching `cause`.

    A 'bad_price' is a jump away from the median of a five-bar window of adjusted closes, centered except at the
    ends of the series. This tolerates two bad prices in five and accepts a new price level after three closes.
    Any other jump is a 'corporate_action' if adjustment removes it, a 'recovery' if it reverts a bad price,
    and otherwise 'unexplained' (for example, an unrecorded split).
    """
    jumps = _with_cause(bars, factor).filter(col("cause").isNotNull())
    return jumps.select(*BAR_KEY, "previous_close", "close", "cause")


def clean_adjusted_closes(bars: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Keep bars with a positive close not flagged as a bad price, replacing `close` with the adjusted close."""
    valid_bars = _flag_bad_prices(bars, factor).filter("NOT is_bad")
    return valid_bars.withColumn("close", col("adjusted_close")).select(*bars.columns)


def _is_within_factor(left: Column, right: Column, factor: float) -> Column:
    return (left < right * factor) & (right < left * factor)


def _flag_bad_prices(bars: DataFrame, factor: float) -> DataFrame:
    """Return bars with a positive close, adding the adjusted close and an `is_bad` outlier flag."""
    series = Series()
    adjusted = col("adjusted_close")
    neighbors = col("near")
    window_closes = collect_list(adjusted).over(
        series.ordered.rowsBetween(1 - NEIGHBOURHOOD, NEIGHBOURHOOD - 1)
    )
    position = least(row_number().over(series.ordered), lit(NEIGHBOURHOOD))
    slice_start = greatest(
        least(position - NEIGHBOURHOOD // 2, size(window_closes) - NEIGHBOURHOOD + 1),
        lit(1),
    )

    # An even-sized window has a low and a high median, and a bad price must be far from both.
    median_low, median_high = (
        get(sort_array(neighbors), shiftright(size(neighbors) - offset, 1))
        for offset in (1, 0)
    )
    is_outlier = (adjusted >= median_high * factor) | (median_low >= adjusted * factor)
    # Also require a jump in the window, since a close at the end of a steep trend is far from the median too.
    within_factor = zip_with(
        neighbors,
        F.slice(neighbors, 2, NEIGHBOURHOOD),
        lambda left, right: _is_within_factor(left, right, factor),
    )
    positive_bars = (
        adjust_closes(bars)
        .filter("close > 0")
        .withColumn("near", F.slice(window_closes, slice_start, NEIGHBOURHOOD))
    )
    return positive_bars.withColumn(
        "is_bad", is_outlier & array_contains(array_compact(within_factor), False)
    )


def _with_cause(bars: DataFrame, factor: float) -> DataFrame:
    series = Series()
    adjusted = col("adjusted_close")
    is_bad = col("is_bad")
    previous_close = series.previous("close")
    last_valid = series.last_known(when(~is_bad, adjusted))
    jump_cause = (
        when(
            _is_within_factor(adjusted, series.previous(adjusted), factor),
            "corporate_action",
        )
        .when(
            series.previous(is_bad)
            & _is_within_factor(adjusted, coalesce(last_valid, adjusted), factor),
            "recovery",
        )
        .otherwise("unexplained")
    )
    cause = when(is_bad, "bad_price").when(
        ~_is_within_factor(col("close"), previous_close, factor), jump_cause
    )
    return _flag_bad_prices(bars, factor).withColumns(
        {"previous_close": previous_close, "cause": cause}
    )
