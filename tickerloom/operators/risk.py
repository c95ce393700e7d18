"""Risk measures: drawdowns, benchmark exposure, value at risk and market-wide return quantiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    percentile_approx,
    reverse,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.columns import BAR_KEY, WATCHLIST_KEY
from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.sizing import repartition_for_size
from tickerloom.functions.numeric import percent_change, round_half_even
from tickerloom.functions.times import month_label
from tickerloom.operators.indicators import covariance, with_returns
from tickerloom.operators.series import Series
from tickerloom.operators.summary import ALL

BETA_BARS = 30

# Value at risk is the loss exceeded on one day in DAYS_PER_BREACH. It requires MIN_PRIOR_LOSSES days of history.
DAYS_PER_BREACH = 20
MIN_PRIOR_LOSSES = 30

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown over positive closes, with its peak, trough and recovery dates."""
    series, close = Series(), col("close")
    peak = F.max(struct("close", "date")).over(series.so_far)
    drawdowns = bars.filter(close > 0).withColumn("peak", peak)
    drawdowns = drawdowns.withColumn(
        "drawdown", percent_change(close, col("peak.close"))
    )
    trough = F.min(when(col("drawdown") < 0, struct("drawdown", "date", "peak"))).over(
        series.whole
    )
    has_recovered = (col("date") > col("trough.date")) & (
        close >= col("trough.peak.close")
    )
    return (
        drawdowns.withColumn("trough", trough)
        .groupBy("ticker")
        .agg(
            F.min("drawdown").alias("max_drawdown_percent"),
            F.min("trough.peak.date").alias("peak_date"),
            F.min("trough.date").alias("trough_date"),
            F.min(when(has_recovered, col("date"))).alias("recovery_date"),
            max_by("drawdown", "date").alias("current_drawdown_percent"),
        )
    )


def compute_benchmark_exposure(
    bars: DataFrame, benchmark: str, length: int = BETA_BARS
) -> DataFrame:
    """Compute rolling beta and correlation over each ticker's last `length` bars that match a benchmark date."""
    series = Series()
    returns = (
        with_returns(bars)
        .select(*BAR_KEY, col("daily_return_percent").alias("own"))
        .dropna()
    )
    benchmark_returns = returns.filter(col("ticker") == benchmark).select(
        "date", col("own").alias("market")
    )
    ticker_return = col("own")
    market_return = col("market")
    moments = returns.join(broadcast_if_small(benchmark_returns), "date").select(
        *BAR_KEY,
        covariance(series.total, ticker_return, market_return, length).alias(
            "covariance"
        ),
        covariance(series.total, ticker_return, ticker_return, length).alias(
            "own_variance"
        ),
        covariance(series.total, market_return, market_return, length).alias(
            "market_variance"
        ),
    )
    stddev_product = sqrt(F.abs(col("own_variance") * col("market_variance")))
    return moments.filter(col("covariance").isNotNull()).select(
        *BAR_KEY,
        round_half_even(try_divide("covariance", "market_variance"), 4).alias("beta"),
        round_half_even(try_divide("covariance", stddev_product), 4).alias(
            "correlation"
        ),
    )


def compute_historical_risk(
    bars: DataFrame, min_losses: int = MIN_PRIOR_LOSSES, row_count: int = 0
) -> DataFrame:
    """Compute the loss, historical value at risk and expected shortfall per watchlist and UTC day.

    `bars` must include `adjusted_close`; only rows with a positive close are used. Members are equally weighted
    each day, and a member with no new price has a zero return. Estimates use all prior days and exclude the
    current day's loss. `row_count` is an estimate of the number of bars, used to keep partitions small.
    """
    series = Series(WATCHLIST_KEY)
    day = col("date").cast("date")
    price = col("adjusted_close")
    valid_bars = repartition_for_size(bars.filter("close > 0"), row_count, *series.keys)
    closing_bars = valid_bars.withColumn(
        "is_last", ~series.following(day).eqNullSafe(day)
    ).filter("is_last")
    prev_price = series.previous(price)
    member_returns = closing_bars.withColumns(
        {
            "utc_day": day,
            "joins": prev_price.isNull(),
            "gain": try_divide(price, prev_price) - 1,
        }
    )
    daily_totals = member_returns.groupBy("watchlist_id", "utc_day").agg(
        zeroifnull(F.sum("gain")).alias("gain"), count_if("joins").alias("joining")
    )

    # The longest supported period caps the number of days per watchlist, which limits the size of these frames.
    watchlist_window = Window.partitionBy("watchlist_id").orderBy("utc_day")
    member_count = F.sum("joining").over(
        watchlist_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    loss = when(
        row_number().over(watchlist_window) > 1,
        -100 * (col("gain") / member_count) + 0.0,
    )
    prior_losses = collect_list("loss_percent").over(
        watchlist_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_totals = repartition_for_size(daily_totals, row_count, "watchlist_id")
    loss_history = (
        daily_totals.withColumn("loss_percent", loss)
        .withColumn("earlier", prior_losses)
        .filter(size("earlier") >= min_losses)
    )
    tail_losses = F.slice(
        reverse(sort_array("earlier")),
        1,
        ceil(size("earlier") / DAYS_PER_BREACH).cast("int"),
    )
    return loss_history.withColumn("worst", tail_losses).select(
        "watchlist_id",
        "utc_day",
        size("earlier").cast("bigint").alias("observations"),
        "loss_percent",
        array_min("worst").alias("var_percent"),
        (aggregate("worst", lit(0.0), lambda acc, x: acc + x) / size("worst")).alias(
            "shortfall_percent"
        ),
        (col("loss_percent") > array_min("worst")).alias("breached"),
    )


def compute_return_quantiles(bars: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate daily return quantiles per month and overall, within a relative `rank_error`."""
    estimates = percentile_approx(
        "daily_return_percent", list(QUANTILES.values()), round(1 / rank_error)
    )
    month = trunc(col("date").cast("date"), "month")
    return_stats = (
        bars.filter(col("daily_return_percent").isNotNull())
        .withColumn("month", explode(array(month, lit(None))))
        .groupBy("month")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
    )
    return return_stats.select(
        coalesce(month_label(col("month")), lit(ALL)).alias("month"),
        "observations",
        *(col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
