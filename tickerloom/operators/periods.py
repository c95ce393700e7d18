"""Weekly and monthly bar rollups, and point-in-time month-end summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    last,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from tickerloom.columns import BAR_KEY, SUMMARY_COLUMNS
from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.sizing import repartition_for_size
from tickerloom.functions.numeric import (
    exact_sum,
    from_fixed_point,
    in_millions,
    percent_change,
    to_fixed_point,
    truncated_mean,
)
from tickerloom.functions.times import month_label, month_number, utc_day
from tickerloom.operators.cleaning import deduplicate_by_arrival, normalize
from tickerloom.operators.indicators import RETURN_DIGITS
from tickerloom.operators.selection import DEFAULT_PERIOD, PERIOD_MONTHS
from tickerloom.operators.summary import summarize


def aggregate_by_month(bars: DataFrame) -> DataFrame:
    """Compute the sum of daily returns (not compounded) and the mean volume per ticker and UTC month."""
    return_bps = F.round(
        F.sum(to_fixed_point(col("daily_return_percent"), RETURN_DIGITS)) / 100
    )
    monthly_stats = bars.groupBy(
        "ticker", trunc(col("date").cast("date"), "month").alias("month")
    ).agg(
        from_fixed_point(return_bps, 2).alias("monthly_return_percent"),
        count("*").alias("trading_days"),
        # Rounding to the nearest 10,000 has integer boundaries, so truncating first does not change the result.
        in_millions(truncated_mean(col("volume"))).alias("avg_daily_volume_millions"),
    )
    return monthly_stats.withColumn("month", month_label(col("month")))


def resample(bars: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Resample bars to `grains` (Spark `trunc` formats), adding the return since the previous non-null close."""
    day = col("date").cast("date")
    periods = array(*(struct(lit(grain), trunc(day, grain)) for grain in grains))
    resampled = (
        bars.repartition("ticker")
        .select("*", inline(periods).alias("grain", "period_start"))
        .groupBy("grain", "ticker", "period_start")
        .agg(
            min_by("open", when(col("open").isNotNull(), col("date"))).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(col("close").isNotNull(), col("date"))).alias("close"),
            exact_sum(col("volume")).alias("volume"),
            count("*").alias("bars"),
        )
    )
    period_window = Window.partitionBy("grain", "ticker").orderBy("period_start")
    prev_close = last("close", ignorenulls=True).over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return resampled.withColumn(
        "return_percent", percent_change(col("close"), prev_close)
    )


def month_end_summaries(
    landed: DataFrame,
    snapshots: Sequence[str] | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Compute a point-in-time summary for each month end, using only the rows landed by then.

    `snapshots` lists months as 'yyyy-MM' and defaults to every month in which rows landed. Bars are
    exploded to one row per applicable snapshot only after the last shuffle.
    """
    landed_month = month_number(utc_day(col("landed_at")))
    trade_month = month_number(col("date"))
    snapshot_months = landed.select(landed_month.alias("month")).distinct()
    snapshot_label = format_string(
        "%04d-%02d", floor(col("month") / 12), col("month") % 12 + 1
    )
    if snapshots is not None:
        snapshot_months = snapshot_months.filter(snapshot_label.isin(list(snapshots)))

    expiry_month = trade_month + PERIOD_MONTHS[period]
    normalized = normalize(landed).select(
        *BAR_KEY,
        "close",
        "volume",
        "seq",
        greatest(landed_month, trade_month).alias("seen")
    )
    versions = deduplicate_by_arrival(
        normalized.filter(col("seen") < expiry_month), (*BAR_KEY, "seen"), "seq"
    )
    versions = repartition_for_size(
        versions, landed.count() * PERIOD_MONTHS[period], "ticker"
    )
    # A version is valid until one with a lower `seq` becomes visible or the bar leaves the trailing period.
    lower_seq_window = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshot_bars = (
        versions.withColumn(
            "gone", least(F.min("seen").over(lower_seq_window), expiry_month)
        )
        .filter("seen < gone")
        .withColumn("month", explode(sequence("seen", col("gone") - 1)))
        .join(broadcast_if_small(snapshot_months), "month", "left_semi")
    )
    summary = summarize(snapshot_bars, ["month"], [F.max("date").alias("last_date")])
    return summary.select(
        snapshot_label.alias("snapshot"), "ticker", "last_date", *SUMMARY_COLUMNS
    )
