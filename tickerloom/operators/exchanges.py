"""Exchange-level operators: time zones, trading calendar gaps, data freshness and market breadth."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.medians import exact_median
from tickerloom.functions.labels import rsi_zone
from tickerloom.functions.numeric import exact_sum
from tickerloom.functions.times import valid_zone_or_null, local_day, utc_time
from tickerloom.operators.series import Series
from tickerloom.operators.summary import UNKNOWN
from tickerloom.workspace import materialize


def ticker_zones(listings: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Look up each listed ticker's `exchange_code` and `time_zone`. Unrecognized time zones become null."""
    zones = exchanges.withColumn(
        "time_zone", valid_zone_or_null(exchanges.sparkSession, "time_zone")
    )
    return listings.select("ticker", "exchange_code").join(
        zones, "exchange_code", "left"
    )


def find_missing_days(
    bars: DataFrame, zones: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find runs of missing trading days between a ticker's first and last bar. Non-trading days do not split a run."""
    day_number = row_number().over(
        Window.partitionBy("exchange_code").orderBy("trading_day")
    )
    trading_days = calendar.distinct().select(
        "*", unix_date("trading_day").alias("day"), day_number.alias("number")
    )
    observed_days = (
        bars.repartition("ticker")
        .join(zones.filter(col("time_zone").isNotNull()), "ticker")
        .withColumn("present", unix_date(local_day(col("date"), col("time_zone"))))
    )
    missing_days = (
        observed_days.withColumn("before", Series().previous("present"))
        .filter("present - before > 1")
        .withColumn("day", explode(sequence(col("before") + 1, col("present") - 1)))
        .join(broadcast_if_small(trading_days), ["exchange_code", "day"])
    )
    # Gaps and islands: a day's calendar row number minus its row number among missing days is constant within a run.
    run_id = col("number") - row_number().over(
        Window.partitionBy("ticker").orderBy("day")
    )
    return (
        missing_days.withColumn("run", run_id)
        .groupBy("ticker", "exchange_code", "run")
        .agg(
            F.min("trading_day").alias("first_missing"),
            F.max("trading_day").alias("last_missing"),
            count("*").alias("missing_days"),
        )
        .select(
            "ticker", "first_missing", "last_missing", "missing_days", "exchange_code"
        )
    )


def freshness(
    landed: DataFrame, zones: DataFrame, calendar: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Return the last local bar date and the lag in trading days for every ticker with bars or a listing."""
    keys = ["exchange_code", "last_day"]
    last_bars = landed.groupBy("ticker").agg(utc_time(F.max("bar_time")).alias("date"))
    last_day = local_day(col("date"), coalesce("time_zone", lit("UTC")))
    tickers = materialize(
        last_bars.join(zones, "ticker", "full").withColumn("last_day", last_day)
    )

    # Union the few distinct last dates with the trading days to avoid joining each ticker to a full calendar.
    trading_days = calendar.filter(col("trading_day") <= lit(as_of)).select(
        "exchange_code", col("trading_day").alias("last_day"), lit(1).alias("open")
    )
    days = (
        trading_days.union(tickers.select(*keys, lit(0)))
        .groupBy(*keys)
        .agg(F.max("open").alias("open"))
    )
    newest_first = Window.partitionBy("exchange_code").orderBy(desc("last_day"))
    lag_by_day = days.select(
        *keys, (F.sum("open").over(newest_first) - col("open")).alias("since")
    )
    days_behind = when(col("time_zone").isNotNull(), col("since"))
    status = (
        when(col("last_day").isNull(), "no_bars")
        .when(days_behind > 0, "behind")
        .when(days_behind == 0, "current")
        .otherwise("unknown_exchange")
    )
    return tickers.join(broadcast_if_small(lag_by_day), keys, "left").select(
        "ticker", *keys, days_behind.alias("days_behind"), status.alias("status")
    )


def breadth(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute market breadth per exchange and local day: gainer, loser and signal counts, and the median return."""
    keys = ["exchange_code", "trading_day"]
    daily_return = col("daily_return_percent")
    rsi_label = rsi_zone(col("rsi_14"))
    conditions = {
        "gainers": daily_return > 0,
        "losers": daily_return < 0,
        "bullish": col("ma_7") > col("ma_30"),
        "overbought": rsi_label == "overbought",
        "oversold": rsi_label == "oversold",
    }
    bars = materialize(
        enriched.join(zones, "ticker", "left").select(
            coalesce("exchange_code", lit(UNKNOWN)).alias("exchange_code"),
            local_day(col("date"), coalesce("time_zone", lit("UTC"))).alias(
                "trading_day"
            ),
            daily_return,
            "volume",
            *(condition.alias(name) for name, condition in conditions.items()),
        )
    )
    counts = bars.groupBy(*keys).agg(
        count("*").alias("bars"),
        *(count_if(name).alias(name) for name in conditions),
        exact_sum(col("volume")).alias("total_volume"),
    )
    medians = exact_median(bars, keys, "daily_return_percent", "median_return_percent")
    cumulative_window = Window.partitionBy("exchange_code").orderBy("trading_day")
    return counts.join(medians, keys, "left").withColumn(
        "advance_decline", F.sum(col("gainers") - col("losers")).over(cumulative_window)
    )
