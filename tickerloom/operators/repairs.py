"""Repair data-quality issues to produce one bar per ticker and trading day, flagging every repair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tickerloom.columns import BAR_KEY, OHLCV, PRICE_COLUMNS
from tickerloom.distributed.joins import broadcast_if_small, lookup_join
from tickerloom.functions.times import local_day
from tickerloom.operators.cleaning import normalize
from tickerloom.workspace import materialize_with_metrics


def rejection_reason() -> Column:
    """Return the reason a normalized row fails price validation, or null if its prices are valid."""
    high, low = col("high"), col("low")
    return (
        when(greatest(*map(isnull, PRICE_COLUMNS)), "missing_price")
        .when(least(*PRICE_COLUMNS) <= 0, "nonpositive_price")
        .when(high < low, "high_below_low")
        .when(~col("open").between(low, high), "open_outside_range")
        .when(~col("close").between(low, high), "close_outside_range")
    )


def find_invalid_deliveries(landed: DataFrame) -> DataFrame:
    """Return the distinct invalid deliveries, with their `rejection_reason` in the `reason` column."""
    return (
        normalize(landed)
        .select("seq", *BAR_KEY, *OHLCV, rejection_reason().alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def find_tickers_without_exchange(
    landed: DataFrame, time_zones: DataFrame
) -> DataFrame:
    """Return the tickers that have bars but cannot be matched to an exchange calendar, with the `reason`."""
    tickers = (
        landed.select("ticker")
        .distinct()
        .join(time_zones.withColumn("listed", lit(True)), "ticker", "left")
    )
    reason = when(isnull("listed"), "not_listed").when(
        isnull("exchange_code"), "no_exchange"
    )
    unmatched = tickers.filter("time_zone IS NULL")
    return unmatched.select(
        "ticker", "exchange_code", reason.otherwise("unknown_exchange").alias("reason")
    )


def build_repaired_series(
    landed: DataFrame, time_zones: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build one bar per ticker and exchange trading day, from the ticker's first day with data to its last.

    Prices and `seq` come from the day's first valid delivery. The `outcome` is 'kept' if that was also the day's
    first delivery, and 'replaced' otherwise. Days with no valid delivery are forward-filled from the last valid
    close regardless of its age ('carried'), or left 'unrepaired' if there is none yet. Volume is the day's first
    positive volume, even if that delivery's prices are invalid.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("day")
    day = col("day")
    daily_deliveries = _aggregate_deliveries_by_day(landed, time_zones).withColumn(
        "until", coalesce(lead(day).over(ticker_window) - 1, day)
    )
    # Explode each day with data across the gap that follows it, to avoid joining each ticker to the full calendar.
    exploded_days = posexplode(sequence(day, "until")).alias("age", "day")
    daily_bars = daily_deliveries.select(
        "ticker", "exchange_code", "bar", exploded_days
    )
    daily_bars = daily_bars.withColumn("bar", when(col("age") == 0, col("bar"))).select(
        "*", "bar.*"
    )
    trading_days = calendar.distinct().withColumn("day", unix_date("trading_day"))
    last_close = last("close", ignorenulls=True).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_bars = daily_bars.join(
        broadcast_if_small(trading_days), ["exchange_code", "day"]
    ).withColumn("last_close", last_close)
    outcome = (
        when(col("seq") == col("first_seq"), "kept")
        .when(isnotnull("seq"), "replaced")
        .when(isnotnull("last_close"), "carried")
        .otherwise("unrepaired")
    )
    return daily_bars.select(
        *("ticker", "trading_day"),
        *(coalesce(name, "last_close").alias(name) for name in PRICE_COLUMNS),
        *("volume", "seq"),
        zeroifnull("deliveries").alias("deliveries"),
        outcome.alias("outcome"),
    )


def _aggregate_deliveries_by_day(landed: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Aggregate deliveries into one `bar` struct per ticker and local `day`.

    Partial aggregation limits skew from days with many deliveries.
    """
    time_zones, metrics = materialize_with_metrics(
        time_zones.dropna(subset="time_zone")
    )
    deliveries = lookup_join(
        normalize(landed), time_zones, "ticker", "seq", at_most=metrics["rows"]
    )
    day = unix_date(local_day(col("date"), col("time_zone")))
    deliveries = deliveries.withColumns(
        {"day": day, "sound": when(rejection_reason().isNull(), col("seq"))}
    )
    bar = struct(
        *(min_by(name, "sound").alias(name) for name in (*PRICE_COLUMNS, "seq")),
        min_by("volume", when(col("volume") > 0, col("seq"))).alias("volume"),
        F.min("seq").alias("first_seq"),
        count_distinct("seq").alias("deliveries"),
    )
    return deliveries.groupBy("ticker", "exchange_code", "day").agg(bar.alias("bar"))
