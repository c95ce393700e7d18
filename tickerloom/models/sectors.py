"""Predict each ticker's sector as the one whose other members have the most similar returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    expr,
    lit,
    min_by,
    nullifzero,
    percentile_approx,
    rint,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.sizing import repartition_for_size
from tickerloom.workspace import materialize, materialize_with_metrics

MIN_BARS = 60

# Cap returns at this multiple of a ticker's median absolute return to limit the effect of splits and bad prices.
MAX_MOVE = 4.0


def predict_sectors(
    bars: DataFrame, listings: DataFrame, min_bars: int = MIN_BARS
) -> DataFrame:
    """Return each ticker's listed and predicted sector, using the nearest centroid of market-adjusted returns.

    Centroids are leave-one-out: a ticker's residuals are subtracted from its own sector's centroid to avoid
    label leakage. Residuals are rounded to integers, so the subtraction is exact.
    """
    labels = listings.select("ticker", col("sector").alias("listed_sector"))
    residuals = materialize(
        _standardised_residuals(bars, min_bars).join(labels, "ticker", "left")
    )
    tickers = residuals.select("ticker", "listed_sector").distinct()

    centroids = (
        residuals.filter(col("listed_sector").isNotNull())
        .groupBy(col("listed_sector").alias("sector"), "day")
        .agg(F.sum("move").alias("total"))
        .withColumn("size", F.sum(col("total") ** 2).over(Window.partitionBy("sector")))
    )
    own_residual = when(col("sector") == col("listed_sector"), col("move")).otherwise(
        0.0
    )
    peer_total = col("total") - own_residual
    peer_squared_norm = F.max("size") + F.sum(
        peer_total * peer_total - col("total") * col("total")
    )
    similarity = try_divide(
        F.sum(col("move") * peer_total), sqrt(F.abs(peer_squared_norm))
    )
    nearest = (
        residuals.join(broadcast_if_small(centroids), "day")
        .groupBy("ticker", "sector")
        .agg(similarity.alias("likeness"))
        .filter("likeness > 0")
        .groupBy("ticker")
        .agg(min_by("sector", struct(-col("likeness"), "sector")).alias("nearest"))
    )

    # With no positive similarity, fall back to the most common sector among other tickers, always one of the top two.
    sector_counts = tickers.dropna().groupBy("listed_sector").count()
    candidates = [
        struct(
            (col("listed_sector").eqNullSafe(sector).cast("bigint") - count).alias(
                "shortfall"
            ),
            lit(sector).alias("sector"),
        )
        for sector, count in sector_counts.orderBy(desc("count"), "listed_sector").take(
            2
        )
    ]
    most_common = array_min(
        array(*candidates).cast("array<struct<shortfall: bigint, sector: string>>")
    )
    fallback = when(most_common["shortfall"] < 0, most_common["sector"])
    return tickers.join(nearest, "ticker", "left").select(
        "ticker",
        "listed_sector",
        coalesce("nearest", fallback).alias("predicted_sector"),
    )


def _standardised_residuals(bars: DataFrame, min_bars: int) -> DataFrame:
    """Regress each ticker's daily returns on the market and return the standardized residuals."""
    ticker_window = Window.partitionBy("ticker")
    # Bars are timestamped at local midnight, so rounding to the nearest UTC midnight gives the same date in all zones.
    day = (col("date") + expr("INTERVAL 12 HOURS")).cast("date").alias("day")
    daily = bars.groupBy("ticker", day).agg(
        F.count("*").alias("bars"), F.sum("daily_return_percent").alias("change")
    )
    median_abs_return = percentile_approx(nullifzero(F.abs("change")), 0.5).over(
        ticker_window
    )
    capped = MAX_MOVE * tanh(col("change") / median_abs_return / MAX_MOVE)
    scaled = daily.withColumns(
        {
            "bars": F.sum("bars").over(ticker_window),
            "move": zeroifnull(rint(100 * capped)),
        }
    )
    scaled, metrics = materialize_with_metrics(
        scaled.filter(col("bars") >= min_bars).select("ticker", "day", "move")
    )

    market = scaled.groupBy("day").agg(avg("move").alias("market"))
    ticker_return = col("move")
    market_return = col("market")
    beta = try_divide(
        F.sum(ticker_return * market_return).over(ticker_window),
        F.sum(market_return * market_return).over(ticker_window),
    )
    residuals = repartition_for_size(
        scaled.join(broadcast_if_small(market), "day"), metrics["rows"], "ticker"
    )
    residuals = residuals.withColumn(
        "net", ticker_return - zeroifnull(beta) * market_return
    )
    rms = sqrt(avg(col("net") ** 2).over(ticker_window))
    return residuals.select(
        "ticker",
        "day",
        zeroifnull(rint(try_divide(100 * col("net"), rms))).alias("move"),
    )
