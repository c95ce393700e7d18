"""Cluster tickers by their percentile ranks in return, volatility, RSI and liquidity."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    posexplode,
    sqrt,
    struct,
)

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.workspace import materialize

NUM_PROFILES = 4
MAX_STARTS = 10
RANK_COLUMNS = {
    "return_rank": "cumulative_return_percent",
    "volatility_rank": "volatility_30d_percent",
    "rsi_rank": "rsi_14",
    "volume_rank": "avg_volume",
}


def fit_profiles(summary: DataFrame, num_profiles: int = NUM_PROFILES) -> DataFrame:
    """Run k-means on each ticker's four percentile ranks, which unlike the raw metrics are robust to outliers."""
    features = materialize(_percentile_ranks(summary)).withColumn(
        "features", array_to_vector(array(*RANK_COLUMNS))
    )
    k = features.select(*RANK_COLUMNS).distinct().limit(num_profiles).count()
    clustered = (
        _fit_kmeans(features, k).transform(features)
        if k > 1
        else features.withColumn("profile", lit(0))
    )
    centroids = clustered.groupBy("profile").agg(
        struct(*(avg(rank).alias(rank) for rank in RANK_COLUMNS)).alias("mean")
    )
    distance = sqrt(
        reduce(add, ((col(rank) - col("mean")[rank]) ** 2 for rank in RANK_COLUMNS))
    )
    # Safe to broadcast: there is only one centroid per profile.
    return clustered.join(broadcast(centroids), "profile").select(
        "ticker", *RANK_COLUMNS, "profile", distance.alias("distance")
    )


def _percentile_ranks(summary: DataFrame) -> DataFrame:
    """Rank all metrics in one sort, as the fraction of tickers with no missing metrics and a strictly smaller value."""
    # Decimals represent two-decimal metrics and volumes exactly; the double orders values that overflow the decimal.
    sort_keys = (
        struct(
            col(name).cast("double").alias("size"),
            col(name).try_cast("decimal(38,2)").alias("exact"),
        )
        for name in RANK_COLUMNS.values()
    )
    metric_values = summary.dropna(subset=list(RANK_COLUMNS.values())).select(
        "ticker", posexplode(array(*sort_keys)).alias("figure", "value")
    )
    ranked = with_global_row_number(metric_values, ["figure", "value", "ticker"])
    num_tickers = ranked.count() // len(RANK_COLUMNS)
    num_smaller = F.min("place") - 1 - col("figure").cast("bigint") * num_tickers
    percentiles = ranked.groupBy("figure", "value").agg(
        (num_smaller / max(num_tickers, 1)).alias("fraction")
    )
    by_ticker = ranked.join(
        broadcast_if_small(percentiles), ["figure", "value"]
    ).groupBy("ticker")
    return (
        by_ticker.pivot("figure", list(range(len(RANK_COLUMNS))))
        .max("fraction")
        .toDF("ticker", *RANK_COLUMNS)
    )


def _fit_kmeans(features: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if the initialization leaves a cluster empty."""
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, maxIter=50, tol=2e-3, predictionCol="profile"
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise ArithmeticError(f"No start out of {MAX_STARTS} filled all {k} profiles")
