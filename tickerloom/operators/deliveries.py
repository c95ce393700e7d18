"""Profile raw provider deliveries before cleaning: duplicates, late bars, revisions and failed calls."""

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from tickerloom.columns import BAR_KEY, OHLCV, PRICE_COLUMNS
from tickerloom.distributed.joins import filter_by_keys
from tickerloom.functions.times import month_label, utc_day
from tickerloom.operators.cleaning import normalize
from tickerloom.operators.summary import ALL
from tickerloom.workspace import materialize

# Deliveries of a bar are compared in buckets spanning this many sequence numbers.
ARRIVALS_PER_BUCKET = 2**24

# A sketch of 2**14 entries is exact up to that count, and beyond it has a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14
SKETCH_MERGE_BUCKETS = 256


def profile_deliveries(landed: DataFrame) -> DataFrame:
    """Return each ticker's date range and counts of landed rows, fetches, distinct bars and out-of-order bars."""
    bars = (
        normalize(landed)
        .groupBy(*BAR_KEY)
        .agg(count("*").alias("rows"), F.min("seq").alias("seq"))
    )
    newest_first = Window.partitionBy("ticker").orderBy(desc("date"))
    ticker_stats = (
        bars.withColumn("late", F.min("seq").over(newest_first) < col("seq"))
        .groupBy("ticker")
        .agg(
            F.sum("rows").alias("landed_rows"),
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if("late").alias("late_bars"),
        )
    )
    fetch_counts = landed.groupBy("ticker").agg(
        count_distinct("fetch_id").alias("fetches")
    )
    return ticker_stats.join(fetch_counts, "ticker").select(
        "ticker",
        "landed_rows",
        "fetches",
        "row_count",
        "first_date",
        "last_date",
        "late_bars",
    )


def find_revisions(
    landed: DataFrame, arrivals_per_bucket: int = ARRIVALS_PER_BUCKET
) -> DataFrame:
    """Find bars that were redelivered with different values and count how often the values changed.

    An aggregation first identifies the few revised bars. Their deliveries are sorted within buckets, and then
    only the bucket boundaries are compared, so no single task sorts all deliveries of a hot key.
    """
    normalized = normalize(landed).select(*BAR_KEY, "seq", *OHLCV)
    # Unlike null, NaN is included in min and max, and Spark treats it as equal to itself.
    comparable = [
        *(coalesce(name, lit(math.nan)) for name in PRICE_COLUMNS),
        col("volume"),
        isnull("volume"),
    ]
    is_revised = reduce(or_, (F.min(value) != F.max(value) for value in comparable))
    revised_keys = (
        normalized.groupBy(*BAR_KEY)
        .agg(is_revised.alias("varies"))
        .filter("varies")
        .drop("varies")
    )
    revised_rows = materialize(
        filter_by_keys(normalized, materialize(revised_keys)).distinct()
    )
    deliveries = revised_rows.select(*BAR_KEY, "seq", struct(*OHLCV).alias("version"))
    initial_runs = deliveries.select(
        *BAR_KEY,
        "seq",
        floor(col("seq") / arrivals_per_bucket).alias("stretch"),
        col("version").alias("first"),
        col("version").alias("last"),
        lit(1).alias("deliveries"),
        lit(0).alias("changes"),
    )
    merged_runs = _merge_runs(
        _merge_runs(initial_runs, [*BAR_KEY, "stretch"], "seq"),
        list(BAR_KEY),
        "stretch",
    )
    version_counts = deliveries.groupBy(*BAR_KEY).agg(
        count_distinct("version").alias("versions")
    )
    boundary_values = [
        col(boundary)[name].alias(f"{boundary}_{name}")
        for name in ("close", "volume")
        for boundary in ("first", "last")
    ]
    return merged_runs.join(version_counts, list(BAR_KEY)).select(
        *BAR_KEY, "deliveries", "versions", "changes", *boundary_values
    )


def _merge_runs(runs: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Merge consecutive runs of deliveries per key, counting a change wherever values differ across a run boundary."""
    previous_version = lag("last").over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        runs.withColumn("changed", previous_version != col("first"))
        .groupBy(*keys)
        .agg(
            min_by("first", order_col).alias("first"),
            max_by("last", order_col).alias("last"),
            F.sum("deliveries").alias("deliveries"),
            (F.sum("changes") + count_if("changed")).alias("changes"),
        )
    )


def estimate_distinct_counts(landed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars by landing month, by landing year and overall.

    Sketches are built per month and unioned for longer periods. Theta sketches retain the smallest hashes,
    so the estimates are unaffected by row order or duplicates.
    """
    key_hashes = {
        "distinct_tickers": xxhash64("ticker"),
        "distinct_bars": xxhash64("ticker", "bar_time"),
    }
    sketches = [
        theta_sketch_agg(value, SKETCH_SIZE_LOG2).alias(name)
        for name, value in key_hashes.items()
    ]
    merge_aggs = [
        F.sum("landed_rows").alias("landed_rows"),
        *(theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name) for name in key_hashes),
    ]
    # Merge in two stages so that no single task receives a month's sketches from every scan task.
    bucket_keys = {
        "month": trunc(utc_day(col("landed_at")), "month"),
        "lane": spark_partition_id() % SKETCH_MERGE_BUCKETS,
    }
    partial = (
        landed.withColumns(bucket_keys)
        .groupBy(*bucket_keys)
        .agg(count("*").alias("landed_rows"), *sketches)
    )
    periods = array(month_label(col("month")), date_format("month", "yyyy"), lit(ALL))
    monthly = partial.groupBy("month").agg(*merge_aggs)
    totals = (
        monthly.withColumn("span", explode(periods)).groupBy("span").agg(*merge_aggs)
    )
    return totals.withColumns(
        {name: theta_sketch_estimate(name) for name in key_hashes}
    )
