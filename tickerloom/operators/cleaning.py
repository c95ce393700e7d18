"""Normalize and deduplicate landed rows to one bar per ticker and timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, min_by, row_number

from tickerloom.columns import BAR_KEY, CORPORATE_ACTION_COLUMNS, PRICE_COLUMNS
from tickerloom.functions.numeric import finite
from tickerloom.functions.times import utc_time


def normalize(landed: DataFrame) -> DataFrame:
    """Replace `bar_time` with `date` in timezone-naive UTC, and set non-finite values to null."""
    columns = {
        name: finite(col(name))
        for name in (*PRICE_COLUMNS, *CORPORATE_ACTION_COLUMNS)
        if name in landed.columns
    }
    if "bar_time" in landed.columns:
        columns["date"] = utc_time(col("bar_time"))
    return landed.withColumns(columns).drop("bar_time")


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival_col: str
) -> DataFrame:
    """Keep the row with the lowest `arrival_col` for each key. Tied rows must be exact duplicates.

    Partial aggregation reduces hot keys before the shuffle. Using one `min_by` per column keeps the plan a
    hash aggregate and allows unused columns to be pruned.
    """
    first_values = [
        min_by(name, arrival_col).alias(name)
        for name in df.columns
        if name not in (*keys, arrival_col)
    ]
    return df.groupBy(*keys).agg(*first_values, F.min(arrival_col).alias(arrival_col))


def clean_bars(landed: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Keep the first delivery of each bar, ignoring any later corrections. Extra columns pass through."""
    return deduplicate_by_arrival(
        normalize(landed).drop("fetch_id", "landed_at"), (*extra_keys, *BAR_KEY), "seq"
    )


def get_latest_fetches(df: DataFrame) -> DataFrame:
    """Return the first row of the latest fetch for each bar. Expects normalized rows.

    Spark applies the window group limit both before and after the shuffle, so hot keys do not cause skew.
    """
    newest_first = Window.partitionBy(*BAR_KEY).orderBy(desc("fetch_id"), "seq")
    return (
        df.withColumn("_place", row_number().over(newest_first))
        .filter("_place = 1")
        .drop("_place")
    )
