"""Exact medians for groups of any size. Spark's built-in `median` buffers all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log2, rint, signum, when

from tickerloom.distributed.joins import broadcast_if_small

MAX_VALUES_PER_TASK = 100_000

# Histogram bins per power of two, for each pass. For any input, a pass produces at most a few million
# bins per group, and a bin in the last pass holds at most about 2**24 distinct doubles.
RESOLUTIONS = (2**6, 2**28)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute the exact median of each group's non-null values, omitting groups with none. Keys must be non-null.

    While any group is too large for one task, a histogram narrows the candidates to the median bins, keeping
    only counts for the other bins. `df` is read several times, so it should be materialized.
    """
    zero = lit(0).cast("bigint")
    candidates = df.filter(col(value_column).isNotNull()).select(
        *keys,
        col(value_column).alias("_value"),
        zero.alias("_below"),
        zero.alias("_above"),
    )
    for resolution in RESOLUTIONS:
        if (
            candidates.groupBy(*keys)
            .count()
            .filter(col("count") > max_values)
            .isEmpty()
        ):
            break
        binned = candidates.withColumn(
            "_cell", _histogram_bin(col("_value"), resolution)
        )
        median_bins = broadcast_if_small(_find_median_bins(binned, keys, "_cell"))
        candidates = binned.drop("_below", "_above").join(median_bins, [*keys, "_cell"])
    median_bins = _find_median_bins(candidates, keys, "_value")
    return median_bins.groupBy(*keys).agg(
        ((F.min("_value") + F.max("_value")) / 2).alias(output_column)
    )


def _histogram_bin(value: Column, resolution: int) -> Column:
    """Return a log-scale bin ID that is non-decreasing in `value`. The offset keeps every logarithm positive."""
    magnitude = rint((log2(F.abs(value)) + 1100) * float(resolution))
    return when(value == 0, 0.0).otherwise(signum(value) * magnitude)


def _find_median_bins(
    candidates: DataFrame, keys: Sequence[str], bin_column: str
) -> DataFrame:
    """Return each group's one or two median bins, with the number of values below and above each bin."""
    histogram = candidates.groupBy(*keys, bin_column).agg(
        count("*").alias("_size"),
        F.min("_below").alias("_below"),
        F.min("_above").alias("_above"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy(bin_column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.sum("_size").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_counts = histogram.withColumns(
        {
            "_below": F.min("_below").over(full_window)
            + cumulative_count
            - col("_size"),
            "_above": F.min("_above").over(full_window)
            + F.sum("_size").over(full_window)
            - cumulative_count,
        }
    )
    return with_counts.filter(
        F.abs(col("_below") - col("_above")) <= col("_size")
    ).drop("_size")
