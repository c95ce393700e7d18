"""Merge or reconcile bars from multiple sources. Each source must have one row per ticker and date."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
)

from tickerloom.columns import BAR_KEY, CORPORATE_ACTION_COLUMNS, OHLCV

RELATIVE_TOLERANCE = 1e-9


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources, tagging each row with its `source` name and `priority` (0 for the first source)."""
    tagged_sources = (
        df.withColumns({"source": lit(name), "priority": lit(priority)})
        for priority, (name, df) in enumerate(sources.items())
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_sources,
    )


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate bars across sources, taking all values from the first source that contains each bar."""
    combined = _union_sources(sources)
    value_columns = [
        name for name in (*OHLCV, *CORPORATE_ACTION_COLUMNS) if name in combined.columns
    ]
    return combined.groupBy(*BAR_KEY).agg(
        *(min_by(name, "priority").alias(name) for name in value_columns),
        lit(list(sources))[F.min("priority")].alias("source"),
        count("*").cast("int").alias("source_count"),
    )


def reconcile(
    provider: DataFrame,
    sources: Mapping[str, DataFrame],
    tolerance: float = RELATIVE_TOLERANCE,
) -> DataFrame:
    """Reconcile bars against the provider per source and ticker, within the date range the source covers.

    The sources are read twice, so they should be materialized or cheap to recompute.
    """
    source_bars = _union_sources(sources).select(
        "source", *BAR_KEY, struct(*OHLCV).alias("checked")
    )
    date_ranges = source_bars.groupBy("source", "ticker").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    provider_bars = (
        provider.join(date_ranges, "ticker")
        .filter(col("date").between(col("first"), col("last")))
        .select("source", *BAR_KEY, struct(*OHLCV).alias("trusted"))
    )

    def values_match(column_name: str) -> Column:
        source_value = col("checked")[column_name].cast("double")
        provider_value = col("trusted")[column_name].cast("double")
        within_tolerance = F.abs(source_value - provider_value) <= tolerance * greatest(
            F.abs(source_value), F.abs(provider_value)
        )
        return coalesce(within_tolerance, source_value.eqNullSafe(provider_value))

    in_both = col("checked").isNotNull() & col("trusted").isNotNull()
    all_match = reduce(and_, map(values_match, OHLCV))
    return (
        source_bars.join(provider_bars, ["source", *BAR_KEY], "full")
        .groupBy("source", "ticker")
        .agg(
            count("checked").alias("source_bars"),
            count_if(in_both & all_match).alias("matching"),
            count_if(in_both & ~all_match).alias("differing"),
            count_if(col("trusted").isNull()).alias("only_in_source"),
            count_if(col("checked").isNull()).alias("only_in_provider"),
        )
    )
