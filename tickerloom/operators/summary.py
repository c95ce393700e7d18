"""Per-ticker summaries and their rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    rint,
    stack,
    struct,
    when,
)

from tickerloom.distributed.medians import exact_median
from tickerloom.functions.numeric import (
    from_fixed_point,
    round_half_even,
    to_fixed_point,
    truncated_mean,
)
from tickerloom.operators.indicators import (
    RETURN_DIGITS,
    return_columns,
    rsi,
    volatility,
)
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize

UNKNOWN = "UNKNOWN"
ALL = "ALL"


def summarize(
    bars_df: DataFrame,
    scope: Sequence[str] = (),
    extra: Sequence[Column] = (),
    fill: bool = True,
) -> DataFrame:
    """Summarise each ticker's clean bars; `extra` adds aggregates to the same pass.

    First and last values are selected by date and do not skip nulls. Volatility and RSI match the `enrich`
    output for the last bar, but are computed for that bar only.
    """
    series, close = Series(scope), col("close")
    returns_df = bars_df.withColumns(
        {
            **return_columns(series, fill),
            "_change": close - series.previous(close),
            "_age": series.bars_after(),
        }
    )

    def sum_last_n(value: Column, length: int) -> Column:
        recent_value = when(col("_age") < length, value)
        return when(count(recent_value) == length, F.sum(recent_value))

    aggregates = _summary_aggregates(
        volatility(sum_last_n, col("daily_return_percent")),
        rsi(sum_last_n, col("_change")),
    )
    return returns_df.groupBy(*series.keys).agg(*aggregates, *extra)


def summarize_enriched(
    enriched_df: DataFrame, scope: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Build the same summary as `summarize` from precomputed indicators, without window functions."""
    aggregates = _summary_aggregates(
        max_by("volatility_30d_percent", "date"), max_by("rsi_14", "date")
    )
    return enriched_df.groupBy(*Series(scope).keys).agg(*aggregates, *extra)


def _summary_aggregates(last_volatility: Column, last_rsi: Column) -> list[Column]:
    mean_return = rint(avg(to_fixed_point(col("daily_return_percent"), RETURN_DIGITS)))
    return [
        round_half_even(min_by("close", "date"), 2).alias("start_price"),
        round_half_even(max_by("close", "date"), 2).alias("end_price"),
        round_half_even(max_by("cumulative_return_percent", "date"), 2).alias(
            "cumulative_return_percent"
        ),
        from_fixed_point(mean_return, RETURN_DIGITS).alias("avg_daily_return_percent"),
        last_volatility.alias("volatility_30d_percent"),
        round_half_even(last_rsi, 1).alias("rsi_14"),
        truncated_mean(col("volume")).alias("avg_volume"),
        count("*").alias("trading_days"),
    ]


def return_sort_order() -> list[Column]:
    """Return the summary sort order: cumulative return descending with nulls last, then ticker."""
    return [desc_nulls_last("cumulative_return_percent"), asc("ticker")]


def performer_aggregates() -> list[Column]:
    """Return aggregates for a summary's top and worst performers, ignoring tickers with a null return."""
    cumulative_return = col("cumulative_return_percent")
    sort_key = when(
        cumulative_return.isNotNull(),
        struct((-cumulative_return).alias("loss"), "ticker"),
    )
    return [
        F.min(sort_key)["ticker"].alias("top_performer"),
        F.max(cumulative_return).alias("top_return_percent"),
        F.max(sort_key)["ticker"].alias("worst_performer"),
        F.min(cumulative_return).alias("worst_return_percent"),
    ]


def roll_up_sectors(summary_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Compute counts, exact medians and top and worst performers by exchange, by sector, by both and overall."""
    group_keys = ["grain", "exchange_code", "sector"]
    joined_df = summary_df.join(listings_df, "ticker", "left").fillna(
        UNKNOWN, ["exchange_code", "sector"]
    )
    metrics = ["cumulative_return_percent", "volatility_30d_percent"]
    grains = {
        "exchange_sector": ("exchange_code", "sector"),
        "exchange": ("exchange_code", lit(ALL)),
        "sector": (lit(ALL), "sector"),
        "market": (lit(ALL), lit(ALL)),
    }
    stack_args = (
        arg for grain, columns in grains.items() for arg in (lit(grain), *columns)
    )
    stacked_df = materialize(
        joined_df.select("ticker", "exchange_code", "sector", *metrics)
    ).select(
        "ticker", *metrics, stack(lit(len(grains)), *stack_args).alias(*group_keys)
    )
    counts_df = stacked_df.groupBy(*group_keys).agg(
        count("*").alias("tickers"),
        count_if(col(metrics[0]) > 0).alias("gainers"),
        *performer_aggregates(),
    )
    medians_df = exact_median(
        stacked_df.unpivot(group_keys, metrics, "figure", "value"),
        [*group_keys, "figure"],
        "value",
        "median",
    )
    medians_df = (
        medians_df.groupBy(*group_keys).pivot("figure", metrics).agg(F.max("median"))
    )
    return counts_df.join(medians_df, group_keys, "left").select(
        *group_keys,
        "tickers",
        "gainers",
        col(metrics[0]).alias("median_return_percent"),
        col(metrics[1]).alias("median_volatility_percent"),
        "top_performer",
        "worst_performer",
    )
