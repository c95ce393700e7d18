"""Data-quality checks on clean bars. Failures are only reported; they never drop a bar or fail a run."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    explode,
    least,
    lit,
    sort_array,
    stack,
    try_divide,
    when,
)

from tickerloom.columns import BAR_KEY, OHLCV
from tickerloom.functions.times import utc_hour, full_days_between
from tickerloom.operators.cleaning import normalize
from tickerloom.operators.indicators import standard_deviation
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize

# The longest date gap expected from a weekend plus holidays.
MAX_GAP_DAYS = 5
STALE_AFTER_BARS = 4
BASELINE_BARS = 30
MAX_SCORE = 5

NULL_COUNTS = tuple(f"null_{name}" for name in OHLCV)


def _null_checks() -> dict[str, Column]:
    return {
        check_name: col(name).isNull() for check_name, name in zip(NULL_COUNTS, OHLCV)
    }


def _has_bad_price() -> Column:
    return least("open", "close") <= 0


def _has_zero_volume() -> Column:
    return col("volume") == 0


def with_gap_days(bars: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add `prev_date` and `gap_days`, the number of full 24-hour days since the ticker's previous bar."""
    prev_date = Series(scope).previous("date")
    return bars.withColumns(
        {"prev_date": prev_date, "gap_days": full_days_between(prev_date, col("date"))}
    )


def issue_counts(max_gap_days: int = MAX_GAP_DAYS) -> list[Column]:
    """Build aggregates for the output of `with_gap_days`: a failure count per check and their total as `issues`."""
    checks = {
        **_null_checks(),
        "bad_price_rows": _has_bad_price(),
        "zero_volume_rows": _has_zero_volume(),
        "date_gaps": col("gap_days") > max_gap_days,
    }
    counts = {name: count_if(failed) for name, failed in checks.items()}
    counts["issues"] = reduce(add, counts.values())
    return [count.alias(name) for name, count in counts.items()]


def validate(
    bars: DataFrame, scope: Sequence[str] = (), max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each ticker's bar count, plus issue counts and pass flags for the null, price, volume and gap checks."""
    counts = (
        with_gap_days(bars, scope)
        .groupBy(*scope, "ticker")
        .agg(F.count("*").alias("bars"), *issue_counts(max_gap_days))
    )
    null_cells = reduce(add, map(col, NULL_COUNTS))
    return counts.withColumns(
        {
            "null_cells": null_cells,
            "nulls_passed": null_cells == 0,
            "prices_passed": col("bad_price_rows") == 0,
            "volume_passed": col("zero_volume_rows") == 0,
            "gaps_passed": col("date_gaps") == 0,
        }
    )


def with_total_issues(quality_report: DataFrame) -> DataFrame:
    """Add `total_issues`, the issue count across all tickers, to every row."""
    quality_report = materialize(quality_report)
    return quality_report.withColumn(
        "total_issues", quality_report.agg(F.sum("issues")).scalar()
    )


def check_rows(landed: DataFrame) -> DataFrame:
    """Apply the row-level checks, which need no adjacent bars, to landed rows."""
    return normalize(landed).select(
        "seq",
        utc_hour(col("landed_at")).alias("hour_start"),
        reduce(add, (is_null.cast("int") for is_null in _null_checks().values())).alias(
            "null_cells"
        ),
        _has_bad_price().alias("bad_price"),
        _has_zero_volume().alias("zero_volume"),
    )


def count_issues_per_hour(check_results: DataFrame) -> DataFrame:
    """Aggregate the output of `check_rows` into hourly issue counts. The input must already be deduplicated."""
    counts = {
        "null_cells": F.sum("null_cells"),
        "bad_price_rows": count_if("bad_price"),
        "zero_volume_rows": count_if("zero_volume"),
    }
    counts["issues"] = reduce(add, counts.values())
    hourly_counts = check_results.groupBy("hour_start").agg(
        F.count("*").alias("landed_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return hourly_counts.withColumn(
        "level", when(col("issues") > 0, "WARNING").otherwise("INFO")
    )


def find_gaps(bars: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return one row per pair of consecutive bars more than `max_gap_days` apart."""
    gaps = with_gap_days(bars).filter(col("gap_days") > max_gap_days)
    return gaps.select("ticker", "prev_date", "date", "gap_days")


def find_bad_values(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed null, price or volume check."""
    return _find_violations(
        bars,
        {
            **_null_checks(),
            "bad_price": _has_bad_price(),
            "zero_volume": _has_zero_volume(),
        },
    )


def find_inconsistencies(
    bars: DataFrame, stale_after: int = STALE_AFTER_BARS
) -> DataFrame:
    """Return one row per bar and violated rule: inconsistent OHLC prices, negative volume or a stale close."""
    series = Series()
    high = col("high")
    low = col("low")
    same_close_checks = (
        col("close") == series.previous("close", lag)
        for lag in range(1, stale_after + 1)
    )
    rules = {
        "high_below_low": high < low,
        "open_outside_range": (high >= low) & ~col("open").between(low, high),
        "close_outside_range": (high >= low) & ~col("close").between(low, high),
        "nonpositive_range": least(high, low) <= 0,
        "negative_volume": col("volume") < 0,
        "stale_close": col("_stale"),
    }
    return _find_violations(
        bars.withColumn("_stale", reduce(and_, same_close_checks)), rules
    )


def find_outliers(
    bars: DataFrame, length: int = BASELINE_BARS, max_score: float = MAX_SCORE
) -> DataFrame:
    """Find return and volume outliers relative to the ticker's previous `length` bars.

    `bars` must include returns. Returns are scored against the trailing standard deviation and volumes against
    the trailing median.
    """
    series = Series()
    returns = col("daily_return_percent")
    volume = col("volume").cast("double")
    prior_volumes = array(
        *(series.previous("volume", lag) for lag in range(1, length + 1))
    )
    bars_with_history = bars.withColumn(
        "_deviation", standard_deviation(series.total, returns, length)
    )
    bars_with_history = bars_with_history.withColumns(
        {"_deviation": series.previous("_deviation"), "_volumes": prior_volumes}
    )
    # The minimum is a lower bound on the median, so most bars are ruled out without sorting. Nulls sort first.
    sorted_volumes = sort_array("_volumes")
    is_candidate = (
        F.abs(volume) >= array_min("_volumes") * float(max_score)
    ) & sorted_volumes[0].isNotNull()
    median = when(
        is_candidate,
        (sorted_volumes[(length - 1) // 2].cast("double") + sorted_volumes[length // 2])
        / 2,
    )
    unpivoted_metrics = stack(
        lit(2), lit("return"), returns, "_deviation", lit("volume"), volume, median
    )
    scored = bars_with_history.select(
        *BAR_KEY, unpivoted_metrics.alias("kind", "observed", "baseline")
    ).withColumn("score", try_divide("observed", "baseline"))
    return scored.filter((col("baseline") > 0) & (F.abs("score") > max_score))


def _find_violations(bars: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violations = array(*(when(failed, name) for name, failed in rules.items()))
    return bars.select(*BAR_KEY, explode(violations).alias("finding"), *OHLCV).filter(
        col("finding").isNotNull()
    )
