"""Provider call metrics: success counts, on-time delivery and failure bursts."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tickerloom.distributed.joins import salted_join
from tickerloom.functions.times import utc_day, utc_time

STATUSES = ("ok", "empty", "error")
DELIVERY_DEADLINE = dt.timedelta(hours=1)
MAX_BURST_GAP = dt.timedelta(minutes=30)

# Calls that returned more rows than this are salted to spread the join across tasks.
ROWS_PER_SALT = 100_000


def calls_with_status(calls: DataFrame, status: str) -> DataFrame:
    """Filter calls by status and convert `called_at` to timezone-naive UTC. Duplicates are kept."""
    called_at = utc_time(col("called_at")).alias("called_at")
    return calls.filter(col("status") == status).select(
        "fetch_id", "ticker", called_at, "error_kind"
    )


def daily_reliability(calls: DataFrame, landed: DataFrame) -> DataFrame:
    """Summarize each UTC day: calls by status, tickers requested and fetched, rows delivered and most common error."""
    day = utc_day(col("called_at")).alias("call_day")
    calls = calls.select("fetch_id", day, "ticker", "status", "error_kind").distinct()
    rows_per_fetch = landed.groupBy("fetch_id").agg(count_distinct("seq").alias("rows"))
    status_conditions = {
        f"{status}_calls": col("status") == status for status in STATUSES
    }
    per_ticker = (
        calls.join(rows_per_fetch, "fetch_id", "left")
        .groupBy("call_day", "ticker")
        .agg(
            count("*").alias("calls"),
            *(
                count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            ),
            F.sum("rows").alias("rows"),
        )
    )
    per_day = per_ticker.groupBy("call_day").agg(
        *(F.sum(name).alias(name) for name in ("calls", *status_conditions)),
        count("*").alias("tickers_requested"),
        count_if(col("ok_calls") > 0).alias("tickers_fetched"),
        zeroifnull(F.sum("rows")).alias("rows_delivered"),
    )
    top_errors = (
        calls.filter(status_conditions["error_calls"] & col("error_kind").isNotNull())
        .groupBy("call_day", "error_kind")
        .count()
        .groupBy("call_day")
        .agg(
            min_by("error_kind", struct(-col("count"), "error_kind")).alias("top_error")
        )
    )
    return per_day.join(top_errors, "call_day", "left")


def delivery_outcomes(
    calls: DataFrame, landed: DataFrame, deadline: dt.timedelta = DELIVERY_DEADLINE
) -> DataFrame:
    """Count each call's rows that landed within the deadline. Both inputs must be deduplicated and timezone-naive."""
    due_times = calls.select(
        "fetch_id", "called_at", (col("called_at") + lit(deadline)).alias("due_at")
    )
    on_time = (
        salted_join(
            landed, due_times, "fetch_id", spread_by="seq", rows_per_salt=ROWS_PER_SALT
        )
        .filter(col("landed_at").between(col("called_at"), col("due_at")))
        .groupBy("fetch_id")
        .agg(count("*").alias("on_time_rows"), F.max("date").alias("newest_date"))
    )
    outcomes = calls.join(on_time, "fetch_id", "left").fillna(0, ["on_time_rows"])
    return outcomes.withColumn("overdue", col("on_time_rows") == 0)


def failures_to_bursts(failures: DataFrame) -> DataFrame:
    """Convert each deduplicated failed call to a single-failure burst."""
    return failures.selectExpr(
        *(
            "ticker",
            "called_at AS first_failure",
            "called_at AS last_failure",
            "1L AS failures",
        ),
        *("error_kind AS last_error_kind", "fetch_id AS last_fetch_id"),
    )


def merge_bursts(bursts: DataFrame, max_gap: dt.timedelta = MAX_BURST_GAP) -> DataFrame:
    """Sessionize each ticker's failures by merging bursts that overlap or are at most `max_gap` apart.

    Bursts that start in the same time bucket of length `max_gap` always merge. They are pre-aggregated, so the
    window processes one row per bucket regardless of how often a ticker fails.
    """
    since_epoch = col("first_failure") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    buckets = bursts.groupBy(
        "ticker", call_function("div", since_epoch, lit(max_gap))
    ).agg(
        F.min("first_failure").alias("first"),
        F.max(struct("last_failure", "last_fetch_id", "last_error_kind")).alias("last"),
        F.sum("failures").alias("failures"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("first")
    previous_end = F.max("last.last_failure").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = when(col("first") <= previous_end + lit(max_gap), None).otherwise(
        col("first")
    )
    return (
        buckets.withColumn("start", burst_start)
        .withColumn("first_failure", F.max("start").over(ticker_window))
        .groupBy("ticker", "first_failure")
        .agg(F.max("last").alias("last"), F.sum("failures").alias("failures"))
        .select("*", "last.*")
        .select(*bursts.columns)
    )
