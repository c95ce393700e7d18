"""Streaming jobs that consume the provider's landed rows and the fetch call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.functions.times import utc_time
from tickerloom.jobs.incremental import IndicatorTable
from tickerloom.operators.calls import (
    MAX_BURST_GAP,
    DELIVERY_DEADLINE,
    failures_to_bursts,
    calls_with_status,
    delivery_outcomes,
    merge_bursts,
)
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.quality import count_issues_per_hour, check_rows
from tickerloom.sinks.batches import TableSpec, TimeRange, materialize_with_time_range
from tickerloom.streaming.base import StreamJob
from tickerloom.workspace import materialize

CHECKED_ROWS_SPEC = TableSpec(
    "seq bigint, hour_start timestamp_ntz, null_cells int, bad_price boolean, zero_volume boolean",
    ("seq",),
    timed="hour_start",
)
HOURLY_QUALITY_SPEC = TableSpec(
    "hour_start timestamp_ntz, landed_rows bigint, null_cells bigint, bad_price_rows bigint, "
    "zero_volume_rows bigint, issues bigint, level string",
    ("hour_start",),
    timed="hour_start",
)
LANDINGS_SPEC = TableSpec(
    "seq bigint, fetch_id bigint, landed_at timestamp_ntz, date timestamp_ntz",
    ("seq",),
    timed="landed_at",
)
OUTCOMES_SPEC = TableSpec(
    "fetch_id bigint, ticker string, called_at timestamp_ntz, on_time_rows bigint, "
    "newest_date timestamp_ntz, overdue boolean",
    ("fetch_id",),
    timed="called_at",
)
FAILURES_SPEC = TableSpec(
    "fetch_id bigint, ticker string, called_at timestamp_ntz, error_kind string",
    ("fetch_id",),
    timed="called_at",
)
BURSTS_SPEC = TableSpec(
    "ticker string, first_failure timestamp_ntz, last_failure timestamp_ntz, failures bigint, "
    "last_error_kind string, last_fetch_id bigint",
    ("ticker", "first_failure"),
    timed="last_failure",
)


class EnrichedBars(StreamJob):
    """Incrementally updates the `enriched` table to match the indicators computed over all rows received so far."""

    sources = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.indicators = IndicatorTable(spark, folder)
        self.result = self.indicators.bars

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.indicators.refresh(clean_bars(batch_df), batch_id)


class HourlyQuality(StreamJob):
    """Maintains the `hours` table: row and data quality issue counts per UTC landing hour, deduplicated by `seq`."""

    sources = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.checked = self.open("checked_rows", CHECKED_ROWS_SPEC)
        self.result = self.open("hours", HOURLY_QUALITY_SPEC)

    def prepare(self, landed_df: DataFrame) -> DataFrame:
        return check_rows(landed_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, time_range = materialize_with_time_range(batch_df, "hour_start")
        hours_df = (
            self.checked.append_unseen(batch_df, batch_id, time_range)
            .select("hour_start")
            .distinct()
        )
        affected_df = self.checked.history(batch_id + 1, time_range).join(
            broadcast_if_small(hours_df), "hour_start", "left_semi"
        )
        self.result.append(count_issues_per_hour(affected_df), batch_id)


class DeliveryMonitor(StreamJob):
    """Maintains the `outcomes` table: on-time row counts per successful call. Calls and rows may arrive in any order."""

    sources = ("fetch_calls", "price_bars")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.landings = self.open("landings", LANDINGS_SPEC)
        self.result = self.open("outcomes", OUTCOMES_SPEC)

    def prepare(self, calls_df: DataFrame, landed_df: DataFrame) -> DataFrame:
        """Union successful calls and landed rows so they share one checkpoint. Only landed rows have a `seq`."""
        time_cols = (
            utc_time(col("landed_at")).alias("landed_at"),
            utc_time(col("bar_time")).alias("date"),
        )
        successful_df = calls_with_status(calls_df, "ok").drop("error_kind")
        return successful_df.unionByName(
            landed_df.select("seq", "fetch_id", *time_cols), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df, time_range = materialize_with_time_range(
            batch_df, coalesce("landed_at", "called_at")
        )
        new_landings_df = self.landings.append_unseen(
            events_df.dropna(subset="seq"), batch_id, time_range
        )
        # A call and its on-time rows are at most one delivery deadline apart.
        lookup_range = TimeRange(
            time_range.first - lit(DELIVERY_DEADLINE),
            time_range.last + lit(DELIVERY_DEADLINE),
        )
        affected_df = self.result.history(batch_id, lookup_range).join(
            new_landings_df.select("fetch_id").distinct(), "fetch_id", "left_semi"
        )
        call_cols = ["fetch_id", "ticker", "called_at"]
        calls_df = materialize(
            events_df.filter("seq IS NULL")
            .select(call_cols)
            .union(affected_df.select(call_cols))
            .distinct()
        )
        self.result.append(
            delivery_outcomes(
                calls_df, self.landings.history(batch_id + 1, lookup_range)
            ),
            batch_id,
        )


class FailureBursts(StreamJob):
    """Sessionizes failed calls into the `bursts` table, merging new failures with bursts within `MAX_BURST_GAP`."""

    sources = ("fetch_calls",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.failures = self.open("failures", FAILURES_SPEC)
        self.result = self.open("bursts", BURSTS_SPEC)

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        return calls_with_status(calls_df, "error")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        failures_df, time_range = materialize_with_time_range(batch_df, "called_at")
        new_failures_df = self.failures.append_unseen(failures_df, batch_id, time_range)
        # `last_failure` never decreases, so if any version of a burst is in this range, its latest version is too.
        candidates_df = self.result.history(
            batch_id, TimeRange(time_range.first - lit(MAX_BURST_GAP))
        )
        existing_df = self.result.read(
            candidates_df.filter(
                col("first_failure") <= time_range.last + lit(MAX_BURST_GAP)
            )
        )
        self.result.append(
            self.result.changes(
                existing_df,
                merge_bursts(existing_df.union(failures_to_bursts(new_failures_df))),
            ),
            batch_id,
        )
