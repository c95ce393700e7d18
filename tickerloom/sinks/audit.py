"""The audit log: an append-only Parquet table with one partition per run attempt."""

import datetime as dt
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tickerloom.workspace import Folder

SCHEMA = (
    "watchlist_id bigint, stage string, subject string, metric string, value bigint, level string, "
    "run_timestamp string, detail string, run_id string"
)
INFO, WARNING, ERROR = "INFO", "WARNING", "ERROR"

log = logging.getLogger(__name__)


def read_audit_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit records of all attempts. `run_id` sorts by start time."""
    return spark.read.schema(SCHEMA).parquet(path)


class AuditLog:
    """Audit log for a single run attempt. Every record carries the attempt's UTC start time."""

    def __init__(self, spark: SparkSession, path: str):
        started_at = dt.datetime.now(dt.UTC)
        self.spark = spark
        self.path = path
        self.run_id = f"{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.run_timestamp = run_timestamp(started_at)
        existing_run_ids = (
            name.removeprefix("run_id=") for name in Folder(spark, path).names()
        )
        self.previous_run_id = max(existing_run_ids, default=None)

    def append(self, records: DataFrame) -> None:
        """Append records with stage, subject, metric, value and level, and optionally watchlist_id and detail."""
        timestamped = records.withColumns(
            {
                "value": col("value").cast("bigint"),
                "run_timestamp": lit(self.run_timestamp),
            }
        )
        timestamped.write.parquet(f"{self.path}/run_id={self.run_id}", mode="append")

    def note(
        self,
        stage: str,
        subject: str,
        metric: str,
        value: int = 1,
        level: str = INFO,
        detail: str = "",
    ) -> None:
        """Append a single record and also send it to the Python logger."""
        log.log(
            logging.getLevelNamesMapping()[level],
            "%s %s: %s=%s %s",
            stage,
            subject,
            metric,
            value,
            detail,
        )
        fields = dict(
            stage=stage,
            subject=subject,
            metric=metric,
            value=value,
            level=level,
            detail=detail,
        )
        single_row = self.spark.range(1, numPartitions=1)
        self.append(
            single_row.select(
                *(lit(field).alias(name) for name, field in fields.items())
            )
        )

    def records(self) -> DataFrame:
        return read_audit_log(self.spark, self.path).filter(
            col("run_id") == self.run_id
        )

    def unfinished_detail(self, stage: str, subject: str) -> str | None:
        """Return the detail the previous attempt logged for this stage and subject, if any, unless it completed."""
        if self.previous_run_id is None:
            return None
        matching_detail = when(
            (col("stage") == stage) & (col("subject") == subject), col("detail")
        )
        previous = read_audit_log(self.spark, self.path).filter(
            col("run_id") == self.previous_run_id
        )
        detail, completed_count = previous.agg(
            F.max(matching_detail), count_if(col("metric") == "completed")
        ).first()
        return None if completed_count else detail

    @contextmanager
    def attempt(self) -> Iterator["AuditLog"]:
        """Record the attempt's start, outcome and duration in seconds. Failures are recorded, then re-raised.

        An attempt with a start record but no outcome is still running, or its process was killed.
        """
        start_time = time.monotonic()
        self.note("attempt", "all", "started", 0)
        try:
            yield self
        except Exception as error:
            try:
                self.note(
                    "attempt",
                    "all",
                    "failed",
                    round(time.monotonic() - start_time),
                    ERROR,
                    repr(error),
                )
            except Exception as audit_error:
                error.add_note(
                    f"The failure could not be added to the audit log: {audit_error!r}"
                )
            raise
        self.note("attempt", "all", "completed", round(time.monotonic() - start_time))


def run_timestamp(timestamp: dt.datetime | None = None) -> str:
    """Format a timestamp for reports and audit records. Defaults to the current UTC time."""
    return f"{timestamp or dt.datetime.now(dt.UTC):%Y-%m-%d %H:%M:%S}"
