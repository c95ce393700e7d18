"""Audit log records for a run's inputs, data quality checks and outputs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tickerloom.sinks.audit import ERROR, INFO, WARNING, AuditLog
from tickerloom.sources.intake import QUARANTINED, Intake
from tickerloom.workspace import observe_metrics, run_concurrently

QUALITY_CHECKS = ("null_cells", "bad_price_rows", "zero_volume_rows", "date_gaps")


def to_audit_records(
    df: DataFrame,
    scope: Sequence[str],
    stage: str,
    subject: Column,
    metrics: Sequence[str],
    level: Column,
) -> DataFrame:
    """Unpivot to one audit record per row and metric. `level` may reference `value` and defaults to INFO if null."""
    unpivoted = df.withColumn("subject", subject).unpivot(
        [*scope, "subject"], list(metrics), "metric", "value"
    )
    return unpivoted.withColumns(
        {"stage": lit(stage), "level": coalesce(level, lit(INFO))}
    )


def build_input_records(
    requested: DataFrame | None, quality: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build records of each requested ticker's bar count (ERROR if zero) and quality issues (WARNING if any)."""
    ticker_quality = (
        quality
        if requested is None
        else requested.join(quality, [*scope, "ticker"], "left")
    )
    ticker, value = col("ticker"), col("value")
    extracted = ticker_quality.withColumn("rows", zeroifnull("bars"))
    return to_audit_records(
        extracted, scope, "extract", ticker, ["rows"], when(value == 0, ERROR)
    ).unionByName(
        to_audit_records(
            quality, scope, "validate", ticker, QUALITY_CHECKS, when(value > 0, WARNING)
        )
    )


def build_status_records(statuses: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build an error record for each requested ticker that did not load, with its `status` as the detail."""
    missing = statuses.filter("status != 'loaded'").withColumns(
        {"detail": col("status"), "not_loaded": lit(1)}
    )
    return to_audit_records(
        missing,
        [*scope, "detail"],
        "extract",
        col("ticker"),
        ["not_loaded"],
        lit(ERROR),
    )


def record_intake(audit: AuditLog, intake: Intake, output_dir: str) -> Intake:
    """Write a run's `quarantine/` and `file_account/`, and log the counts observed during the writes."""
    tables = {
        "quarantine": observe_metrics(intake.rejected, count("*").alias("quarantined"))
    }
    if intake.files is not None:
        quarantined_count = count_if(col("status") == QUARANTINED).alias(
            "files_quarantined"
        )
        tables["file_account"] = observe_metrics(
            intake.files, count("*").alias("files"), quarantined_count
        )
    writes = (
        partial(df.write.parquet, f"{output_dir}/{name}", "overwrite")
        for name, (df, _) in tables.items()
    )
    run_concurrently(audit.spark, *writes)

    counts = {
        name: lit(value)
        for _, observation in tables.values()
        for name, value in observation.get.items()
        if name != "rows"
    }
    level = when(col("metric").endswith("quarantined") & (col("value") > 0), WARNING)
    totals = audit.spark.range(1, numPartitions=1).withColumns(counts)
    audit.append(
        to_audit_records(totals, (), "extract", lit("all"), list(counts), level)
    )
    return (
        intake
        if intake.files is None
        else replace(intake, files=read_file_account(audit.spark, output_dir))
    )


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines and files quarantined by a run on user-supplied files."""
    return spark.read.parquet(f"{output_dir}/quarantine")


def read_file_account(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ingestion status of every user-supplied file that a run discovered."""
    return spark.read.parquet(f"{output_dir}/file_account")


def build_load_records(
    row_counts: DataFrame, subject_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Build a record of the number of `rows` written for each subject."""
    return to_audit_records(
        row_counts, scope, "load", col(subject_column), ["rows"], lit(INFO)
    )


def build_top_mover_record(movers: DataFrame) -> DataFrame:
    """Build a record of the run's largest daily move, if there is one."""
    return movers.filter("place = 1 AND daily_return_percent IS NOT NULL").select(
        lit("transform").alias("stage"),
        col("ticker").alias("subject"),
        lit("top_mover").alias("metric"),
        col("place").alias("value"),
        lit(INFO).alias("level"),
        to_json(struct("date", "daily_return_percent")).alias("detail"),
    )


def compute_run_totals(quality: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Count the tickers loaded and the quality issues found in a run."""
    return quality.groupBy(*scope).agg(
        count("*").alias("tickers_loaded"), F.sum("issues").alias("total_issues")
    )


def build_run_records(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build run-level records from the output of `compute_run_totals` with `tickers_requested` added."""
    metrics = ["tickers_requested", "tickers_loaded", "total_issues"]
    return to_audit_records(
        totals.fillna(0, metrics), scope, "run", lit("all"), metrics, lit(INFO)
    )
