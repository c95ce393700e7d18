"""Jobs that process a user-supplied folder for selected tickers, all tickers, or many watchlists at once."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.columns import MOVE_COLUMNS, WATCHLIST_KEY, SUMMARY_COLUMNS
from tickerloom.jobs.market import run_market
from tickerloom.jobs.records import read_quarantine, record_intake, build_status_records
from tickerloom.jobs.watchlists import MEMBER_KEY, read_summaries, run_watchlist_stages
from tickerloom.operators.selection import filter_trailing_period
from tickerloom.operators.watchlists import compute_load_status, build_ticker_requests
from tickerloom.sinks.audit import AuditLog
from tickerloom.sources.bar_folders import read_csv_folder, read_json_folder
from tickerloom.sources.bar_tables import read_bars
from tickerloom.sources.exports import read_csv, read_matrix_rows
from tickerloom.sources.intake import Intake
from tickerloom.workspace import materialize

# Readers for CSV downloads, JSON feed messages, and any format that `read_bars` can detect.
FOLDER_READERS = {"csv": read_csv_folder, "json": read_json_folder, "mixed": read_bars}


def run_folder(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    output_dir: str,
    tickers: Sequence[str] | None = None,
    period: str | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Write all `run_market` outputs for a folder and return the written summary with ingestion counts.

    All tickers and dates are included by default. `duplicate_lines` counts a ticker's lines dropped for repeating an
    earlier timestamp, and `quarantined` counts the folder's rejected lines and whole files. Neither fails the run.
    """
    get_intake = cache(partial(_get_reader(file_format), spark, input_dir))
    summary = run_market(spark, get_intake, output_dir, tickers, period, as_of)
    return summary.join(
        filter_trailing_period(get_intake().rows, period, as_of)
        .groupBy("ticker")
        .count(),
        "ticker",
    ).select(
        *("ticker", *SUMMARY_COLUMNS, "issues"),
        (col("count") - col("trading_days")).alias("duplicate_lines"),
        lit(read_quarantine(spark, output_dir).count())
        .cast("long")
        .alias("quarantined"),
    )


def run_folder_watchlists(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    watchlists: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write all `run_watchlists` outputs, including sheets, reading the folder once for all watchlists.

    Returns each watchlist's distinct entries with their `status`. Load failures are also recorded in the audit log.
    Loaded entries include metrics from the written summary and top movers, and their correlation matrix row.
    """
    reader = _get_reader(file_format)
    with AuditLog(spark, f"{output_dir}/audit_log").attempt() as audit:
        intake = record_intake(audit, reader(spark, input_dir), output_dir)
        loaded = run_watchlist_stages(
            audit, intake.rows, watchlists, output_dir, sheets=True
        )
        requested = build_ticker_requests(watchlists, None).select(
            *MEMBER_KEY, "bad_period"
        )
        statuses = materialize(
            compute_load_status(
                requested, loaded, intake.rows, intake.files, WATCHLIST_KEY
            )
        )
        audit.append(build_status_records(statuses, WATCHLIST_KEY))

    mover_counts = (
        read_csv(
            spark, f"{output_dir}/top_movers", ("watchlist_id", *MOVE_COLUMNS, "place")
        )
        .groupBy(*MEMBER_KEY)
        .count()
    )
    summaries = (
        read_summaries(spark, output_dir)
        .join(mover_counts, MEMBER_KEY, "left")
        .fillna(0, ["count"])
    )
    return statuses.join(
        summaries.join(read_matrix_rows(spark, output_dir), MEMBER_KEY),
        MEMBER_KEY,
        "left",
    ).select(
        *(*MEMBER_KEY, "status", "trading_days", "cumulative_return_percent", "issues"),
        col("count").alias("mover_rows"),
        "correlations",
    )


def _get_reader(file_format: str) -> Callable[[SparkSession, str], Intake]:
    if file_format not in FOLDER_READERS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(FOLDER_READERS)}"
        )
    return FOLDER_READERS[file_format]
