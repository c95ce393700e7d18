"""End-to-end job runs and exports. Each query reads its result back from the files it wrote."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from tickerloom.columns import (
    BAR_COLUMNS,
    ENRICHED_COLUMNS,
    MOVE_COLUMNS,
    WATCHLIST_KEY,
    REPORT_COLUMNS,
)
from tickerloom.jobs import watchlists as watchlist_job
from tickerloom.jobs.market import run_market
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.indicators import enrich
from tickerloom.operators.movers import biggest_moves
from tickerloom.operators.periods import month_end_summaries
from tickerloom.operators.quality import validate
from tickerloom.operators.selection import DEFAULT_PERIOD, filter_trailing_period
from tickerloom.operators.summary import return_sort_order, summarize_enriched
from tickerloom.plans.inputs import landed_rows, read_watchlist_bars, read_market_bars
from tickerloom.sinks.audit import AuditLog, read_audit_log, run_timestamp
from tickerloom.sinks.files import (
    with_legacy_headers,
    write_csv,
    write_json,
    write_per_ticker,
)
from tickerloom.sources.exports import (
    SHEET_LABEL_COLUMNS,
    read_csv,
    read_export,
    read_json,
    read_sheet_cells,
    register_exports,
)
from tickerloom.sources.landed import read_table
from tickerloom.workspace import cached, materialize, new_temp_path, run_concurrently

# Joins all three exports to get each ticker's summary metrics, latest bar and top-mover count.
LATEST_FROM_EXPORTS_SQL = """
    WITH series AS (
        SELECT ticker, count(*) AS enriched_rows, max(date) AS last_date, max_by(close, date) AS close,
               max_by(daily_return_percent, date) AS daily_return_percent,
               max_by(ma_7, date) AS ma_7, max_by(rsi_14, date) AS rsi_14
        FROM enriched GROUP BY ticker
    ), moves AS (
        SELECT ticker, count(*) AS mover_rows FROM top_movers GROUP BY ticker
    )
    SELECT ticker, cumulative_return_percent, avg_volume, enriched_rows, last_date, close,
           daily_return_percent, ma_7, series.rsi_14, coalesce(mover_rows, 0) AS mover_rows
    FROM performance_summary JOIN series USING (ticker) LEFT JOIN moves USING (ticker)
"""

# Joins a watchlist's four exports to get each member's closes, most correlated ticker, return and top-mover count.
MEMBERS_FROM_EXPORTS_SQL = """
    WITH closes AS (
        SELECT watchlist_id, ticker, count(*) AS price_rows, count(close) AS close_count,
               max_by(close, date) FILTER (WHERE close IS NOT NULL) AS last_close,
               max(date) FILTER (WHERE close IS NOT NULL) AS last_close_date
        FROM {combined_prices} GROUP BY ALL
    ), partners AS (
        SELECT watchlist_id, ticker_a AS ticker, min_by(ticker_b, (-correlation, ticker_b)) AS closest_ticker,
               max(correlation) AS closest_correlation
        FROM {correlation_matrix} WHERE ticker_a != ticker_b AND correlation IS NOT NULL GROUP BY ALL
    ), moves AS (
        SELECT watchlist_id, ticker, count(*) AS mover_rows FROM {top_movers} GROUP BY ALL
    )
    SELECT watchlist_id, ticker, price_rows, close_count, last_close, last_close_date, closest_ticker,
           closest_correlation, cumulative_return_percent, coalesce(mover_rows, 0) AS mover_rows
    FROM closes
    JOIN {performance_summary} USING (watchlist_id, ticker)
    LEFT JOIN partners USING (watchlist_id, ticker)
    LEFT JOIN moves USING (watchlist_id, ticker)
"""


class SimulatedFailure(RuntimeError):
    """Failure injected on purpose to test restart recovery."""


def market_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Run the daily market job, from landed rows to exports, report and audit log."""
    return run_market(
        spark, data_dir, output_dir or new_temp_path(spark, "market"), tickers, period
    )


def watchlist_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full job for each watchlist, using its own tickers and period."""
    return watchlist_job.run_watchlists(
        spark, data_dir, output_dir or new_temp_path(spark, "watchlists")
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: fail a market run after its per-ticker export, resume it, and count its output rows."""
    folder = output_dir or new_temp_path(spark, "drill")

    def inject_failure(stage: str) -> None:
        if stage == "enriched":
            raise SimulatedFailure(
                "Stopped on purpose after the enriched bars were written"
            )

    with suppress(SimulatedFailure):
        run_market(spark, data_dir, folder, period=None, after_stage=inject_failure)
    summary = run_market(spark, data_dir, folder, period=None)

    attempts = read_audit_log(spark, f"{folder}/audit_log").filter("stage = 'attempt'")
    status_counts = dict(attempts.groupBy("metric").count().collect())
    enriched_by_ticker = read_csv(
        spark, f"{folder}/enriched", ENRICHED_COLUMNS
    ).groupBy("ticker")
    summary_stats = summary.groupBy("ticker").agg(
        count("*").alias("summary_rows"),
        *(F.max(name).alias(name) for name in ("cumulative_return_percent", "issues")),
        *(
            lit(status_counts[name]).cast("bigint").alias(f"{name}_attempts")
            for name in ("failed", "completed")
        ),
    )
    return enriched_by_ticker.agg(count("*").alias("enriched_rows")).join(
        summary_stats, "ticker", "full"
    )


def export_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Export each ticker's full history as a CSV, then overwrite the files of tickers traded in the period."""
    path = f"{output_dir or new_temp_path(spark, 'export')}/enriched"
    landed = landed_rows(spark, data_dir)
    for df in (landed, filter_trailing_period(landed, period)):
        write_per_ticker(enrich(clean_bars(df)).select(*ENRICHED_COLUMNS), path)
    return read_csv(spark, path, ENRICHED_COLUMNS)


def export_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each watchlist's four aggregate tables as CSV and return the files' row counts."""
    folder = output_dir or new_temp_path(spark, "tables")
    _export_sheets(spark, data_dir, folder)
    return watchlist_job.read_manifest(spark, folder)


def query_watchlist_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each watchlist's four aggregate tables, read the files back, and join them in SQL."""
    folder = output_dir or new_temp_path(spark, "tables")
    _export_sheets(spark, data_dir, folder)
    sheets = {
        name: read_sheet_cells(spark, folder, name) for name in SHEET_LABEL_COLUMNS
    }
    tables = {
        name: read_export(spark, f"{folder}/{name}")
        for name in ("performance_summary", "top_movers")
    }
    return spark.sql(MEMBERS_FROM_EXPORTS_SQL, **sheets, **tables)


def _export_sheets(spark: SparkSession, data_dir: str, folder: str) -> None:
    columns = (
        "watchlist_id",
        "list_position",
        *MOVE_COLUMNS,
        "cumulative_return_percent",
        "volatility_30d_percent",
        "rsi_14",
    )
    with cached(
        enrich(read_watchlist_bars(spark, data_dir), WATCHLIST_KEY).select(*columns)
    ) as enriched:
        watchlist_job.export_aggregates(
            enriched, watchlist_job.summarize_members(enriched), folder, sheets=True
        )


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON record per watchlist with its tickers and its best and worst performer."""
    path = f"{output_dir or new_temp_path(spark, 'report')}/report"
    summary = watchlist_job.summarize_members(
        enrich(read_watchlist_bars(spark, data_dir), WATCHLIST_KEY)
    )
    write_json(
        watchlist_job.build_watchlist_reports(
            read_table(spark, data_dir, "watchlists"), summary, run_timestamp()
        ),
        path,
    )
    return read_json(spark, path, ("watchlist_id", *REPORT_COLUMNS))


def audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the watchlists' enriched bars and record inputs, quality issues and outputs in the audit log."""
    folder = output_dir or new_temp_path(spark, "audit")
    with AuditLog(spark, f"{folder}/audit_log").attempt() as audit:
        watchlists = read_table(spark, data_dir, "watchlists")
        with watchlist_job.cache_watchlist_bars(
            landed_rows(spark, data_dir), watchlists
        ) as bars:
            quality = materialize(validate(bars, WATCHLIST_KEY))
            watchlist_job.record_inputs(audit, watchlists, quality)
            watchlist_job.export_enriched(
                audit, enrich(bars, WATCHLIST_KEY), quality, f"{folder}/enriched"
            )
    return (
        audit.records().filter(col("watchlist_id").isNotNull()).drop("detail", "run_id")
    )


def written_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job and return the row count observed while writing each export."""
    folder = output_dir or new_temp_path(spark, "market")
    run_market(spark, data_dir, folder)
    loads = read_audit_log(spark, f"{folder}/audit_log").filter("stage = 'load'")
    return loads.groupBy(col("subject").alias("table_name")).agg(
        max_by("value", "run_id").alias("row_count")
    )


def sql_over_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export three tables with legacy headers, register the files as SQL views, and join them."""
    folder = output_dir or new_temp_path(spark, "legacy")

    def export_table(name: str, df: DataFrame) -> None:
        write_csv(
            with_legacy_headers(df, capitals=name == "enriched"), f"{folder}/{name}"
        )

    with cached(enrich(read_market_bars(spark, data_dir).select(*BAR_COLUMNS))) as bars:
        run_concurrently(
            spark,
            lambda: export_table("enriched", bars),
            lambda: export_table(
                "performance_summary",
                materialize(summarize_enriched(bars)).orderBy(*return_sort_order()),
            ),
            lambda: export_table("top_movers", biggest_moves(bars)),
        )
    register_exports(spark, folder)
    return spark.sql(LATEST_FROM_EXPORTS_SQL)


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshots: Sequence[str] | None = None,
) -> DataFrame:
    """Write the six-month summary as of each month end. Pass `snapshots` to overwrite only those partitions."""
    path = f"{output_dir or new_temp_path(spark, 'backfill')}/snapshots"
    summaries = month_end_summaries(landed_rows(spark, data_dir), snapshots)
    writer = summaries.hint("rebalance", "snapshot").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="snapshot")
    return spark.read.schema(summaries.schema).parquet(path).select(*summaries.columns)
