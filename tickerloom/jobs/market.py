"""Daily job for the whole market or a single list of tickers.

The output folder contains `enriched/` with one CSV per ticker, `performance_summary/`, `top_movers/` and
`combined_prices/` as CSV, `report/` as JSON, and `audit_log/`. The report is written last and marks the
other outputs as complete. For the whole market, combined prices are in long format (date, ticker, close). For a
ticker list they are pivoted to one column per ticker, and `correlation_matrix/` is also written. A run on
user-supplied files also writes unreadable input to `quarantine/` and each file's status to `file_account/`.
"""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    collect_list,
    count,
    create_map,
    explode,
    isnull,
    lit,
    sort_array,
    xxhash64,
)

from tickerloom.columns import (
    BAR_COLUMNS,
    ENRICHED_COLUMNS,
    INDICATOR_COLUMNS,
    MOVE_COLUMNS,
    WATCHLIST_KEY,
    REPORT_COLUMNS,
    SUMMARY_COLUMNS,
)
from tickerloom.correlation.matrices import pair_correlations
from tickerloom.correlation.packing import pack_watchlists
from tickerloom.jobs import records
from tickerloom.jobs.resuming import resume_point
from tickerloom.jobs.sheets import export_combined_prices, export_matrices
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.indicators import enrich
from tickerloom.operators.movers import biggest_moves
from tickerloom.operators.quality import validate
from tickerloom.operators.selection import (
    DEFAULT_PERIOD,
    select_tickers,
    filter_trailing_period,
)
from tickerloom.operators.series import Series
from tickerloom.operators.summary import (
    return_sort_order,
    performer_aggregates,
    summarize_enriched,
)
from tickerloom.operators.watchlists import compute_load_status
from tickerloom.sinks.audit import AuditLog
from tickerloom.sinks.clean_store import CleanStore
from tickerloom.sinks.day_archive import DayArchive
from tickerloom.sinks.files import (
    with_nested_as_json,
    invalidate_report,
    write_csv,
    write_json,
    write_per_ticker,
)
from tickerloom.sources.exports import read_csv
from tickerloom.sources.intake import Intake
from tickerloom.sources.landed import read_table
from tickerloom.workspace import cached, materialize, run_concurrently

SUMMARY_FILE_COLUMNS = ("ticker", *SUMMARY_COLUMNS, "issues", "top_moves")
# The enriched columns needed to build the aggregate tables.
AGGREGATE_INPUT_COLUMNS = (
    *MOVE_COLUMNS,
    "cumulative_return_percent",
    "volatility_30d_percent",
    "rsi_14",
)

# A reader can be passed as a callable so that read failures are recorded in the audit log like any other failure.
Source = str | DataFrame | DayArchive | CleanStore | Intake | Callable[[], Intake]


def run_market(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    tickers: Sequence[str] | None = None,
    period: str | None = DEFAULT_PERIOD,
    as_of: dt.date | None = None,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> DataFrame:
    """Extract, validate, transform and export market data, and return the written summary.

    `source` is a data folder, landed rows, an archive of landed rows, a store of clean bars, or ingested files.
    A `period` of None selects the full history. `after_stage` is called when the 'validate', 'enriched' and 'tables'
    stages finish. To resume after a failure, call this again: the per-ticker export, the most expensive stage, is
    skipped if the failed attempt completed it for the same bars. If no input row changed, that attempt's quality
    checks and indicators are reused too.
    """
    with AuditLog(spark, f"{output_dir}/audit_log").attempt() as audit:
        source = source() if callable(source) else source
        if isinstance(source, Intake):
            source = records.record_intake(audit, source, output_dir)
        rows = _read_selected_rows(spark, source, tickers, period, as_of)

        def finish_validation(quality: DataFrame) -> DataFrame:
            _record_inputs(audit, quality, tickers, source)
            after_stage("validate")
            invalidate_report(spark, f"{output_dir}/report")
            return quality

        with resume_point(audit, rows) as checkpoint:
            if checkpoint.reached:
                quality, bars = finish_validation(
                    checkpoint.read("quality")
                ), checkpoint.read("bars")
                export_fingerprint = audit.unfinished_detail("load", "enriched")
                audit.note(
                    "load",
                    "enriched",
                    "rows",
                    checkpoint.sizes["bars"],
                    detail=export_fingerprint,
                )
            else:
                clean = (
                    rows
                    if isinstance(source, CleanStore)
                    else Series().arrange(clean_bars(rows))
                )
                with cached(_enrich_bars(clean)) as enriched:
                    quality = finish_validation(
                        checkpoint.keep("quality", validate(enriched))
                    )
                    _export_enriched(audit, enriched, f"{output_dir}/enriched")
                    bars = checkpoint.keep(
                        "bars", enriched.select(*AGGREGATE_INPUT_COLUMNS)
                    )
            checkpoint.record()
            after_stage("enriched")

            summary = _export_tables(audit, bars, quality, tickers, output_dir)
            after_stage("tables")
            write_json(
                build_market_report(summary, audit.run_timestamp),
                f"{output_dir}/report",
            )
    return read_csv(spark, f"{output_dir}/performance_summary", SUMMARY_FILE_COLUMNS)


def build_market_report(summary: DataFrame, run_timestamp: str) -> DataFrame:
    """Build a single-row report with the processed tickers in ascending order and the best and worst performers."""
    report = summary.agg(
        sort_array(collect_list("ticker")).alias("tickers_processed"),
        *performer_aggregates(),
    )
    return report.withColumn("run_timestamp", lit(run_timestamp)).select(
        *REPORT_COLUMNS
    )


def _read_selected_rows(
    spark: SparkSession,
    source: Source,
    tickers: Sequence[str] | None,
    period: str | None,
    as_of: dt.date | None,
) -> DataFrame:
    """Read the requested rows. Rows from a `CleanStore` are already clean, grouped by ticker and sorted by date."""
    if isinstance(source, CleanStore):
        return source.select(tickers, period, as_of)
    if isinstance(source, DayArchive):
        landed = source.read(period, as_of)
    else:
        rows = (
            read_table(spark, source, "price_bars")
            if isinstance(source, str)
            else source
        )
        landed = filter_trailing_period(
            rows.rows if isinstance(rows, Intake) else rows, period, as_of
        )
    return select_tickers(landed, tickers).drop("fetch_id", "landed_at")


def _enrich_bars(clean: DataFrame) -> DataFrame:
    bars = with_nested_as_json(clean.drop("seq"))
    return enrich(bars).select(
        *ENRICHED_COLUMNS,
        *(name for name in bars.columns if name not in ENRICHED_COLUMNS),
    )


def _record_inputs(
    audit: AuditLog, quality: DataFrame, tickers: Sequence[str] | None, source: Source
) -> None:
    if tickers is None:
        requested = None
        requested_count = col("tickers_loaded")
    else:
        requested = audit.spark.createDataFrame(
            [(ticker,) for ticker in set(tickers)], "ticker string"
        )
        requested_count = lit(len(tickers))
    totals = records.compute_run_totals(quality).withColumn(
        "tickers_requested", requested_count
    )
    audit.append(
        records.build_input_records(requested, quality).unionByName(
            records.build_run_records(totals)
        )
    )
    if (
        requested is not None
        and isinstance(source, Intake)
        and source.files is not None
    ):
        load_requests = requested.withColumn("bad_period", lit(False))
        audit.append(
            records.build_status_records(
                compute_load_status(load_requests, quality, source.rows, source.files)
            )
        )


def _export_enriched(audit: AuditLog, enriched: DataFrame, path: str) -> None:
    """Write the per-ticker files, unless the attempt being resumed already wrote them from the same bars."""
    # xxhash64 skips nulls, so include null flags to capture their positions.
    row_hash = xxhash64(
        *enriched.drop(*INDICATOR_COLUMNS).columns, *map(isnull, BAR_COLUMNS)
    )
    checksum = bit_xor(row_hash).alias("checksum")
    format_fingerprint = "{rows} bars with checksum {checksum}".format_map
    previous_fingerprint = audit.unfinished_detail("load", "enriched")
    metrics = (
        enriched.agg(count("*").alias("rows"), checksum).first().asDict()
        if previous_fingerprint
        else None
    )
    if metrics is None or format_fingerprint(metrics) != previous_fingerprint:
        metrics = write_per_ticker(enriched, path, checksum)
    audit.note(
        "load", "enriched", "rows", metrics["rows"], detail=format_fingerprint(metrics)
    )


def _export_tables(
    audit: AuditLog,
    bars: DataFrame,
    quality: DataFrame,
    tickers: Sequence[str] | None,
    folder: str,
) -> DataFrame:
    """Write the aggregate tables, log their row counts and the top mover, and return the summary."""
    row_counts = {}

    def write_table(name: str, df: DataFrame) -> None:
        row_counts[name] = write_csv(df, f"{folder}/{name}")["rows"]

    def export_rankings() -> tuple[DataFrame, DataFrame]:
        movers = materialize(biggest_moves(bars))
        summary = materialize(
            summarize_enriched(bars)
            .join(quality.select("ticker", "issues"), "ticker")
            .join(
                movers.groupBy("ticker").agg(count("*").alias("top_moves")),
                "ticker",
                "left",
            )
            .fillna(0, ["top_moves"])
            .select(*SUMMARY_FILE_COLUMNS)
        )
        tables = {
            "performance_summary": summary.orderBy(*return_sort_order()),
            "top_movers": movers,
        }
        run_concurrently(
            audit.spark, *(partial(write_table, *entry) for entry in tables.items())
        )
        return movers, summary

    def export_prices() -> None:
        if tickers is None:
            write_table("combined_prices", bars.select("date", "ticker", "close"))
        else:
            row_counts.update(_export_sheets(bars, tickers, folder))

    (movers, summary), _ = run_concurrently(audit.spark, export_rankings, export_prices)
    counts = explode(
        create_map(*(lit(item) for pair in row_counts.items() for item in pair))
    ).alias("output", "rows")
    load_records = records.build_load_records(
        audit.spark.range(1, numPartitions=1).select(counts), "output"
    )
    audit.append(
        load_records.unionByName(
            records.build_top_mover_record(movers), allowMissingColumns=True
        )
    )
    return summary


def _export_sheets(
    bars: DataFrame, tickers: Sequence[str], folder: str
) -> dict[str, int]:
    """Export a ticker list as watchlist 0 and return the number of rows written to each sheet."""
    position = array_position(
        lit(list(tickers)).cast("array<string>"), col("ticker")
    ).cast("int")
    watchlist_bars = bars.withColumns(
        {"watchlist_id": lit(0), "list_position": position}
    )
    pairs = pair_correlations(pack_watchlists(watchlist_bars), WATCHLIST_KEY)
    return {
        "combined_prices": export_combined_prices(watchlist_bars, folder).written,
        "correlation_matrix": export_matrices(pairs, folder).written,
    }
