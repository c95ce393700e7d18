"""Process all watchlists, each with its own tickers and period, in one shared set of Spark jobs.

In the output folder, `enriched/`, `performance_summary/`, `top_movers/`, `combined_prices/` and
`correlation_matrix/` are CSV tables with a `watchlist_id` column; the last two have one row per close and per
ticker pair, respectively. `report/` is JSON and is written last, and `audit_log/` is append-only.

With `sheets`, prices and correlations are written as one CSV per watchlist, with one column per ticker. This is
easier to read, but with many watchlists, writing the small files takes longer than the rest of the run.
"""

from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    row_number,
    zeroifnull,
)

from tickerloom.columns import (
    ENRICHED_COLUMNS,
    MOVE_COLUMNS,
    WATCHLIST_KEY,
    REPORT_COLUMNS,
    SUMMARY_COLUMNS,
    WATCHLIST_PAIR_COLUMNS,
)
from tickerloom.correlation.matrices import both_ways, pair_correlations
from tickerloom.correlation.packing import pack_watchlists
from tickerloom.functions.numeric import WIDE_INTEGER_TYPE
from tickerloom.jobs.records import (
    build_input_records,
    build_load_records,
    build_run_records,
    compute_run_totals,
)
from tickerloom.jobs.sheets import export_combined_prices, export_matrices
from tickerloom.operators.alignment import collect_in_list_order
from tickerloom.operators.indicators import enrich
from tickerloom.operators.movers import biggest_moves
from tickerloom.operators.quality import validate
from tickerloom.operators.series import Series
from tickerloom.operators.summary import (
    return_sort_order,
    performer_aggregates,
    summarize_enriched,
)
from tickerloom.operators.watchlists import list_length, explode_tickers, select_bars
from tickerloom.sinks.audit import AuditLog
from tickerloom.sinks.files import (
    with_nested_as_json,
    invalidate_report,
    write_csv,
    write_json,
)
from tickerloom.sources.exports import SHEET_LABEL_COLUMNS, count_sheet_rows, read_csv
from tickerloom.sources.landed import read_table
from tickerloom.workspace import cached, materialize, run_concurrently

MEMBER_KEY = ["watchlist_id", "ticker"]


def run_watchlists(
    spark: SparkSession, data_dir: str, output_dir: str, sheets: bool = False
) -> DataFrame:
    """Extract, validate, transform and export all watchlists, and return the written summaries.

    Tickers without bars and invalid watchlists are recorded in the audit log and do not fail the run.
    """
    with AuditLog(spark, f"{output_dir}/audit_log").attempt() as audit:
        landed, watchlists = (
            read_table(spark, data_dir, name) for name in ("price_bars", "watchlists")
        )
        run_watchlist_stages(audit, landed, watchlists, output_dir, sheets)
    return read_summaries(spark, output_dir)


def run_watchlist_stages(
    audit: AuditLog,
    landed: DataFrame,
    watchlists: DataFrame,
    output_dir: str,
    sheets: bool,
) -> DataFrame:
    """Run the stages of one attempt on landed rows from any source, and return the quality results per series."""
    with cache_watchlist_bars(landed, watchlists) as bars:
        quality = materialize(validate(bars, WATCHLIST_KEY))
        invalidate_report(audit.spark, f"{output_dir}/report")

        def transform_and_export() -> DataFrame:
            with cached(enrich(bars, WATCHLIST_KEY)) as enriched:
                summary = materialize(
                    summarize_members(enriched).join(
                        quality.select(*MEMBER_KEY, "issues"), MEMBER_KEY
                    )
                )
                run_concurrently(
                    audit.spark,
                    lambda: export_enriched(
                        audit, enriched, quality, f"{output_dir}/enriched"
                    ),
                    lambda: export_aggregates(enriched, summary, output_dir, sheets),
                )
            return summary

        summary, _ = run_concurrently(
            audit.spark,
            transform_and_export,
            lambda: record_inputs(audit, watchlists, quality),
        )
    write_json(
        build_watchlist_reports(watchlists, summary, audit.run_timestamp),
        f"{output_dir}/report",
    )
    return quality


def read_summaries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the performance summaries written by a run."""
    return read_csv(
        spark,
        f"{output_dir}/performance_summary",
        (*MEMBER_KEY, *SUMMARY_COLUMNS, "issues", "place"),
    )


def cache_watchlist_bars(
    landed: DataFrame, watchlists: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache the watchlists' bars, partitioned by series and sorted by date, so later windows need no shuffle."""
    return cached(
        Series(WATCHLIST_KEY).arrange(
            with_nested_as_json(select_bars(landed, watchlists).drop("seq", "end"))
        )
    )


def summarize_members(enriched: DataFrame) -> DataFrame:
    """Summarize each ticker in each watchlist, including its `list_position`."""
    return summarize_enriched(
        enriched, WATCHLIST_KEY, [F.min("list_position").alias("list_position")]
    )


def build_watchlist_reports(
    watchlists: DataFrame, summary: DataFrame, run_timestamp: str
) -> DataFrame:
    """Build a report for every watchlist, even if empty, with its loaded tickers and best and worst performers."""
    tickers = collect_in_list_order("ticker")["ticker"]
    aggregates = summary.groupBy("watchlist_id").agg(
        tickers.alias("tickers_processed"), *performer_aggregates()
    )
    return (
        watchlists.join(aggregates, "watchlist_id", "left")
        .withColumn("tickers_processed", coalesce("tickers_processed", array()))
        .withColumn("run_timestamp", lit(run_timestamp))
        .select("watchlist_id", *REPORT_COLUMNS)
    )


def record_inputs(audit: AuditLog, watchlists: DataFrame, quality: DataFrame) -> None:
    """Log each watchlist's requested tickers, extracted row counts and quality check results."""
    requested_counts = watchlists.select(
        "watchlist_id", list_length().alias("tickers_requested")
    )
    totals = requested_counts.join(
        compute_run_totals(quality, WATCHLIST_KEY), "watchlist_id", "left"
    )
    ticker_records = build_input_records(
        explode_tickers(watchlists), quality, WATCHLIST_KEY
    )
    audit.append(ticker_records.unionByName(build_run_records(totals, WATCHLIST_KEY)))


def export_enriched(
    audit: AuditLog, enriched: DataFrame, quality: DataFrame, path: str
) -> None:
    """Write the enriched bars with all their columns, and log the row count of each series.

    The write reports a row count and a checksum of the rows' series keys. The per-series `bars` counts in `quality`
    are logged only if they reconcile with both totals, which avoids reading the files back.
    """
    columns = ("watchlist_id", *ENRICHED_COLUMNS)
    series_hash = F.hash(*MEMBER_KEY).cast(WIDE_INTEGER_TYPE)
    extra_columns = (
        name for name in enriched.columns if name not in (*columns, "list_position")
    )
    metrics = write_csv(
        enriched.select(*columns, *extra_columns),
        path,
        F.sum(series_hash).cast("string").alias("checksum"),
    )
    expected = quality.agg(
        zeroifnull(F.sum("bars")), F.sum(series_hash * col("bars")).cast("string")
    ).first()
    if (metrics["rows"], metrics["checksum"]) != tuple(expected):
        raise RuntimeError(
            f"The {metrics['rows']} rows written to {path} are not the {expected[0]} that were checked"
        )
    audit.append(
        build_load_records(
            quality.withColumnRenamed("bars", "rows"), "ticker", WATCHLIST_KEY
        )
    )


def export_aggregates(
    bars: DataFrame, summary: DataFrame, output_dir: str, sheets: bool
) -> None:
    """Concurrently write every watchlist's summary, top movers, prices and correlations from enriched bars."""
    rank = row_number().over(
        Window.partitionBy("watchlist_id").orderBy(*return_sort_order())
    )
    ranked = {
        "performance_summary": summary.drop("list_position").withColumn("place", rank),
        "top_movers": biggest_moves(bars, WATCHLIST_KEY),
    }
    tables = {
        name: df.sortWithinPartitions("watchlist_id", "place")
        for name, df in ranked.items()
    }
    pairs = pair_correlations(pack_watchlists(bars), WATCHLIST_KEY)
    writes = []
    if sheets:
        writes += [
            partial(export_combined_prices, bars, output_dir),
            partial(export_matrices, pairs, output_dir),
        ]
    else:
        tables["combined_prices"] = bars.select(
            "watchlist_id", "date", "ticker", "list_position", "close"
        )
        tables["correlation_matrix"] = both_ways(pairs).select(*WATCHLIST_PAIR_COLUMNS)
    writes += [
        partial(write_csv, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    run_concurrently(bars.sparkSession, *writes)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the written row count and location per watchlist and table for an export that used `sheets`."""
    counts = {
        name: count_sheet_rows(spark, f"{output_dir}/{name}")
        for name in SHEET_LABEL_COLUMNS
    }
    for name, columns in {
        "performance_summary": ("ticker", *SUMMARY_COLUMNS),
        "top_movers": MOVE_COLUMNS,
    }.items():
        rows = read_csv(
            spark, f"{output_dir}/{name}", ("watchlist_id", *columns, "place")
        )
        counts[name] = rows.groupBy("watchlist_id").agg(
            count("*").alias("row_count"), lit(f"{output_dir}/{name}").alias("location")
        )
    manifests = (df.withColumn("table_name", lit(name)) for name, df in counts.items())
    return reduce(DataFrame.unionByName, manifests).select(
        "watchlist_id", "table_name", "row_count", "location"
    )
