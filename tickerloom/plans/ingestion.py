"""Queries that ingest bars from the provider, downloaded files and the message feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.columns import BAR_KEY
from tickerloom.functions.times import day_start
from tickerloom.jobs import incremental, loading
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.extras import extra_fields, field_usage
from tickerloom.operators.reconciliation import merge_sources, reconcile
from tickerloom.plans.inputs import landed_rows, read_market_bars
from tickerloom.sinks.batches import BatchTable
from tickerloom.sources.bar_files import (
    account_for_files,
    file_bars,
    parse_files,
    rejected_lines,
)
from tickerloom.sources.bar_messages import (
    deduplicate_message_bars,
    parse_messages,
    get_rejected_messages,
)
from tickerloom.sources.landed import read_table
from tickerloom.workspace import materialize, new_temp_path

MERGE_BATCHES = 3

# Default incremental cutoff: rows landed on or after this date are new to the stored enriched table.
LAST_REFRESH = dt.date(2024, 7, 1)


def extract_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one clean series per ticker: deduplicated to each bar's first delivery, in UTC, with NaN as null."""
    return loading.load_provider_rows(
        landed_rows(spark, data_dir), output_dir or new_temp_path(spark, "extract")
    )


def ingest_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest bars from the downloaded CSV files and quarantine unreadable files and lines."""
    files_df = read_table(spark, data_dir, "bar_files")
    return loading.load_files(files_df, output_dir or new_temp_path(spark, "files"))


def ingest_bar_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest bars from the feed in UTC and quarantine unreadable messages."""
    messages_df = read_table(spark, data_dir, "bar_messages")
    return loading.load_messages(
        messages_df, output_dir or new_temp_path(spark, "messages")
    )


def bar_extra_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest file and feed bars with their extra fields, and list those fields."""
    return extra_fields(_load_bars_with_extras(spark, data_dir, output_dir), ["source"])


def extra_field_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each extra field in the files and feed: bar count, first appearance and whether it is numeric."""
    return field_usage(_load_bars_with_extras(spark, data_dir, output_dir), ["source"])


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's load status and the outcome of its lines."""
    return account_for_files(
        materialize(parse_files(read_table(spark, data_dir, "bar_files")))
    )


def rejected_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file, line and message rejected by the loaders, with the reason and full raw text."""
    lines_df = rejected_lines(parse_files(read_table(spark, data_dir, "bar_files")))
    messages_df = get_rejected_messages(
        parse_messages(read_table(spark, data_dir, "bar_messages"))
    )
    return (
        lines_df.select(lit("files"), "file_id", "line_number", "reason", "line")
        .union(
            messages_df.select(
                lit("messages"), "message_id", lit(None), "reason", "payload"
            )
        )
        .toDF("source", "input_id", "line_number", "reason", "text")
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and deduplicate bars by source priority: provider, then files, then feed."""
    return merge_sources(
        {
            "provider": read_market_bars(spark, data_dir),
            **_read_file_and_message_bars(spark, data_dir),
        }
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files and feed against the provider, counting matched, mismatched and missing bars per ticker."""
    other_sources = {
        name: materialize(bars_df)
        for name, bars_df in _read_file_and_message_bars(spark, data_dir).items()
    }
    return reconcile(read_market_bars(spark, data_dir), other_sources)


def merge_refetched_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Upsert the landed rows into a stored table in batches, keeping the latest fetch of each bar."""
    landed_df = landed_rows(spark, data_dir)
    table = BatchTable(
        spark,
        output_dir or new_temp_path(spark, "bars"),
        incremental.LATEST_BARS_LAYOUT,
    )
    for batch_filter in incremental.build_arrival_batch_filters(
        landed_df, "landed_at", batches
    ):
        incremental.upsert_fetches(table, landed_df.filter(batch_filter))
    return table.read()


def refresh_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: dt.date = LAST_REFRESH,
) -> DataFrame:
    """Write the enriched bars as of `since`, incrementally apply rows that landed later, and flag changed bars."""
    landed_df = landed_rows(spark, data_dir)
    table = incremental.IndicatorTable(
        spark, output_dir or new_temp_path(spark, "bars")
    )
    is_new = col("landed_at") >= day_start(lit(since))
    table.refresh(clean_bars(landed_df.filter(~is_new)))
    changes_df = table.refresh(clean_bars(landed_df.filter(is_new))).dropna(
        subset="change_kind"
    )
    return (
        table.bars.read()
        .select(*BAR_KEY, *incremental.TRACKED_COLUMNS)
        .join(changes_df.select(*BAR_KEY, "change_kind"), list(BAR_KEY), "left")
        .fillna("unchanged", ["change_kind"])
    )


def _read_file_and_message_bars(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        "files": file_bars(parse_files(read_table(spark, data_dir, "bar_files"))),
        "messages": deduplicate_message_bars(
            parse_messages(read_table(spark, data_dir, "bar_messages"))
        ),
    }


def _load_bars_with_extras(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    files_df, messages_df = (
        read_table(spark, data_dir, name) for name in ("bar_files", "bar_messages")
    )
    return loading.load_with_extras(
        files_df, messages_df, output_dir or new_temp_path(spark, "extras")
    )
