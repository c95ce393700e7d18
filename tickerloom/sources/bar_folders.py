"""Readers for user-supplied folders of downloaded CSV files or JSON Lines feed messages without sequence numbers.

Lines are validated with the same rules as in `bar_files` and `bar_messages`. Files are ingested in path order
regardless of how they are named, and any additional fields on a line are preserved in the bar's `extras`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, map_filter, map_values, shiftleft

from tickerloom.columns import CORPORATE_ACTION_COLUMNS, EXTRAS_COLUMN, OHLCV
from tickerloom.distributed.joins import lookup_join
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.functions.fields import canonical
from tickerloom.functions.parsing import parse_price
from tickerloom.functions.times import as_instant
from tickerloom.sources.bar_files import CSV_SUFFIX, parse_files, read_listed
from tickerloom.sources.bar_messages import parse_messages
from tickerloom.sources.intake import Intake, reconciled
from tickerloom.sources.listing import (
    POSITION,
    ListedFile,
    isolating_faults,
    list_files,
    scan,
)
from tickerloom.workspace import materialize, overriding

# Spark's default file open cost is 4 MB, which results in one task per 32 files no matter how small they are.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}


def read_csv_folder(spark: SparkSession, path: str) -> Intake:
    """Read plain CSV files, one ticker per file, with arbitrary columns in any order.

    Quoted fields and compressed files are not supported; use `bar_tables.read_bars` for those.
    """

    def parse(file_group: Sequence[ListedFile]) -> DataFrame:
        with overriding(spark, SMALL_FILE_SETTINGS):
            return materialize(
                parse_files(
                    read_listed(spark, file_group), with_extras=True, keep_repeats=True
                )
            )

    files = list_files(spark, path)
    rejected_files = []
    parsed_df = reduce(
        DataFrame.union,
        [df for _, df in isolating_faults(files, parse, rejected_files)] or [parse([])],
    )
    landed_df = _to_landed_rows(
        parsed_df.dropna(subset="date"),
        shiftleft(col("file_id"), 32) + col("line_number"),
    )
    lines_df = parsed_df.withColumns(
        {"whole": col("line_number").isNull(), "text": col("line")}
    )
    return reconciled(files, rejected_files, lines_df, landed_df, CSV_SUFFIX)


def read_json_folder(spark: SparkSession, path: str) -> Intake:
    """Read JSON Lines files, optionally compressed, with one feed message per non-empty line."""
    files = list_files(spark, path)
    rejected_files = []
    scans = isolating_faults(
        files,
        lambda group: materialize(scan(spark, group, DataFrameReader.text)),
        rejected_files,
    )
    empty_df = spark.createDataFrame(
        [], f"value string, {POSITION} struct<file_id: long, block: long, row: long>"
    )
    lines_df = reduce(
        DataFrame.union, (df for _, df in scans), empty_df.limit(0)
    ).filter("value != ''")
    lines_df = with_global_row_number(
        lines_df.withColumnRenamed("value", "payload"), [POSITION], "number"
    )

    numbered_df = lines_df.select(f"{POSITION}.file_id", "number", "payload")
    offsets_df = materialize(
        numbered_df.groupBy("file_id").agg(F.min("number").alias("first"))
    )
    messages_df = lookup_join(
        numbered_df, offsets_df, "file_id", "number", at_most=len(files)
    ).selectExpr(
        "struct(number, file_id, number - first + 1 AS line_number) AS message_id",
        "now() AS received_at",
        "payload",
    )
    parsed_df = materialize(parse_messages(messages_df, with_extras=True))
    landed_df = _to_landed_rows(
        parsed_df.filter("reason IS NULL"), col("message_id.number")
    )
    lines_df = parsed_df.selectExpr(
        "message_id.*", "false AS whole", "reason", "payload AS text"
    )
    return reconciled(files, rejected_files, lines_df, landed_df, r"\.json")


def _to_landed_rows(accepted_df: DataFrame, arrival_seq: Column) -> DataFrame:
    """Convert accepted bars to landed rows, parsing dividends and splits from `extras` by canonical name."""

    def parse_action(name: str) -> Column:
        matching_extras = map_filter(
            EXTRAS_COLUMN, lambda key, _: canonical(key) == name
        )
        return parse_price(get(map_values(matching_extras), 0)).alias(name)

    bar_time = as_instant(col("date")).alias("bar_time")
    return accepted_df.select(
        arrival_seq.alias("seq"),
        "ticker",
        bar_time,
        *OHLCV,
        *map(parse_action, CORPORATE_ACTION_COLUMNS),
        EXTRAS_COLUMN,
    )
