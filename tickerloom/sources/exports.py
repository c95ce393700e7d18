"""Readers that load exported CSV and JSON files as typed DataFrames."""

import logging
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    from_json,
    inline,
    least,
    lit,
    lower,
    posexplode,
    size,
    transform,
    upper,
    when,
)

from tickerloom.columns import (
    EXTRAS_COLUMN,
    COLUMN_TYPES,
    MissingColumnsError,
    canonical_name,
    build_schema,
)
from tickerloom.functions.cells import as_name, split_cells, without_codes
from tickerloom.workspace import Folder, batched_file_listing, task_count

# Fail on values that do not match the column type; Spark's default mode would silently read them as null.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
# By default the parser allocates a million-character buffer for every file, regardless of its size.
MULTI_FILE_OPTIONS = {"recursiveFileLookup": True, "inputBufferSize": 2**16}
SHEET_LABEL_COLUMNS = {"combined_prices": "date", "correlation_matrix": "ticker"}
# Output names for each sheet's row label, column label and value after unpivoting.
SHEET_CELL_COLUMNS = {
    "combined_prices": ("date", "ticker", "close"),
    "correlation_matrix": ("ticker_a", "ticker_b", "correlation"),
}
AGGREGATE_TABLES = ("performance_summary", "top_movers", *SHEET_LABEL_COLUMNS)
CSV_TABLES = ("enriched", *AGGREGATE_TABLES)
# The table that maps tickers to column names, and the separator before a column name's position suffix.
TICKER_COLUMNS = "ticker_columns"
POSITION_SEPARATOR = "__"

log = logging.getLogger(__name__)


def read_csv(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Recursively read a CSV export with known columns from a folder."""
    return _restore_empty_ticker(_scan(spark, path, build_schema(*columns)))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using its header, which may list legacy or canonical column names in any order.

    Known columns, including `extras`, get their declared types; others remain strings. An unnamed column is dropped.
    A header mismatch between files fails the job instead of misaligning columns.
    """
    with batched_file_listing(spark):
        first_line = spark.read.text(path, recursiveFileLookup=True).first()
    if first_line is None:
        raise MissingColumnsError(f"{path} holds no file with a header")
    headers = first_line[0].split(",")
    names = [canonical_name(header) for header in headers]
    types = COLUMN_TYPES | {EXTRAS_COLUMN: "string"}
    schema = ", ".join(
        f"`{header}` {types.get(name, 'string')}"
        for header, name in zip(headers, names)
    )
    df = _restore_empty_ticker(
        _scan(spark, path, schema, enforceSchema=False).toDF(*names).drop("")
    )
    return (
        df.withColumn(
            EXTRAS_COLUMN, from_json(EXTRAS_COLUMN, COLUMN_TYPES[EXTRAS_COLUMN])
        )
        if EXTRAS_COLUMN in names
        else df
    )


def read_sheet(spark: SparkSession, path: str, label_col: str) -> DataFrame:
    """Read a wide CSV with `label_col` ('date' or 'ticker') first, followed by one column per ticker.

    Names are kept verbatim and may be ambiguous in SQL; `read_ticker_columns` provides unambiguous ones.
    """
    header = (
        spark.read.text(path)
        .select(transform(split_cells(col("value")), as_name))
        .first()
    )
    if header is None or header[0][0] != label_col:
        raise MissingColumnsError(
            f"{path} holds no sheet that starts with a column {label_col}"
        )
    names = header[0]
    schema = ", ".join(
        [
            build_schema(label_col),
            *(f"cell_{index} double" for index in range(1, len(names))),
        ]
    )
    sheet_df = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, maxColumns=len(names) + 1)
        .csv(path)
    )
    if label_col == "ticker":
        sheet_df = _restore_empty_ticker(sheet_df).withColumn(
            label_col, without_codes(col(label_col))
        )
    return sheet_df.toDF(*names)


def read_sheet_cells(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the sheets of all watchlists and unpivot them to one row per cell, including empty cells."""
    label_col, (row_col, pivot_col, value_col) = (
        SHEET_LABEL_COLUMNS[name],
        SHEET_CELL_COLUMNS[name],
    )
    line = col("line")
    lines_df = _read_sheet_lines(spark, f"{folder}/{name}").dropna(
        subset="watchlist_id"
    )
    is_header = line.startswith(f"{label_col},")
    # Attach the header before unpivoting, so files are scanned once and the shuffle moves lines rather than cells.
    header = F.max(when(is_header, transform(split_cells(line), as_name))).over(
        Window.partitionBy("watchlist_id")
    )
    rows_df = (
        lines_df.withColumn("header", header)
        .filter(~is_header)
        .withColumn("cells", split_cells(line))
    )
    named_cells = F.slice(
        arrays_zip("header", "cells"),
        2,
        least(array_size("header"), array_size("cells")) - 1,
    )
    rows_df = rows_df.withColumn(
        row_col, as_name(col("cells")[0]).cast(COLUMN_TYPES[label_col])
    )
    cells_df = rows_df.select(
        "watchlist_id", row_col, inline(named_cells).alias(pivot_col, "cell")
    )
    return cells_df.select(
        "watchlist_id", row_col, pivot_col, _parse_double(col("cell")).alias(value_col)
    )


def read_matrix_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read all correlation matrices as one row per watchlist and `ticker`, with an ordered `correlations` array."""
    lines_df = _read_sheet_lines(spark, f"{folder}/correlation_matrix").filter(
        ~col("line").startswith("ticker,")
    )
    return lines_df.withColumn("cells", split_cells(col("line"))).select(
        "watchlist_id",
        as_name(col("cells")[0]).alias("ticker"),
        transform(_value_cells(), _parse_double).alias("correlations"),
    )


def read_ticker_columns(spark: SparkSession, path: str, label_col: str) -> DataFrame:
    """Map each `ticker` in the sheets at or below `path` to its 1-based position (`place`) and SQL `column_name`.

    The column name is the ticker itself, unless it collides case-insensitively with another ticker or the label
    column. In that case the position is appended, so `abc` and `ABC` may become `abc__1` and `ABC__2`. Empty tickers
    and those that already end in such a suffix also get one, which keeps column names unique within a sheet.
    """
    headers_df = _read_sheet_lines(spark, path).filter(
        col("line").startswith(f"{label_col},")
    )
    cells_df = headers_df.withColumn("cells", split_cells(col("line"))).select(
        "watchlist_id", posexplode(_value_cells())
    )
    tickers_df = cells_df.select(
        "watchlist_id",
        as_name(col("col")).alias("ticker"),
        (col("pos") + 1).alias("place"),
    )
    ticker = col("ticker")
    casefolded = lower(upper("ticker"))
    name_count = count("*").over(Window.partitionBy("watchlist_id", casefolded))
    is_unambiguous = (
        (name_count == 1)
        & ~casefolded.isin("", *SHEET_LABEL_COLUMNS.values())
        & ~ticker.rlike(rf"{POSITION_SEPARATOR}\d+\z")
    )
    return tickers_df.withColumn(
        "column_name",
        concat_ws(POSITION_SEPARATOR, ticker, when(~is_unambiguous, col("place"))),
    )


def count_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the `watchlist_id`, `row_count` and `location` of each sheet in a folder."""
    counts_df = (
        _read_sheet_lines(spark, path)
        .groupBy("watchlist_id")
        .agg((count("*") - 1).alias("row_count"))
    )
    return counts_df.withColumn(
        "location", concat(lit(f"{path}/sheet="), "watchlist_id")
    )


def open_exports(
    spark: SparkSession, folder: str, watchlist_id: int | None = None
) -> dict[str, DataFrame]:
    """Load the CSV exports in a run's folder, keyed by table name.

    With a `watchlist_id`, return that watchlist's tables and raise if any of the four aggregates is missing.
    Otherwise, missing tables are logged as a warning. A single sheet is returned with one column per ticker, along
    with the `ticker_columns` table that maps tickers to column names. Sheets from multiple watchlists do not share
    a schema, so they are unpivoted to one row per cell.
    """
    tables = {}
    for name in CSV_TABLES:
        tables |= _open_export(spark, folder, name, watchlist_id)
    missing = [name for name in CSV_TABLES if name not in tables]
    if watchlist_id is not None and set(missing) & set(AGGREGATE_TABLES):
        raise FileNotFoundError(
            f"{folder} has no {', '.join(missing)} for watchlist {watchlist_id}"
        )
    if missing:
        log.warning("%s has no export of %s", folder, ", ".join(missing))
    return tables


def register_exports(
    spark: SparkSession, folder: str, watchlist_id: int | None = None
) -> list[str]:
    """Register the tables from `open_exports` as temporary views and return the view names."""
    tables = open_exports(spark, folder, watchlist_id)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def _open_export(
    spark: SparkSession, folder: str, name: str, watchlist_id: int | None
) -> dict[str, DataFrame]:
    path = f"{folder}/{name}"
    entries = list(islice(Folder(spark, path).names(), 2))
    if entries and not entries[0].startswith("sheet="):
        df = read_export(spark, path)
        if watchlist_id is None:
            return {name: df}
        filtered_df = df.filter(col("watchlist_id") == watchlist_id)
        return {} if filtered_df.isEmpty() else {name: filtered_df}
    if name not in SHEET_LABEL_COLUMNS or not Folder(spark, path).exists():
        return {}
    if watchlist_id is None and len(entries) != 1:
        return {name: read_sheet_cells(spark, folder, name)}
    sheet_path = (
        f"{path}/{entries[0]}"
        if watchlist_id is None
        else f"{path}/sheet={watchlist_id}"
    )
    if not Folder(spark, sheet_path).exists():
        return {}
    label_col = SHEET_LABEL_COLUMNS[name]
    df = read_sheet(spark, sheet_path, label_col)
    mapping_df = read_ticker_columns(spark, sheet_path, label_col).drop("watchlist_id")
    column_names = (
        column_name
        for _, column_name in sorted(
            mapping_df.select("place", "column_name").collect()
        )
    )
    return {name: df.toDF(label_col, *column_names), TICKER_COLUMNS: mapping_df}


def _scan(spark: SparkSession, path: str, schema: str, **options: bool) -> DataFrame:
    """Read CSV files and coalesce, since Spark's 4 MB file open cost would create a task for every few tickers."""
    with batched_file_listing(spark):
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, **MULTI_FILE_OPTIONS, **options)
            .csv(path)
        )
    return df.coalesce(task_count(spark))


def _value_cells() -> Column:
    return F.slice("cells", 2, size("cells"))


def _parse_double(cell: Column) -> Column:
    return when(cell != "", cell).cast("double")


def _read_sheet_lines(spark: SparkSession, path: str) -> DataFrame:
    with batched_file_listing(spark):
        lines_df = spark.read.text(path)
    sheet_id = col("sheet") if "sheet" in lines_df.columns else lit(None)
    return lines_df.select(
        sheet_id.cast("bigint").alias("watchlist_id"), col("value").alias("line")
    )


def read_json(spark: SparkSession, path: str, columns: Iterable[str]) -> DataFrame:
    """Read JSON records using the declared types of `columns`."""
    return spark.read.schema(build_schema(*columns)).json(path)


def _restore_empty_ticker(df: DataFrame) -> DataFrame:
    """Fill null tickers with empty strings: tickers are never null, but Spark reads empty strings as null."""
    return df.fillna(
        "", [name for name in ("ticker", "ticker_a", "ticker_b") if name in df.columns]
    )
