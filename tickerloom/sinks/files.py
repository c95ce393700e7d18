"""CSV and JSON exports. Each overwrites its previous output and round-trips losslessly.

Row counts are observed during the write, so reporting on an export never requires reading it back.
"""

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    to_csv,
    to_json,
    transform,
    translate,
    url_encode,
    when,
)
from pyspark.sql.types import AtomicType

from tickerloom.columns import quoted
from tickerloom.functions.cells import as_cell
from tickerloom.sinks.disk import build_file_write_plan, has_other_files
from tickerloom.workspace import (
    Folder,
    observe_metrics,
    task_count,
    no_checksum_options,
)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Makes the CSV writer output preformatted lines unchanged.
VERBATIM_OPTIONS = {
    **CSV_OPTIONS,
    "header": False,
    "sep": "\x1f",
    "quote": "",
    "escape": "",
    "escapeQuotes": False,
}

# Header names that legacy consumers expect in enriched files.
LEGACY_HEADERS = (
    "Date",
    "Ticker",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "MA_7",
    "MA_30",
    "RSI_14",
)

MAX_FOLDER_NAME = 64
NULL_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"


def with_legacy_headers(table: DataFrame, capitals: bool = False) -> DataFrame:
    """Replace `_percent` with `_%` in column names. With `capitals`, use legacy casing for bar and indicator names."""
    rename_map = (
        {header.lower(): header for header in LEGACY_HEADERS} if capitals else {}
    )
    return table.toDF(
        *(
            rename_map.get(name, name.replace("_percent", "_%"))
            for name in table.columns
        )
    )


def with_nested_as_json(table: DataFrame) -> DataFrame:
    """Serialize nested columns, such as `extras`, to JSON so they can be written to CSV."""
    nested_cols = (
        field.name
        for field in table.schema
        if not isinstance(field.dataType, AtomicType)
    )
    return table.withColumns({name: to_json(quoted(name)) for name in nested_cols})


def write_csv(table: DataFrame, path: str, *measures: Column) -> dict:
    """Write one CSV per task, preserving row order. Return the `rows` count and any named aggregates in `measures`."""
    table, observation = observe_metrics(with_nested_as_json(table), *measures)
    _writer(table).options(**CSV_OPTIONS).csv(path)
    return observation.get


def write_json(records: DataFrame, path: str) -> None:
    """Write records as JSON Lines, including null fields."""
    _writer(records).json(path, ignoreNullFields=False)


def invalidate_report(spark: SparkSession, path: str) -> None:
    """Overwrite the previous run's report with an empty one, so outputs being rewritten do not appear complete."""
    if Folder(spark, path).exists():
        write_json(spark.range(0), path)


def write_per_ticker(bars: DataFrame, path: str, *measures: Column) -> dict:
    """Write one CSV per ticker, sorted by date, under `symbol=<ticker>/`. Other tickers' files are left unchanged.

    The file contains the exact ticker, so the partition name only needs to be path-safe and unique: the ticker
    URL-encoded with `~` for `%`, or its SHA-256 if that is empty or longer than 64 characters. Returns the same
    metrics as `write_csv`.
    """
    encoded = translate(url_encode("ticker"), "%", "~")
    symbol = when(length(encoded).between(1, MAX_FOLDER_NAME), encoded).otherwise(
        sha2("ticker", 256)
    )
    by_ticker, observation = observe_metrics(
        with_nested_as_json(bars).repartition("ticker"), *measures
    )
    folder = Folder(bars.sparkSession, path)
    if (local_path := folder.on_disk()) and not has_other_files(local_path, "symbol"):
        columns = by_ticker.drop("symbol").columns
        (header,) = (
            bars.sparkSession.sql("VALUES (0)")
            .select(_csv_line(map(lit, columns)))
            .first()
        )
        lines = by_ticker.select(
            "ticker", "date", _csv_line(map(quoted, columns)).alias("line")
        )
        # Spark skips the sort if the bars are already partitioned by ticker and sorted by date.
        file_window = Window.partitionBy("ticker").orderBy("date")
        # This plan returns no rows, so the writer below overwrites no partitions.
        output_df = build_file_write_plan(
            lines,
            local_path,
            "symbol",
            file_window,
            header,
            coalesce(symbol, lit(NULL_FOLDER_NAME)),
        )
    else:
        output_df = by_ticker.withColumn("symbol", symbol).sortWithinPartitions(
            "symbol", "ticker", "date"
        )
    _writer(output_df, "dynamic").options(**CSV_OPTIONS).partitionBy("symbol").csv(path)
    folder.create()
    try:
        return observation.get
    except Py4JJavaError:
        # Observed metrics may be missing if the plan turns out to be empty.
        return (
            with_nested_as_json(bars)
            .agg(count("*").alias("rows"), *measures)
            .first()
            .asDict()
        )


def write_sheets(
    df: DataFrame,
    members: DataFrame,
    path: str,
    label_col: str,
    values_col: str,
    order: str,
) -> int:
    """Write one CSV per watchlist under `sheet=<id>/`, with `label_col` followed by one column per ticker.

    `members` has one row per watchlist with its `tickers`, and `values_col` in `df` holds their values in that order.
    Each sheet has its own columns, so lines are built with column expressions and one job writes all watchlists.
    Only formatted lines are shuffled to the writing task, however wide the sheet is. Returns the number of data rows.
    """
    header = concat_ws(
        ",",
        lit(label_col),
        transform("tickers", lambda ticker: as_cell(ticker, label_col)),
    )
    cells = array_join(col(values_col).cast("array<string>"), ",", "")
    line = concat_ws(",", as_cell(col(label_col).cast("string"), label_col), cells)
    lines = df.select("watchlist_id", order, line).union(
        members.select("watchlist_id", lit(None), header)
    )
    sheets = lines.toDF("sheet", "order", "line").repartition(
        task_count(df.sparkSession), "sheet"
    )
    sheets, observation = observe_metrics(sheets, count("order").alias("data_rows"))
    if local_path := Folder(df.sparkSession, path).on_disk():
        named_sheets = sheets.withColumn(
            "name", coalesce(col("sheet").cast("string"), lit(NULL_FOLDER_NAME))
        )
        named_sheets = named_sheets.withColumn("line", make_valid_utf8("line"))
        file_window = Window.partitionBy("sheet", "watchlist_id").orderBy(
            asc_nulls_first("order")
        )
        # This plan returns no rows, but the writer still clears the previous export and writes the success marker.
        output_df = build_file_write_plan(
            named_sheets.toDF("watchlist_id", "order", "line", "sheet"),
            local_path,
            "sheet",
            file_window,
        )
    else:
        output_df = sheets.sortWithinPartitions("sheet", asc_nulls_first("order")).drop(
            "order"
        )
    _writer(output_df).options(**VERBATIM_OPTIONS, maxRecordsPerFile=0).partitionBy(
        "sheet"
    ).csv(path)
    return observation.get["data_rows"]


def _csv_line(columns: Iterable[Column | str]) -> Column:
    return to_csv(struct(*columns), CSV_OPTIONS)


def _writer(df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
    """Return a writer that overwrites the entire export, or in 'dynamic' mode only the partitions it writes.

    On a local or mounted disk, Hadoop writes a hidden checksum file next to every file by default, which nearly
    doubles the write time for many small files. Checksums are disabled unless the session is configured otherwise.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    return writer.options(**no_checksum_options(df.sparkSession))
