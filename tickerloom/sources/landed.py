"""Schemas and reader for the landed tables, each stored as a `<name>.parquet` file or folder in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.columns import CORPORATE_ACTION_COLUMNS, require_columns

SCHEMAS = {
    "price_bars": (
        "seq bigint, fetch_id bigint, ticker string, bar_time timestamp, open double, high double, "
        "low double, close double, volume bigint, dividends double, stock_splits double, landed_at timestamp"
    ),
    "fetch_calls": (
        "fetch_id bigint, ticker string, period string, called_at timestamp, status string, "
        "error_kind string, error_text string"
    ),
    "watchlists": "watchlist_id bigint, tickers array<string>, period string, as_of date",
    "bar_files": "file_id bigint, file_name string, landed_at timestamp, content string",
    "bar_messages": "message_id bigint, received_at timestamp, payload string",
    "listings": "ticker string, issuer string, exchange_code string, sector string",
    "exchanges": "exchange_code string, time_zone string",
    "trading_calendar": "exchange_code string, trading_day date",
}

# These columns may be missing from a table, in which case they are read as null.
OPTIONAL_COLUMNS = (*CORPORATE_ACTION_COLUMNS, "error_text", "issuer")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema.

    Spark would fill a missing column with nulls, so required columns are validated against the footer up front.
    """
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    required = [column for column in schema.names if column not in OPTIONAL_COLUMNS]
    require_columns(spark.read.parquet(path).columns, required, path)
    return spark.read.schema(schema).parquet(path)
