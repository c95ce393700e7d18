"""Column names and types shared across the library's tables."""

import re
from collections.abc import Iterable

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
CORPORATE_ACTION_COLUMNS = ("dividends", "stock_splits")
# Any additional bar fields from a file or message, as a map from field name to string value.
EXTRAS_COLUMN = "extras"
BAR_KEY = ("ticker", "date")
BAR_COLUMNS = (*BAR_KEY, *OHLCV, *CORPORATE_ACTION_COLUMNS)
INDICATOR_COLUMNS = (
    "daily_return_percent",
    "cumulative_return_percent",
    "ma_7",
    "ma_30",
    "volatility_30d_percent",
    "rsi_14",
    "trading_range",
)
ENRICHED_COLUMNS = (*BAR_COLUMNS, *INDICATOR_COLUMNS)
SUMMARY_COLUMNS = (
    "start_price",
    "end_price",
    "cumulative_return_percent",
    "avg_daily_return_percent",
    "volatility_30d_percent",
    "rsi_14",
    "avg_volume",
    "trading_days",
)
MOVE_COLUMNS = (*BAR_KEY, "daily_return_percent", "close", "volume")
WATCHLIST_PAIR_COLUMNS = (
    "watchlist_id",
    "ticker_a",
    "ticker_b",
    "observations",
    "correlation",
)
REPORT_COLUMNS = (
    "run_timestamp",
    "tickers_processed",
    "top_performer",
    "top_return_percent",
    "worst_performer",
    "worst_return_percent",
)

# Can be passed as an operator's `scope`: the key columns that partition a table into independent runs.
WATCHLIST_KEY = ("watchlist_id",)

COLUMN_TYPES = {
    **dict.fromkeys(
        (*PRICE_COLUMNS, *CORPORATE_ACTION_COLUMNS, *INDICATOR_COLUMNS), "double"
    ),
    **dict.fromkeys(("start_price", "end_price", "avg_daily_return_percent"), "double"),
    **dict.fromkeys(
        ("top_return_percent", "worst_return_percent", "correlation"), "double"
    ),
    **dict.fromkeys(
        ("seq", "fetch_id", "file_id", "message_id", "watchlist_id"), "bigint"
    ),
    **dict.fromkeys(("volume", "avg_volume", "trading_days", "observations"), "bigint"),
    **dict.fromkeys(("issues", "place", "top_moves"), "bigint"),
    **dict.fromkeys(
        ("ticker", "ticker_a", "ticker_b", "top_performer", "worst_performer"), "string"
    ),
    "date": "timestamp_ntz",
    EXTRAS_COLUMN: "map<string, string>",
    "list_position": "int",
    "run_timestamp": "string",
    "tickers_processed": "array<string>",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def build_schema(*names: str) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in names)


def canonical_name(header: str) -> str:
    """A CSV header as a SQL name: 'MA_7' gives 'ma_7' and 'daily_return_%' gives 'daily_return_percent'."""
    return "_".join(re.findall(r"\w+", header.lower().replace("%", "percent")))


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` if a required column is missing. The case of `columns` is ignored, as in Spark."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
