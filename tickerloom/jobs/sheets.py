"""Wide-format exports, which have one column per ticker and therefore need one file per watchlist."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tickerloom.correlation.matrices import matrix_rows, square_matrices
from tickerloom.operators.alignment import (
    collect_watchlist_members,
    pivot_watchlist_closes,
    collect_pivot_members,
    with_tickers,
)
from tickerloom.sinks.files import write_sheets
from tickerloom.workspace import materialize


class SheetExport(NamedTuple):
    """The exported rows and the row count reported by the write."""

    rows: DataFrame
    written: int


def export_combined_prices(bars: DataFrame, folder: str) -> SheetExport:
    """Write each watchlist's closes by date and ticker to `combined_prices/`.

    `bars` should be materialized or cached. The pivot is materialized once, without repeating ticker names per row.
    """
    members = materialize(collect_pivot_members(bars))
    closes = materialize(pivot_watchlist_closes(bars, members))
    row_count = write_sheets(
        closes, members, f"{folder}/combined_prices", "date", "closes", order="date"
    )
    return SheetExport(with_tickers(closes, members), row_count)


def export_matrices(pairs: DataFrame, folder: str) -> SheetExport:
    """Write each watchlist's correlations as a square matrix to `correlation_matrix/`."""
    rows = materialize(matrix_rows(pairs))
    path = f"{folder}/correlation_matrix"
    row_count = write_sheets(
        rows,
        collect_watchlist_members(rows),
        path,
        "ticker",
        "correlations",
        order="list_position",
    )
    return SheetExport(square_matrices(rows), row_count)
