"""Tests that dates in user files are parsed in each file's own format and never guessed. All files are synthetic."""

import datetime as dt
import json

import pytest

from tests.support import collect_tuples
from tests.test_own_folders import HEADER, write_files
from tickerloom.cli import main
from tickerloom.jobs.records import read_quarantine

TOKYO = dt.timedelta(hours=9)


def make_csv_with_dates(*dates):
    """Build CSV text with one row per date, using the row index as the closing price."""
    return "\n".join(
        [HEADER, *(f'"{date}",1,1,1,{index},5' for index, date in enumerate(dates))]
    )


@pytest.mark.parametrize(
    ("option", "open_date"),
    [([], None), (["--day-first"], (2, 1)), (["--no-day-first"], (1, 2))],
)
def test_day_first_option_applies_only_to_files_without_date_order_evidence(
    spark, tmp_path, option, open_date
):
    files = {
        "BOTH.csv": make_csv_with_dates("01/02/2024", "13/01/2024", "01/14/2024"),
        "OPEN.csv": make_csv_with_dates("01/02/2024", "03/03/2024"),
        "UK.csv": make_csv_with_dates("01/02/2024", "13/02/2024"),
        "US.csv": make_csv_with_dates("01/02/2024", "01/13/2024"),
    }
    main(
        ["load", write_files(tmp_path / "in", files), f"{tmp_path}/out", *option], spark
    )
    dates_by_ticker = {
        "BOTH": [(1, 13), (1, 14)],
        "OPEN": [open_date, (3, 3)],
        "UK": [(2, 1), (2, 13)],
        "US": [(1, 2), (1, 13)],
    }
    expected = [
        (ticker, dt.datetime(2024, *month_day))
        for ticker, dates in dates_by_ticker.items()
        for month_day in dates
        if month_day
    ]
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/out/bars"), "ticker", "date")
        == expected
    )
    assert collect_tuples(read_quarantine(spark, f"{tmp_path}/out"), "reason") == [
        ("ambiguous_date",)
    ] * (9 - len(expected))
