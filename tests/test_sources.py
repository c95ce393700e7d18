"""Test readers and loaders. All malformed files and messages are synthetic."""

import datetime as dt
import json
import os

import pytest

from tests.support import make_bar, day, make_landed_df, records, table, collect_tuples
from tickerloom.columns import MissingColumnsError
from tickerloom.sources.exports import read_export
from tickerloom.sources.landed import read_table

HEADER = "Date,Open,High,Low,Close,Volume"


def test_missing_required_column_fails_fast(spark, tmp_path):
    df = make_landed_df(spark, [make_bar("A", day(0), 1.0)])
    df.drop("close").write.parquet(f"{tmp_path}/bad/price_bars.parquet")
    df.drop("dividends").write.parquet(f"{tmp_path}/lean/price_bars.parquet")
    with pytest.raises(MissingColumnsError, match="close"):
        read_table(spark, f"{tmp_path}/bad", "price_bars")
    assert collect_tuples(
        read_table(spark, f"{tmp_path}/lean", "price_bars"), "close", "dividends"
    ) == [(1.0, None)]


@pytest.mark.parametrize(
    "header",
    [",Ticker,daily_return_%,Close,date", ",ticker,daily_return_percent,close,date"],
)
def test_read_export_accepts_legacy_and_canonical_headers(spark, tmp_path, header):
    (tmp_path / "top_movers.csv").write_text(
        f"{header}\n0,007,-1.5,,2024-01-01 05:00:00\n"
    )
    assert records(read_export(spark, f"{tmp_path}/top_movers.csv")) == [
        dict(
            ticker="007",
            daily_return_percent=-1.5,
            close=None,
            date=dt.datetime(2024, 1, 1, 5),
        )
    ]
