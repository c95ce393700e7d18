"""Test that ingesting a user's folder accounts for every file and column. All files, even corrupt ones, are synthetic."""

import bz2
import csv
import datetime as dt
import gzip
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import orc
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from tests.support import day, table, collect_tuples
from tickerloom.cli import main
from tickerloom.jobs.folders import run_folder, run_folder_watchlists
from tickerloom.jobs.records import read_file_account, read_quarantine
from tickerloom.sinks.audit import read_audit_log
from tickerloom.sources.bar_folders import read_json_folder
from tickerloom.sources.exports import read_export, register_exports

HEADER = "Date,Open,High,Low,Close,Volume"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_price_csv(*closes, first_day=0):
    return "\n".join(
        [
            HEADER,
            *(
                f"{day(offset)},1,1,1,{close},5"
                for offset, close in enumerate(closes, first_day)
            ),
        ]
    )


def make_columnar_file(format_module=pq, excluded_columns=(), **overrides):
    """Return the bytes of a Parquet or ORC file containing one bar."""
    row = (
        dict(
            ticker="A",
            date=day(0).date(),
            open=1.0,
            high=1.0,
            low=1.0,
            close=1.0,
            volume=5,
        )
        | overrides
    )
    columns = {
        name: pa.array([value], pa.float64() if value is None else None)
        for name, value in row.items()
    }
    format_module.write_table(
        pa.table(columns).drop_columns(list(excluded_columns)), buffer := io.BytesIO()
    )
    return buffer.getvalue()


def collect_file_outcomes(files_df):
    named_files_df = files_df.withColumn("name", substring_index("file", "/", -1))
    return {
        name: reason or row_count
        for name, reason, row_count in collect_tuples(
            named_files_df, "name", "reason", "rows"
        )
    }


def test_preserves_text_in_quoted_and_compressed_files_with_mixed_schemas(
    spark, tmp_path
):
    issuer = ' Acme, "Inc."\r\n007\n\\ 株式会社 '
    quoted_issuer = '"' + issuer.replace('"', '""') + '"'
    quoted_csv = f'"Date","Open","High","Low","Close","Volume","Name, full"\n"2024-01-01",1,1,1,2,5,{quoted_issuer}\n'
    files = {
        "a/A.csv.gz": gzip.compress(quoted_csv.encode("utf-8-sig")),
        "b/A.csv.bz2": bz2.compress(
            b"note,volume,close,low,high,open,date\r\nx,5,9,1,1,1,2024-01-01\r\n1,2\r\n"
        ),
        "c/long.csv": f'seq,ticker,{HEADER},close,\n7,"",2024-01-01,1,1,1,4,5,,\n3,"",2024-01-01,1,1,1,3,5,y,z\n',
    }
    summary_df = run_folder(
        spark, write_files(tmp_path / "in", files), "mixed", f"{tmp_path}/out"
    )
    assert collect_tuples(
        summary_df, "ticker", "end_price", "duplicate_lines", "quarantined"
    ) == [("", 3, 1, 1), ("A", 2, 1, 1)]
    assert collect_tuples(
        read_export(spark, f"{tmp_path}/out/enriched"), "ticker", "extras"
    ) == [
        ("", [("close 2", "y"), ("unnamed", "z")]),
        ("A", [("name, full", issuer)]),
    ]
    assert collect_tuples(
        read_quarantine(spark, f"{tmp_path}/out"), "reason", "text"
    ) == [("malformed_line", "1,2")]


def test_corrupt_json_file_is_rejected_entirely(spark, tmp_path):
    lines = [
        json.dumps(dict(ticker="A", date=str(day(offset)), close=offset**0.5))
        for offset in range(20_000)
    ]
    files = {
        "cut.json.gz": gzip.compress("\n".join(lines).encode())[:-999],
        ".a.json": f"{lines[0]}\n[]",
        "b.json": "",
    }
    result = read_json_folder(spark, write_files(tmp_path, files))
    assert collect_file_outcomes(result.files) == {
        ".a.json": 1,
        "b.json": 0,
        "cut.json.gz": "unreadable",
    }


@pytest.fixture
def downloads(tmp_path):
    """Write CSVs for five tickers (the last inversely correlated with the rest), plus one empty and one stale ticker."""
    files = {
        f"{ticker}.csv": make_price_csv(999, *[100, 110] * 20, first_day=100)
        for ticker in (".SPX", "_X", "abc", "ABC")
    }
    files |= {
        "DATE.csv": make_price_csv(999, *[110, 100] * 20, first_day=100),
        "BAD.csv": "",
        "OLD.csv": make_price_csv(1),
    }
    return write_files(tmp_path / "in", files | {"_SUCCESS": ""})


def test_folder_run_filtered_by_tickers_and_period_exports_queryable_correlation_matrix(
    spark, downloads, tmp_path
):
    output_dir = f"{tmp_path}/out"
    tickers = [".SPX", "_X", "abc", "ABC", "DATE", "BAD", "OLD", "NONE"]
    summary_df = run_folder(spark, downloads, "csv", output_dir, tickers, "1mo")
    assert (
        collect_tuples(summary_df, "trading_days", "duplicate_lines") == [(30, 0)] * 5
    )
    assert collect_file_outcomes(read_file_account(spark, output_dir)) == {
        f"{ticker}.csv": 41 for ticker in tickers[:5]
    } | {
        "BAD.csv": "empty",
        "OLD.csv": 1,
    }
    assert collect_tuples(
        read_audit_log(spark, f"{output_dir}/audit_log").filter(
            "metric = 'not_loaded'"
        ),
        "subject",
        "detail",
    ) == [
        ("BAD", "no_readable_bars"),
        ("NONE", "no_file"),
        ("OLD", "no_bars_in_period"),
    ]
    assert len(register_exports(spark, output_dir)) == 6
    from_clause = "correlation_matrix JOIN ticker_columns USING (ticker)"
    assert collect_tuples(
        spark.sql(
            f"SELECT column_name, `.SPX` AS spx, abc__3, date__5 FROM {from_clause}"
        )
    ) == [
        (".SPX", 1, 1, -1),
        ("ABC__4", 1, 1, -1),
        ("DATE__5", -1, -1, 1),
        ("_X", 1, 1, -1),
        ("abc__3", 1, 1, -1),
    ]
    assert (
        spark.sql("SELECT max_by(ABC__4 - DATE__5, date) FROM combined_prices").first()[
            0
        ]
        == 10
    )


def test_folder_watchlists_report_why_tickers_were_not_loaded(
    spark, downloads, tmp_path
):
    watchlists = [
        dict(
            watchlist_id=1,
            tickers=["DATE", None, "OLD", ".SPX", "BAD", "spx", "DATE"],
            period="1mo",
        ),
        dict(watchlist_id=2, tickers=["OLD"], period="1y"),
        dict(watchlist_id=3, tickers=["NONE"], period="forever"),
    ]
    result_df = run_folder_watchlists(
        spark,
        downloads,
        "csv",
        table(spark, "watchlists", watchlists),
        f"{tmp_path}/out",
    )
    assert collect_tuples(
        result_df, "watchlist_id", "ticker", "status", "trading_days", "correlations"
    ) == [
        (1, ".SPX", "loaded", 30, [-1, 1]),
        (1, "BAD", "no_readable_bars", None, None),
        (1, "DATE", "loaded", 30, [1, -1]),
        (1, "OLD", "no_bars_in_period", None, None),
        (1, "spx", "no_file", None, None),
        (2, "OLD", "loaded", 1, [None]),
        (3, "NONE", "bad_period", None, None),
    ]
    assert (
        read_audit_log(spark, f"{tmp_path}/out/audit_log")
        .filter("metric = 'not_loaded'")
        .count()
        == 4
    )
    register_exports(spark, f"{tmp_path}/out", 1)
    assert spark.table("combined_prices").columns == ["date", "DATE__1", ".SPX"]
    assert spark.table("enriched").columns[-1] == "extras"


def test_cli_loads_folder_and_refuses_to_overwrite_existing_output(
    spark, downloads, tmp_path
):
    main(["load", downloads, f"{tmp_path}/out"], spark)
    assert collect_tuples(
        read_file_account(spark, f"{tmp_path}/out")
        .groupBy("status")
        .agg(F.sum("rows").alias("rows"))
    ) == [
        ("loaded", spark.read.parquet(f"{tmp_path}/out/bars").count()),
        ("quarantined", 0),
    ]
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        main(["load", downloads, f"{tmp_path}/out"], spark)
