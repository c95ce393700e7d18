"""Test that per-file overhead stays low for folders with many small files. All files are synthetic."""

import pytest
from pyspark.sql import Window

from tests.support import (
    day,
    make_df,
    settings,
    collect_tuples,
    measure_max_stage_tasks,
)
from tickerloom.sinks import disk
from tickerloom.sinks.files import write_per_ticker, write_sheets
from tickerloom.sources.bar_folders import read_csv_folder
from tickerloom.sources.exports import (
    count_sheet_rows,
    read_csv,
    read_export,
    read_sheet_cells,
)
from tickerloom.workspace import Folder, task_count

NOTES_SCHEMA = "ticker string, date timestamp_ntz, close double, `a.b, c` string"


def read_csv_contents(folder):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in folder.glob("*/*.csv")
    )


def write_many_partitions(spark, folder, partition_key, content):
    """Write enough single-file partitions to exceed both the session's task count and its parallel listing threshold."""
    for index in range(task_count(spark) + 40):
        (folder / f"{partition_key}={index}").mkdir(parents=True)
        (folder / f"{partition_key}={index}" / "a.csv").write_text(content)
    return str(folder)


def test_direct_ticker_writes_match_spark_writer_and_overwrite_existing_files(
    spark, tmp_path, monkeypatch
):
    tickers = ["", " a ", 'b,"c"\r\nd', "#e\\", "é/株", "f" * 70]
    rows = [
        (ticker, day(offset), close, note)
        for ticker in tickers
        for offset, close, note in ((2, 1e-7, ticker), (1, None, None))
    ]
    bars_df = make_df(spark, rows, NOTES_SCHEMA)
    with monkeypatch.context() as patched:
        patched.setattr(Folder, "on_disk", lambda self: None)
        write_per_ticker(bars_df, f"{tmp_path}/older")
    expected = read_csv_contents(tmp_path / "older")
    for name in ("new", "new", "older"):
        assert write_per_ticker(bars_df, f"{tmp_path}/{name}") == {"rows": 12}
        assert read_csv_contents(tmp_path / name) == expected
    assert [file.name for file in tmp_path.glob("new/*/*")] == [disk.FILE_NAME] * 6


def test_direct_sheet_writes_remove_stale_sheets(spark, tmp_path):
    schema = "watchlist_id long, ticker string, at int, cells array<double>"
    for watchlist_id in (1, -2):
        df = make_df(
            spark,
            [(watchlist_id, "B", 2, [None, 1.0]), (watchlist_id, "A", 1, [1.0, None])],
            schema,
        )
        members_df = make_df(
            spark,
            [(watchlist_id, ["A", "B"])],
            "watchlist_id long, tickers array<string>",
        )
        assert write_sheets(df, members_df, str(tmp_path), "ticker", "cells", "at") == 2
        assert read_csv_contents(tmp_path) == [
            (f"sheet={watchlist_id}", b"ticker,A,B\nA,1.0,\nB,,1.0\n")
        ]
    assert (tmp_path / "sheet=-2" / disk.FILE_NAME).exists() and (
        tmp_path / "_SUCCESS"
    ).exists()


def test_sheet_listing_avoids_one_task_per_file(spark, tmp_path):
    folder = write_many_partitions(spark, tmp_path, "sheet", "date,A\n")
    assert measure_max_stage_tasks(
        spark, lambda: count_sheet_rows(spark, folder)
    ) <= task_count(spark)


def test_read_sheet_cells_uses_one_scan_and_no_join(spark, tmp_path):
    for sheet_id, content in enumerate(
        ['date,A,"b,c"\n2024-01-01,1.5,\n', "date,D\n2024-01-02,2.0\n"]
    ):
        (tmp_path / f"combined_prices/sheet={sheet_id}").mkdir(parents=True)
        (tmp_path / f"combined_prices/sheet={sheet_id}/a.csv").write_text(content)
    cells_df = read_sheet_cells(spark, str(tmp_path), "combined_prices")
    plan = cells_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert collect_tuples(cells_df) == [
        (0, day(0), "A", 1.5),
        (0, day(0), "b,c", None),
        (1, day(1), "D", 2.0),
    ]


def test_small_input_files_are_packed_into_shared_tasks(spark, tmp_path):
    folder = write_many_partitions(
        spark,
        tmp_path,
        "ticker",
        "Date,Open,High,Low,Close,Volume\n2024-01-01,1,1,1,1,5\n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        assert (
            measure_max_stage_tasks(spark, lambda: read_csv_folder(spark, folder))
            <= task_count(spark) + 3
        )


def test_ticker_file_listing_avoids_one_task_per_file(spark, tmp_path):
    folder = write_many_partitions(spark, tmp_path, "symbol", "ticker\nA\n")
    assert measure_max_stage_tasks(
        spark, lambda: read_csv(spark, folder, ["ticker"])
    ) <= task_count(spark)
    assert measure_max_stage_tasks(
        spark, lambda: read_export(spark, folder)
    ) <= task_count(spark)


def test_ticker_files_are_packed_into_shared_read_tasks(spark, tmp_path):
    folder = write_many_partitions(spark, tmp_path, "symbol", "ticker\nA\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        for df in (read_csv(spark, folder, ["ticker"]), read_export(spark, folder)):
            assert measure_max_stage_tasks(spark, df.count) <= task_count(spark)
            assert collect_tuples(df) == [("A",)] * (task_count(spark) + 40)


@pytest.mark.parametrize("batch_rows", ["1", "3", "100"])
def test_ticker_files_are_complete_across_arrow_batch_boundaries(
    spark, tmp_path, batch_rows
):
    row_counts = {"A": 3, "B": 1, "C": 7, "D": 1}
    rows = [
        (ticker, offset)
        for ticker, count in row_counts.items()
        for offset in reversed(range(count))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        write_per_ticker(make_df(spark, rows, "ticker string, date int"), str(tmp_path))
    assert read_csv_contents(tmp_path) == [
        (
            f"symbol={ticker}",
            "".join(
                ["ticker,date\n", *(f"{ticker},{offset}\n" for offset in range(count))]
            ).encode(),
        )
        for ticker, count in row_counts.items()
    ]
    assert not list(tmp_path.glob(f"{disk.TEMP_FILE_PREFIX}*"))


def test_interrupted_write_leaves_no_partial_file_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def write_lines(line):
        lines_df = spark.range(50, numPartitions=1).selectExpr(
            "id", "string(id DIV 50) AS symbol", f"'{line}' AS line"
        )
        disk.build_file_write_plan(
            lines_df,
            str(tmp_path),
            "symbol",
            Window.partitionBy("symbol").orderBy("id"),
            "ticker",
        ).count()

    def map_without_last_batch(df, func, schema):
        return func(iter(df.toArrow().to_batches(5)[:-1]))

    write_lines("old")
    with monkeypatch.context() as patched, pytest.raises(EOFError, match="broke off"):
        patched.setattr(type(spark.range(0)), "mapInArrow", map_without_last_batch)
        write_lines("half")
    assert collect_tuples(read_csv(spark, str(tmp_path), ["ticker"])) == [("old",)] * 50
    assert not disk.has_other_files(str(tmp_path), "symbol")
    write_lines("new")
    assert collect_tuples(read_csv(spark, str(tmp_path), ["ticker"])) == [("new",)] * 50
