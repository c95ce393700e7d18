"""Tests that the bucketed clean store and the day-partitioned archive avoid unnecessary shuffles, sorts and scans."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    day,
    make_landed_df,
    series,
    settings,
    collect_tuples,
    write_tables,
)
from tests.test_plan_shapes import get_executed_plan
from tickerloom.cli import main
from tickerloom.jobs.market import run_market
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.indicators import enrich
from tickerloom.operators.overview import ticker_overview
from tickerloom.operators.selection import resolve_period_bounds, filter_trailing_period
from tickerloom.sinks.clean_store import CleanStore
from tickerloom.sinks.day_archive import DayArchive

ROWS = [
    row
    for ticker in "ABCDEF"
    for row in series(ticker, [100.0 + step * ord(ticker) % 7 for step in range(70)])
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), price_bars=ROWS[::-1] * 2)


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('store')}/clean bars"
    main(["store", data_dir, path, "--buckets", "4"], spark)
    return CleanStore(spark, path)


def test_enriching_bucketed_store_avoids_shuffle_and_sort(spark, store):
    enriched_df = enrich(CleanStore(spark.newSession(), store.path).read())
    assert "Bucketed: true" in get_executed_plan(enriched_df) and not re.search(
        r"Exchange|Sort \[", get_executed_plan(enriched_df)
    )
    assert_same_rows(enriched_df, enrich(clean_bars(make_landed_df(spark, ROWS))))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_report_joins_avoid_shuffle_with_broadcast_and_scan_ordering_disabled(
    spark, store
):
    conf = {
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        assert "Exchange" not in get_executed_plan(ticker_overview(store.read()))


def test_store_prunes_buckets_by_ticker_and_filters_by_period(spark, store, tmp_path):
    assert "SelectedBucketsCount: 1 out of 4" in get_executed_plan(
        enrich(store.select(["C"], "1mo"))
    )
    summary_df = run_market(spark, store, str(tmp_path), period="1mo")
    assert collect_tuples(summary_df, "ticker", "trading_days") == [
        (ticker, 29) for ticker in "ABCDEF"
    ]
    assert store.select().count() == len(ROWS)


def test_overwriting_store_or_reading_incomplete_store_raises(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        store.write(store.read())
    (tmp_path / "buckets=4").mkdir()
    with pytest.raises(FileNotFoundError, match="complete"):
        CleanStore(spark, str(tmp_path)).read()


def test_one_month_run_prunes_older_archive_partitions(spark, data_dir, tmp_path):
    main(["archive", data_dir, f"{tmp_path}/archive"], spark)
    # Corrupt the partitions before the period so that the run fails if it reads any of them.
    for file in tmp_path.glob("archive/*/*.parquet"):
        if file.parent.name <= "bar_day=2024-02-10":
            file.write_text("not to be opened")
    summary_df = run_market(
        spark, DayArchive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out", period="1mo"
    )
    assert collect_tuples(summary_df, "ticker", "trading_days") == [
        (ticker, 29) for ticker in "ABCDEF"
    ]


def test_archive_with_late_arriving_rows_matches_unpartitioned_table(spark, tmp_path):
    rows = [row for row in ROWS if row["bar_time"] in map(day, (0, 30, 31, 59, 60, 69))]
    archive = (
        DayArchive(spark, str(tmp_path))
        .append(make_landed_df(spark, rows[1::2]))
        .append(make_landed_df(spark, rows[::2]))
    )
    for period, as_of in [
        (None, None),
        (None, day(30).date()),
        ("1mo", day(90).date()),
        ("1y", day(-1).date()),
    ]:
        assert_same_rows(
            archive.read(period, as_of),
            filter_trailing_period(make_landed_df(spark, rows), period, as_of),
        )


def test_archive_retains_null_timestamp_rows_but_excludes_them_from_periods(
    spark, tmp_path
):
    landed_df = make_landed_df(spark, ROWS[:2])
    null_time_df = landed_df.limit(1).withColumn(
        "bar_time", lit(None).cast("timestamp")
    )
    archive = DayArchive(spark, str(tmp_path)).append(landed_df.union(null_time_df))
    assert archive.days() == [day(0).date(), day(1).date()]
    assert (archive.read("1mo").count(), archive.read().count()) == (2, 3)


@pytest.mark.parametrize(
    ("period", "last", "first"),
    [
        ("1mo", "2024-03-31", "2024-03-01"),
        ("6mo", "2023-08-30", "2023-03-01"),
        ("2y", "2024-01-15", "2022-01-16"),
    ],
)
def test_period_starts_one_day_after_lookback_date(period, last, first):
    first, last = map(dt.date.fromisoformat, (first, last))
    assert (
        resolve_period_bounds(period, None, lambda: last)
        == resolve_period_bounds(period, last, pytest.fail)
        == (first, last)
    )
