import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_df,
    make_landed_df,
    series,
    collect_tuples,
)
from tickerloom.jobs import incremental
from tickerloom.jobs.incremental import (
    LATEST_BARS_LAYOUT,
    IndicatorTable,
    upsert_fetches,
)
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.indicators import enrich
from tickerloom.sinks.batches import BatchTable, TableSpec, materialize_with_time_range

NOTES_LAYOUT = TableSpec(
    "ticker string, date timestamp_ntz, note string", ("ticker", "date"), timed="date"
)


@pytest.fixture
def notes(spark, tmp_path):
    """Create a batch table of six tickers, each with one row in each of two quarters."""
    table = BatchTable(spark, str(tmp_path), NOTES_LAYOUT)
    table.append(
        make_df(
            spark,
            [
                (ticker, day(offset), "old")
                for ticker in "ABCDEF"
                for offset in (0, 100)
            ],
            NOTES_LAYOUT.schema,
        ),
        0,
    )
    return table


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_update_writes_only_changed_rows_as_plain_parquet(spark, notes):
    existing_files = list_parquet_files(notes.path)
    updates_df = make_df(
        spark, [("A", day(0), "old"), ("A", day(100), None)], NOTES_LAYOUT.schema
    )
    notes.append(notes.changes(notes.read().filter("ticker = 'A'"), updates_df), 1)
    assert (
        existing_files < list_parquet_files(notes.path)
        and count_parquet_rows(list_parquet_files(notes.path) - existing_files) == 1
    )
    reloaded_df = BatchTable(spark, notes.path, NOTES_LAYOUT).read()
    assert reloaded_df.count() == 12 and collect_tuples(
        reloaded_df.filter("ticker = 'A'")
    ) == collect_tuples(updates_df)
    assert collect_tuples(spark.read.parquet(notes.path).groupBy("batch").count()) == [
        (0, 12),
        (1, 1),
    ]


def test_time_range_filter_prunes_partitions(spark, notes):
    notes.append(
        make_df(
            spark,
            [("A", day(offset), "new") for offset in (1, 2, 3)],
            NOTES_LAYOUT.schema,
        ),
        1,
    )
    # Corrupt the April files so the read fails unless that partition is pruned.
    for file in list_parquet_files(f"{notes.path}/batch=0/month=2024-04-01"):
        file.write_text("not to be opened")
    _, time_range = materialize_with_time_range(
        make_df(spark, [(day(1),), (day(2),)], "date timestamp_ntz"), "date"
    )
    assert collect_tuples(notes.read(notes.history(span=time_range))) == [
        ("A", day(1), "new"),
        ("A", day(2), "new"),
    ]


def test_rows_can_be_deleted_and_reinserted(spark, notes):
    notes.append(notes.changes(notes.read(), notes.read().limit(0)), 1)
    assert (
        notes.read().count() == 0 and notes.read(notes.history(before=1)).count() == 12
    )
    notes.append(make_df(spark, [("A", day(0), "back")], NOTES_LAYOUT.schema), 2)
    assert collect_tuples(notes.read()) == [("A", day(0), "back")]


def test_failed_batch_leaves_table_unchanged(spark, notes):
    original_rows = collect_tuples(notes.read())
    failing_df = notes.read().withColumn(
        "note", when(col("ticker") == "F", raise_error("lost")).otherwise("new")
    )
    with pytest.raises(PySparkException, match="lost"):
        notes.append(failing_df, 1)
    assert (
        collect_tuples(BatchTable(spark, notes.path, NOTES_LAYOUT).read())
        == original_rows
        and notes.next_batch() == 1
    )


def test_batch_replay_is_idempotent_and_older_batch_is_rejected(spark, notes):
    batch_df, time_range = materialize_with_time_range(
        make_df(
            spark, [("A", day(0), "old"), ("G", day(0), "new")] * 2, NOTES_LAYOUT.schema
        ),
        "date",
    )
    assert collect_tuples(notes.append_unseen(batch_df, 1, time_range)) == [
        ("G", day(0), "new")
    ]
    existing_files = list_parquet_files(notes.path)
    assert (
        collect_tuples(notes.append_unseen(batch_df, 1, time_range))
        == [("G", day(0), "new")]
        and list_parquet_files(notes.path) == existing_files
    )
    with pytest.raises(ValueError, match="past batch 0"):
        notes.append(batch_df, 0)


def test_upsert_replaces_bar_only_with_newer_fetch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), LATEST_BARS_LAYOUT)
    newer_df = make_landed_df(
        spark,
        [
            make_bar("A", day(0), None, fetch_id=5, seq=1),
            make_bar("A", day(0), 2.0, fetch_id=5, seq=2),
        ],
    )
    older_df = make_landed_df(
        spark,
        [
            make_bar("A", day(offset), 1.0, fetch_id=4, seq=offset - 5)
            for offset in (0, 1)
        ],
    )
    for batch_df in (older_df, newer_df, older_df, newer_df):
        upsert_fetches(table, batch_df)
    assert collect_tuples(table.read(), "date", "close", "fetch_id") == [
        (day(0), None, 5),
        (day(1), 1.0, 4),
    ]


def refresh(table, rows):
    return table.refresh(clean_bars(make_landed_df(table.bars.spark, rows)))


def make_sawtooth_series(ticker, bar_count):
    return series(ticker, [100.0 + step % 9 for step in range(bar_count)])


def assert_enriched(table, rows):
    expected_df = enrich(clean_bars(make_landed_df(table.bars.spark, rows)))
    assert_same_rows(table.bars.read().select(expected_df.columns), expected_df)


def test_late_arriving_bar_updates_subsequent_rows_and_replay_writes_no_bars(
    spark, tmp_path
):
    table = IndicatorTable(spark, str(tmp_path))
    first_bar, late_bar, *remaining_bars = series("A", [100.0, 200.0, 110.0, 121.0])
    refresh(table, [first_bar, *remaining_bars, *series("B", [1.0, 2.0])])
    incremental_rows = [late_bar, make_bar("A", day(3), 999.0)]
    changes_df = refresh(table, incremental_rows).dropna(subset="change_kind")
    assert collect_tuples(
        changes_df, "date", "daily_return_percent", "change_kind"
    ) == [
        (day(1), 100.0, "inserted"),
        (day(2), -45.0, "updated"),
    ]
    existing_files = list_parquet_files(table.bars.path)
    assert (
        refresh(table, incremental_rows).isEmpty()
        and list_parquet_files(table.bars.path) == existing_files
    )


def test_daily_incremental_load_cost_is_independent_of_history_length(spark, tmp_path):
    rows = [
        row
        for ticker_index in range(20)
        for row in make_sawtooth_series(f"T{ticker_index}", 401)
    ]
    history_rows, latest_rows = (
        [row for row in rows if (row["bar_time"] == day(400)) == is_latest]
        for is_latest in (False, True)
    )
    table = IndicatorTable(spark, f"{tmp_path}/a")
    latest_bars_table = BatchTable(spark, f"{tmp_path}/b", LATEST_BARS_LAYOUT)
    inactive_rows = make_sawtooth_series("IDLE", 50)
    refresh(table, history_rows + inactive_rows)
    upsert_fetches(latest_bars_table, make_landed_df(spark, history_rows))
    existing_files = list_parquet_files(tmp_path)

    recomputed_df = refresh(table, latest_rows)
    assert collect_tuples(recomputed_df.filter("ticker IN ('T0', 'IDLE')"), "date") == [
        (day(offset),) for offset in (0, *range(354, 401))
    ]
    upsert_fetches(latest_bars_table, make_landed_df(spark, latest_rows))
    written_counts = [
        count_parquet_rows(list_parquet_files(target.path) - existing_files)
        for target in (table.bars, table.tails, latest_bars_table)
    ]
    assert written_counts == [20, 21, 20]
    assert_enriched(table, rows + inactive_rows)


def test_failure_between_bars_and_tails_writes_does_not_corrupt_later_batches(
    spark, tmp_path
):
    rows = make_sawtooth_series("A", 80)
    table = IndicatorTable(spark, str(tmp_path))
    refresh(table, rows[:60])
    table.tails.append = Mock(side_effect=OSError("connection lost"))
    with pytest.raises(OSError, match="connection lost"):
        refresh(table, rows[60:70])
    table = IndicatorTable(spark, str(tmp_path))
    refresh(table, rows[70:])
    assert_enriched(table, rows)


def test_incremental_refresh_matches_full_recompute_after_every_batch(spark, tmp_path):
    rng = random.Random(9)
    table = IndicatorTable(spark, str(tmp_path))
    all_rows = []

    def generate_bars(ticker, batch_id):
        """Yield consecutive bars that may overlap and supersede stored ones. Some sequences have only null closes."""
        start_offset = rng.choice([35 * batch_id, rng.randrange(35 * batch_id + 1)])
        length = rng.choice([1, 29, 30, 31, 35, 70])
        null_rate = rng.choice([0, 0, 0, 0.05, 1])
        for offset in range(start_offset, start_offset + length):
            close = (
                None
                if rng.random() < null_rate
                else 0.0 if rng.random() < 0.002 else rng.randrange(400, 800) / 8
            )
            yield make_bar(ticker, day(offset), close, seq=rng.getrandbits(62))

    for batch_id in range(7):
        rows = [
            row
            for ticker_index in range(150)
            for row in generate_bars(f"T{ticker_index}", batch_id)
        ]
        refresh(table, rows)
        all_rows += rows
        assert_enriched(table, all_rows)


def test_bar_write_skips_rebalance_when_partitions_are_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "FULL_TASK_ROWS", 1)
    table = IndicatorTable(spark, str(tmp_path))
    rows = series("A", [50.0 + offset % 7 for offset in range(70)])
    monkeypatch.setattr(
        table.bars, "append", append_spy := Mock(wraps=table.bars.append)
    )
    for batch in (rows[::2], rows[1::2] + rows[:9]):
        table.refresh(clean_bars(make_landed_df(spark, batch)))
    assert [call.kwargs for call in append_spy.call_args_list] == [
        {"rebalance": False}
    ] * 2
    assert_same_rows(
        table.bars.read(),
        enrich(clean_bars(make_landed_df(spark, rows))).select(*table.bars.columns),
    )
