"""Verify that in-memory steps scale their task count with the row count without changing results."""

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    series,
    settings,
    collect_tuples,
    measure_max_stage_tasks,
    write_tables,
)
from tickerloom.distributed import sizing
from tickerloom.plans.catalog import all_queries
from tickerloom.sinks.batches import BatchTable, TableSpec, materialize_with_time_range


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Target ten rows per task in a session that defaults to one shuffle partition."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    with settings(
        spark,
        {
            sizing.SHUFFLE_PARTITIONS_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.mark.parametrize(
    "name",
    ["sector_prediction", "signal_backtest", "month_end_snapshots", "value_at_risk"],
)
def test_per_series_task_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, name
):
    tickers = list("ABCD")
    closes = {
        ticker: [50.0 + i * step % 17 for i in range(70)]
        for step, ticker in enumerate(tickers, 1)
    }
    data_dir = write_tables(
        tmp_path,
        price_bars=[
            row for ticker in tickers for row in series(ticker, closes[ticker])
        ],
        listings=[
            dict(ticker=ticker, sector=sector)
            for ticker, sector in zip(tickers, "xxyy")
        ],
        watchlists=[dict(watchlist_id=1, tickers=tickers, period="3mo")],
    )
    query, results = all_queries()[name], []
    baseline_tasks = measure_max_stage_tasks(
        spark, lambda: results.append(query(spark, data_dir).toArrow())
    )
    expected_tasks = max(baseline_tasks, spark.sparkContext.defaultParallelism) + 1
    monkeypatch.setattr(
        sizing, "tasks_for", lambda row_count: expected_tasks if row_count >= 280 else 1
    )
    assert (
        measure_max_stage_tasks(
            spark, lambda: results.append(query(spark, data_dir).toArrow())
        )
        == expected_tasks
    )
    assert results[0].num_rows
    assert_same_rows(*results)


def test_append_unseen_task_count_scales_with_row_count(spark, tmp_path, tiny_tasks):
    table = BatchTable(
        spark,
        str(tmp_path),
        TableSpec("seq bigint, date timestamp_ntz", ("seq",), timed="date"),
    )
    table.append(
        make_df(spark, [(seq, day(0)) for seq in range(20)], table.layout.schema), 0
    )
    df, time_range = materialize_with_time_range(
        make_df(spark, [(seq % 30, day(0)) for seq in range(40)], table.layout.schema),
        "date",
    )
    assert (
        measure_max_stage_tasks(
            spark, lambda: table.append_unseen(df.coalesce(2), 1, time_range)
        )
        == 6
    )
    assert collect_tuples(table.history(), "seq", "batch") == [
        (seq, seq // 20) for seq in range(30)
    ]
