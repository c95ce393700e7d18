"""Streaming job tests with out-of-order batches, duplicates across batches, and crash recovery."""

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_df,
    make_landed_df,
    run_sql,
    table,
    collect_tuples,
)
from tickerloom.cli import main
from tickerloom.sources.landed import read_table
from tickerloom.streaming import feed, provider
from tickerloom.streaming.base import read_stream

JOBS = {
    "stream_ingest_messages": feed.MessageLoader,
    "stream_latest_signals": feed.SignalBoard,
    "stream_watchlist_alerts": feed.WatchlistAlerts,
    "stream_enrich_bars": provider.EnrichedBars,
    "stream_quality_counts": provider.HourlyQuality,
    "stream_fetch_delivery": provider.DeliveryMonitor,
    "stream_failure_bursts": provider.FailureBursts,
}


def run_with_a_crash(spark, data_dir, folder, job_type):
    """Run a job on two overlapping random batches, crash it just before the second result write, and restart it."""
    static_tables = (
        {"watchlists": read_table(spark, data_dir, "watchlists")}
        if job_type is feed.WatchlistAlerts
        else {}
    )

    def write_input_batch(batch_id):
        for name in job_type.sources:
            rows = pq.read_table(f"{data_dir}/{name}.parquet")
            random_values = np.random.default_rng(8).random(rows.num_rows)
            (folder / name).mkdir(exist_ok=True)
            pq.write_table(
                rows.filter(random_values > 0.4 if batch_id else random_values < 0.6),
                folder / name / f"{batch_id}.parquet",
            )

    def run_job(crash=False):
        job = job_type(spark, f"{folder}/job", **static_tables)
        if crash:
            job.result.append = Mock(side_effect=OSError("connection lost"))
        streams = [read_stream(spark, f"{folder}/{name}", name) for name in job.sources]
        job.start(*streams, availableNow=True).awaitTermination()
        return job

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="connection lost"):
        run_job(crash=True)
    return run_job()


@pytest.fixture(scope="module")
def survivors(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_with_a_crash,
                spark,
                awkward_dir,
                tmp_path_factory.mktemp(name),
                job_type,
            )
            for name, job_type in JOBS.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_does_not_lose_or_duplicate_rows(survivors, awkward_dir, name):
    expected = run_sql(awkward_dir, name)
    assert_same_rows(
        survivors[name].result().result.read().select(expected.column_names), expected
    )


def test_rejected_messages_are_quarantined_once_across_batches_and_restarts(
    survivors, awkward_dir
):
    rejected = run_sql(awkward_dir, "rejected_inputs").to_pylist()
    expected = sorted(
        (row["input_id"], row["reason"])
        for row in rejected
        if row["source"] == "messages"
    )
    assert (
        collect_tuples(
            survivors["stream_ingest_messages"].result().quarantine.read(),
            "message_id",
            "reason",
        )
        == expected
    )


def test_late_failure_merges_bursts_and_new_burst_does_not_rewrite_them(
    spark, tmp_path
):
    def make_failures(*hours):
        calls = [
            dict(
                fetch_id=int(10 * hour),
                ticker="A",
                status="error",
                called_at=day(hour / 24),
            )
            for hour in hours
        ]
        return job.prepare(table(spark, "fetch_calls", calls))

    job = provider.FailureBursts(spark, str(tmp_path))
    job.apply(make_failures(0, 1), 0)
    assert collect_tuples(job.result.read(), "failures") == [(1,), (1,)]
    job.apply(make_failures(0.5), 1)
    assert collect_tuples(job.result.read()) == [
        ("A", day(0), day(1 / 24), 3, None, 10)
    ]

    job.apply(make_failures(0.5, 2), 2)
    assert collect_tuples(
        job.result.history().filter("batch = 2"), "first_failure", "failures"
    ) == [(day(2 / 24), 1)]


def accepted(spark, closes, first_id, first_day=0):
    bars = [
        ("A", day(i), None, None, None, close, None, first_id + i)
        for i, close in enumerate(closes, first_day)
    ]
    return make_df(spark, bars, feed.ACCEPTED_SPEC.schema)


def test_alerts_are_written_only_when_raised_or_retracted(spark, tmp_path):
    watchlists = table(
        spark,
        "watchlists",
        [dict(watchlist_id=key, tickers=["A", "A"]) for key in range(40)],
    )
    job = feed.WatchlistAlerts(spark, str(tmp_path), watchlists=watchlists)
    job.apply(accepted(spark, [100.0 + step for step in range(15)], first_id=100), 0)
    assert collect_tuples(job.result.read()) == [
        (key, "A", day(14), "overbought", 100.0, 114.0) for key in range(40)
    ]

    files_before = set(tmp_path.glob("alerts/**/*"))
    job.apply(accepted(spark, [105.0], first_id=100, first_day=15), 1)
    assert set(tmp_path.glob("alerts/**/*")) == files_before

    job.apply(accepted(spark, [114.0], first_id=1), 2)
    assert job.result.read().isEmpty()


def test_signal_board_shows_latest_date_regardless_of_arrival_order(spark, tmp_path):
    job = feed.SignalBoard(spark, str(tmp_path))
    job.apply(accepted(spark, [100.0] * 28 + [130.0], first_id=100, first_day=1), 0)
    overbought = "Overbought - Possible Sell Signal"
    assert collect_tuples(job.result.read()) == [
        ("A", day(29), 130.0, 30.0, 104.29, None, 100.0, overbought, None)
    ]
    # The late first bar completes the ma_30 window. A duplicate of the last date with a higher message ID is ignored.
    job.apply(
        accepted(spark, [400.0], first_id=500).union(
            accepted(spark, [1.0], first_id=900, first_day=29)
        ),
        1,
    )
    assert collect_tuples(
        job.result.read(), "date", "close", "ma_30", "trend_signal"
    ) == [(day(29), 130.0, 111.0, "Bearish (MA7 < MA30)")]


def test_hourly_quality_counts_each_row_once_in_its_arrival_hour(spark, tmp_path):
    def make_row(seq, minute, close, **fields):
        return make_bar(
            "A",
            day(0),
            close,
            seq=seq,
            landed_at=day(1) + dt.timedelta(minutes=minute),
            **fields,
        )

    job = provider.HourlyQuality(spark, str(tmp_path))
    invalid_row = make_row(2, 59, -1.0, volume=0)
    job.apply(
        job.prepare(
            make_landed_df(spark, [make_row(3, 60, 5.0, volume=-4), invalid_row])
        ),
        0,
    )
    job.apply(
        job.prepare(
            make_landed_df(
                spark, [invalid_row, make_row(1, 0, 5.0, open=-math.inf, volume=None)]
            )
        ),
        1,
    )
    assert collect_tuples(job.result.read()) == [
        (day(1), 2, 2, 1, 1, 4, "WARNING"),
        (day(25 / 24), 1, 0, 0, 0, 0, "INFO"),
    ]


def test_job_fails_to_restart_when_checkpoint_is_missing(spark, tmp_path):
    job = provider.FailureBursts(spark, str(tmp_path))
    job.result.append(make_df(spark, [], provider.BURSTS_SPEC.schema), 0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        job.start(read_stream(spark, str(tmp_path), "fetch_calls"))


def test_cli_stream_command_processes_available_data(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "fetch_calls").write.parquet(
        f"{tmp_path}/data/fetch_calls.parquet"
    )
    main(["stream", "failures", f"{tmp_path}/data", f"{tmp_path}/job"], spark)
    bursts = (
        provider.FailureBursts(spark, f"{tmp_path}/job")
        .result.read()
        .drop("last_fetch_id")
    )
    assert_same_rows(bursts, run_sql(awkward_dir, "stream_failure_bursts"))
