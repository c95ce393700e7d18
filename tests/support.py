"""Helpers for building test data and comparing results."""

import datetime as dt
import math
import uuid
from contextlib import contextmanager
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.cleaning import clean_bars
from tickerloom.plans.sql import statement
from tickerloom.sources.landed import SCHEMAS

FIRST_DAY = dt.datetime(2024, 1, 1)
_arrival_counter = count(1_000_000)


def day(number):
    return FIRST_DAY + dt.timedelta(days=number)


def make_bar(ticker, bar_time, close, **overrides):
    """Build a landed price bar that is valid by default, then apply `overrides`. Timestamps are UTC."""
    high, low = (None, None) if close is None else (close + 1, close - 1)
    defaults = dict(
        open=close, high=high, low=low, volume=1000, dividends=0.0, stock_splits=0.0
    )
    ingestion_metadata = dict(
        seq=next(_arrival_counter),
        fetch_id=1,
        landed_at=bar_time + dt.timedelta(days=1),
    )
    return (
        dict(ticker=ticker, bar_time=bar_time, close=close)
        | defaults
        | ingestion_metadata
        | overrides
    )


def series(ticker, closes, first_day=0, **overrides):
    return [
        make_bar(ticker, day(first_day + index), close, **overrides)
        for index, close in enumerate(closes)
    ]


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark, rows, schema):
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table((dict(zip(columns, row)) for row in rows), schema), schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name])


def make_landed_df(spark, rows):
    return table(spark, "price_bars", rows)


def make_clean_bars(spark, **closes):
    """Build cleaned bars for consecutive days from a list of closing prices per ticker."""
    return clean_bars(
        make_landed_df(
            spark,
            [
                row
                for ticker, prices in closes.items()
                for row in series(ticker, prices)
            ],
        )
    )


def write_tables(folder, **tables):
    """Write each landed table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def records(df, *order_by):
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def collect_by_key(df, key="ticker"):
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: row for row in rows}


def collect_column(df, column, order_by="date"):
    return [row[column] for row in sorted(records(df), key=lambda row: row[order_by])]


def run_sql(data_dir, name):
    """Run the named library SQL statement in DuckDB and return an Arrow table."""
    connection = duckdb.connect()
    for view in SCHEMAS:
        connection.execute(f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'")
    return pa.table(connection.sql(statement(name)))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables or DataFrames match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(data.to_pylist(), key=lambda row: _exact_values_key(row.values()))
        for data in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close([*left.values()], [*right.values()])
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def measure_max_stage_tasks(spark, action):
    """Run `action` and return the maximum number of completed tasks in any of its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def _sort_key(values):
    return [(value is None, value) for value in values]


def _exact_values_key(values):
    return [
        repr(value) for value in values if not isinstance(value, float | list | None)
    ]


def _is_close(one, other):
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
