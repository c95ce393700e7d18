import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import collect_column, make_df, settings
from tickerloom.columns import canonical_name
from tickerloom.functions import labels, numeric, times


def evaluate(spark, column_func, values, value_type):
    df = make_df(spark, enumerate(values), f"id int, value {value_type}")
    return collect_column(
        df.withColumn("result", column_func(col("value"))).drop("value"), "result", "id"
    )


def test_round_half_even_matches_numpy(spark):
    values = np.arange(-5000, 5000) / 1000
    rounded = evaluate(
        spark,
        lambda value: numeric.round_half_even(value, 2),
        values.tolist(),
        "double",
    )
    assert rounded == np.round(values, 2).tolist()
    assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


def test_non_finite_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 0.0, -1e308]
    assert evaluate(spark, numeric.finite, values, "double") == [
        None,
        None,
        None,
        None,
        0.0,
        -1e308,
    ]


def test_in_millions_rounds_half_away_from_zero(spark):
    values = [1_005_000, 1_004_999, -25_000, None]
    assert evaluate(spark, numeric.in_millions, values, "bigint") == [
        1.01,
        1.0,
        -0.03,
        None,
    ]


@pytest.mark.parametrize(
    ("volumes", "mean", "total"),
    [
        ([1, 2, 2, None], 1, 5),
        ([-1, -2], -1, -3),
        ([None], None, None),
        ([2**63 - 1, 2**63 - 3], 2**63 - 2, None),
    ],
)
def test_volume_aggregates_are_exact_and_never_overflow(spark, volumes, mean, total):
    df = make_df(spark, zip(volumes), "volume bigint")
    volume_col = col("volume")
    assert tuple(
        df.agg(
            numeric.truncated_mean(volume_col), numeric.exact_sum(volume_col)
        ).first()
    ) == (mean, total)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_functions_ignore_session_timezone(spark, zone):
    timestamps = [dt.datetime(2024, 11, 3, hour, 30) for hour in (5, 6)]
    timestamps += [
        dt.datetime(2024, 3, 10, 2, 30, 0, 1),
        dt.datetime(1969, 12, 31, 23, 59),
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, times.utc_time, timestamps, "timestamp") == timestamps
        assert evaluate(spark, times.utc_day, timestamps, "timestamp") == [
            timestamp.date() for timestamp in timestamps
        ]
        expected_hours = [
            timestamp.replace(minute=0, microsecond=0) for timestamp in timestamps
        ]
        assert (
            evaluate(spark, times.utc_hour, timestamps, "timestamp") == expected_hours
        )


def test_labels_at_threshold_boundaries(spark):
    assert evaluate(
        spark, labels.rsi_signal, [70.1, 70.0, 30.0, 29.9, None], "double"
    ) == [
        "Overbought - Possible Sell Signal",
        "Neutral",
        "Neutral",
        "Oversold - Possible Buy Signal",
        "Neutral",
    ]
    assert evaluate(spark, labels.direction, [0.1, 0.0, None], "double") == [
        "Gain",
        "Loss",
        "Loss",
    ]
    return_risk_pairs = [
        [5.0, 19.99],
        [5.0, 20.0],
        [0.0, 19.99],
        [0.0, 20.0],
        [5.0, None],
        [None, 5.0],
    ]
    assert evaluate(
        spark,
        lambda pair: labels.risk_category(pair[0], pair[1]),
        return_risk_pairs,
        "array<double>",
    ) == [
        "Low Risk / High Return",
        "High Risk / High Return",
        "Low Risk / Low Return",
        *["High Risk / Low Return"] * 3,
    ]


def test_normalizes_headers_to_sql_identifiers():
    headers = ["Close", "MA_7", "daily_return_%", "Stock Splits", "rsi_14"]
    assert list(map(canonical_name, headers)) == [
        "close",
        "ma_7",
        "daily_return_percent",
        "stock_splits",
        "rsi_14",
    ]
