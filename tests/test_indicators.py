"""Test indicators and summaries against hand-calculated values and pandas reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    make_clean_bars,
    collect_by_key,
    collect_column,
    day,
    make_df,
    records,
    run_sql,
    collect_tuples,
)
from tickerloom.operators import movers, periods, rankings, signals
from tickerloom.operators.indicators import enrich, with_returns
from tickerloom.operators.smoothing import compute_smoothed_indicators
from tickerloom.operators.summary import performer_aggregates, summarize
from tickerloom.plans import performance
from tickerloom.plans.inputs import read_market_bars
from tickerloom.workspace import materialize


@pytest.fixture(scope="module")
def shapes(spark):
    steps = range(35)
    return materialize(
        make_clean_bars(
            spark,
            UP=[100.0 + step for step in steps],
            DOWN=[100.0 - step for step in steps],
            ZIG=[100.0 + 10 * (step % 2) for step in steps],
            FLAT=[100.0] * 35,
        )
    )


def test_indicator_values_for_last_bar(shapes):
    columns = [
        "daily_return_percent",
        "cumulative_return_percent",
        "ma_7",
        "ma_30",
        "volatility_30d_percent",
    ]
    assert collect_tuples(
        enrich(shapes).where("date = '2024-02-04'"),
        "ticker",
        *columns,
        "rsi_14",
        "trading_range"
    ) == [
        ("DOWN", -1.4925, -34.0, 69.0, 80.5, 2.16, 0.0, 2.0),
        ("FLAT", 0.0, 0.0, 100.0, 100.0, 0.0, None, 2.0),
        ("UP", 0.7519, 34.0, 131.0, 119.5, 1.01, 100.0, 2.0),
        ("ZIG", -9.0909, 0.0, 104.29, 105.0, 154.12, 50.0, 2.0),
    ]


def test_indicators_are_null_until_window_is_full(shapes):
    rows = records(enrich(shapes).where("ticker = 'UP'"), "date")
    warm_up_periods = dict(
        daily_return_percent=1, cumulative_return_percent=1, ma_7=6, rsi_14=14, ma_30=29
    )
    for column, warm_up_bars in (
        warm_up_periods | {"volatility_30d_percent": 30}
    ).items():
        assert [row[column] is None for row in rows] == [
            index < warm_up_bars for index in range(35)
        ], column


@pytest.mark.parametrize(
    ("closes", "fill", "daily", "cumulative"),
    [
        (
            [100.0, None, 110.0, 121.0],
            True,
            [None, 0.0, 10.0, 10.0],
            [None, 0.0, 10.0, 21.0],
        ),
        (
            [100.0, None, 110.0, 121.0],
            False,
            [None, None, None, 10.0],
            [None, None, None, 10.0],
        ),
        (
            [100.0, 0.0, 50.0, 55.0],
            True,
            [None, -100.0, None, 10.0],
            [None, -100.0, None, None],
        ),
        ([None, 50.0, 55.0], True, [None, None, 10.0], [None, None, 10.0]),
    ],
)
def test_returns_handle_null_and_zero_closes(spark, closes, fill, daily, cumulative):
    rows = records(with_returns(make_clean_bars(spark, A=closes), fill=fill), "date")
    assert [row["daily_return_percent"] for row in rows] == daily
    assert [row["cumulative_return_percent"] for row in rows] == cumulative


def test_window_lengths_are_configurable(spark):
    window_params = dict(
        average_lengths=[2], volatility_length=2, rsi_length=2, bars_per_year=2
    )
    last_row = records(
        enrich(make_clean_bars(spark, A=[100.0, 130.0, 117.0]), **window_params), "date"
    )[-1]
    assert (last_row["ma_2"], last_row["volatility_2d_percent"], last_row["rsi_2"]) == (
        123.5,
        40.0,
        69.77,
    )


def test_rolling_indicators_match_numpy_reference(spark):
    closes = 50 * np.exp(np.random.default_rng(3).normal(0, 0.02, 120).cumsum())
    closes[40] *= 100
    rows = records(enrich(make_clean_bars(spark, A=closes.tolist())), "date")
    for end in range(31, 121):
        row = rows[end - 1]
        changes = np.diff(closes[end - 15 : end])
        returns = [
            window_row["daily_return_percent"] for window_row in rows[end - 30 : end]
        ]
        assert row["ma_30"] == np.round(closes[end - 30 : end].mean(), 2)
        assert row["volatility_30d_percent"] == np.round(
            np.std(returns, ddof=1) * math.sqrt(252), 2
        )
        assert row["rsi_14"] == np.round(
            100 * changes[changes > 0].sum() / np.abs(changes).sum(), 2
        )


def test_indicators_are_independent_of_future_bars_and_other_tickers(shapes):
    predicate = "ticker = 'ZIG' AND date < '2024-02-02'"
    assert_same_rows(
        enrich(shapes.where(predicate)), materialize(enrich(shapes)).where(predicate)
    )


def test_summary_and_rankings(shapes):
    summary_df = materialize(summarize(shapes))
    assert collect_tuples(
        summary_df,
        "ticker",
        "start_price",
        "end_price",
        "avg_daily_return_percent",
        "trading_days",
    ) == [
        ("DOWN", 100.0, 66.0, -1.2146, 35),
        ("FLAT", 100.0, 100.0, 0.0, 35),
        ("UP", 100.0, 134.0, 0.8645, 35),
        ("ZIG", 100.0, 100.0, 0.4546, 35),
    ]
    assert [row["ticker"] for row in records(rankings.rank_by_return(summary_df))] == [
        "UP",
        "FLAT",
        "ZIG",
        "DOWN",
    ]
    assert collect_tuples(
        rankings.rank_by_risk(summary_df),
        "place",
        "ticker",
        "sharpe_proxy",
        "risk_category",
    ) == [
        (1, "UP", 33.66, "Low Risk / High Return"),
        (2, "ZIG", 0.0, "High Risk / Low Return"),
        (3, "DOWN", -15.74, "Low Risk / Low Return"),
        (4, "FLAT", None, "Low Risk / Low Return"),
    ]


def test_summary_uses_first_and_last_close_even_if_null(spark):
    summary_df = materialize(
        summarize(
            make_clean_bars(
                spark, A=[None, 100.0, 110.0, None], B=[5.0, 4.0], ONE=[1.0]
            )
        )
    )
    row = collect_by_key(summary_df)["A"]
    assert (row["start_price"], row["end_price"], row["cumulative_return_percent"]) == (
        None,
        None,
        10.0,
    )
    assert collect_tuples(summary_df.agg(*performer_aggregates())) == [
        ("A", 10.0, "B", -20.0)
    ]


def test_summary_is_sorted_by_performance_rank(spark, awkward_dir):
    rows = records(performance.performance_summary(spark, awkward_dir))
    expected = (
        run_sql(awkward_dir, "performance_ranking")
        .sort_by("place")["ticker"]
        .to_pylist()
    )
    assert [row["ticker"] for row in rows] == expected


def test_monthly_returns_are_summed(shapes):
    monthly_df = periods.aggregate_by_month(with_returns(shapes)).where("ticker = 'UP'")
    assert collect_tuples(
        monthly_df, "month", "monthly_return_percent", "trading_days"
    ) == [
        ("2024-01", 26.35, 31),
        ("2024-02", 3.04, 4),
    ]


def test_movers_preserve_sign_and_break_ties_by_date(shapes):
    rows = records(movers.biggest_moves(with_returns(shapes)))
    assert [row["daily_return_percent"] for row in rows] == [10.0] * 17 + [-9.0909] * 3
    assert [row["date"] for row in rows[-3:]] == [day(2), day(4), day(6)]


def test_movers_include_null_returns_when_below_limit(spark):
    moves_df = movers.with_direction(
        movers.biggest_moves(with_returns(make_clean_bars(spark, A=[100.0, 100.0])))
    )
    assert collect_tuples(moves_df, "place", "daily_return_percent", "direction") == [
        (1, 0.0, "Loss"),
        (2, None, "Loss"),
    ]


def test_trends_are_sorted_by_date_descending(shapes):
    rows = records(signals.get_latest_trends(enrich(shapes), bars=4))
    assert [row["date"] for row in rows if row["ticker"] == "UP"] == [
        day(34),
        day(33),
        day(32),
        day(31),
    ]
    latest_signals = {
        row["ticker"]: row["trend_signal"][:7] for row in rows if row["date"] == day(34)
    }
    assert latest_signals == {
        "UP": "Bullish",
        "DOWN": "Bearish",
        "ZIG": "Bearish",
        "FLAT": "Neutral",
    }


def test_crossover_detection_skips_bars_with_null_signal(spark):
    bars_df = make_clean_bars(spark, A=[9.0, None, 11.0, 12.0, 10.0]).withColumns(
        {"ma_7": col("close"), "ma_30": lit(10.0)}
    )
    assert collect_column(signals.find_crossovers(bars_df), "date") == [day(2), day(4)]


def test_smoothed_indicators_match_recursive_formulas(spark, awkward_dir):
    bars = (
        run_sql(awkward_dir, "extract_bars")
        .select(["ticker", "date", "close"])
        .drop_null()
    )
    expected = []
    for _, ticker_pdf in pd.DataFrame(bars.sort_by("date").to_pydict()).groupby(
        "ticker"
    ):
        short_ema = long_ema = prev_close = ticker_pdf["close"].iloc[0]
        avg_gain = avg_loss = 0.0
        for index, (ticker, date, close) in enumerate(
            ticker_pdf.itertuples(index=False)
        ):
            short_ema = short_ema + 2 / 8 * (close - short_ema)
            long_ema = long_ema + 2 / 31 * (close - long_ema)
            decay = 1 if index <= 14 else 13 / 14
            avg_gain = decay * avg_gain + max(close - prev_close, 0) / 14
            avg_loss = decay * avg_loss + max(prev_close - close, 0) / 14
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss)
                if index >= 14 and avg_gain + avg_loss
                else None
            )
            expected.append(
                (
                    ticker,
                    date.to_pydatetime(),
                    close,
                    float(short_ema),
                    float(long_ema),
                    rsi and float(rsi),
                )
            )
            prev_close = close
    actual_df = compute_smoothed_indicators(read_market_bars(spark, awkward_dir))
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema.toDDL()))
