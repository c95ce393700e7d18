"""Tests for risk, calendar and watchlist operators on inputs small enough to verify by hand."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    make_bar,
    make_clean_bars,
    collect_column,
    day,
    make_df,
    make_landed_df,
    series,
    table,
    collect_tuples,
)
from tickerloom.operators import calls, exchanges, periods, risk, signals, watchlists
from tickerloom.operators.adjustments import adjust_closes
from tickerloom.operators.alignment import align_returns, align_closes
from tickerloom.operators.backtests import backtest
from tickerloom.operators.cleaning import clean_bars
from tickerloom.workspace import materialize


@pytest.fixture(scope="module")
def listed(spark):
    """Return the bars for one watchlist containing B, which starts late, and A, which has a gap."""
    rows = [
        make_bar("A", day(0), 10.0),
        make_bar("A", day(2), 15.0),
        *series("B", [100.0, 50.0, 200.0], first_day=1),
    ]
    watchlists_df = table(
        spark, "watchlists", [dict(watchlist_id=1, tickers=["B", None, "A", "B"])]
    )
    return materialize(
        watchlists.select_bars(make_landed_df(spark, rows), watchlists_df)
    )


def test_closes_align_in_watchlist_order_with_nulls_for_gaps(listed):
    aligned_df = align_closes(listed)
    assert collect_column(aligned_df, "closes") == [
        [None, 10.0],
        [100.0, None],
        [50.0, 15.0],
        [200.0, None],
    ]
    assert collect_column(aligned_df, "tickers") == [["B", "A"]] * 4


@pytest.mark.parametrize(
    ("fill", "returns"), [(True, [None, 0.0, 0.5, 0.0]), (False, [None] * 4)]
)
def test_missing_bar_has_zero_return_only_with_forward_fill(listed, fill, returns):
    assert (
        collect_column(
            align_returns(listed, fill).filter("ticker = 'A'"), "aligned_return"
        )
        == returns
    )


def test_index_holds_cash_before_member_starts_and_forward_fills_after_it_ends(listed):
    assert collect_tuples(
        watchlists.compute_equal_weight_index(listed),
        "utc_day",
        "index_level",
        "members",
        "members_traded",
    ) == [
        (day(0).date(), 100.0, 2, 1),
        (day(1).date(), 100.0, 2, 1),
        (day(2).date(), 100.0, 2, 2),
        (day(3).date(), 175.0, 2, 1),
    ]


def test_coverage_reports_first_applicable_reason(spark):
    landed_df = make_landed_df(
        spark, [make_bar("OLD", day(0), 1.0), make_bar("NEW", day(99), 1.0)]
    )
    watchlist_rows = [
        dict(watchlist_id=1, tickers=["NEW", "OLD", "new"], period="1mo"),
        dict(watchlist_id=2, tickers=["new"], period="1 month"),
    ]
    assert collect_tuples(
        watchlists.compute_coverage(
            landed_df, table(spark, "watchlists", watchlist_rows)
        ),
        "watchlist_id",
        "ticker",
        "reason",
    ) == [
        (1, "NEW", None),
        (1, "OLD", "no_bars_in_period"),
        (1, "new", "unknown_ticker"),
        (2, "new", "bad_period"),
    ]


def test_drawdown_runs_from_latest_peak_to_earliest_trough(spark):
    bars = make_clean_bars(
        spark,
        A=[100.0, 90.0, 100.0, 50.0, -1.0, 50.0, 100.0, 75.0],
        UP=[1.0, 2.0],
        NONE=[0.0],
    )
    assert collect_tuples(risk.compute_max_drawdowns(bars)) == [
        ("A", -50.0, day(2), day(3), day(6), -25.0),
        ("UP", 0.0, None, None, None, 0.0),
    ]


def test_beta_is_two_when_returns_are_twice_the_benchmark(spark):
    bars = make_clean_bars(
        spark,
        FUND=[100.0, 110.0, 99.0],
        TWICE=[100.0, 120.0, 96.0],
        FLAT=[5.0] * 3,
        SHORT=[1.0, 2.0],
    )
    assert collect_tuples(
        risk.compute_benchmark_exposure(bars, "FUND", length=2),
        "ticker",
        "beta",
        "correlation",
    ) == [
        ("FLAT", 0.0, None),
        ("FUND", 1.0, 1.0),
        ("TWICE", 2.0, 1.0),
    ]


def test_closes_are_adjusted_for_splits_and_dividends(spark):
    rows = [
        make_bar("A", day(0), 80.0),
        make_bar("A", day(1), 40.0, stock_splits=2.0),
        make_bar("A", day(2), 30.0, dividends=10.0),
    ]
    assert (
        collect_column(
            adjust_closes(clean_bars(make_landed_df(spark, rows * 2))), "adjusted_close"
        )
        == [30.0] * 3
    )


def test_weekly_resample_starts_on_monday_and_skips_null_closes(spark):
    bars = make_clean_bars(spark, A=[None, 8.0, 9.0, 9.0, 9.0, 10.0, None, 15.0])
    assert collect_tuples(
        periods.resample(bars, ["week"]),
        "period_start",
        "open",
        "close",
        "bars",
        "return_percent",
    ) == [
        (dt.date(2024, 1, 1), 8.0, 10.0, 7, None),
        (dt.date(2024, 1, 8), 15.0, 15.0, 1, 50.0),
    ]


def test_any_bar_outside_rsi_zone_ends_episode(spark):
    enriched_df = make_clean_bars(
        spark, A=[75.0, 80.0, None, 71.0, 70.0, 20.0, 10.0]
    ).withColumn("rsi_14", col("close"))
    assert collect_tuples(signals.find_zone_episodes(enriched_df)) == [
        ("A", day(0), day(1), "overbought", 2, 80.0, False),
        ("A", day(3), day(3), "overbought", 1, 71.0, False),
        ("A", day(5), day(6), "oversold", 2, 10.0, True),
    ]


def test_non_trading_days_do_not_count_as_missing_or_split_gaps(spark):
    tokyo_bars = make_landed_df(
        spark,
        [
            make_bar("A", day(offset) - dt.timedelta(hours=9), 1.0)
            for offset in (0, 2, 5, 7)
        ],
    )
    time_zones = make_df(
        spark,
        [("A", "TK", "Asia/Tokyo")],
        "ticker string, exchange_code string, time_zone string",
    )
    trading_days = [
        dict(exchange_code="TK", trading_day=day(offset).date())
        for offset in (0, 1, 4, 5, 6, 7, 9, 10, 11)
    ]
    calendar = table(spark, "trading_calendar", trading_days)
    assert collect_tuples(
        exchanges.find_missing_days(clean_bars(tokyo_bars), time_zones, calendar)
    ) == [
        ("A", day(1).date(), day(4).date(), 2, "TK"),
        ("A", day(6).date(), day(6).date(), 1, "TK"),
    ]
    freshness_df = exchanges.freshness(
        tokyo_bars, time_zones, calendar, as_of=day(10).date()
    )
    assert collect_tuples(freshness_df) == [("A", "TK", day(7).date(), 2, "behind")]


def test_delivery_window_bounds_are_inclusive(spark):
    calls_df = make_df(
        spark, [(1, day(1)), (2, day(1))], "fetch_id bigint, called_at timestamp_ntz"
    )
    landed_rows = [
        (i, 1, day(1) + dt.timedelta(seconds=delay), day(i))
        for i, delay in enumerate([-1, 0, 3600, 3601])
    ]
    landed_df = make_df(
        spark,
        landed_rows,
        "seq bigint, fetch_id bigint, landed_at timestamp_ntz, date timestamp_ntz",
    )
    assert collect_tuples(calls.delivery_outcomes(calls_df, landed_df)) == [
        (1, day(1), 2, day(2), False),
        (2, day(1), 0, None, True),
    ]


def test_backtest_trades_signal_at_adjusted_close_of_next_valid_bar(spark):
    closes = [10.0, 0.0, 20.0, 40.0, 30.0, 30.0, 30.0, 10.0, 4.0]
    rsi = [29, 99, 70, 71, 20, 80, 10, None, 99]
    rows = [
        make_bar("A", day(i), close, volume=rsi[i]) for i, close in enumerate(closes)
    ]
    rows[-1]["stock_splits"] = 2.0
    indicator_columns = dict(rsi_14=col("volume"), ma_7=lit(1.0), ma_30=lit(1.0))
    # Buy at 20 and sell at 30, buy and sell at 30, then buy at 10 and hold to the last close (8 in pre-split terms).
    assert collect_tuples(
        backtest(clean_bars(make_landed_df(spark, rows)).withColumns(indicator_columns))
    ) == [
        ("A", "rsi", 3, 1, True, pytest.approx(120.0), 80.0),
        ("A", "trend", 0, 0, False, 100.0, 80.0),
    ]


def test_value_at_risk_is_95th_percentile_of_prior_losses(spark):
    # A falls 50% on days 1 and 21 and 25% on days 2 and 22. B starts late and its price never changes.
    rows = series("A", [256.0, 128.0, *[96.0] * 19, 48.0, 36.0, -1.0]) + [
        make_bar("B", day(9), 5.0)
    ]
    bars = clean_bars(make_landed_df(spark, rows)).withColumns(
        dict(watchlist_id=lit(1), adjusted_close=col("close"))
    )
    assert collect_tuples(
        risk.compute_historical_risk(bars, min_losses=20).drop("watchlist_id")
    ) == [
        (day(21).date(), 20, 25.0, 25.0, 25.0, False),
        (day(22).date(), 21, 12.5, 25.0, 25.0, False),
    ]
    rising_risk_df = risk.compute_historical_risk(
        bars.filter(col("date") >= "2024-01-02"), min_losses=19
    )
    assert collect_tuples(
        rising_risk_df, "observations", "var_percent", "breached"
    ) == [(19, 12.5, True), (20, 25.0, False)]
