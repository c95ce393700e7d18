"""End-to-end query tests on data small enough to verify by hand. Malformed files and messages are synthetic."""

import datetime as dt
import json
import math

import pytest

from tests.support import make_bar, day, series, collect_tuples, write_tables
from tickerloom.plans.catalog import all_queries

HEADER = "Date,Open,High,Low,Close,Volume"
ONE_SECOND = dt.timedelta(seconds=1)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given tables."""
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def files(*contents):
    """Build `bar_files` rows for ticker A from one list of lines per file."""
    return [
        dict(
            file_id=file_id,
            file_name="A.csv",
            landed_at=day(0),
            content=lines and "\n".join(lines),
        )
        for file_id, lines in enumerate(contents)
    ]


def make_csv_line(day_offset, close):
    """Build a CSV line with the same values as `make_bar`."""
    return f"{day(day_offset).date()},{close},{close + 1},{close - 1},{close},1000"


def make_messages(*closes_by_day):
    payloads = (
        dict(ticker="A", date=str(day(offset)), close=close)
        for offset, close in closes_by_day
    )
    return [
        dict(message_id=i, received_at=day(0), payload=json.dumps(payload))
        for i, payload in enumerate(payloads)
    ]


def make_series_from_returns(ticker, returns_percent, **fields):
    closes = [
        100.0 * math.prod(1 + percent / 100 for percent in returns_percent[:i])
        for i in range(len(returns_percent) + 1)
    ]
    return series(ticker, closes, **fields)


def test_combine_sources_takes_entire_bar_from_highest_priority_source(query):
    tables = dict(
        price_bars=[make_bar("A", day(0), None, dividends=0.5)],
        bar_files=files([HEADER, make_csv_line(0, 20), make_csv_line(1, 21)]),
        bar_messages=make_messages((0, 30), (1, 31), (1.5, 32)),
    )
    assert collect_tuples(
        query("combine_sources", **tables),
        "date",
        "close",
        "dividends",
        "source",
        "source_count",
    ) == [
        (day(0), None, 0.5, "provider", 3),
        (day(1), 21.0, None, "files", 2),
        (day(1.5), 32.0, None, "messages", 1),
    ]


def test_reconcile_sources_applies_tolerance_and_counts_missing_bars_only_within_date_range(
    query,
):
    provider_rows = [
        make_bar("A", day(offset), 100.0) for offset in (0, 1, 2, 3, 6, 9)
    ] + [make_bar("A", day(4), None, volume=None)]
    lines = [
        HEADER,
        make_csv_line(1, 100.00000005),
        make_csv_line(2, 100.000001),
        "2024-01-05,,,,,",
        make_csv_line(7, 5),
    ]
    result = query(
        "reconcile_sources",
        price_bars=provider_rows,
        bar_files=files(lines),
        bar_messages=make_messages((9, 100)),
    )
    assert collect_tuples(result) == [
        ("files", "A", 4, 2, 1, 1, 2),
        ("messages", "A", 1, 0, 1, 0, 0),
    ]


def test_fetch_reliability_counts_distinct_calls_per_utc_day_and_breaks_error_ties_by_name(
    query,
):
    outcomes = [
        ("A", "ok", None),
        ("A", "error", "timeout"),
        ("a", "error", "rate_limit"),
        ("B", "error", None),
    ]
    outcomes += [("B", "error", None), ("C", "OK", "timeout"), ("C", "empty", None)]
    calls = [
        dict(
            fetch_id=i,
            ticker=ticker,
            status=status,
            error_kind=kind,
            called_at=day(1) - ONE_SECOND * (i < 6),
        )
        for i, (ticker, status, kind) in enumerate(outcomes)
    ]
    rows = series("A", [1.0, 2.0], fetch_id=0, landed_at=day(50)) * 2 + [
        make_bar("A", day(0), 1.0, fetch_id=99)
    ]
    assert collect_tuples(
        query("fetch_reliability", fetch_calls=calls + calls[1:2], price_bars=rows)
    ) == [
        (day(0).date(), 6, 1, 0, 4, 4, 1, 2, "rate_limit"),
        (day(1).date(), 1, 0, 1, 0, 1, 0, 0, None),
    ]


def test_file_load_report_accounts_for_every_line(query):
    first_file = [HEADER, make_csv_line(1, 5), "", make_csv_line(1, 6), HEADER, "1,2"]
    second_file = [HEADER, make_csv_line(3, 5), make_csv_line(1, 7)]
    assert collect_tuples(
        query(
            "file_load_report",
            bar_files=files(
                first_file, second_file, [HEADER], ["Date,Close", "x"], None
            ),
        )
    ) == [
        (0, "A", "loaded", 4, 2, 1, 1, day(1), day(1)),
        (1, "A", "loaded", 2, 0, 1, 1, day(1), day(3)),
        (2, "A", "loaded", 0, 0, 0, 0, None, None),
        (3, "A", "bad_header", 0, 0, 0, 0, None, None),
        (4, "A", "empty", 0, 0, 0, 0, None, None),
    ]


def test_bar_is_late_only_if_first_delivered_after_a_newer_bar(query):
    rows = [
        make_bar("A", day(offset), 1.0, seq=seq, fetch_id=seq // 2)
        for seq, offset in enumerate([0, 3, 1, 2, 0, 4])
    ]
    assert collect_tuples(query("ingest_profile", price_bars=rows + rows[:1])) == [
        ("A", 7, 3, 5, day(0), day(4), 2)
    ]


def test_anomaly_must_exceed_five_times_trailing_30_bar_baseline(query):
    def make_volume_series(ticker, volumes):
        return [
            make_bar(ticker, day(i), 1.0, volume=volume)
            for i, volume in enumerate(volumes)
        ]

    # The median of 30 volumes is the mean of the middle two, 150. A flat price has zero deviation and is not flagged.
    rows = make_volume_series("OVER", [100, 200] * 15 + [751]) + make_volume_series(
        "AT", [100, 200] * 15 + [750]
    )
    rows += make_volume_series(
        "HOLE", [None] + [100] * 29 + [9999]
    ) + make_series_from_returns("FALL", [1, -1] * 15 + [-6])
    stddev = math.sqrt(30 / 29)
    assert collect_tuples(
        query(
            "bar_anomalies",
            price_bars=rows + make_series_from_returns("FLAT", [0] * 30 + [50]),
        )
    ) == [
        (
            "FALL",
            day(31),
            "return",
            -6.0,
            pytest.approx(stddev),
            pytest.approx(-6 / stddev),
        ),
        ("OVER", day(30), "volume", 751.0, 150.0, 751 / 150),
    ]


def test_market_breadth_groups_by_local_day_and_accumulates_net_advances(query):
    closes = dict(A=[100.0, 110.0, 99.0], B=[100.0, 104.0, 104.0], UNLISTED=[1.0])
    rows = [
        row
        for ticker, values in closes.items()
        for row in series(ticker, values, first_day=15 / 24)
    ]
    tables = dict(
        price_bars=[
            row | dict(volume=None) if row["ticker"] == "UNLISTED" else row
            for row in rows
        ],
        listings=[dict(ticker=ticker, exchange_code="TK") for ticker in "AB"],
        exchanges=[dict(exchange_code="TK", time_zone="Asia/Tokyo")],
    )
    assert collect_tuples(
        query("market_breadth", **tables).drop("bullish", "overbought", "oversold")
    ) == [
        ("TK", day(1).date(), 2, 0, 0, 2000, None, 0),
        ("TK", day(2).date(), 2, 2, 0, 2000, 7.0, 2),
        ("TK", day(3).date(), 2, 0, 1, 2000, -5.0, 1),
        ("UNKNOWN", day(0).date(), 1, 0, 0, None, None, 0),
    ]


def test_sector_performance_interpolates_medians_and_breaks_ties_by_ticker(query):
    end_prices = dict(A=110.0, B=110.0, C=95.0, D=95.0)
    rows = [
        row
        for ticker, end_price in end_prices.items()
        for row in series(ticker, [100.0, end_price])
    ] + series("NEW", [7.0])
    listings = [
        dict(ticker=ticker, exchange_code="NY", sector="Oil" if ticker < "D" else None)
        for ticker in end_prices
    ]
    result = query("sector_performance", price_bars=rows, listings=listings).drop(
        "median_volatility_percent"
    )
    assert collect_tuples(result) == [
        ("exchange", "NY", "ALL", 4, 2, 2.5, "A", "D"),
        ("exchange", "UNKNOWN", "ALL", 1, 0, None, None, None),
        ("exchange_sector", "NY", "Oil", 3, 2, 10.0, "A", "C"),
        ("exchange_sector", "NY", "UNKNOWN", 1, 0, -5.0, "D", "D"),
        ("exchange_sector", "UNKNOWN", "UNKNOWN", 1, 0, None, None, None),
        ("market", "ALL", "ALL", 5, 2, 2.5, "A", "D"),
        ("sector", "ALL", "Oil", 3, 2, 10.0, "A", "C"),
        ("sector", "ALL", "UNKNOWN", 2, 0, -5.0, "D", "D"),
    ]


def test_signal_counts_at_horizon_only_if_future_bar_exists(query):
    # Bar 30 turns both bullish and overbought. The close is up 20% one bar later and 50% seven bars later.
    rows = series("A", [100.0] * 30 + [200.0] + [240.0] * 6 + [300.0])
    outcomes = {
        row[:2]: row[2:]
        for row in collect_tuples(
            query("signal_outcomes", price_bars=rows + series("Z", [5.0, 0.0]))
        )
    }
    assert len(outcomes) == 15 and outcomes["oversold", 1] == outcomes[
        "bullish_cross", 30
    ] == (0, None, None, None)
    assert (
        outcomes["bullish_cross", 1]
        == outcomes["overbought", 1]
        == pytest.approx((1, 1.0, 20.0, 20.0))
    )
    assert outcomes["bullish_cross", 7] == (1, 1.0, 50.0, 50.0)
    assert outcomes["any_bar", 1] == pytest.approx(
        (37, 3 / 37, (100 + 20 + 25) / 37, 0.0)
    )
    assert outcomes["any_bar", 30] == pytest.approx(
        (8, 1.0, (100 + 6 * 140 + 200) / 8, 140.0)
    )


def test_screener_keeps_last_trend_label_and_counts_distinct_watchlists(query):
    tables = dict(
        price_bars=series("A", [100.0] * 29 + [130.0, None]) + series("a", [5.0]),
        listings=[dict(ticker="A", sector="Oil")],
        watchlists=[
            dict(watchlist_id=1, tickers=["A", "A"], period="9y"),
            dict(watchlist_id=2, tickers=["A", " a"]),
        ],
    )
    # A single 30% return in a 30-bar window gives a volatility of sqrt(30 * 252) = 86.95.
    bullish = "Bullish (MA7 > MA30)"
    assert collect_tuples(query("signal_screener", **tables)) == [
        (
            "A",
            "Oil",
            day(30),
            30.0,
            0.35,
            "High Risk / High Return",
            "Neutral",
            bullish,
            1000,
            4,
            2,
        ),
        (
            "a",
            None,
            day(0),
            None,
            None,
            "High Risk / Low Return",
            "Neutral",
            None,
            1000,
            0,
            0,
        ),
    ]


def test_each_period_excludes_boundary_day_and_uses_its_own_base_price(query):
    closes = {
        (2024, 3, 31): 120.0,
        (2024, 3, 1): 100.0,
        (2024, 2, 29): 80.0,
        (2023, 12, 31): 60.0,
        (2022, 3, 31): 1.0,
    }
    rows = [make_bar("A", dt.datetime(*date), close) for date, close in closes.items()]
    result = query(
        "period_performance",
        price_bars=[*rows, make_bar("GONE", dt.datetime(2023, 3, 31), 5.0)],
    )
    assert collect_tuples(
        result, "ticker", "period", "trading_days", "cumulative_return_percent"
    ) == [
        ("A", "1mo", 2, 20.0),
        ("A", "1y", 4, 100.0),
        ("A", "2y", 4, 100.0),
        ("A", "3mo", 3, 50.0),
        ("A", "6mo", 4, 100.0),
        ("GONE", "2y", 1, None),
    ]


def test_snapshot_uses_point_in_time_data_with_six_month_lookback(query):
    february = dt.datetime(2024, 2, 1)
    august = dt.datetime(2023, 8, 1)
    rows = [
        make_bar("A", august - ONE_SECOND, 1.0, landed_at=day(0), seq=5),
        make_bar("A", august, 50.0, landed_at=day(0), seq=6),
        make_bar("A", day(9), 75.0, landed_at=february - ONE_SECOND, seq=7),
        make_bar("A", day(9), 80.0, landed_at=february, seq=1),
    ]
    result = query("month_end_snapshots", price_bars=rows)
    assert collect_tuples(
        result, "snapshot", "start_price", "end_price", "trading_days"
    ) == [
        ("2024-01", 50.0, 75.0, 2),
        ("2024-02", 80.0, 80.0, 1),
    ]


def test_market_model_fits_alpha_and_beta_against_median_return(query):
    # SLOW and FAST are always the middle two, so the median market return is 2 or -2.
    returns_by_ticker = dict(SLOW=[1, -1], FAST=[3, -3], WILD=[9, -7], STILL=[0, 0])
    rows = [
        row
        for ticker, returns in returns_by_ticker.items()
        for row in make_series_from_returns(ticker, returns * 15)
    ]
    result = collect_tuples(
        query(
            "market_model",
            price_bars=rows + make_series_from_returns("SHORT", [5] * 29, first_day=40),
        )
    )
    assert [row[:2] for row in result] == [
        ("FAST", 30),
        ("SLOW", 30),
        ("STILL", 30),
        ("WILD", 30),
    ]
    assert [row[2:] for row in result] == [
        *map(pytest.approx, [(0, 1.5, 1), (0, 0.5, 1), (0, 0, None), (1, 4, 1)])
    ]


def test_daily_top_movers_keeps_top_ten_and_breaks_ties_by_ticker_then_time(query):
    rows = [
        row
        for i in range(9)
        for row in series(f"T{i}", [100.0, 95.0 if i % 2 else 105.0])
    ]
    rows += [
        make_bar("Z", day(offset), close)
        for offset, close in [(0, 100.0), (1, 150.0), (1.5, 75.0), (2, None)]
    ]
    result = collect_tuples(
        query("daily_top_movers", price_bars=rows),
        "utc_day",
        "place",
        "ticker",
        "direction",
    )
    assert [row[1:] for row in result[:4]] == [
        (1, "Z", "Gain"),
        (2, "Z", "Loss"),
        (3, "T0", "Gain"),
        (4, "T1", "Loss"),
    ]
    assert result[9:] == [
        (day(1).date(), 10, "T7", "Loss"),
        (day(2).date(), 1, "Z", "Loss"),
    ]
