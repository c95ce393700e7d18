"""Test series repair and momentum portfolios against hand-calculated results."""

import datetime as dt
import math

import pytest

from tests.support import make_bar, day, collect_tuples, write_tables
from tickerloom.plans.performance import momentum_portfolios
from tickerloom.plans.quality import repair_series


def test_repair_uses_first_valid_bar_per_trading_day_or_forward_fills_close(
    spark, tmp_path
):
    def make_tokyo_bar(seq, offset, close, **fields):
        return make_bar("A", day(offset - 9 / 24), close, seq=seq, **fields)

    rows = [
        make_tokyo_bar(1, 0, math.nan),
        make_tokyo_bar(2, 1, 10.0, volume=0),
        make_tokyo_bar(3, 1.5, 11.0, volume=7),
        # This is not a trading day, so its close is never forward-filled.
        make_tokyo_bar(4, 2, 99.0),
        make_tokyo_bar(5, 4, 12.0, high=1.0, volume=8),
        make_tokyo_bar(6, 4, 13.0),
        make_tokyo_bar(7, 5, 14.0, open=20.0, volume=-1),
        make_bar("UNLISTED", day(0), 0.5, seq=8),
    ]
    data_dir = write_tables(
        tmp_path,
        price_bars=rows * 2,
        listings=[dict(ticker="A", exchange_code="TK")],
        exchanges=[dict(exchange_code="TK", time_zone="Asia/Tokyo")],
        trading_calendar=[
            dict(exchange_code="TK", trading_day=day(offset).date())
            for offset in (-1, 0, 1, 3, 3, 4, 5, 6)
        ],
    )
    repaired_df = repair_series(spark, data_dir, f"{tmp_path}/out")
    assert [
        row[1:] for row in collect_tuples(repaired_df.drop("ticker", "open", "low"))
    ] == [
        (None, None, 1000, None, 1, "unrepaired"),
        (11.0, 10.0, 7, 2, 2, "kept"),
        (10.0, 10.0, None, None, 0, "carried"),
        (14.0, 13.0, 8, 6, 2, "replaced"),
        (13.0, 13.0, None, None, 1, "carried"),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "seq", "reason"
    ) == [
        (1, "missing_price"),
        (5, "high_below_low"),
        (7, "open_outside_range"),
        (8, "nonpositive_price"),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/left_out")) == [
        ("UNLISTED", None, "not_listed")
    ]


def test_momentum_portfolios_use_adjusted_returns_and_zero_return_for_delisted_tickers(
    spark, tmp_path
):
    # Prices for January, February, July, August and September. B splits in July, and F has no prices after July.
    prices = {
        "A": (100, 100, 200, 220, 242),
        "B": (200, 200, 150, 300, 300),
        "C": (100, 100, 140, 140, 70),
        "D": (100, 100, 130, 130, 130),
        "E": (100, 100, 130, 65, 130),
        "F": (100, 100, 10),
    }
    rows = [
        make_bar(
            ticker,
            dt.datetime(2024, month, 20),
            float(price),
            stock_splits=2.0 * ((ticker, month) == ("B", 7)),
        )
        for ticker, ticker_prices in prices.items()
        for month, price in zip((1, 2, 7, 8, 9), ticker_prices)
    ]
    rows += [
        make_bar("A", dt.datetime(2024, 7, 1), 1.0),
        make_bar("A", dt.datetime(2024, 7, 31), -1.0),
    ]
    portfolios = collect_tuples(
        momentum_portfolios(spark, write_tables(tmp_path, price_bars=rows))
    )
    assert [row[:4] for row in portfolios] == [
        *(
            ("2024-07", group, size, size)
            for group, size in enumerate([2, 1, 1, 1, 1], 1)
        ),
        *(
            ("2024-08", group, 1, new_member_count)
            for group, new_member_count in enumerate([0, 1, 1, 1, 1], 1)
        ),
    ]
    assert [row[4] for row in portfolios] == pytest.approx(
        [55, 0, 0, -50, 0, 0, 10, -50, 0, 100]
    )
    assert [row[5] for row in portfolios[5:]] == pytest.approx([155, 110, 50, 50, 200])
