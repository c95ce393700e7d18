"""A small market dataset covering as many edge cases as possible. All data, including corrupt text, is synthetic."""

import datetime as dt
import json
import math
import random

import numpy as np

from tests.support import make_bar

START = dt.datetime(2023, 12, 20)
DAYS = 240
BOM = "\N{BYTE ORDER MARK}"

# Tickers that naive trimming, case folding, path handling, CSV writing or UTF-16 comparison would corrupt or misorder.
EDGE_CASE_TICKERS = [
    "",
    " PAD ",
    "007",
    "abc",
    "ABC",
    'Q"T,X',
    "A/B=1%",
    "_HID",
    "null",
    "Ａ",
    "\U0001f600",
    "#1",
    "..",
]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
BAD_VOLUMES = [None, 0, -700, 10**15]


def build_edge_case_tables():
    rng = random.Random(7)
    bars = _make_price_bars(rng)
    return {
        "price_bars": bars,
        "fetch_calls": _make_fetch_calls(rng, bars),
        "watchlists": _make_watchlists(),
        "bar_files": _make_bar_files(),
        "bar_messages": _make_bar_messages(rng, bars),
        "listings": [
            dict(ticker=ticker, exchange_code=code, sector=sector)
            for ticker, code, sector in [
                ("ZQINDX", "NY", "Funds"),
                ("TOKYO", "TK", "Food, Drink"),
                ("DIRTY", "NY", None),
                ("007", "GONE", "ALL"),
                ("abc", None, "UNKNOWN"),
                ("ABC", "LOST", "Funds"),
                ("", "NY", ""),
                ("NOBARS", "NY", "Funds"),
            ]
        ],
        "exchanges": [
            dict(exchange_code="NY", time_zone="America/New_York"),
            dict(exchange_code="TK", time_zone="Asia/Tokyo"),
            dict(exchange_code="LOST", time_zone="Mars/Olympus"),
        ],
        "trading_calendar": [
            dict(exchange_code=code, trading_day=_make_timestamp(day_offset, 0).date())
            for code in ("NY", "TK", "LOST")
            for day_offset in [*range(DAYS), 40, 41]
            if _make_timestamp(day_offset, 0).weekday() < 5
        ],
    }


def _make_timestamp(day_offset, hour):
    return START + dt.timedelta(days=day_offset, hours=hour)


def _make_price_bars(rng):
    market_returns = [rng.gauss(0, 0.015) for _ in range(DAYS)]

    def generate_random_walk(ticker, days, hour=5, bad_value_rate=0.0, noise=0.012):
        price = rng.uniform(5, 500)
        for day_offset in days:
            price *= math.exp(market_returns[day_offset] + rng.gauss(0, noise))
            if rng.random() < 0.1:
                continue
            row = make_bar(
                ticker,
                _make_timestamp(day_offset, hour),
                float(np.float32(price)),
                volume=rng.randrange(10**7),
            )
            row |= dict(dividends=rng.choice([0.0] * 30 + [0.5, None, math.nan, -1.0]))
            row |= dict(
                stock_splits=rng.choice([0.0] * 60 + [2.0, 0.1, None, math.inf])
            )
            for column in ("open", "high", "low", "close", "volume"):
                if rng.random() < bad_value_rate:
                    row[column] = rng.choice(
                        BAD_VOLUMES if column == "volume" else BAD_PRICES
                    )
            yield row

    def generate_fixed_bars(ticker, closes, start_day=170, **fields):
        return (
            make_bar(ticker, _make_timestamp(start_day + index, 5), close, **fields)
            for index, close in enumerate(closes)
        )

    rows = [
        *generate_random_walk("ZQINDX", range(DAYS), noise=0.001),
        *generate_random_walk("TOKYO", range(DAYS), hour=-9),
        # 02:30 does not exist in New York on the day daylight saving time starts.
        *generate_random_walk("NIGHT", range(DAYS), hour=2.5 + 1e-6 / 3600),
        *generate_random_walk(
            "DIRTY", [*range(90), *range(110, DAYS)], bad_value_rate=0.03
        ),
        *generate_random_walk("DIRTY", range(0, DAYS, 37), hour=21),
        *generate_random_walk("DELISTED", range(50)),
        *(
            row
            for i, ticker in enumerate(EDGE_CASE_TICKERS)
            for row in generate_random_walk(
                ticker, range(100 + 8 * i, DAYS), bad_value_rate=0.004
            )
        ),
        *generate_fixed_bars("FLAT", [7.25] * 70),
        *generate_fixed_bars("DOUBLING", [2.0**power for power in range(35)]),
        *generate_fixed_bars("ONE", [3.0]),
        *generate_fixed_bars("TWO\nLINES\\", [3.0, 4.0]),
        *generate_fixed_bars("BLANK", [None] * 65, volume=None),
        *generate_fixed_bars("ZEROFIRST", [0.0, 4.0, 5.0, None, 6.0, 0.0, 0.0, 2.0]),
        *generate_fixed_bars("NULLENDS", [None, None, 4.0, 5.0, -5.0, None]),
        *generate_fixed_bars("HUGE", [1.5, 2.5, 3.5], volume=2**63 - 1),
    ]
    for row in rng.sample(rows, 400):
        overrides = rng.choice(
            [{}, {}, {"close": None}, {"volume": 5}, {"open": math.nan}]
        )
        rows += [row | overrides, dict(row)][: rng.choice([1, 2])]
    rng.shuffle(rows)
    for seq, row in enumerate(rows):
        delay = dt.timedelta(
            days=rng.choice([-1, 1, 1, 1, 1, 3, 45, 250]),
            minutes=rng.choice([0, 30, 60, 61]),
        )
        landed_at = (row["bar_time"] + delay).replace(day=rng.choice([1, 15]))
        row |= dict(
            seq=(seq - 100) * 10**6, fetch_id=rng.randrange(60), landed_at=landed_at
        )
    return rows + rng.sample(rows, 100)


def _make_fetch_calls(rng, bars):
    landing_times = {bar["fetch_id"]: bar["landed_at"] for bar in bars}
    calls = [
        dict(
            fetch_id=fetch_id,
            ticker="ZQINDX",
            status=rng.choice(["ok", "ok", "ok", "empty", "OK"]),
            called_at=called_at,
        )
        for fetch_id in range(5, 70)
        for called_at in [
            landing_times.get(fetch_id, START)
            - dt.timedelta(minutes=rng.choice([-1, 0, 60, 61]))
        ]
    ]
    calls += [
        dict(
            fetch_id=fetch_id,
            ticker=rng.choice(["abc", "ABC", ""]),
            status="error",
            called_at=dt.datetime(2024, 3, 9, 22)
            + dt.timedelta(minutes=15 * rng.randrange(60), seconds=fetch_id % 2),
            error_kind=rng.choice([None, "timeout", "rate_limit"]),
        )
        for fetch_id in range(100, 190)
    ]
    return [call | {"period": "6mo"} for call in calls + rng.sample(calls, 20)]


def _make_watchlists():
    requests = [
        (["ZQINDX", "TOKYO", "DIRTY", "NIGHT", "FLAT"], "2y", None),
        ([None, *EDGE_CASE_TICKERS, "007", "PAD", "unknown"], "3mo", None),
        (
            ["ZEROFIRST", "NULLENDS", "ONE", "BLANK", "DOUBLING", "HUGE"],
            None,
            dt.date(2024, 7, 11),
        ),
        (["DELISTED", "ZQINDX", "DELISTED"], "1mo", dt.date(2024, 3, 31)),
        (["DELISTED", "DIRTY"], "6mo", dt.date(2024, 8, 31)),
        (["ONE"], "1y", None),
        (["BLANK", "FLAT", "TWO\nLINES\\"], "1y", None),
        (["ZQINDX", "unknown"], "6 months", None),
        (["ZQINDX"], "1y", dt.date(1999, 1, 1)),
        ([], "1y", None),
        ([None], "", None),
        (None, None, None),
    ]
    return [
        dict(watchlist_id=index - 2, tickers=tickers, period=period, as_of=as_of)
        for index, (tickers, period, as_of) in enumerate(requests)
    ]


def _make_bar_files():
    header = "Date,Open,High,Low,Close,Volume"
    ohlc = "1,1,1,1"
    files = [
        (
            "FLAT.csv",
            header,
            "2024-06-10 01:00:00-04:00,7.25,8.25,6.25,7.25,1000",
            "2024-06-13 05:00:00,1,2,3,4,5",
            "",
        ),
        (
            "FLAT.csv",
            f"{BOM}\r",
            f"{header.upper()}\r",
            f"2024-06-13 05:00:00,{ohlc},9\r",
            "2024-06-14,1,,-,inf,2.0",
        ),
        (
            "007.csv",
            " volume , close,low,high,open,date,close",
            "1.5,1e2,-.5,+3,NaN, 2024-02-29 ,8",
            "\r",
        ),
        (
            "007.csv",
            header,
            f"2024-02-29,{ohlc},7",
            f"2024-03-01,{ohlc},8",
            f"2024-03-01,{ohlc},7",
        ),
        (
            "a.csv.csv",
            header,
            f"2024-02-30,{ohlc},1",
            header,
            f"2024-03-10 02:30:00,{ohlc},9007199254740993",
            " ",
        ),
        (
            "ABC",
            f"{header},",
            f"2024-03-07 00:00:00+05:30,{ohlc},1e3,",
            f"2024-03-08,{ohlc},1",
            f"2024-3-9,{ohlc},1,",
        ),
        (
            ".csv",
            header,
            f"2024-01-01 24:00:00,{ohlc},1",
            f"2024-01-02T00:00:00,{ohlc},1",
        ),
        (
            ".csv",
            header,
            "2024-01-03,#ERR,1e999,1d,null,1e30",
            "2024-01-04,N/A,1,1,1,1",
            "1,2",
        ),
        ("HEADER.csv", header),
        ("SHORT.csv", "Date,Open,High,Low,Close", f"2024-01-01,{ohlc}"),
        ("PAGE.csv", "<html>busy</html>"),
        ("BLANK.csv", BOM, "\r", ""),
        ("NONE.csv",),
    ]
    return [
        dict(
            file_id=file_id,
            file_name=name,
            landed_at=START,
            content="\n".join(lines) or None,
        )
        for file_id, (name, *lines) in enumerate(files)
    ]


def _make_bar_messages(rng, bars):
    payloads = [
        None,
        "",
        "[]",
        "null",
        "ping",
        '{"ticker":"A"',
        '[{"ticker":"A","date":"2024-01-01 00:00:00"}]',
    ]
    valid_payload = {"ticker": "A", "date": "2024-01-01 00:00:00", "close": 1}
    payloads += [
        json.dumps(valid_payload) + suffix
        for suffix in (" x", "}", json.dumps(valid_payload), " ")
    ]
    payloads += [
        json.dumps(valid_payload | overrides)
        for overrides in [
            {"ticker": 7},
            {"ticker": ""},
            {"ticker": ["A"]},
            {"date": "2024-01-02"},
            {"date": "2024-02-30 00:00:00"},
            {"tz": "Mars/Olympus"},
            {"tz": "+05:00"},
            {"tz": ""},
            {"tz": 5},
            {
                "ticker": "B",
                "tz": None,
                "open": "1e2",
                "high": True,
                "low": {"a": 1},
                "volume": "12.0",
            },
            {
                "ticker": "C",
                "open": "NaN",
                "high": "N/A",
                "Low": 1,
                "volume": 1.5,
                "note": {"text": "訂正"},
            },
            {"date": "2024-11-03 01:30:00", "tz": "America/New_York"},
            {"date": "2024-03-10 02:30:00", "tz": "America/New_York"},
        ]
    ]
    for bar in bars:
        if bar["ticker"] in ("ZQINDX", "DIRTY", "007", "\U0001f600", "FLAT") and bar[
            "bar_time"
        ] > _make_timestamp(150, 0):
            values = {
                column: str(bar[column])
                for column in ("open", "high", "low", "close", "volume")
            }
            local_time = f"{bar['bar_time'] + dt.timedelta(hours=9):%Y-%m-%d %H:%M:%S}"
            payloads.append(
                json.dumps(
                    {
                        "ticker": bar["ticker"],
                        "date": local_time,
                        "tz": "Asia/Tokyo",
                        **values,
                    }
                )
            )
    messages = [
        dict(
            message_id=message_id,
            received_at=_make_timestamp(rng.randrange(200, DAYS), 0),
            payload=payload,
        )
        for message_id, payload in enumerate(payloads)
    ]
    return messages + messages[:40]
