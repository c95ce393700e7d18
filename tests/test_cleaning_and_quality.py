import datetime as dt
import math

import pytest

from tests.support import (
    assert_same_rows,
    make_bar,
    make_clean_bars,
    collect_by_key,
    collect_column,
    day,
    make_df,
    make_landed_df,
    run_sql,
    series,
    collect_tuples,
)
from tickerloom.operators import deliveries, quality, watchlists
from tickerloom.operators.adjustments import explain_jumps, clean_adjusted_closes
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.selection import select_tickers, filter_trailing_period
from tickerloom.plans.inputs import landed_rows
from tickerloom.plans.watchlists import watchlist_bars


def test_deduplication_keeps_earliest_row_even_with_missing_values(spark):
    first_row = make_bar("A", day(0), math.nan, seq=1, volume=None)
    landed_df = make_landed_df(
        spark,
        [
            make_bar("A", day(0), 11.0, seq=2),
            first_row,
            first_row,
            make_bar("a", day(0), 5.0, seq=3),
        ],
    )
    cleaned_df = clean_bars(landed_df.selectExpr("*", "seq * 10 AS extra"))
    assert collect_tuples(cleaned_df, "ticker", "close", "volume", "extra") == [
        ("A", None, None, 10),
        ("a", 5.0, 1000, 30),
    ]


def test_trailing_period_includes_end_date_and_handles_short_months(spark):
    timestamps = [
        dt.datetime(2024, *parts)
        for parts in [(2, 29, 23), (3, 1), (8, 31, 23), (9, 1)]
    ]
    landed_df = make_landed_df(
        spark, [make_bar("A", timestamp, 1.0) for timestamp in timestamps]
    )
    assert (
        collect_column(
            clean_bars(filter_trailing_period(landed_df, "6mo", dt.date(2024, 8, 31))),
            "date",
        )
        == timestamps[1:3]
    )
    assert (
        collect_column(clean_bars(filter_trailing_period(landed_df, "6mo")), "date")
        == timestamps[2:]
    )
    assert (
        collect_column(
            clean_bars(filter_trailing_period(landed_df, None, dt.date(2024, 8, 31))),
            "date",
        )
        == timestamps[:3]
    )
    with pytest.raises(ValueError, match="Unknown period"):
        filter_trailing_period(landed_df, "6MO")


def test_select_tickers_accepts_list_or_dataframe(spark):
    landed_df = make_landed_df(
        spark, [make_bar(ticker, day(0), 1.0) for ticker in ("A", "a", "B")]
    )
    assert collect_tuples(select_tickers(landed_df, ["A", "A", "C"]), "ticker") == [
        ("A",)
    ]
    assert collect_tuples(
        select_tickers(landed_df, make_df(spark, ["B", "B"], "ticker string")), "ticker"
    ) == [("B",)]
    assert select_tickers(landed_df, []).isEmpty()


def test_validation_reports_multiple_issues_per_bar(spark):
    bars_df = clean_bars(
        make_landed_df(
            spark,
            [make_bar("A", day(0), 0.0, open=-1.0, high=None, low=math.nan, volume=0)],
        )
    )
    row = collect_by_key(quality.validate(bars_df))["A"]
    assert (
        row["null_cells"],
        row["bad_price_rows"],
        row["zero_volume_rows"],
        row["issues"],
    ) == (2, 1, 1, 4)
    assert [
        row[f"{check}_passed"] for check in ("nulls", "prices", "volume", "gaps")
    ] == [False] * 3 + [True]
    findings = collect_column(quality.find_bad_values(bars_df), "finding", "finding")
    assert findings == ["bad_price", "null_high", "null_low", "zero_volume"]


def test_gap_length_rounds_down_to_whole_days_across_dst_start(spark):
    rows = [make_bar("A", day(offset), 1.0) for offset in (0, 5, 11)]
    rows += [
        make_bar("SPRING", timestamp, 1.0)
        for timestamp in (dt.datetime(2024, 3, 7, 5), dt.datetime(2024, 3, 13, 4))
    ]
    assert collect_tuples(
        quality.find_gaps(clean_bars(make_landed_df(spark, rows)))
    ) == [("A", day(5), day(11), 6)]


def test_unchanged_close_is_stale_from_fifth_consecutive_bar(spark):
    bars_df = clean_bars(
        make_landed_df(spark, series("A", [5.0] * 6 + [None] + [5.0] * 4))
    )
    assert collect_tuples(quality.find_inconsistencies(bars_df), "date", "finding") == [
        (day(4), "stale_close"),
        (day(5), "stale_close"),
    ]


@pytest.mark.parametrize("arrivals_per_stretch", [1, 3, 1000])
def test_revisions_are_independent_of_chunk_boundaries(spark, arrivals_per_stretch):
    closes = [1.0, 1.0, 2.0, 1.0, None, math.nan, 1.0, 3.0]
    rows = [
        make_bar("A", day(0), close, seq=seq) for seq, close in enumerate(closes)
    ] * 2
    rows += [make_bar("SAME", day(0), None), make_bar("SAME", day(0), math.inf)]
    revisions_df = deliveries.find_revisions(
        make_landed_df(spark, rows), arrivals_per_stretch
    )
    assert collect_tuples(revisions_df) == [
        ("A", day(0), 8, 4, 5, 1.0, 3.0, 1000, 1000)
    ]


def test_cleaning_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    shuffled_df = (
        landed_rows(spark, awkward_dir).repartition(5).sortWithinPartitions("close")
    )
    assert_same_rows(clean_bars(shuffled_df), run_sql(awkward_dir, "extract_bars"))


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_bars(landed_rows(spark, awkward_dir))
    assert_same_rows(clean_bars(cleaned_df), cleaned_df)


def test_classifies_jumps_and_keeps_only_unexplained_jumps_in_adjusted_closes(spark):
    rows = series("A", [100.0, 50.0, 51.0, 5100.0, None, 52.0, -1.0, 13.0, 13.5, 13.25])
    rows[1]["stock_splits"] = 2.0
    bars_df = clean_bars(make_landed_df(spark, rows))
    assert collect_tuples(explain_jumps(bars_df), "date", "cause") == [
        (day(1), "corporate_action"),
        (day(3), "bad_price"),
        (day(5), "recovery"),
        (day(7), "unexplained"),
    ]
    assert collect_column(clean_adjusted_closes(bars_df), "close") == [
        50.0,
        50.0,
        51.0,
        52.0,
        13.0,
        13.5,
        13.25,
    ]


def test_detects_leading_trailing_consecutive_and_alternating_bad_prices(spark):
    cases = dict(
        FIRST=([10000, 101, 102, 103], {0: "bad_price", 1: "recovery"}),
        LAST=([100, 101, 102, 10300], {3: "bad_price"}),
        PAIR=(
            [100, 101, 10200, 10300, 104, 105],
            {2: "bad_price", 3: "bad_price", 4: "recovery"},
        ),
        PAIR_LAST=([100, 101, 102, 103, 1.04, 1.05], {4: "bad_price", 5: "bad_price"}),
        BETWEEN=(
            [100, 10100, 102, 10300, 104],
            {1: "bad_price", 2: "recovery", 3: "bad_price", 4: "recovery"},
        ),
        STEEP=([100, 130, 169, 220, 286], {}),
        UNDECIDED=([100, 101, 25, 26], {2: "unexplained"}),
    )
    bars_df = make_clean_bars(
        spark,
        **{ticker: [*map(float, closes)] for ticker, (closes, _) in cases.items()},
    )
    jumps = collect_tuples(explain_jumps(bars_df), "ticker", "date", "cause")
    assert jumps == sorted(
        (ticker, day(offset), cause)
        for ticker, case in cases.items()
        for offset, cause in case[1].items()
    )
    valid_keys = collect_tuples(clean_adjusted_closes(bars_df), "ticker", "date")
    assert set(collect_tuples(bars_df, "ticker", "date")) - set(valid_keys) == {
        row[:2] for row in jumps if row[2] == "bad_price"
    }


def test_watchlist_bars_match_sql_when_tickers_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(watchlists, "MAX_BROADCAST_ROWS", 1)
    assert_same_rows(
        watchlist_bars(spark, awkward_dir), run_sql(awkward_dir, "watchlist_bars")
    )
