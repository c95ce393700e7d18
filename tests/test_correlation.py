from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from tests.support import (
    make_clean_bars,
    day,
    make_landed_df,
    records,
    series,
    collect_tuples,
)
from tickerloom.correlation import networks, pearson
from tickerloom.correlation.packing import pack_market
from tickerloom.correlation.pearson import Returns, correlate, correlate_pairs
from tickerloom.correlation.search import find_strong_pairs
from tickerloom.operators.alignment import pivot_closes
from tickerloom.operators.cleaning import clean_bars


@settings(database=None, deadline=None)
@given(
    arrays(
        float, (4, 7), elements=st.sampled_from([np.nan, 0.0, 0.1, 0.1, -0.37, 99.0])
    )
)
def test_correlation_uses_pairwise_complete_observations(values):
    returns = Returns(np.nan_to_num(values), ~np.isnan(values))
    observation_counts, correlations = correlate(returns, returns)
    row_indices, col_indices = np.indices(correlations.shape).reshape(2, -1)
    np.testing.assert_allclose(
        correlate_pairs(returns[row_indices], returns[col_indices]),
        correlations.ravel(),
        atol=1.01e-4,
    )
    for (i, j), correlation in np.ndenumerate(correlations):
        x, y = values[[i, j]][:, ~np.isnan(values[i] + values[j])]
        assert observation_counts[i, j] == len(x)
        if len(set(x)) < 2 or len(set(y)) < 2:
            assert np.isnan(correlation)
        else:
            assert correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=0.51e-4)


def test_correlation_of_near_constant_returns_stays_vectorized(monkeypatch):
    values = 1e-4 + np.random.default_rng(1).normal(0, 1e-12, (200, 50))
    # Half of the series end with an outlier on a date that is missing from the other half.
    values[:100, -1], values[100:, -1] = 5.0, np.nan
    from_sums_spy = Mock(wraps=pearson._from_sums)
    monkeypatch.setattr(pearson, "_from_sums", from_sums_spy)
    returns = Returns(np.nan_to_num(values), ~np.isnan(values))
    _, correlations = correlate(returns, returns)
    np.testing.assert_allclose(
        correlations[100:], np.corrcoef(values[:, :-1])[100:], atol=0.51e-4
    )
    assert from_sums_spy.call_count <= 3


def test_correlation_ties_are_broken_by_ticker(spark):
    tickers = [f"T{index:02}" for index in range(40)]
    packed = pack_market(
        make_clean_bars(spark, **dict.fromkeys(tickers, [1.0, 2.0, 1.5, 4.0]))
    )
    peers = collect_tuples(
        networks.find_nearest_peers(packed).where("ticker = 'T02'"), "place", "peer"
    )
    assert peers == list(enumerate(["T00", "T01", "T03", "T04", "T05"], start=1))
    assert collect_tuples(networks.build_max_spanning_forest(packed)) == [
        ("T00", ticker, 1.0) for ticker in tickers[1:]
    ]
    assert collect_tuples(networks.find_clusters(packed)) == [
        (ticker, "T00", 40, 39) for ticker in tickers
    ]
    assert (
        find_strong_pairs(packed, bucket_size=4, share_size=7).count() == 40 * 39 // 2
    )


def assert_high_recall_no_false_positives(actual, expected):
    assert len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    assert len(actual) >= 0.9 * len(expected)


def test_search_finds_correlated_series_with_different_start_dates(spark):
    rng, rows = np.random.default_rng(5), []
    for index in range(100):
        log_returns = rng.normal(0, 0.02, 250)
        listing_day = int(rng.integers(0, 200))
        correlated_returns = log_returns[listing_day:] + rng.normal(
            0, 0.012, 250 - listing_day
        )
        rows += series(f"OLD{index}", np.exp(log_returns.cumsum()).tolist())
        rows += series(
            f"NEW{index}",
            np.exp(correlated_returns.cumsum()).tolist(),
            first_day=listing_day,
        )
    closes = pd.DataFrame(rows).pivot(
        index="bar_time", columns="ticker", values="close"
    )
    correlations = (closes / closes.shift()).corr().round(4).stack()
    expected = [
        (a, b, value)
        for (a, b), value in correlations.items()
        if a < b and value >= 0.8
    ]
    packed = pack_market(clean_bars(make_landed_df(spark, rows)), block_size=5)
    assert len(expected) > 80
    assert_high_recall_no_false_positives(
        collect_tuples(find_strong_pairs(packed, bucket_size=2)), expected
    )


def test_pivot_preserves_dots_in_ticker_column_names(spark):
    bars_df = clean_bars(
        make_landed_df(
            spark, series("AB.C", [1.0, 2.0]) + series("D", [3.0], first_day=1)
        )
    )
    assert records(pivot_closes(bars_df, ["D", "AB.C"]), "date") == [
        {"date": day(0), "D": None, "AB.C": 1.0},
        {"date": day(1), "D": 3.0, "AB.C": 2.0},
    ]
