"""Tests that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, collect_by_key, run_sql
from tickerloom.operators.deliveries import estimate_distinct_counts
from tickerloom.operators.risk import QUANTILES
from tickerloom.plans.inputs import landed_rows
from tickerloom.plans.performance import approx_return_quantiles
from tickerloom.plans.quality import approx_distinct_bars


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_period(pdf, time_col, frequencies):
    """Group a pandas DataFrame by each period frequency (month or year), adding an "ALL" group if any groups exist."""
    timestamps = pdf[time_col].dt.tz_localize(None).dt
    groups = {
        str(period): group
        for freq in frequencies
        for period, group in pdf.groupby(timestamps.to_period(freq))
    }
    return groups | {"ALL": pdf} if groups else {}


def test_approx_quantiles_are_observed_returns_within_rank_error(spark, data_dir):
    expected = group_by_period(
        run_sql(data_dir, "enrich_bars")
        .to_pandas()
        .dropna(subset="daily_return_percent"),
        "date",
        "M",
    )
    actual = collect_by_key(approx_return_quantiles(spark, data_dir), "month")
    assert actual.keys() == expected.keys()
    for month, row in actual.items():
        sorted_returns = np.sort(expected[month].daily_return_percent)
        assert row["observations"] == len(sorted_returns)
        for column, probability in QUANTILES.items():
            ranks = np.flatnonzero(sorted_returns == row[column]) + 1
            assert (
                np.abs(ranks - probability * len(sorted_returns)).min()
                <= 0.002 * len(sorted_returns) + 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = group_by_period(
        pd.read_parquet(f"{data_dir}/price_bars.parquet"), "landed_at", "MY"
    )
    actual = collect_by_key(approx_distinct_bars(spark, data_dir), "span")
    assert actual.keys() == expected.keys()
    for period, pdf in expected.items():
        assert actual[period]["landed_rows"] == len(pdf)
        assert actual[period]["distinct_tickers"] == pytest.approx(
            pdf.ticker.nunique(), rel=0.05
        )
        assert actual[period]["distinct_bars"] == pytest.approx(
            pdf.groupby(["ticker", "bar_time"]).ngroups, rel=0.05
        )


def test_distinct_estimates_are_unaffected_by_duplicates_and_repartitioning(
    spark, medium_dir
):
    landed_df = landed_rows(spark, medium_dir)
    baseline_counts_df = estimate_distinct_counts(landed_df)
    duplicated_counts_df = estimate_distinct_counts(
        landed_df.union(landed_df).repartition(5)
    )
    assert_same_rows(
        baseline_counts_df.drop("landed_rows"), duplicated_counts_df.drop("landed_rows")
    )
