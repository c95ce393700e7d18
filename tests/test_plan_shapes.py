"""Check physical plans for performance regressions that run times on small inputs would not reveal."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import settings
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.selection import select_tickers, filter_trailing_period
from tickerloom.operators.summary import summarize
from tickerloom.plans.catalog import all_queries
from tickerloom.plans.inputs import landed_rows, read_market_bars


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    """Return the partitioning keys of each shuffle, in execution order."""
    partitionings = re.findall(
        r"Exchange (SinglePartition|\w+partitioning\(.*?\)),", get_executed_plan(df)
    )
    return [
        re.findall(r"(\w+)#", partitioning) for partitioning in reversed(partitionings)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "enrich_bars",
        "unfilled_returns",
        "adjusted_closes",
        "date_gaps",
        "price_integrity",
        "bar_anomalies",
        "ma_crossovers",
        "rsi_episodes",
        "monthly_returns",
        "max_drawdown",
        "resample_bars",
        "period_performance",
    ],
)
def test_per_ticker_queries_use_one_shuffle_and_one_sort_after_cleaning(
    spark, small_dir, name
):
    df = all_queries()[name](spark, small_dir)
    assert get_shuffle_keys(df) == [["ticker", "date"], ["ticker"]]
    assert get_executed_plan(df).count("Sort [") == 1
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "validate_bars",
        "performance_ranking",
        "sector_performance",
        "signal_screener",
        "missing_trading_days",
        "watchlist_bars",
        "aligned_returns",
    ],
)
def test_queries_avoid_cross_joins_and_single_partition_sorts(spark, small_dir, name):
    plan = get_executed_plan(all_queries()[name](spark, small_dir))
    assert not re.search(
        r"Cartesian|NestedLoop|Sort \[.*\n.*Exchange SinglePartition", plan
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    assert re.search(
        r"Exchange .*\n.* HashAggregate.*partial_min_by",
        get_executed_plan(read_market_bars(spark, small_dir)),
    )


def test_summary_prunes_unused_columns(spark, small_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(summarize(read_market_bars(spark, small_dir))),
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "seq",
        "ticker",
        "bar_time",
        "close",
        "volume",
    ]


def test_ticker_and_period_filters_are_pushed_down(spark, small_dir):
    df = filter_trailing_period(
        landed_rows(spark, small_dir), "1mo", dt.date(2024, 3, 31)
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema",
        get_executed_plan(clean_bars(select_tickers(df, ["A", "B"]))),
    )[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(bar_time",
            "LessThan(bar_time",
            "In(ticker",
        )
    )


def test_top_n_queries_apply_limit_per_partition_first(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        all_queries()["top_movers"](spark, small_dir)
    )
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_executed_plan(all_queries()["daily_top_movers"](spark, small_dir)),
    )


def test_cleaning_distributes_skewed_ticker_across_partitions(spark, small_dir):
    skewed_df = landed_rows(spark, small_dir).withColumn("ticker", lit("HOT"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_partition = (
            clean_bars(skewed_df)
            .select(spark_partition_id())
            .toArrow()[0]
            .value_counts()
        )
    partition_sizes = rows_per_partition.field("counts").to_pylist()
    assert max(partition_sizes) < sum(partition_sizes) / 5
