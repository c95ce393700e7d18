"""Tests for the distributed primitives, with thresholds lowered so small inputs exercise the large-group code paths."""

import random
import statistics
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    greatest,
    lit,
    spark_partition_id,
)

from tests.brute_force import kruskal
from tests.support import assert_same_rows, make_df, records, settings, collect_tuples
from tickerloom.distributed import joins
from tickerloom.distributed.components import connected_components
from tickerloom.distributed.graphs import (
    EDGE_SCHEMA,
    local_spanning_forest,
    spanning_forest,
)
from tickerloom.distributed.groups import map_groups
from tickerloom.distributed.joins import broadcast_if_small, filter_by_keys, salted_join
from tickerloom.distributed.medians import exact_median
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    run_concurrently,
    scratch_tables,
    get_shared_folder,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_global_row_number_is_sequential_and_balanced_with_many_ties(spark):
    rng = random.Random(1)
    rows = [
        (f"T{index}", rng.choice([None, 0.0, rng.random()])) for index in range(600)
    ]
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_global_row_number(
            make_df(spark, rows, "ticker string, gain double"),
            [desc_nulls_last("gain"), "ticker"],
        )
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert [tuple(row.values()) for row in records(ranked_df)] == [
        (*row, row_number) for row_number, row in enumerate(expected, 1)
    ]
    assert (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 150
    )


@pytest.mark.parametrize("max_values", [1, 20, 1000])
def test_median_is_exact_regardless_of_refinement_passes(spark, max_values):
    rng = random.Random(2)
    groups = {
        "odd": [rng.gauss(0, 3) for _ in range(301)],
        "even": [rng.gauss(-5, 1) for _ in range(300)],
        "mostly_zero": [rng.choice([0.0, -0.0, rng.gauss(0, 1)]) for _ in range(300)],
        "crowded": [1 + rng.randrange(1000) * 2**-52 for _ in range(200)],
        "far_apart": [-1e300, -5e-324, 1e-9, 1e300],
        "single": [4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    medians_df = exact_median(
        make_df(spark, rows, "key string, value double"),
        ["key"],
        "value",
        "median",
        max_values,
    )
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, how):
    skewed_df = make_df(
        spark,
        [(key, "HOT" if key % 10 else f"T{key}") for key in range(400)],
        "id int, ticker string",
    )
    right_df = make_df(
        spark,
        [(ticker, n) for ticker in ("HOT", "T10", "ELSE") for n in range(3)],
        "ticker string, n int",
    )
    with settings(spark, NO_COALESCE_CONF | NO_AUTO_BROADCAST_CONF):
        joined_df = salted_join(
            skewed_df, right_df, "ticker", "id", how, rows_per_salt=10
        )
        assert_same_rows(joined_df, skewed_df.join(right_df, "ticker", how))
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_broadcast_if_small_respects_row_limit(spark):
    def get_query_execution(max_rows):
        return (
            spark.range(9)
            .join(broadcast_if_small(spark.range(5), max_rows), "id")
            ._jdf.queryExecution()
        )

    with settings(spark, NO_AUTO_BROADCAST_CONF):
        assert "Broadcast" in get_query_execution(5).executedPlan().toString()
        assert "Broadcast" not in get_query_execution(4).executedPlan().toString()


@pytest.mark.parametrize("max_rows", [0, 10])
def test_filter_by_keys_keeps_hot_key_distributed_across_partitions(spark, max_rows):
    skewed_df = spark.range(0, 80_000, numPartitions=8).withColumn(
        "key", greatest(col("id") - 79_990, lit(0))
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        filtered_df = filter_by_keys(
            skewed_df, spark.range(3).toDF("key"), max_rows
        ).withColumn("task", spark_partition_id())
        key_stats = collect_tuples(
            filtered_df.groupBy("key").agg(
                count("*").alias("rows"), count_distinct("task").alias("tasks")
            )
        )
    assert [
        (key, row_count, task_count > 3) for key, row_count, task_count in key_stats
    ] == [(0, 79_991, True), (1, 1, False), (2, 1, False)]


def test_map_groups_passes_complete_sorted_groups_across_batch_boundaries(spark):
    rows = [
        (key, value)
        for key, size in enumerate([1, 7, 3, 20, 2])
        for value in reversed(range(size))
    ]

    def collect_values(group):
        return (
            {"key": group["key"][:1], "values": [group["value"].to_pylist()]}
            if len(group) > 1
            else None
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        input_df = make_df(spark, rows, "key int, value int")
        result_df = map_groups(
            input_df, ["key"], ["value"], collect_values, "key int, values array<int>"
        )
        assert collect_tuples(result_df) == [
            (key, list(range(size))) for key, size in [(1, 7), (2, 3), (3, 20), (4, 2)]
        ]


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=40))
def test_local_spanning_forest_matches_kruskal(edges):
    left, right = np.array(edges, dtype=int).reshape(-1, 2).T
    edge_indices, component_ids = local_spanning_forest(left, right, 12)
    expected_forest, expected_components = kruskal(
        [(*edge, index) for index, edge in enumerate(edges)]
    )
    assert edge_indices.tolist() == [index for _, _, index in expected_forest]
    assert all(
        set(np.flatnonzero(component_ids == component_ids[node])) == component
        for node, component in expected_components.items()
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_spanning_forest_and_components_match_kruskal_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(4)
    edges = {(f"chain{n:02}", f"chain{n + 1:02}"): n / 100 for n in range(12)}
    edges |= {("hub", f"spoke{n}"): 0.5 for n in range(10)}
    edges |= {
        tuple(sorted(f"n{n}" for n in rng.sample(range(20), 2))): rng.choice(
            [-0.2, 0.0, 0.3]
        )
        for _ in range(40)
    }
    sorted_edges = sorted(
        ((*endpoints, weight) for endpoints, weight in edges.items()),
        key=lambda edge: (-edge[2], edge),
    )
    expected_forest, expected_components = kruskal(sorted_edges)
    edges_df = make_df(spark, sorted_edges, EDGE_SCHEMA)
    actual_forest, roots = run_concurrently(
        spark,
        lambda: collect_tuples(spanning_forest(edges_df)),
        lambda: dict(
            collect_tuples(connected_components(edges_df.drop("correlation")))
        ),
    )
    assert actual_forest == sorted(expected_forest)
    assert roots == {
        node: min(component)
        for node, component in expected_components.items()
        if node != min(component)
    }


def test_scratch_tables_are_deleted_and_session_conf_is_restored_on_exit(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with scratch_tables(spark, "fleeting") as write_scratch:
        result_df = materialize(
            write_scratch(spark.range(9).groupBy((col("id") % 2).alias("odd")).count())
        )
        assert list(Path(get_shared_folder(spark)).glob("fleeting-*/*/*.parquet"))
    assert not list(Path(get_shared_folder(spark)).glob("fleeting-*"))
    assert (
        collect_tuples(result_df) == [(0, 5), (1, 4)]
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
