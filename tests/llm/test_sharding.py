import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, octet_length

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings, collect_tuples
from tickerloom.llm import queries, sharding
from tickerloom.llm.best_fit import BinTree, best_fit, rebalance_bins, find_min_capacity
from tickerloom.llm.sharding import assign_shards, write_shards

SIZES = st.lists(st.integers(1, 30), max_size=80)


def naive_best_fit(sizes, capacity):
    """Yield the best-fit bin index for each item, in descending order of size."""
    free_space = []
    for size in sorted(sizes, reverse=True):
        _, bin_idx = min(
            ((space, i) for i, space in enumerate(free_space) if space >= size),
            default=(capacity, len(free_space)),
        )
        free_space += [capacity] * (bin_idx == len(free_space))
        free_space[bin_idx] -= size
        yield bin_idx


def count_by_size(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def run_assign_shards(spark, rows, **kwargs):
    return assign_shards(
        make_documents_df(spark, rows), col("text"), octet_length("text"), **kwargs
    )


@hypothesis_settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 70))
def test_batched_best_fit_matches_per_item_placement(sizes, capacity):
    assigned_bins = [
        run.bin
        for run in best_fit(count_by_size(sizes), capacity)
        for _ in range(run.items)
    ]
    assert assigned_bins == list(naive_best_fit(sizes, capacity))


@hypothesis_settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 12))
def test_min_capacity_fits_items_within_requested_bin_count(sizes, n_bins):
    assert (
        max(
            naive_best_fit(sizes, find_min_capacity(count_by_size(sizes), n_bins)),
            default=0,
        )
        < n_bins
    )


@hypothesis_settings(database=None, deadline=None)
@given(SIZES, st.integers(1, 12))
def test_rebalancing_preserves_items_and_is_locally_optimal(sizes, n_bins):
    size_counts = count_by_size(sizes)
    bins = [[] for _ in range(n_bins)]
    for size_idx, n_items, bin_idx in rebalance_bins(
        size_counts,
        best_fit(size_counts, find_min_capacity(size_counts, n_bins)),
        n_bins,
    ):
        bins[bin_idx] += [size_counts[size_idx][0]] * n_items
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(
        sizes
    ) and all(bins[: len(sizes)])
    assert all(
        sum(bin_items) - min(bin_items) <= min(map(sum, bins))
        for bin_items in bins
        if bin_items
    )


def test_tree_stays_balanced_after_sorted_inserts_and_removals():
    tree = BinTree()
    for free_space in range(4000):
        tree.add((free_space, free_space))
    assert [tree.take_tightest(1000) for _ in range(3000)] == [
        (free_space, free_space) for free_space in range(1000, 4000)
    ]
    assert tree.take_tightest(1000) is None and tree.height <= 14


def test_groups_are_colocated_and_shard_loads_match_best_fit_decreasing(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "PLACES_PER_CELL", 16)
    texts = [generate_text(seed % 150, seed % 50) for seed in range(200)] + [
        "hot"
    ] * 1500
    texts += [f"{seed:05}" for seed in range(600)]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    with settings(spark, SMALL_BATCH_CONF):
        write_shards(
            run_assign_shards(spark, rows, capacity=2000), f"{tmp_path}/shards"
        )
    actual = collect_tuples(
        spark.read.parquet(f"{tmp_path}/shards"),
        "shard",
        "slot",
        "row.doc_id",
        "row.text",
    )
    assert sort_rows(row[2:] for row in actual) == sort_rows(rows)

    slots_by_shard = defaultdict(list)
    group_weights = Counter()
    loads = Counter()
    expected_loads = Counter()
    for shard, slot, _, text in actual:
        slots_by_shard[shard].append(slot)
        group_weights[text, shard] += max(1, len((text or "").encode()))
    for (_, shard), weight in group_weights.items():
        loads[shard] += weight
    for weight, shard in zip(
        sorted(group_weights.values(), reverse=True),
        naive_best_fit(group_weights.values(), 2000),
    ):
        expected_loads[shard] += weight
    assert (
        len(group_weights) == len({text for _, text in rows})
        and loads == expected_loads
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_equal_size_texts_are_distributed_across_all_shards(spark):
    sharded_df = run_assign_shards(
        spark, [(doc_id, f"{doc_id:09}") for doc_id in range(100)], shards=40
    )
    rows_per_shard = Counter(shard for (shard,) in collect_tuples(sharded_df, "shard"))
    assert sorted(rows_per_shard) == list(range(40)) and set(
        rows_per_shard.values()
    ) == {2, 3}


def test_small_or_empty_input_uses_only_first_shards(spark):
    sharded_df = run_assign_shards(spark, [(1, "a"), (2, "bb")], shards=40)
    assert collect_tuples(sharded_df, "row.doc_id", "shard", "slot") == [
        (1, 1, 0),
        (2, 0, 0),
    ]
    assert collect_tuples(run_assign_shards(spark, [], shards=40), "shard") == []


@pytest.mark.parametrize("goal", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_positive_shard_count_or_capacity_but_not_both(spark, goal):
    with pytest.raises(ValueError, match="either"):
        run_assign_shards(spark, [], **goal)


def test_sample_corpus_produces_forty_balanced_shards(spark, medium_dir):
    texts = dict(
        collect_tuples(queries.read(spark, medium_dir, "documents"), "doc_id", "text")
    )
    actual = collect_tuples(queries.document_shards(spark, medium_dir))
    loads = Counter()
    for doc_id, size, checksum, size_metric, shard, _, grown_shard in actual:
        text = texts[doc_id].encode()
        assert (size, checksum, size_metric, grown_shard) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            None,
        )
        loads[shard] += size
    assert len(actual) == len(texts) and len(
        {(texts[row[0]], row[4]) for row in actual}
    ) == len(set(texts.values()))
    assert sorted(loads) == list(range(40)) and max(loads.values()) <= 1.01 * min(
        loads.values()
    )
