import math

import numpy as np

from tests.llm.support import (
    SMALL_BATCH_CONF,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples
from tickerloom.llm import embedding_dedup
from tickerloom.llm.embedding_dedup import SpillForest, SpillTree, cluster_by_cosine


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_counts_same_leaf_links_once_with_high_recall(spark, monkeypatch):
    original_grow_trees = embedding_dedup._grow_trees
    trees = []
    monkeypatch.setattr(
        embedding_dedup,
        "_grow_trees",
        lambda *args: trees.extend(original_grow_trees(*args)) or trees,
    )
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((120, 24)))
    dense_cluster = rotate_to_cosine(rng, np.tile(base_vectors[0], (90, 1)), 0.975)
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            rotate_to_cosine(rng, base_vectors[:40], 0.96),
            rotate_to_cosine(rng, base_vectors[40:80], 0.9499),
        ]
    )
    vectors = np.vstack([vectors, base_vectors[:9] * 1e30, vectors[[1, 1, 1, 130]]])
    ids = list(range(len(vectors), 0, -1))
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    with settings(spark, SMALL_BATCH_CONF):
        forest = SpillForest(leaf_vectors=32, block_vectors=25, trees_per_pass=4)
        actual = cluster_by_cosine(
            make_embeddings_df(spark, zip(ids, vectors.tolist())), forest
        )
        actual = collect_tuples(actual, "vec_id", "n_links", "component_id", "kept")
    same_leaf = np.zeros(cosines.shape, bool)
    for row_indices, leaf_ids in (tree.route(l2_normalize(vectors)) for tree in trees):
        left, right = np.nonzero(leaf_ids[:, None] == leaf_ids)
        same_leaf[row_indices[left], row_indices[right]] = True
    links = (cosines >= 0.95) & ~np.eye(len(ids), dtype=bool)
    assert len(trees) > 4 and same_leaf[links].mean() >= 0.99
    assert [row[:3] for row in actual] == brute_force_components(
        ids, lambda *pair: links[pair] and same_leaf[pair]
    )
    assert all(
        kept == (vec_id == component_id) for vec_id, _, component_id, kept in actual
    )


def test_dense_cluster_skips_leaf_spill_and_intra_cluster_comparisons(
    spark, monkeypatch
):
    original_compare_tiles = embedding_dedup.compare_tiles
    member_counts = []

    def compare_tiles_spy(members, *args, **kwargs):
        member_counts.append(members.count())
        return original_compare_tiles(members, *args, **kwargs)

    monkeypatch.setattr(embedding_dedup, "compare_tiles", compare_tiles_spy)
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((4000, 32)))
    neighbour_groups = [
        rotate_to_cosine(rng, np.tile(base_vectors[0], (count, 1)), cosine)
        for count, cosine in [(2000, 0.9995), (30, 0.955)]
    ]
    vectors = np.vstack([base_vectors, *neighbour_groups, neighbour_groups[0][:5]])
    forest = SpillForest(leaf_vectors=32, block_vectors=100, trees_per_pass=99)
    actual = np.array(
        collect_tuples(
            cluster_by_cosine(
                make_embeddings_df(spark, enumerate(vectors.tolist())), forest
            )
        )
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (actual[:, 1] <= expected).all() and actual[
        :, 1
    ].sum() >= 0.999 * expected.sum()
    assert (actual[4000:, 2] == 0).all() and actual[4000:6000, 1].min() >= 2005
    # Without this optimisation, each of the roughly 10 trees would replicate every vector in the cluster to 20 tiles.
    assert sum(member_counts) < 2000 * 20 * 10 / 2


def test_deep_trees_find_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.standard_normal((3000, 48)) + 0.5)
    rows = enumerate(
        np.vstack([vectors, rotate_to_cosine(rng, vectors, 0.9501)]).tolist()
    )
    forest = SpillForest(leaf_vectors=64, sample_values=48 * 200, trees_per_pass=99)
    link_counts = [
        count
        for count, in collect_tuples(
            cluster_by_cosine(make_embeddings_df(spark, rows), forest), "n_links"
        )
    ]
    assert (
        len(link_counts) == 6000
        and max(link_counts) == 1
        and sum(link_counts) >= 0.99 * 6000
    )


def test_routes_vector_near_split_to_both_children():
    tree = SpillTree(np.eye(2), [np.array([0.0]), np.array([0.5, -0.5])], margin=0.1)
    leaf_assignments = sorted(
        zip(*tree.route(np.array([[1.0, 0.0], [0.05, -1.0], [-0.8, 0.55]])))
    )
    assert leaf_assignments == [(0, 0b11), (1, 0b00), (1, 0b10), (2, 0b00), (2, 0b01)]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e-200, 2e-200]),
        (21, [1.0, 2.0, 0.0]),
        (22, [-1.0, -2.0]),
    ]
    assert collect_tuples(
        cluster_by_cosine(
            make_embeddings_df(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *[(20, 2, 20, True)] * 2,
        (21, 0, 21, True),
        (22, 0, 22, True),
        (None, 2, 20, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_by_cosine(make_embeddings_df(spark, []))) == []
