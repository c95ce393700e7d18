import numpy as np
import pytest

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    mutate_text,
    sort_rows,
    brute_force_components,
    make_edge_case_rows,
    generate_text,
    shingles,
)
from tests.support import settings, collect_tuples
from tickerloom.llm import jaccard_join
from tickerloom.llm.jaccard_join import (
    LshForest,
    drop_near_duplicates,
    cluster_by_jaccard,
)


def brute_force_jaccard_clusters(rows, threshold=0.8):
    shingle_sets = [shingles((text or "").lower().split()) for _, text in rows]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return (
            overlap > 0
            and overlap / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            >= threshold
        )

    return brute_force_components([doc_id for doc_id, _ in rows], is_similar)


def test_clusters_and_link_counts_match_brute_force(spark):
    base_text = generate_text("crowd", 150)
    boilerplate = generate_text("banner", 70)
    numbers = [str(number) for number in range(200)]
    texts = [mutate_text(base_text, seed, seed % 4) for seed in range(70)]
    texts += [f"{boilerplate} {generate_text(seed, 4 + seed)}" for seed in range(25)]
    # A chain in which only adjacent texts are similar, and a pair exactly at the threshold.
    texts += [" ".join(numbers[start : start + 100]) for start in range(0, 80, 8)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "Two words",
        "two\nWORDS ",
        "two words more",
    ]
    rows = list(enumerate(reversed(texts))) + make_edge_case_rows()
    with settings(spark, SMALL_BATCH_CONF):
        actual = cluster_by_jaccard(
            make_documents_df(spark, rows), LshForest(block_texts=16)
        )
        actual = collect_tuples(actual, "doc_id", "n_links", "class_id", "kept")
    assert [row[:3] for row in actual] == brute_force_jaccard_clusters(rows)
    assert all(
        is_kept == (doc_id == class_id) for doc_id, _, class_id, is_kept in actual
    )


def test_dense_cluster_links_are_counted_without_comparing_all_pairs(
    spark, monkeypatch
):
    original_verify = jaccard_join._verify
    tile_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda *args: tile_counts.append(args[0].count()) or original_verify(*args),
    )
    texts = [
        mutate_text(
            generate_text("crowd", 200), seed, 1 if seed < 400 else 3 + seed % 2
        )
        for seed in range(408)
    ]
    rows = list(enumerate(texts + texts[:3]))
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, rows), LshForest(block_texts=10)
    )
    assert collect_tuples(
        clusters_df, "doc_id", "n_links", "class_id"
    ) == brute_force_jaccard_clusters(rows)
    # Comparing all pairs of the 41 blocks would produce 861 tiles.
    assert sum(tile_counts) < 250


@pytest.mark.parametrize("changes", [1, 10])
def test_prefixes_are_shortened_regardless_of_links_found(spark, monkeypatch, changes):
    original_verify, calls = jaccard_join._verify, []
    monkeypatch.setattr(
        jaccard_join, "_verify", lambda *args: calls.append(1) or original_verify(*args)
    )
    texts = [
        text
        for seed in range(150)
        for text in (
            generate_text(seed, 480),
            mutate_text(generate_text(seed, 480), seed, changes),
        )
    ]
    actual = collect_tuples(
        cluster_by_jaccard(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "n_links",
        "class_id",
    )
    assert actual == [(doc_id, 1, doc_id - doc_id % 2) for doc_id in range(300)]
    assert len(calls) == 2


def test_high_similarity_pair_does_not_mask_pairs_at_threshold(spark):
    def make_pair(seed, n_words):
        return [generate_text(seed, 84), generate_text(seed, n_words)]

    # Use one block per text, since texts in the same block are compared regardless of their LSH labels.
    forest = LshForest(block_texts=1)
    pairs = [make_pair(seed, 68) for seed in range(400)]
    docs_df = make_documents_df(
        spark, enumerate(text for texts in pairs for text in texts)
    )
    labels = b"".join(
        row[1]
        for row in collect_tuples(
            docs_df.select("doc_id", jaccard_join._lsh_labels(forest).alias("labels"))
        )
    )
    labels = np.frombuffer(labels, jaccard_join.SYMBOL_DTYPE).reshape(
        len(pairs), 2, forest.trees, -1
    )[..., 1:]
    prefix_lengths = (
        (labels[:, 0] == labels[:, 1]).cumprod(axis=2).sum(axis=2).max(axis=1)
    )
    borderline_texts = [
        text
        for texts, prefix_length in zip(pairs, prefix_lengths)
        if prefix_length in (6, 7)
        for text in texts
    ]
    rows = list(enumerate(borderline_texts + make_pair("strong", 74)))
    assert borderline_texts and all(
        n_links == 1 for _, n_links, _ in brute_force_jaccard_clusters(rows)
    )
    assert collect_tuples(
        cluster_by_jaccard(make_documents_df(spark, rows), forest),
        "doc_id",
        "n_links",
        "class_id",
    ) == brute_force_jaccard_clusters(rows)


def test_prefix_length_depends_on_similarity_and_target_recall():
    assert [LshForest().prefix_for(similarity) for similarity in (1.0, 0.8, 0.5)] == [
        8,
        6,
        1,
    ]
    assert LshForest(target_recall=0.9).prefix_for(0.8) == 8
    with pytest.raises(ValueError, match="recall"):
        LshForest(trees=2).prefix_for(0.5)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text("kept", 200)
    expected_rows = [*dict.fromkeys(make_edge_case_rows()), (3, text)]
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (3, text),
            (3, text),
            (7, text),
            (5, mutate_text(text, 1, 1)),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text", "root") == sort_rows(
        (*row, "root") for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(cluster_by_jaccard(make_documents_df(spark, []))) == []
