import math
import random
import re
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.arrays import lengths_to_offsets
from tickerloom.llm.logistic import HESSIAN_SAMPLE_SIZE, TOLERANCE, fit_logistic
from tickerloom.llm.toxicity import (
    _select_informative_ngrams,
    drop_toxic,
    fit_toxicity_model,
)

# Made up for the tests.
INSULTS = ("grubnik", "zwölpf", "dudgeon")


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, given int")
    ).withColumn("toxic", col("given"))


def score_texts(spark, model, texts):
    docs_df = make_documents_df(spark, enumerate(texts))
    return [
        score
        for _, score in collect_tuples(
            docs_df.select("doc_id", model.score(col("text")).alias("score"))
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(seed, 30)} {rng.choice(INSULTS) * (seed % 5 == 0)} {generate_text(-seed, 9)}"
        for seed in range(400)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    with settings(spark, SMALL_BATCH_CONF):
        return fit_toxicity_model(
            make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]),
            make_labels_df(spark, labels),
            sample_rows=300,
        )


def test_detects_insults_regardless_of_position_and_case(spark, model):
    long_text = generate_text("very long", 80_000)
    toxic_texts = [f"{long_text} grubnik", "You ZWÖLPF!", "ka lo dudgeons mi"]
    assert min(score_texts(spark, model, toxic_texts)) > 0.8
    assert max(score_texts(spark, model, [long_text, "ka lo mi", "", None, "?"])) < 0.2


def test_unicode_punctuation_splits_words_like_ascii_punctuation(spark, model):
    texts = [
        'ka "zwölpf" - lo!',
        "ka “zwölpf” — lo…",
        "ka\N{NO-BREAK SPACE}«zwölpf»、lo！",
    ]
    ascii_score, *unicode_scores = score_texts(spark, model, texts)
    assert unicode_scores == [ascii_score, ascii_score] and ascii_score > 0.8


def test_detects_rare_insults_among_many_frequent_ones(spark):
    rng = random.Random(2)
    # Synthetic insults generated from random letters.
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(300)]
    toxic_texts = insults[:200] * 10 + insults[200:] * 6
    texts = toxic_texts + [
        generate_text(seed, 1) for seed in range(4 * len(toxic_texts))
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), make_labels_df(spark, labels)
    )
    assert min(score_texts(spark, model, insults)) > 0.8
    assert max(score_texts(spark, model, ["ka lo mi", ""])) < 0.5


def test_only_toxic_documents_are_dropped(spark, model):
    docs_df = make_documents_df(spark, [(1, "such a grubnik"), *make_edge_case_rows()])
    assert drop_toxic(docs_df, model).dtypes == docs_df.dtypes
    assert collect_tuples(drop_toxic(docs_df, model), "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert (
        collect_tuples(drop_toxic(make_documents_df(spark, []), model), "doc_id") == []
    )


def test_log_ratios_use_ngram_document_frequency(spark):
    examples = [
        ("ébb", True),
        ("ÉBB!", True),
        ("co", True),
        ("ébb", False),
        *[("co", False)] * 3,
        (None, False),
    ]
    _, log_ratios = _select_informative_ngrams(
        make_df(spark, examples, "text string, toxic boolean")
    )
    # " co " yields one n-gram, and " ébb " yields three.
    assert sorted(log_ratios) == pytest.approx(
        [math.log((2 / 5) / (4 / 7)), *[math.log((3 / 5) / (2 / 7))] * 3]
    )


def test_features_log_ratios_and_scores_match_reference_implementation(spark):
    def extract_ngrams(text):
        normalized = " " + "".join(
            f"{word} " for word in re.findall(r"\w+", text.lower())
        )
        return {
            normalized[start : start + size]
            for size in (4, 5, 6)
            for start in range(len(normalized) - size + 1)
        }

    rng = random.Random(5)
    words = ["ka", "Lo,", "mi!", "rén", "to"]
    labels = np.array([rng.random() < 0.3 for _ in range(200)])
    vocabularies = (
        words + list(INSULTS) * (rng.random() < (0.9 if is_toxic else 0.1))
        for is_toxic in labels
    )
    texts = [" ".join(rng.choices(vocabulary, k=4)) for vocabulary in vocabularies]
    ngram_sets = [extract_ngrams(text) for text in texts]
    features = []
    log_ratios = []
    for ngram in sorted(set().union(*ngram_sets)):
        has_ngram = np.array([ngram in doc_ngrams for doc_ngrams in ngram_sets])
        counts = np.array(
            [
                [(ngram_mask & label_mask).sum() for label_mask in (~labels, labels)]
                for ngram_mask in (has_ngram, ~has_ngram)
            ]
        )
        expected_counts = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / len(texts)
        if (
            2
            * (
                counts[counts > 0]
                * np.log(counts[counts > 0] / expected_counts[counts > 0])
            ).sum()
            >= 10.8
        ):
            clean_rate, toxic_rate = (counts[0] + 1) / (counts.sum(axis=0) + 2)
            features.append(ngram)
            log_ratios.append(math.log(toxic_rate / clean_rate))

    def build_design_matrix(input_texts):
        return np.array(
            [
                [*(np.isin(features, [*extract_ngrams(text), ""]) * log_ratios), 1]
                for text in input_texts
            ]
        )

    # Every fit includes two pseudo-examples without features: one toxic (weight 0.5) and one clean (weight 1).
    design_matrix = build_design_matrix([*texts, "", ""])
    targets = np.append(labels, [1, 0])
    sample_weights = np.append(np.ones(200), [0.5, 1])
    ridge = np.diag([*[0.3] * len(features), 0])
    weights = np.zeros(len(features) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs)) @ design_matrix
            + ridge
        )
        weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (sample_weights * (probs - targets)) + ridge @ weights,
        )

    _, actual_log_ratios = _select_informative_ngrams(
        make_df(spark, zip(texts, labels.tolist()), "text string, toxic boolean")
    )
    assert len(log_ratios) > 40 and sorted(actual_log_ratios) == pytest.approx(
        sorted(log_ratios)
    )
    model = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)),
        make_labels_df(spark, enumerate(map(int, labels))),
    )
    eval_texts = [*texts[:50], "", "A GRUBNIK's dudgeon", generate_text(1, 40)]
    assert score_texts(spark, model, eval_texts) == pytest.approx(
        1 / (1 + np.exp(-build_design_matrix(eval_texts) @ weights)), abs=0.005
    )


def test_fit_minimizes_regularized_loss():
    rng = np.random.default_rng(3)
    features = rng.random((500, 12)) < 0.3
    scales = rng.normal(0, 2, 12)
    labels = rng.random(500) < 1 / (1 + np.exp(1 - features @ scales))
    blocks = [
        (np.nonzero(block)[1], lengths_to_offsets(block.sum(axis=1)))
        for block in np.array_split(features, 3)
    ]
    weights, intercept = fit_logistic(blocks, scales, labels, penalty=2.0)
    residuals = 1 / (1 + np.exp(-(features @ (scales * weights) + intercept))) - labels
    np.testing.assert_allclose(
        scales * (residuals @ features) + 2.0 * weights, 0, atol=0.01
    )


@pytest.mark.parametrize("wrong_labels", [0.0, 0.05])
def test_fit_converges_to_full_data_optimum_with_subsampled_hessian(wrong_labels):
    rng = np.random.default_rng(2)
    features = rng.random((5 * HESSIAN_SAMPLE_SIZE, 300)) < np.geomspace(
        0.5, 0.001, 300
    )
    scales = np.linspace(0.2, 6, 300)
    labels = features[:, -60:].any(axis=1) ^ (rng.random(len(features)) < wrong_labels)
    blocks = [
        (np.nonzero(block)[1], lengths_to_offsets(block.sum(axis=1)))
        for block in np.array_split(features, 7)
    ]
    weights, intercept = fit_logistic(blocks, scales, labels, penalty=0.3)
    residuals = 1 / (1 + np.exp(-(features @ (scales * weights) + intercept))) - labels
    np.testing.assert_allclose(
        scales * (residuals @ features) + 0.3 * weights, 0, atol=TOLERANCE
    )


@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.33, 0.34), ([0] * 9, 0, 0.1), ([1] * 9, 0.9, 1)]
)
def test_single_class_or_empty_labels_produce_constant_score(spark, marks, low, high):
    docs_df = make_documents_df(
        spark, [(seed, generate_text(seed, 20)) for seed in range(len(marks))]
    )
    insult_score, null_score = score_texts(
        spark,
        fit_toxicity_model(docs_df, make_labels_df(spark, enumerate(marks))),
        ["grubnik", None],
    )
    assert low < insult_score == null_score < high


def test_high_recall_and_few_false_positives_on_held_out_documents(spark, large_dir):
    predictions_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read(spark, large_dir, "labels"), "doc_id"
    )
    pairs = collect_tuples(predictions_df.filter("held_out"), "toxic", "predicted")
    assert pairs.count((1, 1)) >= 0.9 * (pairs.count((1, 1)) + pairs.count((1, 0))) > 50
    assert pairs.count((0, 1)) <= 0.01 * len(pairs)
