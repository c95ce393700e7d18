import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.language import (
    Automaton,
    PhraseCounter,
    split_into_segments,
    fit_language_model,
)

POLISH_SYLLABLES = ("sz", "cz", "rzy", "wę", "szcz", "y")


def normalize_whitespace(text):
    return b" " + b"".join(word + b" " for word in text.encode().split())


def count_greedy_phrases(text, exemplar):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in exemplar:
            end += 1
        count, start = count + 1, end
    return count


@settings(database=None, deadline=None)
@given(
    st.text("abc ", min_size=2, max_size=60),
    st.lists(st.text("abcd ", max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_longest_match_parse(exemplar, texts):
    texts = [text * 100 for text in texts]
    expected = [
        count_greedy_phrases(normalize_whitespace(text), exemplar.encode())
        for text in texts
    ]
    counter = PhraseCounter(Automaton.of(exemplar.encode()))
    assert counter.count(*split_into_segments(pa.array(texts))).tolist() == expected


def test_phrase_counts_are_exact_when_segment_parses_never_converge():
    exemplar = b"a" * 7
    texts = ["a" * 5000, "a", "a" * 3001]
    expected = [
        count_greedy_phrases(normalize_whitespace(text), exemplar) for text in texts
    ]
    assert (
        PhraseCounter(Automaton.of(exemplar))
        .count(*split_into_segments(pa.array(texts)))
        .tolist()
        == expected
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "lang string, text string"))


def identify_languages(spark, model, rows):
    return collect_tuples(
        make_documents_df(spark, rows).select(
            "doc_id", model.identify(col("text")).alias("is")
        ),
        "doc_id",
        "is.*",
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    examples = [("soft", generate_text(seed, 200)) for seed in range(30)] + [
        ("hiss", generate_text("one", 60, POLISH_SYLLABLES))
    ] * 500
    examples += [(None, "ka"), ("digits", "123"), ("null", None)]
    model = fit_language_model(make_labelled_df(spark, examples), sample_rows=9)
    mostly_polish_text = (
        f"{generate_text(1, 3000)} {generate_text(2, 9000, POLISH_SYLLABLES)}"
    )
    predictions = identify_languages(
        spark,
        model,
        [
            (1, mostly_polish_text),
            (2, generate_text(3, 4, POLISH_SYLLABLES).upper()),
            *make_edge_case_rows(),
        ],
    )
    assert model.languages == ["hiss", "soft"]
    assert [lang for _, lang, _ in predictions[:7]] == ["hiss", "hiss", *["und"] * 5]
    assert {lang for _, lang, _ in predictions[9:]} == {"soft"} and len(
        predictions
    ) == 2 + len(make_edge_case_rows())
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1
        for _, lang, score in predictions
    )


def test_prediction_and_score_match_reference_implementation(spark):
    examples = {
        "hiss": generate_text(1, 400, POLISH_SYLLABLES),
        "soft": generate_text(2, 900),
        "softer": generate_text(3, 300),
    }
    texts = [
        *examples.values(),
        *(
            f"{generate_text(seed, 200 * seed)} {generate_text(seed, 700, POLISH_SYLLABLES)}"
            for seed in range(8)
        ),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        exemplars = {
            lang: normalize_whitespace(example) for lang, example in examples.items()
        }
        costs = {
            lang: count_greedy_phrases(normalize_whitespace(text), exemplar)
            * math.log2(len(exemplar))
            for lang, exemplar in exemplars.items()
        }
        best_lang = min(costs, key=costs.get)
        score = 1 / sum(
            math.exp(4 * (1 - cost / costs[best_lang])) for cost in costs.values()
        )
        expected.append((doc_id, best_lang, pytest.approx(score)))
    assert (
        identify_languages(
            spark,
            fit_language_model(make_labelled_df(spark, examples.items())),
            enumerate(texts),
        )
        == expected
    )


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert identify_languages(spark, model, [(1, "some text")]) == [(1, "a", 0.5)]
    assert identify_languages(spark, model, []) == []


def test_empty_training_set_predicts_undetermined(spark):
    assert identify_languages(
        spark, fit_language_model(make_labelled_df(spark, [])), [(1, "text")]
    ) == [(1, "und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="exemplar_bytes"):
        fit_language_model(
            make_labelled_df(spark, [(lang, "text") for lang in "abc"]),
            exemplar_bytes=3 << 20,
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        queries.read(spark, medium_dir, "documents"), "doc_id"
    )
    pairs = collect_tuples(predictions_df.filter("held_out"), "lang", "lang_pred")
    assert len(pairs) > 150 and sum(
        lang == predicted for lang, predicted in pairs
    ) >= 0.98 * len(pairs)
