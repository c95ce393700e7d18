import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.repeats import cut_repeated_spans, deduplicate_substrings


def make_number_text(start, count):
    return " ".join(map(str, range(start, start + count)))


def sliding_windows(text, n_bytes, n_words):
    """Yield (window, start, end) for every window of `n_bytes` bytes or `n_words` lowercased words."""
    yield from (
        (text[start : start + n_bytes], start, start + n_bytes)
        for start in range(len(text) - n_bytes + 1)
    )
    matches = list(re.finditer(rb"\S+", text))
    lowercase_words = [match[0].decode().lower() for match in matches]
    for i in range(len(matches) - n_words + 1):
        yield tuple(lowercase_words[i : i + n_words]), matches[i].start(), matches[
            i + n_words - 1
        ].end()


def brute_force_remove_repeats(rows, n_bytes, n_words):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window
        for text in texts
        for window, _, _ in sliding_windows(text, n_bytes, n_words)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for window, start, end in sliding_windows(text, n_bytes, n_words):
            if window_counts[window] > 1:
                removed_mask[start:end] = [1] * (end - start)
        yield doc_id, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def test_removes_repeats_at_word_threshold_ignoring_case_and_whitespace(spark):
    passage = f"Été {make_number_text(0, 50)}"
    below_threshold = make_number_text(100, 50)
    reformatted = passage.upper().replace(" ", "\n ")
    rows = [
        (1, f"a {passage} b"),
        (2, reformatted),
        (3, f"c {below_threshold} d"),
        (4, f"e {below_threshold} f"),
        (5, None),
        (6, ""),
    ]
    actual = collect_tuples(
        deduplicate_substrings(make_documents_df(spark, rows), words=51),
        "doc_id",
        "text",
    )
    assert actual == [(1, "a  b"), (2, ""), *rows[2:]]


def test_byte_and_word_deduplication_matches_brute_force_with_split_buckets(spark):
    base_text = generate_text("base", 120, syllables="abcé")
    rows = [(seed, mutate_text(base_text, seed, 25)) for seed in range(12)]
    rows += [
        (
            seed,
            f"{generate_text(seed, 20)} {make_number_text(0, 9)}\t{generate_text(-seed, 5)}",
        )
        for seed in range(20, 60)
    ]
    rows += [
        (70, "ha " * 9),
        (71, "ho " * 8),
        (72, "w" * 99),
        (73, "İ " + make_number_text(0, 8)),
        *make_edge_case_rows(),
    ]
    with settings(spark, SMALL_BATCH_CONF):
        deduped_df = cut_repeated_spans(
            make_documents_df(spark, rows), length=64, words=8, bucket_bytes=1000
        )
        actual = collect_tuples(deduped_df.select("row.doc_id", "kept"))
    assert sort_rows(actual) == sort_rows(brute_force_remove_repeats(rows, 64, 8))


@pytest.mark.parametrize(("words", "bucket_bytes"), [(4, 1), (51, 5000)])
def test_low_entropy_text_matches_brute_force_regardless_of_slice_offset(
    spark, words, bucket_bytes
):
    rng = random.Random(words)
    common_words = ["a"] * 6 * words
    rare_words = make_number_text(0, 30).split()
    rows = [
        (doc_id, " ".join(rng.choices(common_words + rare_words, k=3 * words)))
        for doc_id in range(80)
    ]
    with settings(spark, SMALL_BATCH_CONF):
        deduped_df = cut_repeated_spans(
            make_documents_df(spark, rows), words=words, bucket_bytes=bucket_bytes
        )
        actual = collect_tuples(deduped_df.select("row.doc_id", "kept"))
    assert actual == list(brute_force_remove_repeats(rows, 400, words))
    assert any(
        0 < len(deduped_bytes) < len(text)
        for (_, deduped_bytes), (_, text) in zip(actual, rows)
    )


def test_report_includes_both_51_word_and_400_byte_repeats(spark, tmp_path):
    word_repeat = make_number_text(0, 51)
    below_threshold = make_number_text(100, 50)
    byte_repeat = make_number_text(1000, 100).replace(" ", "-")
    texts = [
        f"a {word_repeat} b",
        f"c {word_repeat} d{byte_repeat}e",
        f"f{byte_repeat}g",
        f"h {below_threshold} i",
        f"j {below_threshold} k",
        None,
    ]
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = queries.repeated_text(spark, str(tmp_path))
    assert collect_tuples(
        report_df, "doc_id", "has_repeats", "n_repeated", "text_without_repeats"
    ) == [
        (0, True, len(word_repeat), "a  b"),
        (1, True, len(word_repeat) + len(byte_repeat), "c  de"),
        (2, True, len(byte_repeat), "fg"),
        (3, False, 0, texts[3]),
        (4, False, 0, texts[4]),
        (5, False, 0, ""),
    ]
    expected_texts = [(text or "").replace(byte_repeat, "") for text in texts]
    assert collect_tuples(
        report_df, "doc_id", "n_removed", "n_spans", "kept_sha256", "text"
    ) == [
        (
            doc_id,
            n_spans * len(byte_repeat),
            n_spans,
            hashlib.sha256(text.encode()).hexdigest(),
            text,
        )
        for doc_id, (text, n_spans) in enumerate(
            zip(expected_texts, [0, 1, 1, 0, 0, 0])
        )
    ]


def test_rejects_word_threshold_below_minimum(spark):
    with pytest.raises(ValueError, match="words must be between 4 and 1250"):
        cut_repeated_spans(make_documents_df(spark, []), words=3)
