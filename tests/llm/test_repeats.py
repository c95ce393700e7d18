import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.arrays import lengths_to_offsets
from tickerloom.llm.repeats import cut_repeated_spans, deduplicate_substrings
from tickerloom.llm.suffix_buckets import split_by_anchor, find_repeated_windows

TEXT_FRAGMENTS = st.sampled_from(
    [b"a", b"b", b"\xff", b"\0", b"ab" * 20, b"a" * 45, b"the same few words again "]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=14).map(b"".join), max_size=5)


def sliding_windows(text, length):
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def index_windows_by_position(texts, length):
    return {
        (text_idx, offset): window
        for text_idx, text in enumerate(texts)
        for offset, window in enumerate(sliding_windows(text, length))
    }


def brute_force_remove_repeats(texts, length):
    """Yield the remaining bytes and the number of removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, length)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start, window in enumerate(sliding_windows(text, length)):
            if window_counts[hash(window)] > 1:
                removed_mask[start : start + length] = True
        yield np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), int(
            (np.diff(removed_mask * 1, prepend=0) == 1).sum()
        )


def flatten_texts(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


@hypothesis_settings(database=None, deadline=None)
@given(TEXTS, st.integers(5, 50))
def test_finds_repeated_windows_in_suffix_order(texts, length):
    data, text_offsets = flatten_texts(texts)
    windows_by_start = {
        text_offsets[text_idx] + offset: window
        for (text_idx, offset), window in index_windows_by_position(
            texts, length
        ).items()
    }
    window_counts = Counter(windows_by_start.values())
    repeat_starts = find_repeated_windows(data, text_offsets, length)
    assert sorted(repeat_starts) == [
        start for start, window in windows_by_start.items() if window_counts[window] > 1
    ]
    assert [windows_by_start[start] for start in repeat_starts] == sorted(
        windows_by_start[start] for start in repeat_starts
    )


@hypothesis_settings(database=None, deadline=None)
@given(TEXTS, st.integers(32, 70))
def test_identical_windows_share_a_bucket_and_all_windows_are_covered(texts, length):
    assignments, bucketed_positions, known_repeats = {}, [], set()
    for text_idx, start, size, anchor_offset, bucket, known_repeat_length in zip(
        *split_by_anchor(*flatten_texts(texts), length)
    ):
        for shift, window in enumerate(
            sliding_windows(texts[text_idx][start : start + size], length)
        ):
            assert assignments.setdefault(window, (bucket, anchor_offset - shift)) == (
                bucket,
                anchor_offset - shift,
            )
            bucketed_positions.append((text_idx, start + shift))
        known_repeats |= {
            (text_idx, offset)
            for offset in range(start, start + known_repeat_length - length + 1)
        }
    windows_by_position = index_windows_by_position(texts, length)
    window_counts = Counter(windows_by_position.values())
    assert (
        len(bucketed_positions) == len(set(bucketed_positions))
        and set(bucketed_positions) | known_repeats == set(windows_by_position)
        and set(assignments) == set(window_counts)
    )
    assert all(
        window_counts[windows_by_position[position]] > 1 for position in known_repeats
    )


def test_long_single_byte_run_produces_one_span():
    assert split_by_anchor(*flatten_texts([b"=" * 100_000]), 400).settled.tolist() == [
        100_000
    ]


@pytest.mark.parametrize("bucket_bytes", [1, 800, 1 << 19])
def test_deduplication_matches_brute_force_regardless_of_bucket_size(
    spark, bucket_bytes
):
    rng = random.Random(1)
    passage = generate_text("passage", 40)
    substrings = (passage[rng.randrange(30) : -rng.randrange(1, 30)] for _ in range(90))
    texts = [
        generate_text(seed, 12) + substring + generate_text(-seed, 9)
        for seed, substring in enumerate(substrings)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=150)) for _ in range(40)]
    # Edge cases: a repeat within one text, a span one byte too short, two texts that would match only if concatenated, and periodic text.
    texts += [
        f"{generate_text('own', 9)}|{generate_text('own', 9)}",
        "<" + "0123456789" * 4 + ">",
        "z" * 20,
        "z" * 30,
        "xy" * 900,
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    with settings(spark, SMALL_BATCH_CONF):
        actual = cut_repeated_spans(
            make_documents_df(spark, rows), 41, bucket_bytes=bucket_bytes
        )
        actual = collect_tuples(actual.selectExpr("row.doc_id", "kept", "size(spans)"))
    expected = brute_force_remove_repeats([text for _, text in rows], 41)
    assert actual == sort_rows(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )


def test_deduplication_returns_valid_utf8_and_preserves_schema(spark):
    # The characters on each side of the passage share some UTF-8 bytes, so the repeat starts and ends mid-character.
    passage = generate_text("shared", 100)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"one é{passage}€ end"),
            (2, f"two ©{passage}₤ close"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = deduplicate_substrings(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (1, "one  end"),
        (2, "two  close"),
        (3, None),
        (4, ""),
    ]


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert (
        collect_tuples(deduplicate_substrings(make_documents_df(spark, [])), "doc_id")
        == []
    )
    with pytest.raises(ValueError, match="length"):
        cut_repeated_spans(make_documents_df(spark, []), 8)


def test_sample_corpus_deduplication_matches_brute_force(spark, small_dir):
    rows = collect_tuples(queries.read(spark, small_dir, "documents"), "doc_id", "text")
    actual = collect_tuples(queries.repeated_text(spark, small_dir))
    expected = [*brute_force_remove_repeats([text for _, text in rows], 400)]
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            n_spans,
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for (doc_id, text), (deduped_bytes, n_spans) in zip(rows, expected)
    ]
    assert [row[5] for row in actual] == [
        deduped_bytes.decode(errors="replace") for deduped_bytes, _ in expected
    ]
