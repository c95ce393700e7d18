import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import shingles
from tickerloom.llm.arrays import to_binary_array, chunks, flat_bytes
from tickerloom.llm.words import LETTERS_AND_DIGITS, NOT_WHITE_SPACE, Shingles

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "é",
    " ",
    " ",
    "\n",
    ",",
    "7",
    "\0",
    "abcdefgh",
    "abcdefghi",
    "字",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingles_are_lowercase_word_ngrams(texts, shingle_size):
    for word_bytes, word_pattern in (
        (NOT_WHITE_SPACE, r"[^ \n]+"),
        (LETTERS_AND_DIGITS, r"\w+"),
    ):
        tokenized = (
            [word.encode() for word in re.findall(word_pattern, (text or "").lower())]
            for text in texts
        )
        expected = [shingles(words, shingle_size) for words in tokenized]
        assert (
            Shingles(shingle_size, word_bytes).exact(pa.array(texts, pa.string()))
            == expected
        )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_map_one_to_one_to_shingles(texts, shingle_size):
    hashes, offsets = Shingles(shingle_size, NOT_WHITE_SPACE).hashed(
        pa.array(["before", *texts], pa.string())[1:]
    )
    tokenized = [(text or "").lower().split() for text in texts]
    shingles_per_text = [
        [
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        ]
        for words in tokenized
    ]
    assert np.diff(offsets).tolist() == [
        len(text_shingles) for text_shingles in shingles_per_text
    ]
    all_shingles = [
        shingle for text_shingles in shingles_per_text for shingle in text_shingles
    ]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_chunks_and_flat_bytes_round_trip(texts, chunk_size):
    rebuilt_chunks = [
        to_binary_array(*flat_bytes(chunk)).to_pylist()
        for chunk in chunks(pa.array(texts, pa.string()), chunk_size)
    ]
    assert [value.decode() for chunk in rebuilt_chunks for value in chunk] == [
        text or "" for text in texts
    ]
