import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    SMALL_BATCH_CONF,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import records, settings, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    fill_windows,
    pack_documents,
    assemble_sequences,
)
from tickerloom.llm.tokens import (
    TRAILING_PUNCTUATION,
    LATIN_LETTERS,
    Encoder,
    Vocabulary,
)

TEXT_FRAGMENTS = [
    "the",
    "THE",
    " ",
    " ",
    "\n",
    "\x1c",
    "\xa0",
    "e\u0301",
    "\u0301",
    "'s",
    "ΟΔΟΣ",
    "İ",
    "12",
    "!?",
    "\0",
    "字",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "x" * 22, "zq" * 9, ".", ",", "Ü", "ß"]


def get_vocabulary_path(name=queries.VOCABULARY_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=queries.VOCABULARY_FILE):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoder(name, slots):
    return Encoder(
        Path(get_vocabulary_path(name)).read_text(encoding="utf-8"),
        np.dtype("<u2"),
        slots,
    )


def encode_document(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def piece(size):
    return Piece(0, 0, size, np.zeros(size, np.uint16))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("slots", [7, 9999])
@hypothesis_settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        max_size=5,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, slots, texts):
    ids, offsets = encoder(name, slots).encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_latin_word_encoding_matches_reference_tokenizer():
    rng = random.Random(2)
    words = (
        "".join(rng.choices(LATIN_LETTERS, k=rng.randint(1, 4))) for _ in range(5000)
    )
    text = " ".join(word + rng.choice(["", *TRAILING_PUNCTUATION]) for word in words)
    assert (
        encoder(queries.VOCABULARY_FILE, 7).encode(pa.array([text]))[0].tolist()
        == encode_document(text)[:-1]
    )


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 10), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, level_counts = SumOfSquaresPacker(10), Counter()

    def simulate_placement(level, size):
        return (
            level_counts
            + Counter([level + size] if level + size < 10 else [])
            - Counter([level])
        )

    for size in sizes:
        candidate_levels = sorted(
            (level for level in [0, *level_counts] if level + size <= 10), reverse=True
        )
        best_level = min(
            candidate_levels,
            key=lambda level: sum(
                count**2 for count in simulate_placement(level, size).values()
            ),
        )
        assert packer.best_level(size) == best_level
        assert (packer.place(piece(size)) is not None) == (best_level + size == 10)
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize(("top_up", "most_padding"), [(False, 0.03), (True, 0.001)])
def test_padding_ratio_stays_within_limit(top_up, most_padding):
    rng = random.Random(1)
    sizes = [min(256, int(rng.lognormvariate(3.5, 1)) + 1) for _ in range(6000)]
    windows = [
        [len(part.ids) for part in window]
        for window in fill_windows(map(piece, sizes), 256, top_up)
    ]
    assert max(map(sum, windows)) == 256 and sum(map(sum, windows)) == sum(sizes)
    assert sum(sizes) >= (1 - most_padding) * 256 * len(windows)
    assert top_up or sorted(size for window in windows for size in window) == sorted(
        sizes
    )


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(spark):
    rows = [
        (seed, generate_text(seed, seed % 70)) for seed in range(300)
    ] + make_edge_case_rows()
    vocabulary = Vocabulary.read(spark, get_vocabulary_path())
    with settings(spark, SMALL_BATCH_CONF):
        packed_df = pack_documents(
            make_documents_df(spark, rows),
            vocabulary,
            2,
            window=128,
            lane_documents=100,
        )
        pieces = records(packed_df, "sequence_id", "offset")
    repacked_df = pack_documents(
        make_documents_df(spark, rows[::-1]).coalesce(1),
        vocabulary,
        2,
        window=128,
        lane_documents=100,
    )
    assert records(repacked_df, "sequence_id", "offset") == pieces

    token_counts = Counter()
    sequences = defaultdict(bytes)
    for record in pieces:
        assert (
            record["offset"] * 4 == len(sequences[record["sequence_id"]])
            and record["length"] * 4 == len(record["ids"]) > 0
        )
        sequences[record["sequence_id"]] += record["ids"]
        ids = enumerate(np.frombuffer(record["ids"], "<u4").tolist(), record["start"])
        token_counts.update(
            (record["doc_id"], record["doc_tokens"], *token) for token in ids
        )
    encoded_docs = [(doc_id, encode_document(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    assert (
        max(map(len, sequences.values())) == 512
        and sum(len(ids) < 512 for ids in sequences.values()) <= 4
    )
    assert collect_tuples(assemble_sequences(packed_df)) == [
        (sequence_id, len(ids) // 4, ids) for sequence_id, ids in sequences.items()
    ]


def test_empty_input_returns_no_pieces(spark):
    assert collect_tuples(queries.packed_pieces(make_documents_df(spark, []))) == []


def test_sample_corpus_checksums_match_token_ids(spark, small_dir):
    texts = collect_tuples(
        queries.read(spark, small_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {
        doc_id: np.array(encode_document(text), "<u4") for doc_id, text in texts
    }
    pieces = collect_tuples(
        queries.sequence_layout(spark, small_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    for doc_id, start, length, checksum in pieces:
        assert zlib.crc32(ids_by_doc[doc_id][start : start + length]) == checksum
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, ids_by_doc.values())
    )
