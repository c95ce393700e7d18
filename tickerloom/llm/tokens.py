"""Encode full texts as token ids using a `tokenizers` vocabulary file.

A tokenizer that discards whitespace encodes a word the same way regardless of context. For such tokenizers, each
worker caches token ids by word and only tokenizes cache misses, which is many times faster. Most misses are plain
words, which go directly to the tokenizer's model and skip the preprocessing steps that would not split them.
"""

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tickerloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    chunks,
    pack_eight_grams,
    flat_bytes,
    concat_ranges,
    mix64,
)
from tickerloom.llm.words import LOW_BYTE_MASKS, NOT_WHITE_SPACE, SPACE

# Uses about 50 MB per worker. Doubling the cache size only cuts runtime by an eighth.
CACHE_SLOTS = 1 << 20
# Each slot stores a word (up to 23 bytes) and its length as three integers, plus up to 11 token ids and their count.
INTS_PER_KEY = 3
IDS_PER_SLOT = 11

# A plain word consists of Latin letters followed by at most one punctuation mark.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
TRAILING_PUNCTUATION = ".,;:!?"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the smallest dtype that fits its token ids."""

    shipped: Broadcast
    id_type: np.dtype

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load and broadcast a tokenizer JSON file. Only the driver needs access to the path."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        return cls(spark.sparkContext.broadcast({"definition": definition}), id_type)

    def ids(self, text: Column, end_id: int) -> Column:
        """Return token ids followed by `end_id` as bytes, adding no other special tokens. Null is treated as empty."""

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
            if "encoder" not in self.shipped.value:
                self.shipped.value["encoder"] = Encoder(
                    self.shipped.value["definition"], self.id_type
                )
            encoded_chunks = []
            for ids, offsets in map(
                self.shipped.value["encoder"].encode, chunks(texts)
            ):
                encoded_chunks.append(
                    to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        offsets + np.arange(len(offsets)),
                    )
                )
            return pa.concat_arrays(encoded_chunks)

        return token_ids(text)


class Encoder:
    """Encoder with a direct-mapped word cache. Output matches the tokenizer exactly; collisions evict the old entry."""

    def __init__(self, definition: str, id_type: np.dtype, slots: int = CACHE_SLOTS):
        # Spark already runs one worker per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        drops_whitespace = _ids(self._tokenizer, " a \t\n\r\v\fb c\n") == _ids(
            self._tokenizer, *"abc"
        )
        self._by_word = drops_whitespace and bool(
            json.loads(definition)["model"].get("end_of_word_suffix")
        )
        self._words = np.zeros((slots, INTS_PER_KEY), np.uint64)
        self._ids = np.zeros((slots, 1 + IDS_PER_SLOT), id_type)
        self._plain = _PlainWords(self._tokenizer) if self._by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._joined(
                _ids(self._tokenizer, text or "") for text in texts.to_pylist()
            )
        data, offsets = flat_bytes(texts)
        data = np.insert(data, offsets, SPACE)
        offsets = offsets + np.arange(len(offsets))
        starts, ends = (
            np.flatnonzero(np.diff(NOT_WHITE_SPACE.take(data))).reshape(-1, 2).T + 1
        )
        keys = _word_keys(data, starts, ends - starts)
        slots = (
            mix64(keys[:, 0] + mix64(keys[:, 1] + keys[:, 2]))
            % np.uint64(len(self._words))
        ).view(np.int64)
        cached = self._ids.take(slots, axis=0)
        key_diffs = self._words.take(slots, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        lengths = ends[misses] - starts[misses]
        words = to_binary_array(
            data[concat_ranges(starts[misses], lengths)], lengths_to_offsets(lengths)
        ).dictionary_encode()
        new_ids, new_offsets = self._joined(
            map(self._plain.ids, words.dictionary.cast(pa.string()).to_numpy(False))
        )
        word_idx = words.indices.to_numpy()
        counts = cached[:, 0].astype(np.int64)
        id_starts = np.arange(1, cached.size, cached.shape[1])
        counts[misses], id_starts[misses] = (
            np.diff(new_offsets)[word_idx],
            cached.size + new_offsets[word_idx],
        )
        id_buffer = np.concatenate(
            [cached.ravel(), new_ids, np.zeros(IDS_PER_SLOT, self._id_type)]
        )

        cacheable = misses[
            (lengths < 8 * INTS_PER_KEY) & (counts[misses] <= IDS_PER_SLOT)
        ]
        target_slots, to_cache = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[to_cache]
        self._words[target_slots] = keys[to_cache]
        self._ids[target_slots] = np.column_stack(
            [
                counts[to_cache],
                id_buffer[id_starts[to_cache, None] + np.arange(IDS_PER_SLOT)],
            ]
        )
        return (
            id_buffer[concat_ranges(id_starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(starts, offsets)],
        )

    def _joined(self, id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = list(id_lists)
        return np.fromiter(
            chain.from_iterable(id_lists), self._id_type
        ), lengths_to_offsets([len(ids) for ids in id_lists])


class _PlainWords:
    """Fast path for plain words, built by probing how the tokenizer normalizes and splits letters and punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {}
        for letter in (
            LATIN_LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else ""
        ):
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(f"a{letter}a")
            )
            if len(pre_tokens) == 1 and (
                match := re.fullmatch("a(.+)a", pre_tokens[0][0])
            ):
                self._spelling[ord(letter)] = match[1]
        punctuation = (
            mark
            for mark in TRAILING_PUNCTUATION
            if _ids(tokenizer, f"a{mark}") == _ids(tokenizer, "a", mark)
        )
        self._marks = {mark: _ids(tokenizer, mark) for mark in ("", *punctuation)}
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        use_fast_path = self._spelling and not any(
            set(token) <= {*LATIN_LETTERS, *TRAILING_PUNCTUATION}
            for token in added_tokens
        )
        letters = "".join(map(chr, self._spelling))
        suffixes = "|".join(map(re.escape, self._marks))
        self._pattern = (
            re.compile(f"([{letters}]+)({suffixes})") if use_fast_path else None
        )

    def ids(self, word: str) -> list[int]:
        """Return a word's token ids, falling back to the full tokenizer if the fast path does not apply."""
        if not (match := self._pattern and self._pattern.fullmatch(word)):
            return _ids(self._tokenizer, word)
        return [
            token.id
            for token in self._model.tokenize(match[1].translate(self._spelling))
        ] + self._marks[match[2]]


def _ids(tokenizer: Tokenizer, *texts: str) -> list[int]:
    return [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids
    ]


def _word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each word into a cache key with its length in the last byte. Keys of oversized words never match a slot."""
    eight_grams = pack_eight_grams(data)
    keys = np.zeros((len(starts), INTS_PER_KEY), np.uint64)
    for i in range(INTS_PER_KEY):
        word_idx = np.flatnonzero(lengths > 8 * i)
        keys[word_idx, i] = (
            eight_grams[starts[word_idx] + 8 * i]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * i, 8)]
        )
    keys.view(np.uint8)[:, -1] = np.minimum(lengths, 8 * INTS_PER_KEY)
    return keys
