"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A suffix automaton accepts the substrings of a language's exemplar, a sample of its labelled text. It greedily parses
a document into phrases, each the longest match in the exemplar. A phrase costs the logarithm of the exemplar's
length, which avoids penalizing languages with little training text, and the lowest-cost language is predicted.

Texts are compared as lower-cased UTF-8, with everything between words collapsed to a single space.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.arrays import lengths_to_offsets, chunks
from tickerloom.llm.words import LETTERS, normalize_words, normalize_separators

UNDETERMINED = "und"
HAS_LETTER = r"\p{L}"
MAX_MODEL_BYTES = 256 << 20
# Softmax temperature: exceeding the lowest parse cost by this fraction divides a language's weight by e.
SCORE_STEP = 0.25

# Texts are parsed in segments of this many bytes, thousands at a time. Phrases can span segment boundaries.
SEGMENT = 256
SEGMENTS_PER_BATCH = 8192
PARALLEL_PASSES = 4
# Padding byte for the last segment of a text. It never occurs in a word.
END = 0


class Automaton(NamedTuple):
    """A suffix automaton stored as an edge list. State 0 is the initial state."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    exemplar_length: int

    @classmethod
    def of(cls, exemplar: bytes) -> "Automaton":
        """Build the automaton one byte at a time, using the online algorithm of Blumer et al. (1985)."""
        edges = [{}]
        suffix_link = [-1]
        length = [0]
        last = 0
        for byte in exemplar:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            length.append(length[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = target = edges[state][byte]
            if length[target] > length[state] + 1:
                edges.append(dict(edges[target]))
                suffix_link.append(suffix_link[target])
                length.append(length[state] + 1)
                suffix_link[last] = suffix_link[target] = len(edges) - 1
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = len(edges) - 1
                    state = suffix_link[state]
        edge_list = [
            (state, *edge)
            for state, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edge_list, np.int32).T, len(exemplar))


class PhraseCounter:
    """An automaton compiled to a transition table, in which a byte that cannot extend a phrase starts the next one.

    The first rows are copies of the states after one byte, and are reached only when a phrase starts. Each entry
    is the offset of the next row. Two extra symbols represent bytes missing from the exemplar and end padding.
    """

    def __init__(self, automaton: Automaton):
        alphabet, symbol_ids = np.unique(automaton.symbols, return_inverse=True)
        unknown_id = len(alphabet)
        num_symbols = len(alphabet) + 2
        self._symbols = np.full(256, unknown_id, np.int32)
        self._symbols[[*alphabet, END]] = [*range(unknown_id), unknown_id + 1]
        start_row = unknown_id + 1
        transitions = np.tile(
            np.arange(num_symbols, dtype=np.int32),
            (start_row + automaton.targets.max() + 1, 1),
        )
        transitions[start_row + automaton.sources, symbol_ids] = (
            start_row + automaton.targets
        )
        transitions[:unknown_id] = transitions[transitions[start_row, :unknown_id]]
        transitions *= num_symbols
        self._steps = transitions.ravel()
        self._outside = unknown_id * num_symbols
        self._inside = start_row * num_symbols

    def count(self, segments: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text, given the output of `split_into_segments`.

        Every segment is first parsed as if it began a text, then reparsed from the previous segment's end state.
        Two parses of a segment nearly always end in the same state, so this converges in a few passes. Highly
        periodic texts that do not converge fall back to sequential parsing.
        """
        start_states = np.full(segments.shape[1], self._outside, np.int32)
        (end_states, counts), is_continuation = self._read(
            segments, start_states
        ), ~np.isin(np.arange(len(start_states)), text_offsets)
        for _ in range(PARALLEL_PASSES):
            if not len(
                stale := np.flatnonzero(
                    is_continuation & (start_states != np.roll(end_states, 1))
                )
            ):
                return np.add.reduceat(counts, text_offsets)
            start_states[stale] = end_states[stale - 1]
            end_states[stale], counts[stale] = self._read(
                segments.take(stale, axis=1), start_states[stale]
            )
        for segment in np.flatnonzero(is_continuation):
            if start_states[segment] != end_states[segment - 1]:
                end_states[segment], counts[segment] = self._read_one(
                    segments[:, segment], int(end_states[segment - 1])
                )
        return np.add.reduceat(counts, text_offsets)

    def _read(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's end state and the number of phrases that start in it."""
        counts = np.zeros(len(states), np.int32)
        for next_bytes in segments:
            states = self._steps.take(states + self._symbols.take(next_bytes))
            counts += states < self._inside
        return states, counts

    def _read_one(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        transitions, count = memoryview(self._steps), 0
        for symbol in self._symbols.take(segment).tolist():
            state = transitions[state + symbol]
            count += state < self._inside
        return state, count


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages, sorted by name, and their broadcast automata."""

    languages: list[str]
    automata: Broadcast

    def identify(self, text: Column) -> Column:
        """Identify the language from the full text and return a struct of `lang` and `score`.

        The score is the predicted language's softmax weight over relative parse costs, with temperature `SCORE_STEP`,
        so it does not grow with text length. Ties go to the first language by name. A text that is null or has no
        letters gets `und` with a score of 0, as does every text if the model has no languages.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined

        @arrow_udf("lang string, score double")
        def cross_parse(texts: pa.Array) -> pa.Array:
            automata = [Automaton(*fields) for fields in self.automata.value]
            batches = [
                split_into_segments(chunk)
                for chunk in chunks(texts, SEGMENT * SEGMENTS_PER_BATCH)
            ]
            counters = map(PhraseCounter, automata)
            parse_costs = np.array(
                [
                    np.concatenate([counter.count(*batch) for batch in batches])
                    for counter in counters
                ]
            )
            cost_per_phrase = np.array(
                [math.log2(automaton.exemplar_length) for automaton in automata]
            )
            parse_costs = (
                parse_costs * (cost_per_phrase / cost_per_phrase.max())[:, None]
            )
            lang = pa.array(self.languages).take(parse_costs.argmin(axis=0))
            score = 1 / np.exp(
                (1 - parse_costs / parse_costs.min(axis=0)) / SCORE_STEP
            ).sum(axis=0)
            return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

        return when(text.rlike(HAS_LETTER), cross_parse(text)).otherwise(undetermined)


def fit_language_model(
    labelled: DataFrame, sample_rows: int = 512, exemplar_bytes: int = 1 << 16
) -> LanguageModel:
    """Fit a model on `text` and `lang`. Rows with no language or no letters are ignored.

    Each language's exemplar concatenates the whole texts that fit in `exemplar_bytes`, from a hash-based sample of
    `sample_rows` distinct texts. If none fits, the first is truncated to that size. Only the exemplars, not the
    sampled texts, are collected to the driver.
    """
    rows = (
        labelled.select(col("lang").cast("string"), "text")
        .filter(col("text").rlike(HAS_LETTER))
        .dropna()
    )
    rows = rows.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    # An automaton has at most three edges per exemplar byte, and each edge takes twelve bytes.
    max_languages = MAX_MODEL_BYTES // (36 * exemplar_bytes)
    counts = (
        rows.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need a smaller exemplar_bytes than {exemplar_bytes}"
        )

    def build_exemplar(key: tuple, sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"][:sample_rows].combine_chunks()
        return pa.table(
            {
                "lang": [key[0].as_py()],
                "exemplar": [_build_exemplar(texts, exemplar_bytes)],
            }
        )

    # Downsample each language to slightly more texts than it needs before shuffling them to a single task.
    fractions = (
        lit(value)
        for lang, num_texts in counts
        for value in (lang, (1.25 * sample_rows + 32) / num_texts)
    )
    sample = rows.filter(
        col("draw") <= create_map(*fractions).cast("map<string, double>")[col("lang")]
    ).distinct()
    exemplars = sorted(
        sample.groupBy("lang")
        .applyInArrow(build_exemplar, "lang string, exemplar binary")
        .collect()
    )
    automata = [tuple(Automaton.of(row.exemplar)) for row in exemplars]
    return LanguageModel(
        [row.lang for row in exemplars],
        labelled.sparkSession.sparkContext.broadcast(automata),
    )


def split_into_segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split normalized texts into columns of `SEGMENT` bytes. Return the matrix and each text's first column index."""
    data, byte_offsets = normalize_words(normalize_separators(texts), LETTERS)
    text_offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // SEGMENT))
    padded = np.full(text_offsets[-1] * SEGMENT, END, np.uint8)
    for padded_start, start, end in zip(
        text_offsets * SEGMENT, byte_offsets, byte_offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = data[start:end]
    return padded.reshape(-1, SEGMENT).T.copy(), text_offsets[:-1]


def _build_exemplar(texts: pa.Array, max_bytes: int) -> bytes:
    data, byte_offsets = normalize_words(normalize_separators(texts), LETTERS)
    exemplar = b""
    for start, end in pairwise(byte_offsets):
        if len(exemplar) + end - start <= max_bytes:
            exemplar += data[start:end].tobytes()
    return exemplar or data[:max_bytes].tobytes()
