"""Pack documents into training sequences with online sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the partially filled windows at each fill level. Each document goes to the level that minimizes
the sum of squared counts, which keeps gaps of nearly every size available and fills windows exactly.

Documents are hash-partitioned into lanes, each packed as an independent stream. A task holds only one lane's open
windows in memory, and the result does not depend on the input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tickerloom.llm.arrays import to_binary_array, lengths_to_offsets, flat_bytes
from tickerloom.llm.tokens import Vocabulary
from tickerloom.workspace import task_count

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
PIECES_PER_BATCH = 512
# Number of low bits in a sequence id that hold its index within the lane. The high bits hold the lane.
SEQUENCE_BITS = 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, with its start offset and the document's total token count."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Bin packer that tracks one lane's open windows by fill level."""

    def __init__(self, window: int):
        self._window = window
        self._counts = np.zeros(window + 1, np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for `size` more tokens, or 0 to open a new window. Ties go to the fullest."""
        levels = np.flatnonzero(self._counts[: self._window - size + 1] != 0)[::-1]
        if not len(levels):
            return 0
        # Leaving a level of n windows lowers the sum by 2n - 1. Entering one adds 2n + 1, unless the window is full.
        deltas = (
            2 * (self._counts[levels + size] - self._counts[levels])
            + 2
            - (levels + size == self._window)
        )
        best = deltas.argmin()
        return int(levels[best]) if deltas[best] <= 2 * self._counts[size] + 1 else 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Place a piece no longer than a window, and return its window if that is now full."""
        level = self.best_level(len(piece.ids))
        pieces = self._open[level].pop() if level else []
        self._counts[level] -= level > 0
        pieces.append(piece)
        level += len(piece.ids)
        if level == self._window:
            return pieces
        self._open[level].append(pieces)
        self._counts[level] += 1
        return None

    def close(self, top_up: bool) -> Iterator[list[Piece]]:
        """Flush open windows. With `top_up`, split the emptiest to fill the others, leaving at most one partial."""
        windows = [
            pieces for level in sorted(self._open) for pieces in self._open[level]
        ]
        while windows:
            pieces = windows.pop()
            gap = self._window - sum(len(piece.ids) for piece in pieces)
            while top_up and gap and windows:
                head, remainder = windows[0].pop().cut(gap)
                pieces.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    del windows[0]
            yield pieces


def fill_windows(
    documents: Iterable[Piece], window: int, top_up: bool
) -> Iterator[list[Piece]]:
    """Pack one stream of documents. Oversized documents are first split into full windows and a remainder."""
    packer = SumOfSquaresPacker(window)
    for piece in documents:
        while len(piece.ids) > window:
            head, piece = piece.cut(window)
            yield [head]
        # Copy the ids: a view would keep its whole batch in memory for as long as the window is open.
        if full_window := packer.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
    yield from packer.close(top_up)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    window: int = 4096,
    lane_documents: int = 4096,
    top_up: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens and return one row per document piece.

    Each row has the `doc_id`, the piece's offset in the document (`start`), its `length`, the document's token count
    (`doc_tokens`), its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32. Every
    document ends with `eos_id`, so null or empty text yields only that token. Rows are not deduplicated. Sequence ids
    are unique but not consecutive. With `top_up`, at most one sequence per lane is partial; without it, only
    documents longer than a window are split.
    """
    num_lanes = max(1, math.ceil(docs.count() / lane_documents))
    id_type = vocabulary.id_type

    def iter_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for batch in batches:
            data, offsets = flat_bytes(batch["ids"])
            for lane, doc_id, start, end in zip(
                batch["lane"].tolist(), batch["doc_id"].tolist(), offsets, offsets[1:]
            ):
                ids = data[start:end].view(id_type)
                yield lane, Piece(doc_id, 0, len(ids), ids)

    def iter_packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lane, group in groupby(iter_documents(batches), lambda pair: pair[0]):
            windows = fill_windows((piece for _, piece in group), window, top_up)
            for sequence_id, pieces in enumerate(windows, lane << SEQUENCE_BITS):
                offset = 0
                for piece in pieces:
                    yield piece.doc_id, piece.start, len(
                        piece.ids
                    ), piece.doc_tokens, sequence_id, offset, piece.ids
                    offset += len(piece.ids)

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_packed_rows(batches)
        column_names = [field.split()[0] for field in PIECES_SCHEMA.split(",")]
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            *int_columns, ids = zip(*batch_rows)
            ids = to_binary_array(
                np.concatenate(ids, dtype="<u4"),
                lengths_to_offsets([len(part) for part in ids]),
            )
            yield pa.record_batch(
                [*(pa.array(column, pa.int64()) for column in int_columns), ids],
                column_names,
            )

    doc_hash = xxhash64("doc_id", "text")
    tokenized = docs.select(
        pmod(doc_hash, lit(num_lanes)).cast("int").alias("lane"),
        doc_hash.alias("arrival"),
        col("doc_id").cast("long"),
        vocabulary.ids(col("text"), eos_id).alias("ids"),
    )
    partitioned = tokenized.repartitionById(
        min(num_lanes, task_count(docs.sparkSession)), "lane"
    )
    return partitioned.sortWithinPartitions("lane", "arrival").mapInArrow(
        pack_lanes, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into unpadded sequences: `sequence_id`, `length` and `ids`."""
    ordered_parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(ordered_parts, lit(b""), lambda acc, part: concat(acc, part))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids.alias("ids")
    )
