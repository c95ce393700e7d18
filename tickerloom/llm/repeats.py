"""Exact deduplication of long substrings using a bucketed suffix array.

A window is the first `length` bytes of a suffix. Windows are partitioned into initial buckets by an anchor q-gram.
Adjacent windows usually share an anchor and are shuffled as one text segment, so there is one row per few hundred
suffixes, and bytes are shuffled only for buckets with multiple segments. Tasks sort those buckets by bucket-pointer
refinement; windows that still share a bucket at full depth are duplicates.

A bucket too large for one task, such as that of a passage in millions of documents, is split without losing matches.
Identical segments are detected by counting and deduplicated. The remaining segments are split into slices, which are
rebucketed by the longer substring common to all their windows, and finally into single windows if still oversized.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickerloom.distributed.joins import lookup_join
from tickerloom.llm.arrays import (
    flat_bytes,
    offsets_to_run_ids,
    split_batches_by_bytes,
    find_run_offsets,
)
from tickerloom.llm.documents import document_key, row_as_struct
from tickerloom.llm.suffix_buckets import (
    MAX_SORT_BYTES,
    split_by_anchor,
    merge_spans,
    find_repeated_windows,
)
from tickerloom.llm.words import CODE_BYTES, word_codes, word_offsets
from tickerloom.workspace import PersistFn, materialize, scratch_tables

VALID_LENGTHS = range(32, 10_001)
WINDOWS_PER_SLICE = (16, 1)
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Encodes a text column as a flat byte buffer for suffix sorting, plus each text's offsets in that buffer.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def cut_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    whole_characters: bool = False,
    bucket_bytes: int = MAX_SORT_BYTES // 4,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Returns each document's columns as the struct `row`, the maximal removed `spans` as byte offsets, and the
    `kept` bytes. All occurrences are removed, within or across documents, including overlapping ones; a match never
    crosses a document boundary. Duplicate rows match each other, and nothing is removed from null, empty or short
    texts. With `whole_characters`, partially removed characters are dropped entirely to keep the output valid UTF-8.
    Buckets that may exceed `bucket_bytes` are split, which never changes the result.

    With `words`, repeated sequences of that many words are also removed, regardless of byte length, case and
    whitespace. They are found with a second suffix array, built over fixed-width word hashes. The struct
    `verbatim` then holds the `spans` and `kept` bytes from byte-level matching alone.
    """
    if length not in VALID_LENGTHS:
        raise ValueError(
            f"length must be between {VALID_LENGTHS[0]} and {VALID_LENGTHS[-1]}, not {length}"
        )
    if words is not None and words * CODE_BYTES not in VALID_LENGTHS:
        raise ValueError(
            f"words must be between {VALID_LENGTHS[0] // CODE_BYTES} and {VALID_LENGTHS[-1] // CODE_BYTES}"
        )

    @arrow_udf(f"spans {SPANS_TYPE}, kept binary")
    def cut_spans(texts: pa.Array, spans: pa.Array, coded_spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist(), coded_spans.to_pylist())
        results = [
            _remove_spans(text.as_py(), raw or [], coded or [], whole_characters)
            for text, raw, coded in rows
        ]
        return pa.array(results, pa.struct({"spans": spans.type, "kept": pa.binary()}))

    key = document_key().alias("key")
    texts = docs.select(key, col("text").cast("binary").alias("bytes")).filter(
        F.length("bytes") >= length
    )
    df = docs.select(row_as_struct(docs), key)
    df = df.join(
        _find_repeated_spans(texts, flat_bytes, length, bucket_bytes), "key", "left"
    )
    text = coalesce("row.text", lit("")).cast("binary")

    def build_output_columns(coded_spans: Column) -> list[Column]:
        result = cut_spans(
            when(coalesce("spans", coded_spans).isNotNull(), text), "spans", coded_spans
        )
        return [
            result["spans"].alias("spans"),
            coalesce(result["kept"], text).alias("kept"),
        ]

    verbatim = build_output_columns(lit(None).cast(SPANS_TYPE))
    if words is None:
        return df.select("row", *verbatim)
    has_enough_words = col("text").rlike(rf"^(?:\s*+\S++){{{words}}}")
    texts = docs.filter(has_enough_words).select(key, col("text").alias("bytes"))
    word_spans = _find_repeated_spans(
        texts, word_codes, words * CODE_BYTES, bucket_bytes, CODE_BYTES
    )
    df = df.join(word_spans.toDF("key", "coded_spans"), "key", "left")
    return df.select(
        "row",
        *build_output_columns(col("coded_spans")),
        struct(*verbatim).alias("verbatim"),
    )


def deduplicate_substrings(
    docs: DataFrame, length: int = 400, words: int | None = None
) -> DataFrame:
    """Remove repeated substrings from each text with `cut_repeated_spans`, keeping valid UTF-8. No row is dropped."""
    deduplicated = cut_repeated_spans(docs, length, whole_characters=True, words=words)
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_spans(
    text: bytes | None,
    spans: list[dict],
    coded_spans: list[dict],
    whole_characters: bool,
) -> dict:
    """Remove the byte ranges in `spans` and the words whose codes are fully contained in `coded_spans`."""
    byte_ranges = [(span["start"], span["end"]) for span in spans]
    if coded_spans:
        word_starts, word_ends = word_offsets(text)
        for span in coded_spans:
            byte_ranges.append(
                (
                    word_starts[-(-span["start"] // CODE_BYTES)],
                    word_ends[span["end"] // CODE_BYTES - 1],
                )
            )
    if not byte_ranges:
        return {"spans": [], "kept": None}
    starts, ends = merge_spans(*np.array(byte_ranges).T)
    chunks = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    if whole_characters:
        chunks = [chunk.decode(errors="ignore").encode() for chunk in chunks]
    return {
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "kept": b"".join(chunks),
    }


def _find_repeated_spans(
    texts: DataFrame, encode: Encode, length: int, bucket_bytes: int, step: int = 1
) -> DataFrame:
    """Return the repeated, possibly overlapping `spans` per `key`. No task sorts a bucket larger than `bucket_bytes`.

    A window starts every `step` bytes, which is the width of an encoded symbol.
    """
    max_members = max(1, bucket_bytes // (2 * length))
    with scratch_tables(texts.sparkSession, "repeats") as persist:
        anchors = persist(_compute_anchored_segments(texts, encode, length, step))
        span_dfs = [
            anchors.filter("settled > 0").selectExpr(
                "key", "start", "start + settled AS end"
            )
        ]
        segments, sortable = (
            persist(
                _fetch_segment_bytes(
                    texts,
                    encode,
                    persist(
                        _group_positions_by_text(
                            _filter_shared_buckets(anchors, persist)
                        )
                    ),
                )
            ),
            [],
        )
        for windows_per_slice in WINDOWS_PER_SLICE:
            sortable.append(
                segments.filter(col("members") <= max_members).select(
                    "bucket", "key", "start", "bytes"
                )
            )
            oversized = segments.filter(col("members") > max_members)
            if oversized.count() == 0:
                break
            span_dfs.append(_find_duplicate_segments(oversized, persist))
            distinct = oversized.groupBy("bytes").agg(
                F.min(struct("key", "start", "lead")).alias("first")
            )
            slices = _slice_segments(
                persist(distinct.select("first.*", "bytes")),
                length,
                windows_per_slice,
                step,
            )
            if windows_per_slice == 1:
                span_dfs.append(_find_duplicate_segments(slices, persist))
            else:
                segments = persist(_filter_shared_buckets(slices, persist))
        span_dfs.append(_sort_buckets(reduce(DataFrame.union, sortable), length, step))
        spans = collect_set(struct("start", "end")).alias("spans")
        return materialize(
            persist(reduce(DataFrame.union, span_dfs).groupBy("key").agg(spans))
        )


def _schema_with_key(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema["key"], *StructType.fromDDL(columns_ddl)]).toNullable()


def _compute_anchored_segments(
    texts: DataFrame, encode: Encode, length: int, step: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            segments = split_by_anchor(*encode(batch["bytes"]), length, step)
            fields = {
                name: getattr(segments, name).astype(np.int32)
                for name in ("start", "size", "lead", "settled")
            }
            yield pa.record_batch(
                {
                    "key": batch["key"].take(segments.text),
                    "bucket": segments.bucket,
                    **fields,
                }
            )

    return texts.mapInArrow(
        split_texts,
        _schema_with_key(
            texts, "bucket long, start int, size int, lead int, settled int"
        ),
    )


def _filter_shared_buckets(segments: DataFrame, persist: PersistFn) -> DataFrame:
    """Drop segments in singleton buckets, and add each remaining bucket's segment count as `members`."""
    bucket_counts = persist(
        segments.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup_join(segments, bucket_counts, "bucket", "key")


def _group_positions_by_text(segments: DataFrame) -> DataFrame:
    """Collect segment positions into one row per text, so each text is joined only once."""
    position = struct("start", "size", "lead", "bucket", "members")
    return segments.groupBy("key").agg(
        sort_array(collect_set(position)).alias("places")
    )


def _fetch_segment_bytes(
    texts: DataFrame, encode: Encode, positions: DataFrame
) -> DataFrame:
    """Return the segments at the given positions, with their bytes extracted from the encoded texts."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes"):
            (data, bounds), segments = encode(batch["bytes"]), batch["places"].flatten()
            text_idx = batch["places"].value_parent_indices().to_numpy()
            starts, buffer = (
                bounds[text_idx] + segments.field("start").to_numpy(),
                data.tobytes(),
            )
            ends = starts + segments.field("size").to_numpy()
            chunks = pa.array(
                [
                    buffer[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            )
            fields = {
                name: segments.field(name)
                for name in ("bucket", "members", "start", "lead")
            }
            yield pa.record_batch(
                {"key": batch["key"].take(text_idx), **fields, "bytes": chunks}
            )

    schema = _schema_with_key(
        texts, "bucket long, members long, start int, lead int, bytes binary"
    )
    return texts.join(positions, "key").mapInArrow(extract_segments, schema)


def _find_duplicate_segments(segments: DataFrame, persist: PersistFn) -> DataFrame:
    """Return the spans of segments that are exact duplicates of another segment."""
    end = col("start") + F.length("bytes")
    spans = segments.select(
        "key", "start", end.alias("end"), unhex(sha2("bytes", 256)).alias("bucket")
    )
    return _filter_shared_buckets(spans, persist).select("key", "start", "end")


def _slice_segments(
    segments: DataFrame, length: int, windows_per_slice: int, step: int
) -> DataFrame:
    """Slice segments on a grid aligned to the anchor, so that identical windows fall into the same cell."""
    anchor_offset = col("lead")
    last_window = F.length("bytes") - length
    cell = col("cell")
    # Use fewer windows per cell for wide symbols, so that the windows still mostly overlap.
    width = step * min(
        windows_per_slice, max(length // 8, WINDOWS_PER_SLICE[0]) // step
    )
    cells = sequence(-pmod(-anchor_offset, lit(width)), last_window, lit(width))
    first = greatest(cell, lit(0))
    last = least(cell + width - step, last_window)
    common_bytes = substring(
        "bytes", cell + width - step + 1, lit(length - width + step)
    )
    return segments.withColumn("cell", explode(cells)).select(
        "key",
        xxhash64(common_bytes).alias("bucket"),
        (col("start") + first).alias("start"),
        (anchor_offset - first).alias("lead"),
        substring("bytes", first + 1, last - first + length).alias("bytes"),
    )


def _sort_buckets(segments: DataFrame, length: int, step: int) -> DataFrame:
    """Suffix-sort each bucket and return the spans covered by repeated windows in each segment."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            row_idx, start, end = _find_spans_in_buckets(batch, length, step)
            offset = batch["start"].to_numpy()[row_idx]
            start = (offset + start).astype(np.int32)
            end = (offset + end).astype(np.int32)
            yield pa.record_batch(
                {"key": batch["key"].take(row_idx), "start": start, "end": end}
            )

    partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        find_spans, _schema_with_key(segments, "start int, end int")
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in split_batches_by_bytes(batches, "bytes"):
        last_bucket_start = find_run_offsets(batch["bucket"].to_numpy())[-2]
        if (
            last_bucket_start
            or pending
            and pending[0]["bucket"][0] != batch["bucket"][0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_spans_in_buckets(
    batch: pa.RecordBatch, length: int, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each repeated span. Segments are deduplicated before sorting."""
    codes = batch["bytes"].dictionary_encode().indices.to_numpy()
    _, unique_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    bucket_ids = offsets_to_run_ids(find_run_offsets(batch["bucket"].to_numpy()))[
        unique_rows
    ]
    candidate_rows = unique_rows[np.bincount(bucket_ids)[bucket_ids] > 1]

    data, bounds = flat_bytes(batch["bytes"].take(candidate_rows))
    windows = step * find_repeated_windows(
        data.view(f"u{step}"), bounds // step, length // step
    )
    # Only consecutive windows are merged here, so a merged span never crosses a segment boundary.
    starts, ends = merge_spans(windows, windows + step)
    segment_idx = np.searchsorted(bounds, starts, "right") - 1
    sizes = np.diff(flat_bytes(batch["bytes"])[1])
    return (
        np.append(duplicate_rows, candidate_rows[segment_idx]),
        np.append(np.zeros_like(duplicate_rows), starts - bounds[segment_idx]),
        np.append(sizes[duplicate_rows], ends - step + length - bounds[segment_idx]),
    )
