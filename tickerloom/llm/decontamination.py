"""Detect benchmark items in documents using size-partitioned MinHash containment search (Zhu et al., 2016).

A short item and a long document have near-zero Jaccard similarity even if the document contains the item. Items are
therefore partitioned by distinct shingle count, and for each partition a document is scanned in sliding windows of
twice the partition's maximum item size. Within a partition, the containment threshold implies a minimum similarity to
some window, which determines how many MinHash values are needed to reach the target recall. An item that shares a
value with a window becomes a candidate and is verified against the exact shingles of the whole document.

Each document is sketched once, regardless of the number of items. A size-bounded Bloom filter drops nearly all values
that belong to no item. The rest are joined with the item values, and only candidate texts are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tickerloom.distributed.joins import lookup_join, filter_by_keys
from tickerloom.llm.arrays import (
    lengths_to_offsets,
    chunks,
    offsets_to_run_ids,
    concat_ranges,
)
from tickerloom.llm.documents import document_key, row_as_struct
from tickerloom.llm.words import (
    LETTERS_AND_DIGITS,
    Shingles,
    minhash_permutations,
    normalize_separators,
    split_unspaced_scripts,
)
from tickerloom.workspace import materialize, materialize_with_metrics

MIN_STRIDE = 4
SEARCH_CHUNK_BYTES = 1 << 20
FILTER_BITS_PER_VALUE = 1024
# Maximum number of items verified against a document at a time.
ITEMS_PER_CHECK = 1024


@dataclass(frozen=True)
class ContainmentSearch:
    """Match criteria and tuning parameters for the containment search.

    A document matches an item if it contains at least a `threshold` fraction of the item's distinct
    `shingle_words`-word shingles; a shorter item is a single shingle. Case, whitespace and punctuation are ignored,
    and in scripts without spaces each character is a word. `filter_bits` caps the filter size and must be a power of
    two, at least 64. A smaller filter only lets more false positives into the join.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    filter_bits: int = 1 << 28
    seed: int = 1

    def values_needed(self, min_shingles: int, stride: int) -> int:
        """Return the MinHash signature length needed to find an item of size `min_shingles` in a two-stride window."""
        min_overlap = self.threshold * min_shingles
        return math.ceil(
            math.log(1 - self.target_recall)
            / math.log(1 - min_overlap / (2 * stride + min_shingles - min_overlap))
        )


class _SizePartition(NamedTuple):
    """A partition of items with between `fewest` and `stride` shingles, each `words` words long.

    For single-shingle items, each document shingle is its own window, so one MinHash value gives full recall.
    """

    words: int
    stride: int
    fewest: int

    def multipliers(self, search: ContainmentSearch) -> np.ndarray:
        num_permutations = (
            search.values_needed(self.fewest, self.stride) if self.stride > 1 else 1
        )
        return minhash_permutations(
            num_permutations,
            search.seed + self.stride * search.shingle_words + self.words,
        )

    def window_values(
        self, hashes: np.ndarray, offsets: np.ndarray, search: ContainmentSearch
    ) -> Iterator[tuple]:
        """Yield (multiplier, text index per window, MinHash value per window) for each permutation."""
        if self.stride == 1:
            yield from (
                (multiplier, offsets_to_run_ids(offsets), hashes * multiplier)
                for multiplier in self.multipliers(search)
            )
            return
        lengths = np.diff(offsets)
        stride_counts = np.where(
            lengths >= max(1, int(search.threshold * self.fewest)),
            lengths // self.stride + 2,
            0,
        )
        text_indices = offsets_to_run_ids(lengths_to_offsets(stride_counts))
        # Pad each text's trailing strides with its last shingle.
        starts = offsets[text_indices] + self.stride * concat_ranges(
            np.zeros_like(stride_counts), stride_counts
        )
        stride_hashes = hashes[
            np.minimum(
                starts + np.arange(self.stride)[:, None], offsets[text_indices + 1] - 1
            )
        ]
        window_indices = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        for multiplier in self.multipliers(search):
            stride_minhashes = (stride_hashes * multiplier).min(axis=0)
            yield multiplier, text_indices[window_indices], np.minimum(
                stride_minhashes[1:], stride_minhashes[:-1]
            )[window_indices]


def detect_contamination(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return one row per document: `doc_id`, `contaminated`, sorted matching `item_ids` and maximum `containment`.

    `items` has `item_id` and `text`. Every item with at least one word is searched for, so exclude generic ones such
    as "Yes". Null and empty documents are uncontaminated, with a containment of 0. Duplicate documents each get a
    row, and a duplicate item is listed once.
    """
    matches = _find_matches(docs, items, search).groupBy("key")
    matches = matches.agg(
        sort_array(collect_set("item_id")).alias("ids"),
        F.max("containment").alias("best"),
    )
    return (
        docs.select(document_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("ids", array()).alias("item_ids"),
            coalesce("best", lit(0.0)).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return the documents that `detect_contamination` does not flag."""
    contaminated_keys = materialize(
        _find_matches(docs, items, search)
        .select("key", lit(True).alias("contaminated"))
        .distinct()
    )
    flagged_docs = lookup_join(
        docs.select(row_as_struct(docs), document_key().alias("key")),
        contaminated_keys,
        "key",
        "key",
        "left",
    )
    return flagged_docs.filter("contaminated IS NULL").select("row.*")


def _find_matches(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return the `key`, `item_id` and `containment` of each document-item pair that meets the threshold."""

    @arrow_udf("array<double>")
    def score_candidates(texts: pa.Array, candidate_items: pa.Array) -> pa.Array:
        scores = []
        item_texts = _normalize_separators(candidate_items.flatten())
        for text, (start, end) in zip(
            _normalize_separators(texts),
            pairwise(lengths_to_offsets(candidate_items.value_lengths().to_numpy())),
        ):
            scores.append(
                list(
                    _compute_containments(
                        pa.array([text]), item_texts[start:end], search
                    )
                )
            )
        return pa.array(scores, pa.list_(pa.float64()))

    texts = docs.select(document_key().alias("key"), "text")
    items = materialize(_with_shingle_stats(items, search))
    candidate_pairs = materialize(_find_candidates(texts, items, search))
    item_batches = candidate_pairs.join(items, "item").groupBy(
        "key", expr(f"item div {ITEMS_PER_CHECK}")
    )
    item_batches = item_batches.agg(
        collect_list(struct("item_id", "text")).alias("asked")
    )
    candidate_docs = (
        filter_by_keys(texts, candidate_pairs.select("key"))
        .dropDuplicates(["key"])
        .join(item_batches, "key")
    )
    item_scores = arrays_zip("asked.item_id", score_candidates("text", "asked.text"))
    scored_pairs = candidate_docs.select(
        "key", inline(item_scores).alias("item_id", "containment")
    )
    return scored_pairs.filter(col("containment") >= search.threshold)


def _with_shingle_stats(items: DataFrame, search: ContainmentSearch) -> DataFrame:
    """Add a surrogate key (`item`), distinct shingle count (`shingles`), shingle size (`words`) and `stride`.

    Items with no words are dropped.
    """

    @arrow_udf("words long, shingles long, stride long")
    def compute_stats(texts: pa.Array) -> pa.Array:
        stats = []
        for shingles in _make_shingles(search.shingle_words).exact(
            _normalize_separators(texts)
        ):
            stride = (
                max(MIN_STRIDE, 1 << (len(shingles) - 1).bit_length())
                if len(shingles) > 1
                else 1
            )
            stats.append(
                {
                    "words": len(min(shingles, default=())),
                    "shingles": len(shingles),
                    "stride": stride,
                }
            )
        return pa.array(stats)

    items_with_stats = items.select(
        "item_id", "text", inline(array(compute_stats("text")))
    ).filter("shingles > 0")
    return items_with_stats.withColumn("item", monotonically_increasing_id())


def _find_candidates(
    texts: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Return the (`key`, `item`) pairs where a document window and an item share a MinHash value."""
    # Safe to collect: there is one size partition per power of two and per word count up to the shingle size.
    partitions = [
        _SizePartition(*row)
        for row in items.groupBy("words", "stride").min("shingles").collect()
    ]
    item_minhashes, metrics = materialize_with_metrics(
        _compute_item_minhashes(items, partitions, search)
    )
    num_bits = min(
        search.filter_bits,
        64 << (FILTER_BITS_PER_VALUE * metrics["rows"] // 64).bit_length(),
    )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bit_filter(item_minhashes, num_bits)
    )

    @arrow_udf("array<long>")
    def sketch_documents(documents: pa.Array) -> pa.Array:
        chunk_minhashes = (
            _compute_filtered_minhashes(
                chunk, partitions, broadcast_filter.value, search
            )
            for chunk in chunks(documents, SEARCH_CHUNK_BYTES)
        )
        return pa.concat_arrays(list(chunk_minhashes))

    doc_minhashes = materialize(
        texts.select(
            "key", explode_outer(sketch_documents("text")).alias("value")
        ).dropna(subset="value")
    )
    return (
        lookup_join(
            doc_minhashes, item_minhashes, "value", "key", at_most=metrics["rows"]
        )
        .select("key", "item")
        .distinct()
    )


def _compute_item_minhashes(
    items: DataFrame, partitions: Sequence[_SizePartition], search: ContainmentSearch
) -> DataFrame:
    multipliers_by_partition = {
        partition[:2]: partition.multipliers(search) for partition in partitions
    }

    @arrow_udf("array<long>")
    def sketch_items(
        texts: pa.Array, shingle_sizes: pa.Array, strides: pa.Array
    ) -> pa.Array:
        signatures = []
        for text, shingle_size, stride in zip(
            _normalize_separators(texts), shingle_sizes.to_pylist(), strides.to_pylist()
        ):
            multipliers, (hashes, _) = multipliers_by_partition[
                shingle_size, stride
            ], _make_shingles(shingle_size).hashed(pa.array([text]))
            signatures.append(
                _tag_minhashes(
                    multipliers, np.multiply.outer(multipliers, hashes).min(axis=1)
                )
            )
        return pa.array(signatures, pa.list_(pa.int64()))

    return items.select(
        "item", explode_outer(sketch_items("text", "words", "stride")).alias("value")
    )


def _tag_minhashes(multipliers: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    """Pack each MinHash value's multiplier into the upper 32 bits, so values only match within a permutation."""
    return multipliers.astype(np.int64) << 32 | minhashes


def _build_bit_filter(minhashes: DataFrame, num_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter as a byte array, indexed by the XOR of each value's 32-bit halves."""
    bit_indices = minhashes.selectExpr(
        f"(value ^ shiftrightunsigned(value, 32)) & {num_bits - 1} AS bit"
    )
    bitmap_words = (
        bit_indices.groupBy(expr("bit div 64"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap.view(np.uint8)


def _compute_filtered_minhashes(
    texts: pa.Array,
    partitions: Sequence[_SizePartition],
    bit_filter: np.ndarray,
    search: ContainmentSearch,
) -> pa.Array:
    """Return each text's distinct window MinHash values that pass the filter."""
    texts, hits = _normalize_separators(texts), [np.zeros((0, 2), np.int64)]
    hashes_by_size = {
        shingle_size: _make_shingles(shingle_size).hashed(texts)
        for shingle_size in {partition.words for partition in partitions}
    }
    for partition in partitions:
        for multiplier, text_indices, minhashes in partition.window_values(
            *hashes_by_size[partition.words], search
        ):
            bit_indices = (minhashes ^ multiplier) & (8 * len(bit_filter) - 1)
            hit_indices = np.flatnonzero(
                bit_filter.take(bit_indices >> 3) >> (bit_indices & 7) & 1
            )
            hits.append(
                np.stack(
                    [
                        text_indices[hit_indices],
                        _tag_minhashes(multiplier, minhashes[hit_indices]),
                    ],
                    axis=1,
                )
            )
    text_indices, tagged_minhashes = np.unique(np.concatenate(hits), axis=0).T
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), tagged_minhashes
    )


def _compute_containments(
    text: pa.Array, items: pa.Array, search: ContainmentSearch
) -> Iterator[float]:
    """Yield the fraction of each item's exact shingles that occur in a single text."""
    doc_shingles_by_size = {}
    for item_shingles in _make_shingles(search.shingle_words).exact(items):
        if (shingle_size := len(min(item_shingles))) not in doc_shingles_by_size:
            (doc_shingles_by_size[shingle_size],) = _make_shingles(shingle_size).exact(
                text
            )
        yield len(item_shingles & doc_shingles_by_size[shingle_size]) / len(
            item_shingles
        )


def _normalize_separators(texts: pa.Array) -> pa.Array:
    return split_unspaced_scripts(normalize_separators(texts))


def _make_shingles(shingle_size: int) -> Shingles:
    return Shingles(shingle_size, LETTERS_AND_DIGITS)
