"""A linear classifier over character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Features are binary indicators of n-gram presence in the lowercased text, so a few words carry the same weight
regardless of text length. N-grams are hashed into a fixed range, and word separators collapse to a single space.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    try_divide,
    xxhash64,
)

from tickerloom.distributed.joins import lookup_join
from tickerloom.llm.arrays import (
    GOLDEN_RATIO_32,
    to_binary_array,
    chunks,
    flat_bytes,
    split_batches_by_bytes,
    find_run_offsets,
)
from tickerloom.llm.logistic import SparseBlock, feature_sums, fit_logistic, logistic
from tickerloom.llm.words import (
    LETTERS_AND_DIGITS,
    normalize_words,
    normalize_separators,
)
from tickerloom.workspace import materialize

NGRAM_LENGTHS = (4, 5, 6)
HASH_BITS = 22
NO_NGRAM = 0

# G-test critical value: an n-gram is selected if its association with the label is significant at p < 0.001.
MIN_EVIDENCE = 10.8
# Always select this many top-ranked n-grams, in case there are too few labels to reach significance.
MIN_FEATURES = 16
# Training processes examples in blocks of about this size to keep temporary arrays small.
BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: n-gram hashes, their weights scaled by log-count ratios, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null or empty text is scored on the intercept alone."""

        @arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            margins = [
                feature_sums(self.weights, *block)
                for block in _iter_feature_blocks(texts, self.grams)
            ]
            return pa.array(logistic(np.concatenate(margins) + self.intercept))

        return toxicity_score(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, penalty: float = 0.3
) -> ToxicityModel:
    """Train on the documents that have a matching (`doc_id`, `toxic`) row in `labels`.

    Every significant n-gram becomes a feature. G-statistics and log-count ratios are computed over all labeled
    documents. The logistic regression is fitted on at most `sample_rows` of them, sampled by `doc_id` hash.
    Null labels are ignored, and conflicting labels for an id resolve to toxic. With no labels, every text
    scores 1/3.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = materialize(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    examples = lookup_join(docs.select("doc_id", "text"), labels, "doc_id", "doc_id")
    ngrams, ratios = _select_informative_ngrams(examples.select("text", "toxic"))

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [to_binary_array(*block) for block in _iter_feature_blocks(texts, ngrams)]
        )

    sample_key = xxhash64("doc_id")
    sampled_labels = broadcast(labels.orderBy(sample_key).limit(sample_rows))
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(sample_key, "toxic", extract_features("text"))
    )
    sample = (
        sample.toDF("draw", "toxic", "features")
        .orderBy("draw", "features")
        .limit(sample_rows)
        .toArrow()
    )
    dtype = _feature_dtype(ngrams)
    buffers = (
        flat_bytes(chunk)
        for batch in sample["features"].chunks
        for chunk in chunks(batch, BLOCK_BYTES)
    )
    blocks = [
        (data.view(dtype), offsets // dtype.itemsize) for data, offsets in buffers
    ]
    weights, intercept = fit_logistic(
        blocks, ratios, sample["toxic"].to_numpy(), penalty
    )
    return ToxicityModel(ngrams, weights * ratios, intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only documents with a toxicity score below `threshold`."""
    return docs.filter(model.score(col("text")) < threshold)


def _select_informative_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams associated with the label and their toxic-to-clean log-count ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << HASH_BITS, np.int32)
        for batch in split_batches_by_bytes(batches, "text"):
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            hashes, offsets = _hash_ngrams(batch["text"])
            key_dtype = np.min_scalar_type(len(batch) * len(counts))
            key_prefixes = (2 * np.arange(len(batch)) + toxic).astype(
                key_dtype
            ) << HASH_BITS
            keys = np.sort((np.repeat(key_prefixes, np.diff(offsets)) | hashes).ravel())
            np.add.at(
                counts,
                keys[find_run_offsets(keys)[:-1]] & (len(counts) - 1),
                np.int32(1),
            )
        clean, toxic = counts.reshape(2, -1)
        ngrams = np.flatnonzero(clean | toxic)
        yield pa.record_batch(
            {"gram": ngrams, "clean": clean[ngrams], "toxic": toxic[ngrams]}
        )

    counts = examples.mapInArrow(
        count_doc_frequencies, "gram long, clean int, toxic int"
    )
    counts = materialize(
        counts.groupBy("gram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    # Every text emits NO_NGRAM at positions too close to its end, so that row holds the document count per class.
    _, n_clean, n_toxic = next(
        iter(counts.filter(col("gram") == NO_NGRAM).collect()), (NO_NGRAM, 0, 0)
    )
    present = col("clean"), col("toxic")
    absent = n_clean - present[0], n_toxic - present[1]
    g_stat = 2 * (
        _log_likelihood(*present)
        + _log_likelihood(*absent)
        - _log_likelihood(lit(n_clean), lit(n_toxic))
    )
    ratio = log((present[1] + 1) / (n_toxic + 2)) - log(
        (present[0] + 1) / (n_clean + 2)
    )
    candidates = counts.select(
        "gram", ratio.alias("ratio"), g_stat.alias("evidence")
    ).filter("evidence > 1e-6")
    is_significant = col("evidence") >= MIN_EVIDENCE
    fallback = (
        candidates.orderBy(desc("evidence"), "gram")
        .limit(MIN_FEATURES)
        .filter(~is_significant)
    )
    # The size of the hash space caps the number of rows collected to the driver.
    selected = (
        candidates.filter(is_significant)
        .union(fallback)
        .select("gram", "ratio")
        .toArrow()
        .sort_by("gram")
    )
    return selected["gram"].to_numpy(), selected["ratio"].to_numpy()


def _log_likelihood(count_a: Column, count_b: Column) -> Column:
    """Return the log-likelihood of two counts under their empirical proportions."""
    return sum(
        coalesce(count * log(try_divide(count, count_a + count_b)), lit(0.0))
        for count in (count_a, count_b)
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes (one row per n-gram length, one column per start character) and the per-text offsets."""
    data, offsets = normalize_words(normalize_separators(texts), LETTERS_AND_DIGITS)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    offsets = offsets - np.searchsorted(np.flatnonzero(data >> 6 == 0b10), offsets)
    hashes = []
    rolling_hash = np.zeros(len(code_points), np.uint32)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        shifted = code_points[length - 1 :]
        rolling_hash[: len(shifted)] += shifted
        rolling_hash *= GOLDEN_RATIO_32
        if length in NGRAM_LENGTHS:
            hashes.append(rolling_hash >> (32 - HASH_BITS))
            hashes[-1][
                np.maximum(offsets[1:, None] - np.arange(1, length), 0)
            ] = NO_NGRAM
    return np.stack(hashes), offsets


def _feature_dtype(ngrams: np.ndarray) -> np.dtype:
    """Return the smallest dtype that fits every feature index plus a sentinel."""
    return np.min_scalar_type(len(ngrams))


def _iter_feature_blocks(texts: pa.Array, ngrams: np.ndarray) -> Iterator[SparseBlock]:
    """Yield a sparse block per chunk of texts: each text's feature indices into `ngrams`, and the per-text offsets."""
    feature_lookup = np.zeros(1 << HASH_BITS, _feature_dtype(ngrams))
    feature_lookup[ngrams] = np.arange(1, len(ngrams) + 1)
    feature_bits = len(ngrams).bit_length()
    for chunk in chunks(texts):
        hashes, offsets = _hash_ngrams(chunk)
        # Pack each (text, feature) pair into one key. 32-bit keys sort twice as fast and are almost always enough.
        key_dtype = np.promote_types(
            np.min_scalar_type(len(chunk) << feature_bits), np.uint32
        )
        key_prefixes = np.arange(len(chunk) + 1, dtype=key_dtype) << feature_bits
        feature_ids = feature_lookup.take(hashes)
        keys = (np.repeat(key_prefixes[:-1], np.diff(offsets)) | feature_ids).ravel()
        matches = np.sort(keys.take(np.flatnonzero(feature_ids != 0)))
        matches = matches[find_run_offsets(matches)[:-1]]
        yield ((matches & (1 << feature_bits) - 1) - 1).astype(
            feature_lookup.dtype
        ), np.searchsorted(matches, key_prefixes)
