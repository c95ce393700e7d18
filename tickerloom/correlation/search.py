"""Find strongly correlated pairs with locality-sensitive hashing (LSH) instead of an all-pairs comparison.

1. Each series is sketched by the signs of random projections. The normalized Hamming distance between two
   sketches estimates the angle between the series divided by pi (Charikar 2002).
2. Each band, a random subset of the bits, hashes a sketch to a bucket. Full sketches are compared within
   buckets, and a close pair is emitted as a candidate by the first band in which it collides.
3. Candidates are verified with an exact correlation, so there are no false positives. A series is shuffled once
   per block in which it has candidates, regardless of their number.

A pair is correlated over the dates since the later of the two listings, and older history would dominate the
sketch. Sketches are therefore computed at several levels (`rung`), over progressively shorter trailing windows.
A series is native (`at_home`) to the one or two levels closest to its history length, and probes all shorter ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    get,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)

from tickerloom.correlation.packing import BLOCK_SIZE
from tickerloom.correlation.pearson import correlate_pairs, unpack_returns
from tickerloom.distributed.graphs import EDGE_COLUMNS, EDGE_SCHEMA
from tickerloom.distributed.groups import map_groups
from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.workspace import materialize

STRONG_CORRELATION_THRESHOLD = 0.8
SKETCH_BITS = 1024
# Pairs in a bucket are prefiltered on this many bits; only close pairs are compared on the full sketch.
SCREENING_BITS = 256
PAIR_BATCH_SIZE = 128
SEED = 20_240_301

# Window length ratio between successive levels. A series within the tolerance of a level is native to it alone.
LEVEL_RATIO = 0.8
LEVEL_TOLERANCE = 0.1

# Target number of native series per bucket. Oversized buckets are split before comparison.
BUCKET_SIZE = 512
BUCKET_SPLIT_SIZE = 2048

# Probability that a pair exactly at the threshold shares no bucket. Stronger pairs are missed far less often.
FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class _LshLevel:
    number: int
    first_date: int
    bands: np.ndarray


def find_strong_pairs(
    series: DataFrame,
    threshold: float = STRONG_CORRELATION_THRESHOLD,
    bucket_size: int = BUCKET_SIZE,
    share_size: int = BUCKET_SPLIT_SIZE,
) -> DataFrame:
    """Find pairs of packed market series with a correlation of at least `threshold`. A few may be missed."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    bit_mismatch_rate = math.acos(threshold) / math.pi

    fractional_level = log(1 - get("positions", 0) / col("length")) / math.log(
        LEVEL_RATIO
    )
    with_levels = series.filter(size("positions") > 1).withColumns(
        {
            "top_rung": floor(fractional_level + LEVEL_TOLERANCE),
            "bottom_rung": ceil(fractional_level - LEVEL_TOLERANCE),
        }
    )
    levels = _plan_lsh_levels(with_levels, bit_mismatch_rate, bucket_size)
    schema = "ticker string, block int, rung int, at_home boolean, sketch binary, codes array<bigint>"
    entries = materialize(
        with_levels.mapInArrow(partial(_compute_sketches, ladder=levels), schema)
    ).select(
        "ticker",
        "block",
        "rung",
        "at_home",
        "sketch",
        posexplode("codes").alias("band", "code"),
    )
    candidates = map_groups(
        _split_buckets(entries, share_size),
        ["rung", "band", "code", "host_share", "guest_share"],
        [],
        partial(
            _find_candidate_pairs,
            differing=bit_mismatch_rate,
            bands={level.number: level.bands for level in levels},
        ),
        "ticker_a string, block_a int, ticker_b string, block_b int",
    )
    pair_members = candidates.selectExpr(
        "least(block_a, block_b) AS row_block",
        "greatest(block_a, block_b) AS column_block",
        "stack(2, ticker_a, ticker_b, ticker_b, NULL) AS (ticker, partner)",
    )
    tile_keys = ["row_block", "column_block"]
    tile_partners = pair_members.groupBy("ticker", *tile_keys).agg(
        collect_set("partner").alias("partners")
    )
    return map_groups(
        series.join(tile_partners, "ticker"),
        tile_keys,
        [],
        partial(_verify_candidates, threshold=threshold),
        EDGE_SCHEMA,
    )


def _verify_candidates(series: pa.RecordBatch, threshold: float) -> Iterator[dict]:
    """Yield the candidate pairs whose exact correlation meets `threshold`. All `partners` must be in the batch."""
    returns = unpack_returns(series)
    tickers = series["ticker"]
    left_idx = pc.list_parent_indices(series["partners"]).to_numpy()
    right_idx = pc.index_in(series["partners"].flatten(), tickers).to_numpy()
    chunks = (
        slice(start, start + PAIR_BATCH_SIZE)
        for start in range(0, len(left_idx), PAIR_BATCH_SIZE)
    )
    correlations = np.concatenate(
        [
            correlate_pairs(returns[left_idx[chunk]], returns[right_idx[chunk]])
            for chunk in chunks
        ]
    )
    if (is_strong := correlations >= threshold).any():
        yield dict(
            zip(
                EDGE_COLUMNS,
                (
                    tickers.take(left_idx[is_strong]),
                    tickers.take(right_idx[is_strong]),
                    correlations[is_strong],
                ),
            )
        )


def _plan_lsh_levels(
    with_levels: DataFrame, differing: float, bucket_size: int
) -> list[_LshLevel]:
    """Plan the few dozen levels that have native series, shortest window first, sizing bands by series count."""
    native_levels = with_levels.select(
        "length", explode(sequence("top_rung", "bottom_rung")).alias("rung")
    )
    levels = []
    for number, length, count in sorted(
        native_levels.groupBy("rung", "length").count().collect(), reverse=True
    ):
        band_bits = max(0, math.ceil(math.log2(count / bucket_size)))
        num_bands = (
            math.ceil(
                math.log(FALSE_NEGATIVE_RATE)
                / math.log1p(-((1 - differing) ** band_bits))
            )
            if band_bits
            else 1
        )
        permutations = (
            np.random.default_rng([SEED, number])
            .random((num_bands, SKETCH_BITS))
            .argsort(axis=1)
        )
        levels.append(
            _LshLevel(
                number,
                length - math.ceil(length * LEVEL_RATIO**number),
                permutations[:, :band_bits],
            )
        )
    return levels


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], ladder: Sequence[_LshLevel]
) -> Iterator[pa.RecordBatch]:
    for series in (
        batch.slice(offset, BLOCK_SIZE)
        for batch in batches
        for offset in range(0, len(batch), BLOCK_SIZE)
    ):
        returns = unpack_returns(series).values.astype(np.float32)
        hyperplanes = np.random.default_rng(SEED).standard_normal(
            (returns.shape[1], SKETCH_BITS), np.float32
        )
        projections = np.zeros((len(series), SKETCH_BITS), np.float32)
        window_start = returns.shape[1]
        for level in ladder:
            new_dates = slice(level.first_date, window_start)
            window_start = level.first_date
            projections += returns[:, new_dates] @ hyperplanes[new_dates]
            window = returns[:, window_start:]
            active_idx = np.flatnonzero(
                (series["top_rung"].to_numpy() <= level.number) & window.any(axis=1)
            )
            bits = (
                projections
                > np.outer(window.mean(axis=1), hyperplanes[window_start:].sum(axis=0))
            )[active_idx]
            bucket_ids = _compute_bucket_ids(bits, level.bands)
            yield pa.record_batch(
                {
                    "ticker": series["ticker"].take(active_idx),
                    "block": series["block"].take(active_idx),
                    "rung": np.full(len(active_idx), level.number, dtype=np.int32),
                    "at_home": series["bottom_rung"].to_numpy()[active_idx]
                    >= level.number,
                    "sketch": pa.array(
                        map(bytes, np.packbits(bits, axis=1)), pa.binary()
                    ),
                    "codes": pa.array(list(bucket_ids), pa.list_(pa.int64())),
                }
            )


def _split_buckets(entries: DataFrame, share_size: int) -> DataFrame:
    """Split each bucket into groups of bounded size, so that every build-probe pair occurs in one group.

    All series in a bucket are on the probe side (`guest_share`). Native series are also on the build side (`host_share`).
    """
    bucket_keys = ["rung", "band", "code"]
    split_counts = entries.groupBy(*bucket_keys).agg(
        ceil(count_if("at_home") / share_size).alias("host_shares"),
        ceil(F.count("*") / share_size).alias("guest_shares"),
    )
    is_build = col("is_host")
    split_id = pmod(
        F.hash("ticker"),
        when(is_build, col("host_shares")).otherwise(col("guest_shares")),
    )
    num_replicas = when(is_build, col("guest_shares")).otherwise(col("host_shares"))
    return (
        entries.join(
            broadcast_if_small(split_counts.filter("host_shares > 0")), bucket_keys
        )
        .withColumn("is_host", explode(array_distinct(array(lit(False), "at_home"))))
        .withColumn("other", explode(sequence(lit(0), num_replicas - 1)))
        .withColumn("host_share", when(is_build, split_id).otherwise(col("other")))
        .withColumn("guest_share", when(is_build, col("other")).otherwise(split_id))
        .drop("at_home", "other", "host_shares", "guest_shares")
    )


def _find_candidate_pairs(
    group: pa.RecordBatch, differing: float, bands: dict[int, np.ndarray]
) -> dict:
    """Return build-probe pairs with similar sketches, excluding those that collide in an earlier band of the level."""

    def within_hamming_threshold(distance: np.ndarray, num_bits: int) -> np.ndarray:
        return distance <= num_bits * differing + 4 * math.sqrt(
            num_bits * differing * (1 - differing)
        )

    is_build = group["is_host"].to_numpy(zero_copy_only=False)
    build_idx = np.flatnonzero(is_build)
    probe_idx = np.flatnonzero(~is_build)
    words = np.frombuffer(
        b"".join(group["sketch"].to_numpy(False)), dtype=np.uint64
    ).reshape(len(group), -1)
    distance = np.zeros((len(build_idx), len(probe_idx)), np.uint16)
    for word in words.T[: SCREENING_BITS // 64]:
        distance += np.bitwise_count(word[build_idx, None] ^ word[probe_idx])
    build_matches, probe_matches = np.nonzero(
        within_hamming_threshold(distance, SCREENING_BITS)
    )

    ticker_rank = pc.rank(group["ticker"], tiebreaker="dense").to_numpy()
    left = build_idx[build_matches]
    right = probe_idx[probe_matches]
    a, b = np.where(
        ticker_rank[left] < ticker_rank[right], [left, right], [right, left]
    )[:, ticker_rank[left] != ticker_rank[right]]
    is_similar = within_hamming_threshold(
        sum(np.bitwise_count(word[a] ^ word[b]).astype(int) for word in words.T),
        SKETCH_BITS,
    )
    a, b = a[is_similar], b[is_similar]
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    for bucket_ids in _compute_bucket_ids(
        bits, bands[group["rung"][0].as_py()][: group["band"][0].as_py()]
    ).T:
        no_collision = bucket_ids[a] != bucket_ids[b]
        a, b = a[no_collision], b[no_collision]
    sides = {
        "a": group.select(["ticker", "block"]).take(a),
        "b": group.select(["ticker", "block"]).take(b),
    }
    return {
        f"{column}_{side}": rows[column]
        for side, rows in sides.items()
        for column in rows.column_names
    }


def _compute_bucket_ids(bits: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return the bucket ID of each sketch in each band."""
    return bits[:, bands] @ (1 << np.arange(bands.shape[1]))
