"""Task-local steps of substring deduplication: splitting texts by anchor and sorting suffixes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickerloom.llm.arrays import (
    GOLDEN_RATIO_32,
    lengths_to_offsets,
    pack_eight_grams,
    find_run_offsets,
    mix64,
)

# At this bit width, two bucket pointers and a position pack into a single int64 sort key.
POSITION_BITS = 21
MAX_SORT_BYTES = 1 << POSITION_BITS
FIRST_GRAM = 5


class Segments(NamedTuple):
    """Runs of windows that share an anchor. `lead` is the anchor's offset; `settled` counts bytes known to repeat."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray
    settled: np.ndarray


def split_by_anchor(
    data: np.ndarray, bounds: np.ndarray, length: int, step: int = 1
) -> Segments:
    """Partition each text's `length`-byte windows into segments, so that every window belongs to exactly one.

    A window's anchor is its minimizer: the q-gram with the smallest hash, leftmost on ties. It depends only on the
    window's bytes, so identical windows get the same bucket and the same anchor offset. For symbols that are `step`
    bytes wide (at most eight), windows and q-grams are aligned to symbol boundaries.
    """
    if len(data) < length:
        return Segments(*np.zeros((len(Segments._fields), 0), np.int64))
    gram_size = 2 ** ((length // 4).bit_length() - 1)
    grams = pack_eight_grams(data)
    hashes = _gram_hashes(grams[::step], gram_size, step)
    minimizers = _sliding_minima(hashes, (length - gram_size) // step + 1)[
        : (len(data) - length) // step + 1
    ]

    last_window = bounds[1:] - length
    has_window = last_window >= bounds[:-1]
    splits = np.union1d(
        find_run_offsets(minimizers) * step,
        np.concatenate([bounds[:-1][has_window], last_window[has_window] + step]),
    )
    text_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] <= last_window[text_idx]
    text_idx = text_idx[in_bounds]
    start = splits[:-1][in_bounds]
    size = np.diff(splits)[in_bounds] + length - step
    anchor = minimizers[start // step].astype(np.uint32).astype(np.int64) * step
    bucket = np.zeros(len(start), np.uint64)
    for offset in range(0, gram_size, 8):
        bucket = mix64(bucket + grams[anchor + offset] + np.uint64(1))

    first_idx = np.flatnonzero(~_equal_to_previous(data, text_idx, start, size, bucket))
    last_idx = np.append(first_idx, len(start))[1:] - 1
    repeated_size = np.where(
        last_idx > first_idx, start[last_idx] + size[last_idx] - start[first_idx], 0
    )
    fields = (
        text_idx,
        start - bounds[text_idx],
        size,
        anchor - start,
        bucket.view(np.int64),
    )
    return Segments(*(field[first_idx] for field in fields), repeated_size)


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of windows that occur more than once in the symbol sequences, in suffix order.

    Uses the bucket-pointer refinement of Schuermann and Stoye (2007), stopped at a depth of `length`. Suffixes are
    initially bucketed by their first q-gram, and each points to the last slot of its bucket in the suffix array.
    A bucket is refined by sorting it on the pointers of the suffixes that start the current sort depth further on.
    The previous pass updated those pointers, so each pass doubles the depth. For symbols wider than a byte, the
    initial buckets use the rank of the first symbol.
    """
    if len(data) > MAX_SORT_BYTES:
        raise ValueError(f"Cannot sort more than {MAX_SORT_BYTES} suffixes at once")
    suffix_lengths = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    ).astype(np.int32)
    if data.itemsize == 1:
        suffixes = np.flatnonzero(suffix_lengths >= FIRST_GRAM)
        depth = FIRST_GRAM
        keys = (
            pack_eight_grams(data)[suffixes].byteswap()
            >> np.uint64(64 - 8 * FIRST_GRAM)
        ).view(np.int64)
    else:
        suffixes, depth = np.arange(len(data)), 1
        _, keys = np.unique(data, return_inverse=True)
    slots = np.arange(len(suffixes), dtype=np.int32)
    pointers = np.empty(len(data), np.int32)
    while True:
        keys = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = keys & (MAX_SORT_BYTES - 1)
        bucket_bounds = find_run_offsets(keys >> POSITION_BITS)
        sizes = np.diff(bucket_bounds)
        pointers[suffixes] = current_pointers = np.repeat(
            slots[bucket_bounds[1:] - 1], sizes
        )
        offset = min(depth, length - depth)
        depth += offset
        tied = np.flatnonzero(
            np.repeat(sizes > 1, sizes) & (suffix_lengths[suffixes] >= depth)
        )
        suffixes, slots = suffixes[tied], slots[tied]
        if not offset or not len(tied):
            return suffixes
        keys = (
            current_pointers[tied].astype(np.int64) << POSITION_BITS
            | pointers[suffixes + offset]
        )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def _gram_hashes(grams: np.ndarray, gram_size: int, step: int) -> np.ndarray:
    hashes = (
        grams.astype(np.uint32) * GOLDEN_RATIO_32
        + (grams >> np.uint64(32)).astype(np.uint32)
    ) * GOLDEN_RATIO_32
    covered = 8
    while covered < gram_size:
        offset = covered // step
        hashes = ((hashes ^ hashes >> 15)[:-offset] + hashes[offset:]) * GOLDEN_RATIO_32
        covered = 2 * covered
    return hashes


def _sliding_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum over `width` hashes, packed as hash (high 32 bits) and position (low 32 bits)."""
    minima = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima


def _equal_to_previous(
    data: np.ndarray,
    text_idx: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    bucket: np.ndarray,
) -> np.ndarray:
    """Flag segments identical to the previous segment. Periodic text such as `ababab...` has one per period."""
    is_equal = np.append(
        False, (np.diff(text_idx) == 0) & (np.diff(size) == 0) & (np.diff(bucket) == 0)
    )[: len(start)]
    for first, end in pairwise(find_run_offsets(is_equal)):
        if is_equal[first]:
            begin = start[first]
            period = start[first] - start[first - 1]
            offsets = start[first:end] - start[first]
            stop = start[end - 1] + size[first]
            cumulative_mismatches = lengths_to_offsets(
                data[begin:stop] != data[begin - period : stop - period]
            )
            is_equal[first:end] = (
                cumulative_mismatches[offsets]
                == cumulative_mismatches[offsets + size[first]]
            )
    return is_equal
