"""Word splitting and shingling, with vectorized hashes for search and unhashed values for exact comparison."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack_eight_grams,
    flat_bytes,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")
CODE_BYTES = 8

# Lookup tables of the bytes that count as part of a word. Non-ASCII bytes always do.
NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
LETTERS = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])

NON_ASCII_SEPARATOR = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
# Scripts written without spaces between words.
UNSPACED_SCRIPT_CHAR = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Masks that keep the first 0 to 8 bytes of an eight-gram.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def normalize_separators(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII characters other than letters, marks and digits (e.g. curly quotes, em dashes) with spaces."""
    return pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR, " ")


def split_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Pad each character of an unspaced script with spaces so that it becomes a separate word."""
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_CHAR, r" \0 ")


def normalize_words(
    texts: pa.Array, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and leave exactly one space before, between and after words. Return bytes and offsets."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    translated = np.where(word_bytes, np.arange(256), SPACE).astype(np.uint8).take(data)
    padded = np.insert(translated, np.repeat(offsets, 2)[1:-1], SPACE)
    offsets = offsets + 2 * np.arange(len(offsets))
    is_extra_space = padded == SPACE
    is_extra_space[1:] &= padded[:-1] == SPACE
    is_extra_space[offsets[:-1]] = False
    return padded[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and hash each lowercased word to `CODE_BYTES` ASCII bytes. Return bytes and offsets."""
    hashes, offsets = _word_hashes(*normalize_words(texts, NOT_WHITE_SPACE))
    return hashes.view(np.uint8) & 0x7F, offsets * CODE_BYTES


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in `text`, split the same way as in `word_codes`."""
    boundaries = np.flatnonzero(
        np.diff(
            NOT_WHITE_SPACE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    return boundaries[::2], boundaries[1::2]


def minhash_permutations(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers that permute 32-bit shingle hashes. The minimum under each is a MinHash value."""
    return np.random.default_rng(seed).integers(
        1 << 32, size=count, dtype=np.uint32
    ) | np.uint32(1)


@dataclass(frozen=True)
class Shingles:
    """Shingles of `size` consecutive lowercased words. A shorter text yields one shingle, or none if it has no words."""

    size: int
    word_bytes: np.ndarray

    def exact(self, texts: pa.Array) -> list[set[tuple[bytes, ...]]]:
        """Return the set of unhashed shingles for each text."""
        data, offsets = normalize_words(texts, self.word_bytes)
        word_lists = (
            data[start:end].tobytes().split()
            for start, end in zip(offsets, offsets[1:])
        )
        return [
            set(zip(*(words[shift:] for shift in range(min(self.size, len(words))))))
            for words in word_lists
        ]

    def hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit hash of every shingle in text order, and the per-text offsets."""
        word_hashes, offsets = _word_hashes(*normalize_words(texts, self.word_bytes))
        lengths = np.diff(offsets)
        # Zero-pad after each text so that shingles do not cross text boundaries.
        starts = offsets[:-1] + self.size * np.arange(len(lengths))
        padded = np.zeros(len(word_hashes) + self.size * (len(lengths) + 1), np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        hashes = np.zeros(len(padded) - self.size, np.uint64)
        for shift in range(self.size):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        counts = np.maximum(lengths - self.size + 1, lengths > 0)
        return (hashes[concat_ranges(starts, counts)] >> np.uint64(32)).astype(
            np.uint32
        ), lengths_to_offsets(counts)


def _word_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word from `normalize_words` by summing its length and the hashes of its 8-byte blocks."""
    spaces = np.flatnonzero(data == SPACE)
    lengths = np.diff(spaces) - 1
    starts = spaces[:-1][lengths > 0] + 1
    lengths = lengths[lengths > 0]
    eight_grams = pack_eight_grams(data)
    hashes = mix64(
        eight_grams[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    blocks = (
        eight_grams[starts[word_idx] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes, np.searchsorted(starts, offsets)
