"""Tokenize batches of texts into words and word shingles, represented as 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placebook.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    hash_combine,
    ragged_indices,
    mix64,
    lengths_to_offsets,
)

SHINGLE_WORDS = 5

# The whitespace characters recognized by `str.split`. The highest code point is U+3000.
_SPACES = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[space[0] for space in _SPACES]] = [len(space) for space in _SPACES]
_SPACE_CODES = [int.from_bytes(space) for space in _SPACES]
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A ragged array of word hashes, with one row per text."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class ShingleBags:
    """A ragged array of each text's distinct shingles in ascending order, with their weights."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[row_slice], self.weights[row_slice]

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def digests(self) -> np.ndarray:
        """Return a hash of each bag."""
        return np.add.reduceat(
            hash_combine(self.elements, self.weights), self.offsets[:-1]
        )


@dataclass(frozen=True)
class ShingleConfig:
    """Shingling settings: n-grams of `words` lowercased words, with count or binary weights.

    A text with fewer words yields a single shingle of all its words. Bags are therefore never
    empty, and all texts without words, including nulls, produce the same bag.
    """

    words: int = SHINGLE_WORDS
    counted: bool = False

    def bags(self, texts: pa.Array) -> ShingleBags:
        words = split_words(pc.utf8_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - self.words + 1, 1)
        offsets = lengths_to_offsets(shingle_counts)

        # Zero-pad each text so that a short text's shingle cannot include words from the next one.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], self.words), 0)
        shifts = lengths_to_offsets(word_counts + self.words)[:-1] - offsets[:-1]
        shingles = hash_ngrams(padded, self.words)[
            np.arange(offsets[-1]) + shifts.repeat(shingle_counts)
        ]
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()

        is_run_start = np.ones(len(shingles), bool)
        is_run_start[1:] = shingles[1:] != shingles[:-1]
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = (
            np.diff(run_starts, append=len(shingles))
            if self.counted
            else np.ones_like(run_starts)
        )
        return ShingleBags(
            shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to a whitespace character."""
    byte_kinds = _BYTE_KINDS.take(data)
    space_mask = byte_kinds == 1
    for width in (2, 3):
        lead_indices = np.flatnonzero(
            byte_kinds[: max(len(data) - width + 1, 0)] == width
        )
        byte_indices = lead_indices[:, None] + np.arange(width)
        codes = data[byte_indices] @ 256 ** np.arange(width)[::-1]
        space_mask[byte_indices[np.isin(codes, _SPACE_CODES)]] = True
    return space_mask


def find_word_ranges(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and stop in `data`, splitting on whitespace and text boundaries."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def split_words(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(texts)
    starts, stops = find_word_ranges(data, offsets)
    return Words(hash_ranges(data, starts, stops), np.searchsorted(starts, offsets))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    ngram_count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:ngram_count].copy()
    for offset in range(1, width):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + ngram_count]
    return mix64(ngrams)


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. Most words fit in the first block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[begin] & _LOW_BYTE_MASKS[np.minimum(end - begin, 8)])

    lengths = stops - starts
    hashes = hash_blocks(starts, stops) + lengths.astype(np.uint64)
    multiblock_ids = np.flatnonzero(lengths > 8)
    rows, positions = ragged_indices((lengths[multiblock_ids] - 1) // 8)
    range_ids = multiblock_ids[rows]
    tail_hashes = hash_combine(
        hash_blocks(starts[range_ids] + 8 * (positions + 1), stops[range_ids]),
        positions,
    )
    np.add.at(hashes, range_ids, tail_hashes)
    return hashes
