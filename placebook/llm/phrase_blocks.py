"""Encode texts as blocks of word positions, partitioned into independently countable sections.

Each position is assigned to a section by its language and the bigram that starts there. All
occurrences of a phrase therefore fall in one section, and each position belongs to exactly one.
Blocks are shuffled, stored and read several times, so their arrays are compressed.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from placebook.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    text_slices,
)
from placebook.llm.words import hash_ranges

BLOCK_SCHEMA = "section int, lang string, words binary, ids binary, reach binary"

_TEXT_PER_BLOCK = 2**21

# Byte classes: word character, word separator, or segment delimiter.
_LETTER, _BLANK, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if byte in b".,;:!?\n\v\f\r" else _BLANK if byte in b" \t" else _LETTER
    for byte in range(256)
)


@dataclass(frozen=True)
class PhraseBlock:
    """A dictionary-encoded word sequence. `ids` holds each position's index into `words`.

    `reach` is the maximum length in words of a phrase starting at each position. It is 0 for
    positions that belong to another section and are included only to complete an earlier phrase.
    """

    section: int
    lang: str
    words: pa.Array
    ids: np.ndarray
    reach: np.ndarray

    def phrase_hashes(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield phrase start positions and hashes for each length from 2 to `max_words`."""
        word_hashes = mix64(
            _hash_words(self.words) + _hash_words(pa.array([self.lang]))
        )
        starts = np.arange(len(self.ids))
        hashes = word_hashes[self.ids]
        for length in range(1, max_words):
            can_extend = self.reach[starts] > length
            starts = starts[can_extend]
            hashes = mix64(
                hashes[can_extend] * GOLDEN_GAMMA
                + word_hashes[self.ids[starts + length]]
            )
            yield starts, hashes

    def distinct_phrases(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the distinct phrases of `length` words at `starts`, with words joined by spaces."""
        words = (self.words.take(self.ids[starts + offset]) for offset in range(length))
        return pc.unique(pc.binary_join_element_wise(*words, b" "))


class SectionLayout:
    """Maps languages to contiguous byte ranges and splits the corpus into `count` equal sections.

    Adjacent words in different sections are stored twice, so each language spans only the sections
    its range overlaps. Languages missing from `lang_sizes` share the remainder of `total_bytes`.
    """

    def __init__(
        self, lang_sizes: Mapping[str, int], total_bytes: int, section_bytes: int
    ):
        self.count = math.ceil(total_bytes / section_bytes)
        self.size = total_bytes / self.count
        *byte_ranges, self._rest = pairwise(
            [0, *accumulate(lang_sizes.values()), total_bytes]
        )
        self._stretches = dict(zip(lang_sizes, byte_ranges))

    def of(self, lang: str, hashes: np.ndarray) -> np.ndarray:
        start, stop = self._stretches.get(lang, self._rest)
        byte_offsets = start + hashes * ((stop - start) / 2**64)
        return np.minimum((byte_offsets / self.size).astype(np.int64), self.count - 1)


def make_blocks(
    batch: pa.RecordBatch, layout: SectionLayout, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Convert a batch of `lang` and `text` into BLOCK_SCHEMA record batches."""
    for lang in pc.unique(batch["lang"]):
        texts = batch["text"].filter(pc.equal(batch["lang"], lang))
        for row_slice in text_slices(texts, _TEXT_PER_BLOCK):
            block = _tokenize_to_block(lang.as_py(), texts[row_slice], max_words)
            if len(block.ids):
                yield _partition_by_section(block, layout)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[PhraseBlock]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in batch.to_pylist():
            words, ids, reach = (
                decompress(row[name]) for name in ("words", "ids", "reach")
            )
            id_bytes = np.stack(np.frombuffer(ids, np.uint8).reshape(4, -1), axis=1)
            yield PhraseBlock(
                row["section"],
                row["lang"],
                pc.split_pattern(pa.array([words]), " ").flatten(),
                id_bytes.ravel().view(np.int32),
                np.frombuffer(reach, np.uint8),
            )


def _tokenize_to_block(lang: str, texts: pa.Array, max_words: int) -> PhraseBlock:
    """Tokenize `texts` into a single block containing every word position."""
    data, offsets = get_bytes_and_offsets(texts)
    lowercased = data.tobytes().lower()
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
    in_word = np.concatenate([[False], byte_classes == _LETTER, [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    stops = np.flatnonzero(is_boundary & in_word[:-1])
    word_bytes = np.frombuffer(lowercased, np.uint8)[in_word[1:-1]]
    words = pc.dictionary_encode(
        binary_array(word_bytes, lengths_to_offsets(stops - starts))
    )

    is_segment_start = np.append(byte_classes == _STOP, True)
    is_segment_start[offsets] = True
    segment_ids = np.cumsum(is_segment_start, dtype=np.int32)[starts]
    reach = np.ones(len(starts), np.uint8)
    for distance in range(1, max_words):
        reach[:-distance] += segment_ids[:-distance] == segment_ids[distance:]
    return PhraseBlock(0, lang, words.dictionary, words.indices.to_numpy(), reach)


def _partition_by_section(block: PhraseBlock, layout: SectionLayout) -> pa.RecordBatch:
    """Partition `block` by section, returning one row per non-empty section."""
    hashes = _hash_words(block.words)[block.ids]
    assigned_sections = layout.of(
        block.lang, mix64(hashes * GOLDEN_GAMMA + np.roll(hashes, -1))
    )
    packed_keys = assigned_sections << 32 | np.arange(len(assigned_sections))
    required_keys = [
        packed_keys[block.reach > distance] + distance
        for distance in range(block.reach.max())
    ]
    required_keys = np.sort(np.concatenate(required_keys))
    section_ids, positions = _split_high_low_bits(
        required_keys[np.diff(required_keys, prepend=-1) > 0]
    )
    reach = block.reach[positions] * (assigned_sections[positions] == section_ids)
    offsets = np.flatnonzero(np.diff(section_ids, prepend=-1, append=layout.count))

    # Build a separate dictionary per section, containing only the words it uses.
    encoded = pc.dictionary_encode(section_ids << 32 | block.ids[positions])
    word_sections, word_ids = _split_high_low_bits(encoded.dictionary.to_numpy())
    word_offsets = np.flatnonzero(
        np.diff(word_sections, prepend=-1, append=layout.count)
    )
    local_ids = encoded.indices.to_numpy() - word_offsets[:-1].repeat(np.diff(offsets))
    words = pa.ListArray.from_arrays(
        word_offsets.astype(np.int32), block.words.take(word_ids)
    )
    # Byte-stream-split the ids (all first bytes, then all second bytes, ...) for better compression.
    id_bytes = local_ids.astype(np.int32).view(np.uint8).reshape(-1, 4)
    return pa.record_batch(
        {
            "section": section_ids[offsets[:-1]].astype(np.int32),
            "lang": pa.repeat(block.lang, len(words)),
            "words": _compress_values(pc.binary_join(words, b" ").to_pylist()),
            "ids": _compress_values(
                chunk.T.tobytes() for chunk in np.split(id_bytes, offsets[1:-1])
            ),
            "reach": _compress_values(
                chunk.tobytes() for chunk in np.split(reach, offsets[1:-1])
            ),
        }
    )


def _compress_values(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, values), pa.binary()
    )


def _split_high_low_bits(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 2**32 - 1


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    # Append a sentinel byte so that even an empty word has a valid start index.
    return hash_ranges(np.append(data, np.uint8(0)), offsets[:-1], offsets[1:])
