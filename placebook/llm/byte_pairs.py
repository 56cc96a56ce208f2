"""Byte-level BPE encoding and decoding with a ranks file, vectorised in numpy.

The pieces produced by the split pattern are bucketed by length into padded matrices of token ids.
On each iteration every row merges its leftmost lowest-rank pair and is compacted, and finished
rows are removed from the matrix. Pairs are looked up in an open-addressing hash table. A piece that
is too long for one row wraps across multiple rows.
"""

import base64
import re
import sys
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from placebook.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    text_slices,
)
from placebook.llm.word_cache import ENCODING_BYTES, ID_TYPE, WordCache

# GPT-2 style split pattern, with placeholders for the letter, number and whitespace classes.
_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Merge cost is quadratic in the row width, so the rare longer pieces wrap across rows.
_WIDTHS = (4, 8, 12, 16, 32, 64, 256)
_FOLDED_WIDTH = 64
_CELLS_PER_MATRIX = 2**17
_NO_TOKEN = np.iinfo(np.int32).max


class BytePairCodec:
    """Column functions that encode and decode with the vocabulary in a `.tiktoken` ranks file.

    The file is read when the codec is constructed and serialised with the tasks. Token ids are
    packed into one binary value per text, as little-endian unsigned 32-bit integers. Both functions
    work row by row without a shuffle, accept texts of any length, and treat null as empty.
    """

    def __init__(self, ranks_path: str):
        self._ranks = Path(ranks_path).read_bytes()

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Special token strings are treated as ordinary text."""
        ranks = self._ranks

        def encode(texts: pa.Array) -> pa.Array:
            return _get_cached_encoder(ranks).encode(texts)

        return arrow_udf(encode, "binary")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id fails the job."""
        ranks = self._ranks

        def decode(packed_ids: pa.Array) -> pa.Array:
            chunks = [
                _decode(_tokens(ranks), packed_ids[span])
                for span in text_slices(packed_ids)
            ]
            return pa.chunked_array(chunks, pa.binary()).combine_chunks()

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode each row's `text`, returning `doc_id`, `ids` and the `decoded` bytes.

        Unlike chaining `encode` and `decode`, this uses one Python worker per task and holds only a
        slice of a batch at a time. Null and duplicate `doc_id`s pass through, and other columns are
        ignored. Null texts are treated as empty, and an empty input returns no rows.
        """
        ranks = self._ranks

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _get_cached_encoder(ranks)
            tokens = _tokens(ranks)
            for batch in batches:
                for span in text_slices(batch["text"], ENCODING_BYTES):
                    ids = encoder.encode(batch["text"][span])
                    columns = [batch["doc_id"][span], ids, _decode(tokens, ids)]
                    yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])

        texts = documents.select(col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(
            encode_and_decode, "doc_id bigint, ids binary, decoded binary"
        )


class PairTable:
    """Hash table mapping adjacent token pairs to their merged token. A token's id is also its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        splits = (
            (ranks.get(token[:split_pos]), ranks.get(token[split_pos:]), rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
        )
        pairs = np.array(
            [split for split in splits if None not in split], np.int64
        ).reshape(-1, 3)
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._merged = np.full(2**self._bits, _NO_TOKEN, np.int32)

        keys, slots = self._keys_and_slots(pairs[:, 0], pairs[:, 1])
        merged = pairs[:, 2]
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            collided = self._keys[slots] != keys
            self._merged[slots[~collided]] = merged[~collided]
            keys = keys[collided]
            merged = merged[collided]
            slots = (slots[collided] + 1) % len(self._keys)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or _NO_TOKEN if the pair cannot be merged."""
        keys, slots = self._keys_and_slots(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._merged[slots].reshape(left.shape)

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._bits)
        ).view(np.int64)


class PieceEncoder:
    """Encodes words as token ids by splitting them into pieces and merging each piece's bytes."""

    def __init__(self, tokens: pa.Array):
        self._tokens = tokens
        ranks = {token: rank for rank, token in enumerate(tokens.to_pylist()) if token}
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(ranks)
        # The extra last entry is the size of a padding cell.
        self._sizes = np.append(pc.binary_length(tokens).fill_null(0).to_numpy(), 1)

    def encode_words(self, words: pa.Array) -> pa.Array:
        split_words = list(
            map(_split_pattern().findall, words.to_numpy(zero_copy_only=False))
        )
        pieces = pa.array(list(chain.from_iterable(split_words)), pa.string()).cast(
            pa.binary()
        )
        pieces = pc.dictionary_encode(pieces)
        ids, offsets = get_bytes_and_offsets(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return binary_array(
            ids,
            offsets[lengths_to_offsets(np.fromiter(map(len, split_words), np.int64))],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more tokens than bytes, so its ids can be stored at its byte offsets.
        ids = np.full(len(data), _NO_TOKEN, np.int32)

        # A piece in the vocabulary is encoded as one token, even if merging would not produce it.
        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        ids[starts] = exact_match_ids
        buckets = np.where(
            exact_match_ids == _NO_TOKEN, np.searchsorted(_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            for batch_start in range(0, len(piece_indices), _CELLS_PER_MATRIX // width):
                rows = piece_indices[
                    batch_start : batch_start + _CELLS_PER_MATRIX // width
                ]
                positions = starts[rows, None] + np.arange(width)
                matrix = self._byte_ids[data.take(positions, mode="clip")]
                matrix[np.arange(width) >= lengths[rows, None]] = _NO_TOKEN
                for finished_rows, tokens in self._merge_rows(matrix):
                    is_token = tokens != _NO_TOKEN
                    ids[positions[finished_rows, : tokens.shape[1]][is_token]] = tokens[
                        is_token
                    ]
        if (is_long := buckets == len(_WIDTHS)).any():
            byte_mask = is_long.repeat(lengths)
            ids[byte_mask] = self._merge_folded(
                data[byte_mask], lengths_to_offsets(lengths[is_long])
            )

        is_token = ids != _NO_TOKEN
        return binary_array(
            ids[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply merges until none remain, yielding row indices and padded tokens as rows finish."""
        row_ids = np.arange(len(tokens))
        # Pad one column on each side so that every token has two neighbours.
        tokens = np.pad(tokens, [(0, 0), (1, 1)], constant_values=_NO_TOKEN)
        ranks = self._pairs.merged(tokens[:, :-1], tokens[:, 1:])
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            can_merge = merged != _NO_TOKEN
            yield row_ids[~can_merge], tokens[~can_merge, 1:-1]

            row_ids = row_ids[can_merge]
            pos = pos[can_merge]
            merged = merged[can_merge]
            tokens = _drop_cell_per_row(tokens[can_merge], pos)
            ranks = _drop_cell_per_row(ranks[can_merge], pos)
            rows = np.arange(len(pos))
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.merged(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.merged(merged, tokens[rows, pos + 1])

    def _merge_folded(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge long pieces, returning the id of the token that starts at each byte, or _NO_TOKEN.

        The pieces wrap across the rows of one matrix, and each iteration scans only the rows that
        contain the lowest rank. Pairs of that rank are merged left to right, which is equivalent to
        merging them one at a time. Merges happen in place: a token's id is stored at the positions
        of its first and last byte.
        """
        padding = -(len(data) + len(offsets)) % _FOLDED_WIDTH
        tokens = np.insert(
            self._byte_ids[data], np.pad(offsets, (0, padding), "edge"), _NO_TOKEN
        )
        is_start = np.ones(len(tokens), bool)
        ranks = np.full(len(tokens), _NO_TOKEN, np.int32)
        for batch_start in range(0, len(tokens), _CELLS_PER_MATRIX):
            batch = tokens[batch_start : batch_start + _CELLS_PER_MATRIX + 1]
            ranks[batch_start : batch_start + len(batch) - 1] = self._pairs.merged(
                batch[:-1], batch[1:]
            )
        matrix = ranks.reshape(-1, _FOLDED_WIDTH)
        min_ranks = matrix.min(axis=1)

        while (merged := min_ranks.min()) != _NO_TOKEN:
            rows = np.flatnonzero(min_ranks == merged)[
                : _CELLS_PER_MATRIX // _FOLDED_WIDTH
            ]
            row, column = np.nonzero(matrix[rows] == merged)
            size = self._sizes[merged]
            pos = _select_non_overlapping_pairs(
                rows[row] * _FOLDED_WIDTH + column, size
            )
            left = np.where(
                np.diff(pos, prepend=-size) == size, merged, tokens[pos - 1]
            )
            context = np.stack([left, np.full_like(left, merged), tokens[pos + size]])
            new_ranks = self._pairs.merged(context[:-1], context[1:])
            # Stop after the first merge that creates a lower-rank pair, since that pair merges next.
            if len(cutoffs := np.flatnonzero(new_ranks.min(axis=0) < merged)):
                pos, left, new_ranks = (
                    array[..., : cutoffs[0] + 1] for array in (pos, left, new_ranks)
                )

            prev_pos = pos - self._sizes.take(left, mode="clip")
            mid_pos = pos + self._sizes[tokens[pos]]
            tokens[pos] = tokens[pos + size - 1] = merged
            is_start[mid_pos], ranks[mid_pos] = False, _NO_TOKEN
            ranks[pos] = new_ranks[1]
            ranks[prev_pos] = new_ranks[0]
            updated_rows = np.unique(
                np.concatenate([prev_pos, pos, mid_pos]) // _FOLDED_WIDTH
            )
            min_ranks[updated_rows] = matrix[updated_rows].min(axis=1)
        return np.where(is_start, tokens, _NO_TOKEN)[tokens != _NO_TOKEN]


def _select_non_overlapping_pairs(starts: np.ndarray, size: int) -> np.ndarray:
    """Keep every other pair, starting with the first, in each chain of overlapping `size`-byte pairs."""
    indices = np.arange(len(starts))
    chain_starts = np.maximum.accumulate(indices * (np.diff(starts, prepend=0) >= size))
    return starts[(indices - chain_starts) % 2 == 0]


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return `matrix` with the cell at `columns[i]` removed from each row i."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _decode(tokens: pa.Array, packed_ids: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(packed_ids)
    token_bytes = tokens.take(data.view(ID_TYPE))
    if token_bytes.null_count or (offsets % ID_TYPE.itemsize).any():
        raise ValueError("these are not ids of the vocabulary")
    text, token_offsets = get_bytes_and_offsets(token_bytes)
    return binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])


@lru_cache(maxsize=2)
def _tokens(ranks_file: bytes) -> pa.Array:
    """Parse a ranks file into an array of token bytes indexed by id, with null for missing ids."""
    fields = ranks_file.split()
    by_rank = dict(zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2])))
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(ranks_file: bytes) -> WordCache:
    """Return this Python worker's encoder, so its tables and word cache are reused across tasks."""
    return WordCache(PieceEncoder(_tokens(ranks_file)).encode_words)


@cache
def _split_pattern() -> re.Pattern:
    """Compile the split pattern, using Arrow's Unicode tables for the letter and number classes."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
    characters = binary_array(encoded, lengths_to_offsets(widths)).cast(pa.string())

    def build_ranges(is_member: pa.Array) -> str:
        edges = np.flatnonzero(
            np.diff(is_member.to_numpy(zero_copy_only=False), prepend=False)
        )
        return "".join(
            f"{chr(code_points[a])}-{chr(code_points[b - 1])}"
            for a, b in edges.reshape(-1, 2)
        )

    letters = build_ranges(pc.utf8_is_alpha(characters))
    numbers = build_ranges(pc.utf8_is_numeric(characters))
    return re.compile(_PATTERN.format(L=letters, N=numbers, S=_WHITE_SPACE))
