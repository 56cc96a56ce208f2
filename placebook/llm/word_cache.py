"""Word-level tokenization cache for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from placebook.llm.arrays import binary_array, get_bytes_and_offsets, text_slices
from placebook.llm.words import hash_ranges, is_space

# Token ids are stored and exchanged as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Texts are encoded in slices of this size. Each distinct word is looked up once per slice.
ENCODING_BYTES = 2**21

_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 256
# Word separator. U+FFFF is a Unicode noncharacter, so it rarely occurs in real text.
_WORD_END = "\uffff"


class WordCache:
    """Encodes texts by splitting them into words and caching each word's token ids.

    A word ends where whitespace begins, and before a period or comma that follows a letter a-z.
    `encode_words` maps a string array of words, each with its leading whitespace, to a binary
    array of their token ids. `capacity` limits memory use and does not affect results.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], capacity: int = 2_000_000
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        # Flat arrays use a quarter of the memory of a dict.
        self._words = self._ids = pa.array([], pa.binary())
        self._sorted_hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as one binary value. Null is treated as empty."""
        encoded = [
            self._encode_slice(texts[chunk])
            for chunk in text_slices(texts, ENCODING_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(encoded, pa.binary()).combine_chunks()

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
        ) & ~is_space(data)[:-1]
        before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
        is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
            data[before_punct] <= ord("z")
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(binary_array(data, boundaries))
        ids, word_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return binary_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        hashes = hash_ranges(data, offsets[:-1], offsets[1:])
        ids = pa.nulls(len(words), pa.binary())
        if len(self._rows):
            rows = self._rows[np.searchsorted(self._sorted_hashes[:-1], hashes)]
            ids = pc.if_else(
                pc.equal(self._words.take(rows), words), self._ids.take(rows), ids
            )
        if not ids.null_count:
            return ids
        misses = pc.indices_nonzero(ids.is_null()).to_numpy()
        new_ids = self._encode_words(words.take(misses).cast(pa.string()))
        is_cacheable = np.diff(offsets)[misses] <= _MAX_CACHED_WORD_LENGTH
        self._remember(
            words.take(misses[is_cacheable]),
            new_ids.filter(is_cacheable),
            hashes[misses[is_cacheable]],
        )
        return pc.replace_with_mask(ids, ids.is_null(), new_ids)

    def _remember(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> None:
        num_retained = len(self._rows)
        if num_retained >= self._capacity:
            # Evict the newer half: frequent words appear early, so older entries are more useful.
            num_retained = self._capacity // 2
            is_retained = self._rows < num_retained
            self._sorted_hashes, self._rows = (
                self._sorted_hashes[is_retained],
                self._rows[is_retained],
            )
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(self._sorted_hashes, positions, hashes[order])
        self._rows = np.insert(self._rows, positions, num_retained + order)
        self._words = pa.concat_arrays([self._words[:num_retained], words])
        self._ids = pa.concat_arrays([self._ids[:num_retained], ids])


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> WordCache:
    """Build an encoder from a `tokenizers` JSON definition, cached per Python worker across tasks.

    Mapping tokens back to words costs the library more than encoding does. Instead, words are
    joined into one text, each followed by a separator token that is removed after encoding.
    """
    tokenizer = _load_tokenizer(definition)
    get_plain_tokenizer = cache(partial(_load_tokenizer, definition))
    tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
    separator_id = tokenizer.token_to_id(_WORD_END)

    def encode_batch(words: list[str]) -> pa.Array:
        text = _WORD_END.join([*words, ""])
        if text.count(_WORD_END) > len(words):
            ids_per_word = (
                get_plain_tokenizer().encode(word, add_special_tokens=False).ids
                for word in words
            )
            return pa.array(np.array(ids, ID_TYPE).tobytes() for ids in ids_per_word)
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE)
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return binary_array(ids[ids != separator_id], np.append(0, ends))

    def encode_words(words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(words), _WORDS_PER_CALL)
        return pa.concat_arrays(
            [encode_batch(words[i : i + _WORDS_PER_CALL]) for i in starts]
        )

    return WordCache(encode_words)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
