"""Compact document fingerprints using one-permutation MinHash and built-in Spark functions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). An empty bin is filled from the first non-empty bin in its own
random probe sequence (optimal densification: Shrivastava, 2017). Only the low bits of each bin are
stored, and the similarity estimate corrects for the resulting chance collisions (b-bit MinHash:
Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    conv,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from placebook.functions.evaluation import let
from placebook.llm.words import SHINGLE_WORDS

_WHITE_SPACE = r"(?U)[\s\x1c-\x1f]"
_WORD_BITS = 32
_WORD_DIGITS = 8
_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Builds hex-encoded fingerprints of `bins` values, `bits` bits each (128 bytes by default)."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = SHINGLE_WORDS

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 32
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bins must be a power of two from 32, and bits one up to 16"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a fingerprint from the set of lowercased word shingles in the full text.

        A text shorter than the shingle size is treated as a single shingle. Null, empty and blank
        texts share a fingerprint. Rows are processed independently, so empty input yields no rows.
        """
        min_hashes = let(
            sort_array(self._shingle_hashes(text)), self._smallest_of_each_bin
        )
        return let(let(min_hashes, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = sum(2**bit for bit in range(0, _WORD_BITS, self.bits))

        def count_mismatches(xor_word: Column) -> Column:
            shifted = (shiftright(xor_word, bit) for bit in range(self.bits))
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        xor_words = zip_with(
            self._unpacked(left), self._unpacked(right), lambda a, b: a.bitwiseXOR(b)
        )
        mismatches = aggregate(
            xor_words, lit(0), lambda acc, word: acc + count_mismatches(word)
        )
        collision_prob = 2.0**-self.bits
        similarity = 1 - mismatches / (self.bins * (1 - collision_prob))
        return let(similarity, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(word_hashes: Column) -> Column:
            starts = sequence(
                lit(0), greatest(size(word_hashes) - self.shingle_words, lit(0))
            )
            offsets = range(self.shingle_words)
            return transform(
                starts,
                lambda start: xxhash64(*(get(word_hashes, start + i) for i in offsets)),
            )

        words = array_remove(split(lower(coalesce(text, lit(""))), _WHITE_SPACE), "")
        return let(transform(words, lambda word: xxhash64(word)), hash_shingles)

    def _bin(self, value: Column) -> Column:
        """Map a hash to its bin index. The mapping is monotonically non-decreasing."""
        return (shiftright(value, 65 - self.bins.bit_length()) + self.bins // 2).cast(
            "int"
        )

    def _smallest_of_each_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda value, idx: self._bin(value) > self._bin_before(hashes, idx)
        )

    def _bin_before(self, hashes: Column, idx: Column) -> Column:
        return coalesce(self._bin(get(hashes, idx - 1)), lit(-1))

    def _densified(self, min_hashes: Column) -> Column:
        def pad_empty_bins(value: Column, idx: Column) -> Column:
            gap = self._bin(value) - self._bin_before(min_hashes, idx) - 1
            return concat(array_repeat(lit(None).cast("bigint"), gap), array(value))

        def fill_bin(sparse: Column, bin_idx: Column) -> Column:
            probes = (
                pmod(F.hash(bin_idx, lit(attempt)), lit(self.bins))
                for attempt in range(_PROBES)
            )
            # Further probing would visit the bins in random order. Generating that order directly
            # bounds the search for texts with few shingles, which would need hundreds of probes.
            priorities = transform(
                min_hashes, lambda value: xxhash64(bin_idx, self._bin(value))
            )
            fallback_pos = let(
                priorities, lambda keys: array_position(keys, array_min(keys))
            )
            probed_hashes = (get(sparse, probe) for probe in probes)
            donor_hash = coalesce(
                *probed_hashes, element_at(min_hashes, fallback_pos.cast("int"))
            )
            # Rehash so that bins filled from the same donor do not have correlated collisions.
            return coalesce(get(sparse, bin_idx), xxhash64(donor_hash, bin_idx))

        bin_indices = sequence(lit(0), lit(self.bins - 1))
        return let(
            flatten(transform(min_hashes, pad_empty_bins)),
            lambda sparse: transform(
                bin_indices, lambda bin_idx: fill_bin(sparse, bin_idx)
            ),
        )

    def _word_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))

    def _packed(self, values: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(idx: Column) -> Column:
            word = aggregate(
                F.slice(values, idx * bins_per_word + 1, bins_per_word),
                lit(0).cast("bigint"),
                lambda acc, value: acc * 2**self.bits
                + value.bitwiseAND(2**self.bits - 1),
            )
            return lpad(F.hex(word), _WORD_DIGITS, "0")

        return lower(array_join(transform(self._word_numbers(), encode_word), ""))

    def _unpacked(self, fingerprint: Column) -> Column:
        def decode_word(hex_digits: Column, idx: Column) -> Column:
            hex_word = substring(hex_digits, idx * _WORD_DIGITS + 1, _WORD_DIGITS)
            return conv(hex_word.cast("string"), 16, 10).cast("bigint")

        return let(
            fingerprint.cast("binary"),
            lambda hex_digits: transform(
                self._word_numbers(), lambda idx: decode_word(hex_digits, idx)
            ),
        )
