"""Double-array phrase tries (Aoe, 1989), with construction and traversal vectorized per level.

State s transitions on digit d to state t = base[s] + d if check[t] == s. A word is encoded as the
hexadecimal digits of its index in the trie's vocabulary. This limits each state to sixteen
children, so the arrays can be packed with almost no gaps.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count, repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placebook.llm.arrays import lengths_to_offsets

# A failed transition leads to the dead state, which no digit can leave.
DEAD, ROOT = 0, 1

_DIGIT_BITS = 4
_FREE = -1


@dataclass(frozen=True)
class PhraseTrie:
    """A trie over the vocabulary `words`. `accepting` holds the final state of each phrase."""

    words: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of(cls, phrases: pa.ListArray) -> Self:
        """Build a trie from distinct, non-empty lists of words."""
        encoded = pc.dictionary_encode(phrases.flatten())
        symbols = encoded.indices.to_numpy()
        lengths = pc.list_value_length(phrases).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        builder = _DoubleArrayBuilder()
        states = np.full(len(phrases), ROOT, np.int64)
        for level in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > level)
            next_symbols = symbols[starts[active] + level]
            for shift in _digit_shifts(encoded.dictionary):
                transitions = states[active] << _DIGIT_BITS | _extract_digit(
                    next_symbols, shift
                )
                edges, inverse = np.unique(transitions, return_inverse=True)
                states[active] = builder.add(
                    edges >> _DIGIT_BITS, _extract_digit(edges, 0)
                )[inverse]
        return cls(
            encoded.dictionary, builder.base, builder.check, states.astype(np.int32)
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the vocabulary index of each word. Unknown words map to the vocabulary size."""
        indices = map(
            self._places.get, _to_object_array(words), repeat(len(self.words))
        )
        return np.fromiter(indices, np.int32, len(words))

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the state reached from each of `states` after consuming one word."""
        for shift in _digit_shifts(self.words):
            targets = self.base.take(states) + _extract_digit(symbols, shift)
            # The first and last slots are unused, so a clipped out-of-range target fails the check.
            states = targets * (self.check.take(targets, mode="clip") == states)
        return states

    def spell(self, states: np.ndarray) -> pa.ListArray:
        """Decode the words from the root to each state, following parent pointers in `check`."""
        rows, levels = np.arange(len(states)), []
        while not levels or len(rows):
            symbols = np.zeros(len(rows), np.int32)
            for shift in reversed(_digit_shifts(self.words)):
                parents = self.check[states]
                symbols |= (states - self.base[parents]) << shift
                states = parents
            levels.append((rows, symbols))
            rows = rows[states != ROOT]
            states = states[states != ROOT]
        rows, symbols = map(np.concatenate, zip(*reversed(levels)))
        words = self.words.take(symbols[np.argsort(rows, kind="stable")])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)).astype(np.int32), words
        )

    @cached_property
    def _places(self) -> dict[bytes, int]:
        return dict(zip(_to_object_array(self.words), count()))


class _DoubleArrayBuilder:
    """Builds the `base` and `check` arrays one level at a time."""

    def __init__(self):
        self.base = np.zeros(ROOT + 2, np.int32)
        self.check = np.full(ROOT + 2, _FREE, np.int32)

    def add(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Allocate a state for each edge of a level. Edges must be sorted by parent and digit.

        States with multiple children get new blocks at the end of the arrays. A single child fits
        in any free slot, so single children fill the gaps in those blocks.
        """
        starts = np.flatnonzero(np.diff(parents, prepend=_FREE))
        num_children = np.diff(starts, append=len(parents))
        is_single = num_children == 1
        block_sizes = np.where(
            is_single, 0, digits[starts + num_children - 1] - digits[starts] + 1
        )
        block_offsets = len(self.check) - 1 + lengths_to_offsets(block_sizes)
        slots = (block_offsets[:-1] - digits[starts]).repeat(num_children) + digits

        self._grow(block_offsets[-1] + 1)
        has_siblings = ~is_single.repeat(num_children)
        self.check[slots[has_siblings]] = parents[has_siblings]
        free_slots = ROOT + 1 + np.flatnonzero(self.check[ROOT + 1 : -1] == _FREE)
        num_singles = int(is_single.sum())
        overflow_slots = block_offsets[-1] + np.arange(
            max(num_singles - len(free_slots), 0)
        )
        slots[~has_siblings] = np.concatenate(
            [free_slots[:num_singles], overflow_slots]
        )

        self._grow(block_offsets[-1] + len(overflow_slots) + 1)
        self.check[slots] = parents
        self.base[parents] = slots - digits
        return slots

    def _grow(self, size: int) -> None:
        self.base = np.pad(self.base, (0, size - len(self.base)))
        self.check = np.pad(
            self.check, (0, size - len(self.check)), constant_values=_FREE
        )


def _to_object_array(words: pa.Array) -> np.ndarray:
    return words.to_numpy(zero_copy_only=False)


def _digit_shifts(vocabulary: pa.Array) -> range:
    """Return the bit shift for each digit of a symbol, most significant first."""
    return range(0, max(len(vocabulary).bit_length(), 1), _DIGIT_BITS)[::-1]


def _extract_digit(values: np.ndarray, shift: int) -> np.ndarray:
    return values >> shift & 2**_DIGIT_BITS - 1
