"""Vectorized character-level alignment of source and target names."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

# Penalties for a skipped or one-to-many source character, and for an unseen character pair.
UNEVEN_COST = 1.0
UNSEEN_COST = 8.0

# Small enough for each step's arrays to fit in the CPU cache.
_CELLS_PER_BLOCK = 2**20


def align(
    sources: Sequence[str], targets: Sequence[str], costs: pd.Series
) -> list[list[str]]:
    """Split each target into one segment per source character, minimizing the total cost.

    `costs` is indexed by a source character followed by a target character. The last character of
    each source is an end marker, which can match a segment of any length without a length penalty.
    """
    pair_codes = _code_points(costs.index, 2)
    pair_costs = pd.Series(costs.to_numpy(), pair_codes[:, 0] << 32 | pair_codes[:, 1])
    segments = [[] for _ in targets]
    for indices in _batch_by_length(_lengths(sources), _lengths(targets)):
        batch = [sources[index] for index in indices], [
            targets[index] for index in indices
        ]
        for index, source, target, boundaries in zip(
            indices, *batch, _viterbi_boundaries(*batch, pair_costs).tolist()
        ):
            segments[index] = [
                target[start:stop]
                for start, stop in pairwise(boundaries[: len(source) + 1])
            ]
    return segments


def _batch_by_length(
    source_lengths: np.ndarray, target_lengths: np.ndarray
) -> Iterator[list[int]]:
    """Bucket pairs by length and yield their indices in batches sized by `_CELLS_PER_BLOCK`."""
    order = np.lexsort([target_lengths, source_lengths])
    widths = 2 ** np.ceil(
        np.log2(np.maximum(source_lengths, target_lengths)[order])
    ).astype(int)
    for width in np.unique(widths):
        indices, batch_size = order[widths == width].tolist(), max(
            _CELLS_PER_BLOCK // width**2, 1
        )
        yield from (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        )


def _lengths(texts: Sequence[str]) -> np.ndarray:
    return np.array([*map(len, texts)], int)


def _code_points(texts: Sequence[str], width: int) -> np.ndarray:
    return np.array(texts, f"<U{width}").view("<u4").reshape(-1, width).astype(np.int64)


def _step_costs(
    source_codes: np.ndarray, target_codes: np.ndarray, costs: pd.Series
) -> Iterator[np.ndarray]:
    """Yield one cost matrix per target position, indexed by source position and name pair."""

    def lookup_costs(pairs: np.ndarray) -> np.ndarray:
        return (
            costs.reindex(pairs.ravel(), fill_value=UNSEEN_COST)
            .to_numpy()
            .reshape(pairs.shape)
        )

    rows, source_alphabet = pd.factorize(source_codes.ravel())
    columns, target_alphabet = pd.factorize(target_codes.ravel())
    # Precompute a cost table unless that takes more lookups than scoring the names directly.
    if len(source_alphabet) * len(target_alphabet) > source_codes.size * len(
        target_codes
    ):
        return (
            lookup_costs(source_codes << 32 | step_codes) for step_codes in target_codes
        )
    cost_table = lookup_costs(source_alphabet[:, None] << 32 | target_alphabet)
    row_offsets = rows.reshape(source_codes.shape) * len(target_alphabet)
    return (
        cost_table.take(row_offsets + step_columns)
        for step_columns in columns.reshape(target_codes.shape)
    )


def _accumulate_rows(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Compute a cumulative min or max using whole-row operations, faster than `accumulate`."""
    result, offset = rows.copy(), 1
    while offset < len(result):
        result[offset:] = ufunc(result[offset:], result[:-offset])
        offset *= 2
    return result


def _viterbi_boundaries(
    sources: list[str], targets: list[str], costs: pd.Series
) -> np.ndarray:
    """Use Viterbi decoding to find where each source character's segment starts in its target."""
    end_indices = _lengths(sources) - 1
    target_lengths = _lengths(targets)
    pair_indices = np.arange(len(targets))
    source_codes = _code_points(sources, end_indices.max() + 1).T
    target_codes = _code_points(targets, target_lengths.max()).T
    # In state s, the last target character aligns to source character s - 1. State 0 is the start.
    states = np.arange(
        len(source_codes) + 1, dtype=np.min_scalar_type(len(source_codes))
    )[:, None]
    path_costs = np.where(states == 0, 0.0, np.inf) * np.ones(len(targets))
    stay_penalty = np.where(states[:-1] == end_indices, 0, UNEVEN_COST)
    skip_penalty = UNEVEN_COST * states[:-1]

    backpointers = []
    for step, emission_costs in enumerate(
        _step_costs(source_codes, target_codes, costs)
    ):
        # The skip penalty is linear, so a running minimum finds the best transition.
        adjusted_costs = path_costs[:-1] - skip_penalty
        running_min = _accumulate_rows(np.minimum, adjusted_costs)
        best_predecessors = _accumulate_rows(
            np.maximum, (adjusted_costs == running_min) * states[:-1]
        )
        move_costs = running_min + skip_penalty
        stay_costs = path_costs[1:] + stay_penalty
        backpointers.append(
            np.maximum((stay_costs < move_costs) * states[1:], best_predecessors)
        )
        np.copyto(
            path_costs[1:],
            np.minimum(move_costs, stay_costs) + emission_costs,
            where=step < target_lengths,
        )
        path_costs[0, step < target_lengths] = np.inf

    trailing_skips = end_indices - states
    state = np.where(
        trailing_skips < -1, np.inf, path_costs + UNEVEN_COST * trailing_skips.clip(0)
    ).argmin(axis=0)
    segment_lengths = np.zeros(path_costs.shape, int)
    for step in reversed(range(len(backpointers))):
        segment_lengths[state, pair_indices] += step < target_lengths
        state = np.where(
            step < target_lengths, backpointers[step][state - 1, pair_indices], state
        )
    return segment_lengths.cumsum(axis=0).T
