"""Exact similarity between two blocks of texts, without a row or a text copy per pair."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    greatest,
    least,
    octet_length,
    struct,
)

from placebook.llm.arrays import (
    SLICE_BYTES,
    hash_combine,
    ragged_indices,
    lengths_to_offsets,
    slice_by_budget,
)
from placebook.llm.words import ShingleConfig

_MATMUL_CHUNK_COLUMNS = 4096


def links_within_tiles(
    met: DataFrame, shingling: ShingleConfig, threshold: float
) -> DataFrame:
    """Return enough (`source`, `target`) edges to connect all similar texts that share a tile.

    `met` has one row with a text's `id`, `text` and `block` for each `other` block it must be
    compared with. A tile groups the rows for one pair of blocks, or a block paired with itself.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_budget(batch["bytes"].to_numpy(), SLICE_BYTES):
                tiles = batch["members"][chunk]
                ids, is_left, is_right, texts = tiles.flatten().flatten()
                ids, *side_masks = (
                    np.array(column) for column in (ids, is_left, is_right)
                )
                bags = shingling.bags(texts)
                parents = np.arange(len(ids))
                # Numbering occurrences turns a multiset into a set and preserves similarity.
                indices, occurrences = ragged_indices(bags.weights)
                sets = np.split(
                    hash_combine(bags.elements[indices], occurrences),
                    bags.sizes().cumsum(),
                )
                for start, stop in pairwise(
                    lengths_to_offsets(pc.list_value_length(tiles).to_numpy())
                ):
                    left, right = (
                        start + np.flatnonzero(mask[start:stop]) for mask in side_masks
                    )
                    similarity = pairwise_jaccard(
                        [sets[i] for i in left], [sets[i] for i in right]
                    )
                    rows, columns = np.nonzero(similarity >= threshold)
                    _union_components(parents, np.stack([left[rows], right[columns]]))
                edges = pa.record_batch({"source": ids, "target": ids[parents]})
                yield edges.filter(ids != ids[parents])

    block, other = col("block"), col("other")
    is_left, is_right = block <= other, block >= other
    member = struct("id", is_left.alias("is_left"), is_right.alias("is_right"), "text")
    tiles = met.groupBy(least(block, other), greatest(block, other)).agg(
        collect_list(member).alias("members"),
        F.sum(octet_length("text") + 1).alias("bytes"),
        (bool_or(is_left) & bool_or(is_right)).alias("has_both_sides"),
    )
    tiles = tiles.filter("has_both_sides").select("members", "bytes")
    return tiles.mapInArrow(compare_tiles, "source bigint, target bigint")


def pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the Jaccard similarity matrix between the sets in `left` and `right`."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    intersections = np.zeros((len(left), len(right)))
    for left_matrix, right_matrix in zip(
        _iter_membership_matrices(left, shared),
        _iter_membership_matrices(right, shared),
    ):
        intersections += left_matrix @ right_matrix.T
    return intersections / (
        np.add.outer([*map(len, left)], [*map(len, right)]) - intersections
    )


def _iter_membership_matrices(
    sets: list[np.ndarray], shared: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a set membership matrix for each bounded chunk of the sorted `shared` elements."""
    elements = np.concatenate(sets)
    rows = np.arange(len(sets)).repeat([*map(len, sets)])
    for start in range(0, len(shared), _MATMUL_CHUNK_COLUMNS):
        chunk = shared[start : start + _MATMUL_CHUNK_COLUMNS]
        candidates = np.flatnonzero((elements >= chunk[0]) & (elements <= chunk[-1]))
        columns = np.searchsorted(chunk, elements[candidates])
        is_shared = chunk[columns] == elements[candidates]
        matrix = np.zeros((len(sets), len(chunk)), np.float32)
        matrix[rows[candidates[is_shared]], columns[is_shared]] = 1
        yield matrix


def _union_components(parents: np.ndarray, edges: np.ndarray) -> None:
    """Update the union-find `parents` in place until both endpoints of each edge share a parent."""
    while (parents[edges[0]] != parents[edges[1]]).any():
        np.minimum.at(parents, parents[edges].max(axis=0), parents[edges].min(axis=0))
        parents[:] = parents[parents]
