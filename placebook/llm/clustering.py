"""Exact k-means over integer vectors, using lookup tables to compute distances.

Quantized vectors have low cardinality in each dimension, so each block of vectors is
dictionary-encoded once against its distinct (dimension, value) pairs. Each iteration precomputes
the squared difference between every dictionary entry and every centroid, which reduces a distance
computation to a sum of table lookups.

All arithmetic uses integers, so results do not depend on how the vectors are partitioned.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, forall, lit, sha2, transform

from placebook.llm.rows import is_finite, whole_part
from placebook.scratch import Workspace, materialize
from placebook.summaries import create_summary_df

_BLOCK_SCHEMA = (
    "ids array<bigint>, codes binary, values binary, values_per_dimension binary"
)
_CENTROIDS_PER_TABLE = 16
_LARGEST_BIGINT = 2**63 - 1
# Arbitrary-precision totals are split into digits of this many bits so Spark can sum them.
_DIGIT_BITS = 32

Centroid = Sequence[int]


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`. Distances and inertias that overflow bigint are null.

    `members` has the `id`, `cluster` and squared `distance` of every vector. `clusters` has one row
    per `cluster` with its `size`, its `cluster_inertia`, the total `inertia` across clusters, and
    `centroid_sha256`, the hash of its centroid's comma-separated decimal components.
    """

    centroids: list[Centroid]
    members: DataFrame
    clusters: DataFrame


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int
) -> DataFrame:
    """Return each row's `id` and `vector`, with every component x quantized to floor(scale * x).

    Components remain doubles, which represent the floored value exactly at any magnitude. Vectors
    that are null, do not match `dimensions`, or contain a null or non-finite component are dropped.
    Other columns are ignored.
    """
    scaled = transform(
        vector_column, lambda component: component.cast("double") * scale
    )
    is_valid = (F.size(vector_column) == dimensions) & forall(scaled, is_finite)
    vector = transform(scaled, whole_part).alias("vector")
    return df.filter(is_valid).select(
        F.col(id_column).cast("bigint").alias("id"), vector
    )


def cluster_vectors(
    vectors_df: DataFrame, clusters: int, iterations: int = 10, seed: int = 0
) -> ClusteringResult:
    """Cluster the output of `quantize_vectors` using Lloyd's algorithm.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<id>`. Each
    iteration assigns vectors to their nearest centroid, breaking ties by lowest index, and updates
    each non-empty cluster's centroid to the floor of its mean. A final assignment pass follows.

    Duplicate rows are counted. Rows with a null id are picked last during initialization. With
    fewer vectors than `clusters`, each vector gets a centroid, so empty input yields none.
    """
    if clusters < 1 or iterations < 0:
        raise ValueError(
            "there must be a cluster, and the iterations cannot be negative"
        )
    seeded_hash = sha2(concat(lit(f"{seed}:"), F.col("id").cast("string")), 256)
    initial_rows = (
        vectors_df.orderBy(seeded_hash.asc_nulls_last(), "vector")
        .limit(clusters)
        .collect()
    )
    centroids = [[int(component) for component in row.vector] for row in initial_rows]

    with Workspace(vectors_df.sparkSession) as workspace:
        blocks_df = workspace.table(
            vectors_df.select("id", "vector").mapInArrow(_encode_blocks, _BLOCK_SCHEMA)
        )
        totals = _compute_cluster_totals(blocks_df, centroids)
        for _ in range(iterations):
            new_centroids = [
                [total // size for total in sums] if size else centroid
                for centroid, (size, _, *sums) in zip(centroids, totals)
            ]
            if new_centroids == centroids:
                break
            centroids, totals = new_centroids, _compute_cluster_totals(
                blocks_df, new_centroids
            )
        members_df = materialize(_assign_clusters(blocks_df, centroids))
    return ClusteringResult(
        centroids, members_df, _summarize_clusters(vectors_df, centroids, totals)
    )


@dataclass(frozen=True)
class DictionaryEncodedBlock:
    """Vectors stored as one row of `codes` per dimension, where each code indexes into `values`.

    `values` concatenates the distinct values of each dimension, in dimension order.
    """

    codes: np.ndarray
    values: np.ndarray
    values_per_dimension: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Self:
        distinct, indices = zip(
            *(np.unique(column, return_inverse=True) for column in matrix.T)
        )
        cardinalities = np.array([len(values) for values in distinct], np.int32)
        codes = np.stack(indices) + (np.cumsum(cardinalities) - cardinalities)[:, None]
        return cls(codes.astype(np.int32), np.concatenate(distinct), cardinalities)

    def nearest(self, centroids: Sequence[Centroid]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        values = self._whole_values(centroids)
        centroid_matrix = np.array(centroids, values.dtype).T
        cluster_ids, distances = [], []
        for start in range(0, len(centroids), _CENTROIDS_PER_TABLE):
            chunk = centroid_matrix[:, start : start + _CENTROIDS_PER_TABLE]
            lookup_table = (
                values[:, None] - chunk.repeat(self.values_per_dimension, axis=0)
            ) ** 2
            chunk_distances = sum(
                lookup_table.take(codes, axis=0) for codes in self.codes
            )
            cluster_ids.append(start + chunk_distances.argmin(axis=1))
            distances.append(chunk_distances.min(axis=1))
        nearest_idx = np.argmin(distances, axis=0), np.arange(self.codes.shape[1])
        return np.array(cluster_ids)[nearest_idx], np.array(distances)[nearest_idx]

    def totals(self, centroids: Sequence[Centroid]) -> np.ndarray:
        """Return one row per centroid: vector count, inertia and per-dimension sums."""
        cluster_ids, distances = self.nearest(centroids)
        rows = [
            np.ones_like(distances),
            distances,
            *self._whole_values(centroids)[self.codes],
        ]
        totals = np.zeros((len(rows), len(centroids)), distances.dtype)
        for total, row in zip(totals, rows):
            np.add.at(total, cluster_ids, row)
        return totals.T.astype(object)

    def _whole_values(self, centroids: Sequence[Centroid]) -> np.ndarray:
        """Cast the values to int64, or to Python ints if the block's inertia could overflow."""
        max_diff = int(np.abs(self.values).max()) + max(
            max(map(abs, centroid)) for centroid in centroids
        )
        if self.codes.size * max_diff**2 <= _LARGEST_BIGINT:
            return self.values.astype(np.int64)
        return np.array([int(value) for value in self.values], object)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        block = DictionaryEncodedBlock.of(
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        )
        arrays = {name: [array.tobytes()] for name, array in vars(block).items()}
        ids = pa.ListArray.from_arrays([0, len(batch)], batch["id"])
        yield pa.record_batch({"ids": ids} | arrays)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, DictionaryEncodedBlock]]:
    for batch in batches:
        for ids, codes, values, cardinalities in zip(*batch.columns):
            yield ids.values, DictionaryEncodedBlock(
                np.frombuffer(codes.as_py(), np.int32).reshape(-1, len(ids)),
                np.frombuffer(values.as_py(), np.float64),
                np.frombuffer(cardinalities.as_py(), np.int32),
            )


def _compute_cluster_totals(
    blocks_df: DataFrame, centroids: Sequence[Centroid]
) -> list[list[int]]:
    """Sum `DictionaryEncodedBlock.totals` across blocks. Tasks emit one row per total and digit."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.ravel(
            sum(block.totals(centroids) for _, block in _decode_blocks(batches))
        )
        signs = np.where(totals < 0, -1, 1)
        magnitudes = np.abs(totals)
        for shift in range(0, int(magnitudes.max()).bit_length(), _DIGIT_BITS):
            digits = signs * ((magnitudes >> shift) % 2**_DIGIT_BITS).astype(np.int64)
            cells = np.arange(len(digits))
            yield pa.record_batch(
                {"cell": cells, "shift": 0 * cells + shift, "digit": digits}
            )

    digits_df = blocks_df.mapInArrow(
        sum_partition, "cell bigint, shift bigint, digit bigint"
    )
    cell_totals = defaultdict(int)
    for cell, shift, digit in digits_df.groupBy("cell", "shift").sum("digit").collect():
        cell_totals[cell] += digit << shift
    width = 2 + max(map(len, centroids), default=0)
    return [
        [cell_totals[row * width + col] for col in range(width)]
        for row in range(len(centroids))
    ]


def _assign_clusters(blocks_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _decode_blocks(batches):
            cluster_ids, distances = block.nearest(centroids)
            overflows = distances > _LARGEST_BIGINT
            nullable_distances = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            columns = [ids, cluster_ids.astype(np.int32), nullable_distances]
            yield pa.record_batch(columns, ["id", "cluster", "distance"])

    return blocks_df.mapInArrow(assign, "id bigint, cluster int, distance bigint")


def _summarize_clusters(
    vectors_df: DataFrame,
    centroids: Sequence[Centroid],
    totals: Sequence[Sequence[int]],
) -> DataFrame:
    def to_bigint_or_none(value: int) -> int | None:
        return value if value <= _LARGEST_BIGINT else None

    total_inertia = to_bigint_or_none(sum(inertia for _, inertia, *_ in totals))
    rows = (
        {
            "cluster": cluster_id,
            "size": size,
            "cluster_inertia": to_bigint_or_none(inertia),
            "inertia": total_inertia,
            "centroid_sha256": hashlib.sha256(
                ",".join(map(str, centroid)).encode()
            ).hexdigest(),
        }
        for cluster_id, (centroid, (size, inertia, *_)) in enumerate(
            zip(centroids, totals)
        )
    )
    schema = "cluster int, size bigint, cluster_inertia bigint, inertia bigint"
    return create_summary_df(
        vectors_df.sparkSession, rows, f"{schema}, centroid_sha256 string"
    )
