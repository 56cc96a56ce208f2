"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Vectors are sparse, with signed integer weights. Candidates are hash-partitioned into shards of
bounded size. Each task indexes its shard once and streams all queries against that index. The
per-shard results are then merged into a global top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    map_entries,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from placebook.algorithms.skew import top_per_group
from placebook.llm.arrays import lengths_to_offsets
from placebook.llm.rows import is_finite, whole_part
from placebook.scratch import materialize, materialize_with_metric

_LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Quantize dense vectors to `id` and `vector`, a map from position to floor(`scale` * x).

    Weights are stored as doubles, which represent the floored value exactly at any magnitude. Null
    vectors and vectors with a null or non-finite component are dropped.
    """
    scaled = transform(vector_column, lambda x: x.cast("double") * scale)
    terms = transform(vector_column, lambda _, position: position.cast("bigint"))
    vector = map_from_arrays(terms, transform(scaled, whole_part)).alias("vector")
    return vectors.filter(forall(scaled, is_finite)).select(
        col(id_column).alias("id"), vector
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_same_id: bool = True,
    weights_per_task: int = 2**21,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs have an integer `id` and a `vector` mapping integer terms to integer-valued
    weights; other columns are ignored. Missing terms and null weights count as 0, so vectors may
    be empty or differ in length, and a candidate that shares no term with a query scores 0. Ties
    are broken by ascending id. Scores are clamped to the int64 range.

    Rows with a null id or vector are dropped. For duplicate ids, the row whose sorted entries
    compare greatest is kept. `skip_same_id` excludes the candidate with the same id as the query.

    Each shard holds at most roughly `weights_per_task` weights, which bounds task memory. The
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    required_shards = zeroifnull(F.sum(size("entries") + 1)) / weights_per_task
    candidates, required_shards = materialize_with_metric(
        _deduplicate_by_id(candidates), required_shards
    )
    num_shards = max(
        math.ceil(required_shards),
        candidates.sparkSession.sparkContext.defaultParallelism,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_batches, index = [], None
        for batch in batches:
            if not index:
                candidate_batches.append(batch.filter(pc.invert(batch["is_query"])))
            query_batch = pa.table(batch.filter(batch["is_query"]))
            if query_batch.num_rows and candidate_batches[0].num_rows:
                index = index or PostingLists(
                    *_unpack_vectors(pa.Table.from_batches(candidate_batches))
                )
                yield search_batch(query_batch, index)

    def search_batch(query_batch: pa.Table, index: PostingLists) -> pa.RecordBatch:
        results, (ids, offsets, terms, weights) = [], _unpack_vectors(query_batch)
        for query_id, start, stop in zip(ids, offsets, offsets[1:]):
            excluded_id = query_id if skip_same_id else None
            top_ids, scores = index.search(
                terms[start:stop], weights[start:stop], k, excluded_id
            )
            results.append(np.stack([np.full_like(top_ids, query_id), top_ids, scores]))
        return pa.record_batch(
            list(np.concatenate(results, axis=1)), ["query_id", "id", "score"]
        )

    candidate_shard = pmod(xxhash64("id"), lit(num_shards)).cast("int").alias("shard")
    all_shards = explode(sequence(lit(0), lit(num_shards - 1)))
    shard_results = (
        candidates.select(candidate_shard, lit(False).alias("is_query"), "*")
        .union(
            materialize(_deduplicate_by_id(queries)).select(all_shards, lit(True), "*")
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_query", "id")
        .mapInArrow(search_partition, "query_id bigint, id bigint, score bigint")
    )
    merged = top_per_group(shard_results, ["query_id"], [desc("score"), asc("id")], k)
    return merged.select("query_id", col("place").alias("rank"), "id", "score")


class PostingLists:
    """An inverted index over one shard. `ids` must be sorted in ascending order.

    `visited` counts the postings scanned or probed across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        self._ids = ids
        order = np.argsort(terms, kind="stable")
        self._terms, lengths = np.unique(terms, return_counts=True)
        self._starts = lengths_to_offsets(lengths)
        self._rows = np.arange(len(ids)).repeat(np.diff(offsets))[order]
        self._weights = weights[order]
        self._lowest = np.minimum.reduceat(self._weights, self._starts[:-1])
        self._highest = np.maximum.reduceat(self._weights, self._starts[:-1])
        self.visited = 0

    def search(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        k: int,
        excluded_id: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows, ignoring `excluded_id`."""
        list_ids, weights, remaining_bounds = self._by_falling_bound(terms, weights)
        rows = np.flatnonzero(self._ids != excluded_id)
        scores = np.zeros(len(self._ids), weights.dtype)

        # Pick k seed rows using the posting lists with the highest upper bounds. Their minimum full
        # score is the pruning threshold, which every top-k row must reach.
        num_essential = math.ceil(len(list_ids) / 4)
        self._traverse(scores, list_ids[:num_essential], weights[:num_essential])
        seed_rows = (
            rows[np.argpartition(scores[rows], -k)[-k:]] if len(rows) > k else rows
        )
        remaining_terms = zip(list_ids[num_essential:], weights[num_essential:])
        threshold = min(
            scores[seed_rows]
            + sum(self._probe(seed_rows, *term) for term in remaining_terms),
            default=0,
        )

        # A list is essential if a row absent from all earlier lists could still reach the threshold.
        num_scanned = num_essential
        num_essential = max(
            num_essential, np.count_nonzero(remaining_bounds >= threshold)
        )
        self._traverse(
            scores,
            list_ids[num_scanned:num_essential],
            weights[num_scanned:num_essential],
        )

        # Probe the non-essential lists only for rows that can still reach the threshold.
        scores = scores[rows]
        for term_index in range(num_essential, len(list_ids)):
            is_competitive = scores + remaining_bounds[term_index] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
            scores += self._probe(rows, list_ids[term_index], weights[term_index])

        candidate_indices = np.flatnonzero(scores >= threshold)
        top_indices = candidate_indices[
            np.argsort(-scores[candidate_indices], kind="stable")[:k]
        ]
        return self._ids[rows[top_indices]], np.clip(
            scores[top_indices], _LONG.min, _LONG.max
        ).astype(np.int64)

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return list ids and query weights by descending upper bound, and the bounds' suffix sums."""
        is_used = np.isin(terms, self._terms) & (weights != 0)
        list_ids = np.searchsorted(self._terms, terms[is_used])
        weights = weights[is_used]
        extremes = np.stack([self._lowest[list_ids], self._highest[list_ids]])
        has_object_dtype = object in (extremes.dtype, weights.dtype)
        if (
            has_object_dtype
            or np.abs(extremes * weights.astype(float)).sum() >= 2.0**62
        ):
            weights = weights.astype(object)
        upper_bounds = (extremes * weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        return (
            list_ids[order],
            weights[order],
            np.cumsum(upper_bounds[order][::-1])[::-1],
        )

    def _postings(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[list_id], self._starts[list_id + 1])
        return self._rows[span], self._weights[span]

    def _traverse(
        self, scores: np.ndarray, list_ids: np.ndarray, query_weights: np.ndarray
    ) -> None:
        for list_id, query_weight in zip(list_ids, query_weights):
            rows, weights = self._postings(list_id)
            self.visited += len(rows)
            indexer = slice(None) if len(rows) == len(scores) else rows
            scores[indexer] += _multiply_weights(weights, query_weight)

    def _probe(
        self, target_rows: np.ndarray, list_id: int, query_weight: int
    ) -> np.ndarray:
        rows, weights = self._postings(list_id)
        self.visited += len(target_rows)
        if len(rows) == len(self._ids):
            return _multiply_weights(weights[target_rows], query_weight)
        positions = np.searchsorted(rows[:-1], target_rows)
        return _multiply_weights(
            np.where(rows[positions] == target_rows, weights[positions], 0),
            query_weight,
        )


def _multiply_weights(weights: np.ndarray, factor: int) -> np.ndarray:
    """Multiply in int64 for a numpy integer `factor`, or in arbitrary precision for a Python int."""
    return (weights.astype(object) if isinstance(factor, int) else weights) * factor


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    value_type = (
        "double"
        if vectors.schema["vector"].dataType.valueType == DoubleType()
        else "bigint"
    )
    entries = map_entries(col("vector").cast(f"map<bigint, {value_type}>"))
    return (
        vectors.filter("id IS NOT NULL AND vector IS NOT NULL")
        .groupBy(col("id").cast("bigint").alias("id"))
        .agg(F.max(sort_array(entries)).alias("entries"))
    )


def _unpack_vectors(
    vectors: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector ids, followed by their offsets, terms and weights in CSR layout."""
    entries = vectors["entries"].combine_chunks()
    offsets = lengths_to_offsets(pc.list_value_length(entries).to_numpy())
    terms, weights = entries.flatten().flatten()
    return (
        vectors["id"].to_numpy(),
        offsets,
        terms.to_numpy(),
        _to_integer_array(weights),
    )


def _to_integer_array(weights: pa.Array) -> np.ndarray:
    """Convert weights to int64, falling back to Python ints if any would overflow."""
    values = weights.fill_null(0).to_numpy()
    if values.dtype == np.int64 or np.abs(values).max(initial=0) < 2.0**63:
        return values.astype(np.int64)
    return np.array([int(value) for value in values], object)
