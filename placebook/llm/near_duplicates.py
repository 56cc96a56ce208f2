"""Near-duplicate detection with DartMinHash (Christiani, "Fast Sketching for Weighted Sets", 2020).

Each document is a set of word shingles weighted by frequency. Each element defines a strip in
(weight, rank) space, bounded by its weight and unbounded in rank, containing random points called
darts. Darts are generated by hashing their positions, so they are consistent across documents. Each
signature coordinate keeps the lowest-ranked dart that hits the document, and two documents match in
a coordinate with probability equal to their weighted Jaccard similarity. Only low-ranked darts are
generated, so k coordinates for n elements cost about n + k log k rather than n * k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json

from placebook.algorithms.skew import join_skewed
from placebook.llm.arrays import hash_combine, ragged_indices, mix64, text_slices
from placebook.llm.linking import (
    SIGNATURE_SCHEMA,
    signature_columns,
    find_similar_groups,
)
from placebook.llm.rows import DOCUMENT_KEY, select_keyed_texts, text_hash, with_row_ids
from placebook.llm.words import SHINGLE_WORDS, ShingleBags, ShingleConfig
from placebook.scratch import Workspace, materialize

# Inverse CDF of Poisson(1): maps a 16-bit random value to the dart count of a unit-area cell.
_DARTS_IN_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
)


def near_duplicate_groups(
    documents_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 32,
    rows_per_band: int = 6,
) -> DataFrame:
    """Return the `group_id`, `group_size` and `is_duplicate` flag for every document.

    Documents are linked if the weighted Jaccard similarity of their lowercased shingle counts is at
    least `threshold`, and groups are the connected components. Every link is verified against the
    full texts. With the default bands, the false negative rate at exactly 0.8 is 1 in 16,000.

    `group_id` is the group's smallest `doc_id`; its other documents are duplicates. Null, empty and
    blank texts form one group, and a text shorter than a shingle matches only the same words.
    Duplicate rows count as one document and yield one output row. Rows with the same id but
    different text are separate documents. Rows with a null id are dropped, and other columns are
    ignored. Empty input yields no rows.
    """
    groups_df = _find_duplicate_groups(
        documents_df,
        threshold,
        ShingleConfig(shingle_words, True),
        bands,
        rows_per_band,
    )
    return groups_df.drop("text_hash")


def drop_near_duplicates(
    documents_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 32,
    rows_per_band: int = 6,
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group, preserving all columns regardless of name.

    Repeated rows are deduplicated. Rows with a null id are never compared and are all kept.
    """
    groups_df = _find_duplicate_groups(
        documents_df,
        threshold,
        ShingleConfig(shingle_words, True),
        bands,
        rows_per_band,
    )
    keyed_df = documents_df.select("doc_id", text_hash(), struct("*").alias("row"))
    tie_breaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(tie_breaker)
    )
    deduplicated_df = (
        keyed_df.withColumn("place", row_number)
        .filter("place = 1")
        .join(groups_df.filter("NOT is_duplicate"), DOCUMENT_KEY, "left_semi")
    )
    return deduplicated_df.select("row.*").union(documents_df.filter("doc_id IS NULL"))


def dart_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute a signature of `num_hashes` dart hashes per bag. Any positive weights are allowed."""
    sizes = bags.sizes()
    bag_indices = np.arange(len(sizes)).repeat(np.diff(bags.offsets))
    min_ranks = np.full((len(sizes), num_hashes), np.inf)
    signatures = np.zeros((len(sizes), num_hashes), np.uint64)

    # This many darts usually fill every coordinate. Incomplete signatures are retried with more.
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    is_incomplete = np.ones(len(sizes), bool)
    while is_incomplete.any():
        pending = np.flatnonzero(is_incomplete[bag_indices])
        rows = bag_indices[pending]
        element_idx, dart_hashes, ranks = _generate_darts(
            bags.elements[pending], bags.weights[pending], num_darts / sizes[rows]
        )
        flat_idx = rows[element_idx] * num_hashes + _hash_to_range(
            mix64(dart_hashes), num_hashes
        )
        np.minimum.at(min_ranks.ravel(), flat_idx, ranks)
        min_idx = np.flatnonzero(min_ranks.ravel()[flat_idx] == ranks)
        signatures.ravel()[flat_idx[min_idx]] = dart_hashes[min_idx]
        is_incomplete = np.isinf(min_ranks).any(axis=1)
        num_darts *= 1.5
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, hash and rank of each dart within the weight and rank limits.

    Region r of a strip covers weights from 2^r - 1 to 2^(r+1) - 1 and is split into unit-area cells
    along the rank axis. Even large weights need few regions, and only low-rank cells are evaluated.
    """
    element_idx, region = ragged_indices(np.ceil(np.log2(weights + 1)).astype(np.int64))
    widths = np.exp2(region)
    region_hashes = hash_combine(elements[element_idx], region)
    heights = max_ranks[element_idx] * widths
    coverage = (weights[element_idx] + 1) / widths - 1

    region_idx, level = ragged_indices(np.ceil(heights).astype(np.int64))
    cell_hashes = hash_combine(region_hashes[region_idx], level)
    cell_idx, dart_idx = ragged_indices(
        _DARTS_IN_CELL[_hash_to_range(cell_hashes, 2**16)]
    )
    dart_hashes = hash_combine(cell_hashes[cell_idx], dart_idx)

    dart_regions = region_idx[cell_idx]
    weight_pos, rank_pos = dart_hashes.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    rank_pos += level[cell_idx]
    hits = np.flatnonzero(
        (weight_pos < coverage[dart_regions]) & (rank_pos < heights[dart_regions])
    )
    dart_regions = dart_regions[hits]
    return (
        element_idx[dart_regions],
        dart_hashes[hits],
        rank_pos[hits] / widths[dart_regions],
    )


def _hash_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map hashes uniformly to integers in [0, `limit`)."""
    return ((hashes >> np.uint64(32)) * np.uint64(limit) >> np.uint64(32)).view(
        np.int64
    )


def _find_duplicate_groups(
    documents_df: DataFrame,
    threshold: float,
    shingling: ShingleConfig,
    bands: int,
    rows_per_band: int,
) -> DataFrame:
    num_hashes = bands * rows_per_band

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], per_row=32 * num_hashes):
                bags = shingling.bags(batch["text"][row_slice])
                key_columns = {name: batch[name][row_slice] for name in DOCUMENT_KEY}
                signatures = dart_signatures(bags, num_hashes)
                yield pa.record_batch(
                    key_columns | signature_columns(bags, signatures, bands)
                )

    texts_df = select_keyed_texts(documents_df)
    with Workspace(documents_df.sparkSession) as workspace:
        signatures_df = texts_df.mapInArrow(
            compute_signatures, f"doc_id bigint, text_hash bigint, {SIGNATURE_SCHEMA}"
        )
        signatures_df = workspace.table(with_row_ids(signatures_df))
        keys_df = signatures_df.select("id", *DOCUMENT_KEY)

        def with_text(df: DataFrame) -> DataFrame:
            matched_df = join_skewed(texts_df, df.join(keys_df, "id"), DOCUMENT_KEY)
            return matched_df.dropDuplicates(DOCUMENT_KEY)

        components_df = find_similar_groups(
            signatures_df, with_text, shingling, threshold
        )
        members_df = (
            keys_df.join(components_df.withColumnRenamed("node", "id"), "id", "left")
            .select(*DOCUMENT_KEY, coalesce("group", "id").alias("group"))
            .distinct()
        )
        key = struct(*DOCUMENT_KEY)
        groups_df = members_df.groupBy("group").agg(
            F.min(key).alias("first"), F.count("*").alias("size")
        )
        return materialize(
            join_skewed(members_df, groups_df, ["group"]).select(
                *DOCUMENT_KEY,
                col("first.doc_id").alias("group_id"),
                col("size").alias("group_size"),
                (key != col("first")).alias("is_duplicate"),
            )
        )
