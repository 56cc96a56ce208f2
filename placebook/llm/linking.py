"""Group similar texts by their LSH band signatures without enumerating every pair in a bucket.

Two texts are linked if the weighted Jaccard similarity of their shingle bags meets the threshold.
No link between texts that share a band is lost, and groups are merged only by verified links. Most
pairs are never compared:

1. Texts with identical bags are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's hub, which connects a cluster of
   near-duplicates in linear time.
3. Buckets that still contain multiple groups are resolved exactly by prefix filtering (Xiao, Wang,
   Lin and Yu, WWW 2008) across groups. Texts with their own rare words produce no candidates. When
   all shingles are common, every pair is a candidate, so candidates are generated as blocks of
   texts and each pair of blocks is compared with a single matrix multiplication.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    log1p,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from placebook.algorithms.components import connected_components
from placebook.algorithms.skew import join_skewed
from placebook.llm.arrays import (
    hash_combine,
    ragged_indices,
    list_array,
    mix64,
    text_slices,
)
from placebook.llm.tiles import links_within_tiles
from placebook.llm.words import ShingleBags, ShingleConfig
from placebook.scratch import Workspace

SIGNATURE_SCHEMA = "digest bigint, bands array<bigint>"

# Growth factor of the logarithmic size bins used as a join key when finding the remaining links.
_SIZE_STEP = 1.04
# Tolerance on size bounds, so that rounding error cannot exclude a pair at the threshold.
_ROUNDING = 1e-3
# Target shingle count per block. A fixed overhead per text also bounds the texts per block.
_SHINGLES_PER_BLOCK = 2**18
_SHINGLES_PER_TEXT = 2**8


def signature_columns(
    bags: ShingleBags, signatures: np.ndarray, bands: int
) -> dict[str, pa.Array]:
    """Build the SIGNATURE_SCHEMA columns from one MinHash signature per bag."""
    band_keys = mix64(np.arange(bands, dtype=np.uint64))
    for row in np.split(signatures, signatures.shape[1] // bands, axis=1):
        band_keys = hash_combine(band_keys, row)
    return {
        "digest": pa.array(bags.digests().view(np.int64)),
        "bands": list_array(band_keys.astype(np.int64)),
    }


def find_similar_groups(
    signatures_df: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    shingling: ShingleConfig,
    threshold: float,
) -> DataFrame:
    """Return the `node` and `group` of every text that is linked to another.

    `signatures_df` must be materialized, with a bigint `id` and the SIGNATURE_SCHEMA columns.
    `with_text` adds a `text` column by `id` and is applied only to texts with a bucket collision.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with Workspace(signatures_df.sparkSession) as workspace:
        bag_key = ["digest", "first_band"]
        signatures_df = signatures_df.withColumn("first_band", col("bands")[0])
        deduplicated_df = workspace.table(
            signatures_df.groupBy(*bag_key).agg(
                F.min("id").alias("id"),
                count("*").alias("copies"),
                first("bands").alias("bands"),
            )
        )
        duplicate_bags_df = deduplicated_df.filter("copies > 1").select(
            *bag_key, col("id").alias("target")
        )
        duplicate_links_df = join_skewed(
            signatures_df.select(*bag_key, col("id").alias("source")),
            duplicate_bags_df,
            bag_key,
        )

        # Materialize the collisions to release the band shuffle data before shuffling the texts.
        candidates_df = workspace.table(
            with_text(workspace.table(_find_bucket_collisions(deduplicated_df)))
        )
        members_df = candidates_df.select(
            "id", "pull", explode("buckets").alias("bucket")
        )
        hub = max_by("id", struct("pull", bitwise_not("id"))).alias("hub")
        members_df = workspace.table(
            join_skewed(
                members_df, members_df.groupBy("bucket").agg(hub), ["bucket"]
            ).filter("id != hub")
        )

        hub_pairs_df = members_df.select(
            col("id").alias("source"), col("hub").alias("target")
        )
        links_df = _verified(
            hub_pairs_df.distinct(), candidates_df, shingling, threshold
        )
        groups_df = connected_components(
            links_df.unionByName(duplicate_links_df.drop(*bag_key))
        )

        unresolved_df, row_count = workspace.measured(
            _find_mixed_bucket_members(members_df, groups_df)
        )
        if row_count:
            texts_df = unresolved_df.join(candidates_df.select("id", "text"), "id")
            candidate_blocks_df = _find_candidate_blocks(
                _build_shingle_prefixes(texts_df, shingling, threshold, workspace),
                workspace,
            )
            block_texts_df = join_skewed(
                candidate_blocks_df, candidates_df.select("id", "text"), ["id"]
            )
            links_df, row_count = workspace.measured(
                links_within_tiles(block_texts_df, shingling, threshold)
            )
        if row_count:
            groups_df = connected_components(
                links_df.union(groups_df.select("node", "group"))
            )
        return groups_df


def _find_bucket_collisions(signatures_df: DataFrame) -> DataFrame:
    """Return colliding texts with their shared `buckets` and the sum of bucket sizes as `pull`.

    A cluster's most central text collides most often, so `pull` makes it the hub of its buckets.
    """
    entries_df = signatures_df.select("id", explode("bands").alias("bucket"))
    shared_buckets_df = entries_df.groupBy("bucket").count().filter("count > 1")
    return (
        join_skewed(entries_df, shared_buckets_df, ["bucket"])
        .groupBy("id")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("pull"))
    )


def _verified(
    pairs: DataFrame, suspects: DataFrame, shingling: ShingleConfig, threshold: float
) -> DataFrame:
    """Return the (`source`, `target`) pairs whose exact similarity meets the threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["source_text"]):
                chunk = batch[row_slice]
                texts = pa.concat_arrays([chunk["source_text"], chunk["target_text"]])
                encoded_texts = pc.dictionary_encode(texts)
                bags = shingling.bags(encoded_texts.dictionary)
                pair_indices = encoded_texts.indices.to_numpy().reshape(2, -1)
                intersection = np.array(
                    [
                        _intersection_weight(bags, *pair)
                        for pair in pair_indices.T.tolist()
                    ]
                )
                similarity = intersection / (
                    bags.sizes()[pair_indices].sum(axis=0) - intersection
                )
                yield chunk.select(["source", "target"]).filter(similarity >= threshold)

    for side in ("source", "target"):
        texts_df = suspects.select(
            col("id").alias(side), col("text").alias(f"{side}_text")
        )
        pairs = join_skewed(pairs, texts_df, [side])
    return pairs.mapInArrow(filter_similar_pairs, "source bigint, target bigint")


def _intersection_weight(bags: ShingleBags, left_idx: int, right_idx: int) -> int:
    (left_elements, left_weights), (right_elements, right_weights) = bags.row(
        left_idx
    ), bags.row(right_idx)
    indices = np.searchsorted(right_elements[:-1], left_elements)
    return np.minimum(left_weights, right_weights[indices]) @ (
        right_elements[indices] == left_elements
    )


def _find_mixed_bucket_members(
    members_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return the `id` and `group` of every member of a bucket that contains multiple groups."""
    members_df = members_df.join(
        groups_df.withColumnRenamed("node", "id"), "id", "left"
    ).select("bucket", "id", coalesce("group", "id").alias("group"))
    buckets_df = members_df.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    mixed_members_df = join_skewed(
        members_df, buckets_df.filter("is_mixed"), ["bucket"], "left_semi"
    )
    return mixed_members_df.select("id", "group").distinct()


def _build_shingle_prefixes(
    texts_df: DataFrame,
    shingling: ShingleConfig,
    threshold: float,
    workspace: Workspace,
) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest it shares with a match.

    Bags of sizes a and b with intersection c are similar if b <= c * (1 + t) / t - a. Here c is at
    most the total weight of that shingle and all more frequent ones, which gives the `largest` size
    of a match. Shingles found in only one group are ignored. `is_stray` is false for the group in
    which the shingle is most frequent. Texts with high overlap usually get the same `label`.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                bags = shingling.bags(batch["text"][row_slice])
                row_indices = ragged_indices(np.diff(bags.offsets))[0]
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(row_indices)
                        for name in ("id", "group")
                    }
                    | {
                        "size": bags.sizes()[row_indices],
                        "shingle": bags.elements.view(np.int64),
                        "weight": bags.weights,
                    }
                )

    schema = "id bigint, group bigint, size bigint, shingle bigint, weight bigint"
    shingles_df = workspace.table(texts_df.mapInArrow(explode_shingles, schema))
    shared_shingles_df = (
        shingles_df.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            count("*").alias("groups"),
            F.sum("count").alias("frequency"),
            F.max(struct("count", "group"))["group"].alias("main_group"),
        )
        .filter("groups > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "shingle")
    max_match_size = F.sum("weight").over(frequency_window) * (1 + 1 / threshold) - col(
        "size"
    )
    prefixes_df = workspace.table(
        join_skewed(shingles_df, shared_shingles_df, ["shingle"])
        .select(
            "shingle",
            "id",
            "group",
            "size",
            F.min("shingle").over(Window.partitionBy("id")).alias("label"),
            (col("group") != col("main_group")).alias("is_stray"),
            ceil(col("size") * threshold - _ROUNDING).alias("smallest"),
            floor(max_match_size + _ROUNDING).alias("largest"),
        )
        .filter("smallest <= largest")
    )
    workspace.discard(shingles_df)
    return prefixes_df


def _find_candidate_blocks(prefixes_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each text's `id` and `block` with every `other` block that may contain a match.

    Candidate pairs belong to different groups, share a prefix shingle and have compatible sizes.
    Only texts outside a shingle's main group probe for matches, so a group is never compared with
    itself. Binning by size turns the range join on candidate sizes into an equi-join.
    """

    def to_size_bin(size_column: str) -> Column:
        return floor(log1p(size_column) / math.log(_SIZE_STEP))

    def match_blocks(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        block_stats_df = right_df.groupBy(
            "shingle", "step", col("block").alias("other")
        ).agg(
            F.min("size").alias("other_size"),
            F.max("largest").alias("other_largest"),
            F.min("group").alias("first_group"),
            F.max("group").alias("last_group"),
        )
        return (
            join_skewed(left_df, block_stats_df, ["shingle", "step"])
            .filter("other_size <= largest AND size <= other_largest")
            .filter("group != first_group OR group != last_group")
            .select("id", "block", "other")
        )

    estimated_blocks = F.sum(col("size") + _SHINGLES_PER_TEXT) / _SHINGLES_PER_BLOCK
    texts_df = prefixes_df.select("label", "id", "size").distinct()
    block_counts_df = texts_df.groupBy("label").agg(
        ceil(estimated_blocks).alias("blocks")
    )
    block_id = xxhash64("label", pmod(xxhash64("id"), col("blocks")))
    blocked_df = workspace.table(
        join_skewed(prefixes_df, block_counts_df, ["label"]).withColumn(
            "block", block_id
        )
    )

    size_bins = explode(sequence(to_size_bin("smallest"), to_size_bin("largest")))
    probe_df = blocked_df.filter("is_stray").withColumn("step", size_bins)
    index_df = blocked_df.withColumn("step", to_size_bin("size"))
    return (
        match_blocks(probe_df, index_df)
        .union(match_blocks(index_df, probe_df))
        .distinct()
    )
