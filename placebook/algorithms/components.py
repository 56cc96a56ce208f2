"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from placebook.algorithms.skew import join_skewed
from placebook.scratch import Workspace, materialize

# Approximate number of edges a task contracts at a time, which bounds its memory use.
EDGES_PER_BLOCK = 200_000


def connected_components(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected component, `group`.

    Each iteration ranks the nodes randomly and merges those that select the same lowest-ranked
    local root. The graph never grows and loses a constant fraction of its nodes each time, so the
    iteration count is at worst logarithmic in its size. A component's label is one of its nodes.
    """
    with Workspace(links.sparkSession) as workspace:
        root_mappings = []
        links, edge_count = workspace.measured(_canonicalize_edges(links))
        while edge_count:
            blocks = links.coalesce(math.ceil(edge_count / links_per_block))
            roots = workspace.table(
                _find_local_roots(blocks, len(root_mappings), links_per_block)
            )
            root_mappings.append(roots)
            contracted, edge_count = workspace.measured(
                _canonicalize_edges(_contract_edges(links, roots))
            )
            workspace.discard(links)
            links = contracted

        components = (
            root_mappings.pop() if root_mappings else links.toDF("node", "group")
        )
        for roots in reversed(root_mappings):
            components = join_skewed(
                roots, components.toDF("group", "final"), ["group"], "left"
            ).select("node", coalesce("final", "group").alias("group"))
        return materialize(components)


def add_component_stats(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Replace each `node`'s `group` with that component's smallest node, size and `extra_aggs`."""
    component_stats = members.groupBy("group").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size"), *extra_aggs
    )
    return join_skewed(
        members.select("node", "group"), component_stats, ["group"]
    ).drop("group")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    ordered = links.select(
        least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
    )
    return ordered.where(col("source") != col("target")).distinct()


def _contract_edges(links: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = join_skewed(
            links, roots.withColumnRenamed("node", endpoint), [endpoint]
        )
        links = joined.drop(endpoint).withColumnRenamed("group", endpoint)
    return links


def _find_local_roots(links: DataFrame, seed: int, links_per_block: int) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any block of edges."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def iter_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_block:
                yield pd.concat(buffer)
                buffer = []
        if buffer:
            yield pd.concat(buffer)

    def find_block_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in iter_blocks(batches):
            endpoints, nodes = pd.factorize(pd.concat([block.source, block.target]))
            endpoints = endpoints.reshape(2, -1)
            hashes = np.empty(len(nodes), "int64")
            hashes[endpoints] = block[["source_draw", "target_draw"]].to_numpy().T
            rank_order = np.argsort(hashes)
            endpoints = np.argsort(rank_order)[endpoints]

            # Union-find: hook each edge's higher parent onto its lower one, then compress paths.
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                parent = parent[parent]
            root_idx = rank_order[parent]
            yield pd.DataFrame(
                {
                    "node": nodes[rank_order],
                    "draw": hashes[root_idx],
                    "group": nodes[root_idx],
                }
            )

    node_type = links.schema["source"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_draw": xxhash64(lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    return (
        links.withColumns(hash_cols)
        .mapInPandas(
            find_block_roots, f"node {node_type}, draw bigint, group {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("draw", "group"))["group"].alias("group"))
    )
