"""Traversal of directed graphs with (`source`, `target`) edges. Branches and cycles are allowed.

Advancing one edge per Spark job would take as many jobs as the longest path has edges. These
traversals double the walk length on each iteration, so a path of 1,000 edges takes ten.
Walks are not concatenated at hubs (nodes with high in- and out-degree), to avoid a join explosion.
Crossing a hub takes a separate iteration, while walks elsewhere in the graph keep doubling.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from placebook.algorithms.skew import join_skewed
from placebook.scratch import Workspace, materialize

# A node is a hub if concatenating its walks would grow their count by more than this factor.
_MAX_GROWTH = 4


def reachable(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every `node` reachable from each `origin`, with the minimum number of `hops`.

    `start_nodes` maps each `origin` to one or more `node` values at hop zero. Each iteration
    materializes only the frontier: nodes reached for the first time or in fewer hops than before.
    """
    min_hops = F.min("hops").alias("hops")
    with Workspace(links.sparkSession) as workspace:
        visited = frontier = workspace.table(
            start_nodes.select("origin", "node", lit(0).alias("hops"))
        )
        for longest, shorter in _iter_doubling_walks(links, workspace):
            expanded = _advance_along_walks(visited, longest).unionByName(
                _advance_along_walks(frontier, shorter)
            )
            candidates = expanded.selectExpr("origin", "node", "hops + length AS hops")
            frontier, frontier_size = workspace.measured(
                visited.withColumnRenamed("hops", "known")
                .unionByName(candidates, allowMissingColumns=True)
                .groupBy("origin", "node")
                .agg(min_hops, F.min("known").alias("known"))
                .filter("known IS NULL OR hops < known")
                .drop("known")
            )
            if not frontier_size:
                return materialize(visited.groupBy("origin", "node").agg(min_hops))
            visited = visited.union(frontier)


def loop_members(links: DataFrame) -> DataFrame:
    """Return every `node` on a cycle, with its strongly connected component as `group`.

    Nodes are ranked randomly. A node that can reach its lowest-ranked upstream node is in that
    node's component. No component spans an edge whose endpoints differ in minimum downstream or
    upstream rank, so each iteration resolves some components and splits the rest of the graph into
    smaller subgraphs.
    """
    members = links.select(
        col("source").alias("node"), col("target").alias("group")
    ).limit(0)
    with Workspace(links.sparkSession) as workspace:
        links, unresolved_count = _prune_acyclic_edges(links, workspace)
        while unresolved_count:
            with Workspace(links.sparkSession) as temp_workspace:
                min_ranks = _min_reachable_ranks(links, temp_workspace)
                internal_edges = join_skewed(
                    join_skewed(
                        links, min_ranks.withColumnRenamed("node", "source"), ["source"]
                    ),
                    min_ranks.withColumnRenamed("node", "target"),
                    ["target", "ahead", "behind"],
                )
                is_resolved = col("ahead") == col("behind")
                internal_edges, unresolved_count = workspace.measured(
                    internal_edges, count_if(~is_resolved)
                )
            members = members.union(
                internal_edges.filter(is_resolved).select("source", "ahead.node")
            )
            links = internal_edges.filter(~is_resolved).select("source", "target")
        return materialize(members.distinct())


def reverse_edges(links: DataFrame) -> DataFrame:
    return links.withColumns({"source": col("target"), "target": col("source")})


def _iter_doubling_walks(
    links: DataFrame, workspace: Workspace
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield walks of `length` 1, 2, 4, ... indefinitely, each paired with all shorter levels."""
    longest, walk_count = workspace.measured(_edges_to_walks(links).distinct())
    levels = [longest.limit(0)]
    while walk_count:
        yield longest, reduce(DataFrame.union, levels)
        levels.append(longest)
        doubled = _concatenate_walks(longest, _find_hubs(longest))
        # A walk cannot be a shortest path if it is closed or too long for the remaining walk count.
        may_be_shortest = (col("source") != col("target")) & (
            col("length") < 2 * walk_count
        )
        longest, walk_count = workspace.measured(
            doubled.filter(may_be_shortest).distinct()
        )
    while True:
        yield levels[0], reduce(DataFrame.union, levels)


def _edges_to_walks(links: DataFrame) -> DataFrame:
    return links.select("source", "target", lit(1).alias("length"))


def _degrees(walks: DataFrame) -> DataFrame:
    """Return the in-degree (`arriving`) and out-degree (`leaving`) of each `node` in `walks`."""
    endpoints = walks.select(
        posexplode(array("source", "target")).alias("is_end", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum("is_end").alias("arriving"), F.sum(1 - col("is_end")).alias("leaving")
    )


def _find_hubs(walks: DataFrame) -> DataFrame:
    in_degree = col("arriving").cast("double")
    out_degree = col("leaving")
    is_hub = in_degree * out_degree > _MAX_GROWTH * (in_degree + out_degree)
    return _degrees(walks).filter(is_hub).select("node")


def _concatenate_walks(walks: DataFrame, hubs: DataFrame) -> DataFrame:
    """Extend each walk that does not end at a hub with every walk that starts at its target."""
    prefixes = join_skewed(
        walks.toDF("source", "node", "before"), hubs, ["node"], "left_anti"
    )
    joined = _advance_along_walks(prefixes, walks)
    return joined.selectExpr("source", "node AS target", "before + length AS length")


def _advance_along_walks(df: DataFrame, walks: DataFrame) -> DataFrame:
    """Advance each row's `node` along every outgoing walk, attaching the walk's `length`."""
    outgoing = walks.withColumnRenamed("source", "node")
    return (
        join_skewed(df, outgoing, ["node"])
        .drop("node")
        .withColumnRenamed("target", "node")
    )


def _prune_acyclic_edges(
    links: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Cheaply prune most edges that are not on a cycle, and return the rest with their count.

    Only nodes on a cycle have incoming and outgoing walks that are arbitrarily long or reach a hub.
    """
    with Workspace(links.sparkSession) as temp_workspace:
        walks = temp_workspace.table(
            _edges_to_walks(
                _induced_subgraph(links, _find_interior_nodes(links))
            ).distinct()
        )
        previous_count = None
        while True:
            nodes, node_count = temp_workspace.measured(_find_interior_nodes(walks))
            if node_count in (0, previous_count):
                return workspace.measured(_induced_subgraph(links, nodes).distinct())
            hubs = _find_hubs(walks)
            hub_walks = (
                _filter_edges_by_endpoint(walks, endpoint, hubs)
                for endpoint in ("source", "target")
            )
            next_walks = _edges_to_walks(
                reduce(
                    DataFrame.unionByName, hub_walks, _concatenate_walks(walks, hubs)
                )
            )
            next_walks = temp_workspace.table(next_walks.distinct())
            temp_workspace.discard(walks, nodes)
            walks, previous_count = next_walks, node_count


def _find_interior_nodes(walks: DataFrame) -> DataFrame:
    return _degrees(walks).filter("arriving > 0 AND leaving > 0").select("node")


def _induced_subgraph(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return _filter_edges_by_endpoint(
        _filter_edges_by_endpoint(links, "source", nodes), "target", nodes
    )


def _filter_edges_by_endpoint(
    links: DataFrame, endpoint: str, nodes: DataFrame
) -> DataFrame:
    return join_skewed(links, nodes.toDF(endpoint), [endpoint], "left_semi").select(
        *links.columns
    )


def _min_reachable_ranks(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each node's minimum downstream (`ahead`) and upstream (`behind`) rank."""
    rank = struct(xxhash64("node").alias("draw"), "node")
    ranks = links.select(explode(array("source", "target")).alias("node")).distinct()
    ranks = ranks.withColumns({"ahead": rank, "behind": rank})
    rank_pair = struct("ahead", "behind")
    previous_tables = []
    for longest, shorter in _iter_doubling_walks(links, workspace):
        walks = longest.union(shorter).drop("length")
        downstream = _advance_along_walks(ranks.select("node", "behind"), walks)
        upstream = _advance_along_walks(
            ranks.select("node", "ahead"), reverse_edges(walks)
        )
        candidates = (
            ranks.withColumn("before", rank_pair)
            .unionByName(downstream, allowMissingColumns=True)
            .unionByName(upstream, allowMissingColumns=True)
        )
        min_ranks = candidates.groupBy("node").agg(
            *(F.min(name).alias(name) for name in ("ahead", "behind", "before"))
        )
        ranks, changed_count = workspace.measured(
            min_ranks, count_if(rank_pair != col("before"))
        )
        workspace.discard(*previous_tables)
        previous_tables = [ranks]
        if not changed_count:
            return ranks.drop("before")
