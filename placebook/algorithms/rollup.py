"""Hierarchical rollup of weights along directed edges from `source` to `target`.

A transitive closure would be quadratic in path length. However, most nodes in a hierarchy have a
single parent and therefore form trees. Within a tree, sums propagate by pointer jumping (1, 2, 4,
... edges per iteration) in a table with one row per node. Graph traversal is only needed to
propagate a tree's total from a root with multiple parents. A node whose only path leads around a
cycle is treated as its own root.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from placebook.algorithms.skew import join_skewed
from placebook.algorithms.traversal import reachable
from placebook.scratch import Workspace, materialize


def sum_descendant_weights(weights: DataFrame, edges: DataFrame) -> DataFrame:
    """For each `node`, sum the other columns of `weights` over all nodes that can reach it.

    Each descendant is counted once, even with multiple paths, and a node's own weight is excluded.
    A node with no weighted descendants either has zero sums or is omitted.
    """
    weight_cols = [name for name in weights.columns if name != "node"]
    edges = edges.filter("source != target")
    with Workspace(edges.sparkSession) as workspace:
        nodes = workspace.table(_build_nodes(weights, edges, weight_cols))
        # Most nodes are leaves, so roll single-parent leaves up into their parent and prune them.
        is_prunable_leaf = col("up").isNotNull() & ~col("is_inner")
        retained = nodes.filter(~is_prunable_leaf)
        leaves = nodes.filter(is_prunable_leaf)
        forest = _sum_by_node(
            [retained, _propagate_to_ancestors(leaves, weight_cols)],
            weight_cols,
            F.max("up").alias("up"),
        )
        trees = _subtree_sums(forest, weight_cols, workspace).dropna(
            how="all", subset=weight_cols
        )

        roots = trees.filter("node = origin").drop("node")
        start_nodes = join_skewed(
            edges.toDF("origin", "node"), roots, ["origin"], "left_semi"
        )
        internal_nodes = nodes.filter("is_inner").select(col("node").alias("source"))
        root_ancestors = reachable(
            start_nodes, join_skewed(edges, internal_nodes, ["source"], "left_semi")
        )
        contributions = [
            join_skewed(root_ancestors, roots, ["origin"]),
            # If a cycle leads from a root back into its tree, those nodes already have the total.
            trees.join(root_ancestors, ["origin", "node"], "left_anti"),
            retained.select(
                "node", *((-col(name)).alias(name) for name in weight_cols)
            ),
        ]
        return materialize(
            _sum_by_node(contributions, weight_cols).dropna(
                how="all", subset=weight_cols
            )
        )


def _build_nodes(
    weights: DataFrame, edges: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Return each node's weights, its parent (`up`) if unique, and whether it has incoming edges."""
    outgoing = edges.selectExpr("source AS node", "target AS up")
    incoming = edges.selectExpr("target AS node", "true AS is_inner")
    return _sum_by_node(
        [weights, outgoing, incoming],
        weight_cols,
        when(F.min("up") == F.max("up"), F.min("up")).alias("up"),
        (count("is_inner") > 0).alias("is_inner"),
    )


def _subtree_sums(
    forest: DataFrame, weight_cols: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Return each node's tree root (`origin`) and the sums over itself and its descendants.

    After k iterations, a node's sums cover descendants fewer than 2^k edges below it, and it
    points to either its 2^k-th ancestor (`up`) or its root.
    """
    root = when(col("up").isNull(), col("node"))
    initial_state, active_count = workspace.measured(
        forest.withColumn("origin", root), count("up")
    )
    state = initial_state
    previous_count = None
    previous_tables = []
    while active_count not in (0, previous_count):
        pointers = state.selectExpr("node AS via", "up", "origin")
        active_nodes = state.filter("up IS NOT NULL")
        next_pointers = join_skewed(
            active_nodes.selectExpr("node", "up AS via"), pointers, ["via"]
        )
        contributions = [
            state.drop("up"),
            _propagate_to_ancestors(active_nodes, weight_cols),
            next_pointers,
        ]
        next_state = _sum_by_node(
            contributions,
            weight_cols,
            F.max("up").alias("up"),
            F.max("origin").alias("origin"),
        )
        previous_count = active_count
        state, active_count = workspace.measured(next_state, count("up"))
        workspace.discard(*previous_tables)
        previous_tables = [state]

    # Nodes that are still active lead around a cycle, whose weights have been counted repeatedly.
    cyclic_nodes = initial_state.join(
        state.filter("up IS NOT NULL"), "node", "left_semi"
    )
    trees = state.filter("up IS NULL").unionByName(
        cyclic_nodes.withColumn("origin", col("node"))
    )
    return trees.drop("up")


def _propagate_to_ancestors(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    return nodes.select(col("up").alias("node"), *weight_cols)


def _sum_by_node(
    dfs: Sequence[DataFrame], weight_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in weight_cols), *extra_aggs
    )
