"""Graph traversals over class hierarchies, region hierarchies and ID redirects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from placebook import vocabulary as terms
from placebook.algorithms.components import add_component_stats
from placebook.algorithms.rollup import sum_descendant_weights
from placebook.algorithms.skew import join_skewed
from placebook.algorithms.traversal import loop_members, reachable, reverse_edges
from placebook.functions.numbers import positive_or_null
from placebook.operators import facts
from placebook.scratch import Workspace, materialize
from placebook.summaries import create_summary_df


def find_cities_with_subclasses(triples: DataFrame) -> DataFrame:
    """Find instances of the city class or any subclass, each with its minimum-depth city class."""
    root = {"origin": terms.CITY_CLASS, "node": terms.CITY_CLASS}
    start_nodes = create_summary_df(
        triples.sparkSession, [root], "origin string, node string"
    )
    classes = reachable(
        start_nodes, reverse_edges(facts.links(triples, terms.SUBCLASS_OF))
    ).select(col("node").alias("class_id"), col("hops").alias("depth"))
    instances = facts.links(triples, terms.INSTANCE_OF).toDF("city_id", "class_id")
    return (
        join_skewed(instances, classes, ["class_id"])
        .groupBy("city_id")
        .agg(F.min(struct("depth", "class_id")).alias("closest"))
        .join(
            facts.get_english_names(triples, "city_id", "english_name"),
            "city_id",
            "left",
        )
        .select("city_id", "closest.class_id", "closest.depth", "english_name")
    )


def find_city_ancestors(triples: DataFrame) -> DataFrame:
    """Find each city's direct and transitive ancestor regions, with the minimum hop count."""
    cities, ancestors = _traverse_ancestors(triples)
    non_root_nodes = facts.stated(triples, terms.LOCATED_IN).select(
        col("subject").alias("region_id"), lit(False).alias("is_top")
    )
    # Add region attributes first, before the join with cities fans regions out into hot keys.
    regions = (
        ancestors.select("region_id")
        .distinct()
        .join(
            facts.get_english_names(triples, "region_id", "ancestor_name"),
            "region_id",
            "left",
        )
        .join(non_root_nodes.distinct(), "region_id", "left")
        .fillna({"is_top": True})
    )
    ancestor_id = col("region_id").alias("ancestor_id")
    return (
        join_skewed(cities, join_skewed(ancestors, regions, ["region_id"]), ["origin"])
        .filter(col("region_id") != col("city_id"))
        .select("city_id", ancestor_id, "hops", "ancestor_name", "is_top")
    )


def compute_region_totals(triples: DataFrame) -> DataFrame:
    """Roll up city counts and population totals to every region.

    A city counts once per region regardless of path count. A city in a cycle does not count itself.
    """
    population = positive_or_null(col("population"))
    cities = facts.cities(triples, facts.POPULATION).select(
        col("city_id").alias("node"),
        lit(1).alias("cities"),
        population.isNotNull().cast("int").alias("with_population"),
        zeroifnull(population).cast("decimal(20,0)").alias("total_population"),
    )
    with Workspace(triples.sparkSession) as workspace:
        cities = workspace.table(cities)
        edges = workspace.table(
            facts.links(triples, terms.LOCATED_IN).filter("source != target")
        )
        direct_counts = (
            edges.join(
                cities.select(col("node").alias("source")), "source", "left_semi"
            )
            .groupBy(col("target").alias("node"))
            .agg(count_distinct("source").alias("direct_cities"))
        )
        totals = (
            sum_descendant_weights(cities, edges)
            .filter("cities > 0")
            .join(direct_counts, "node", "left")
        )
        return materialize(
            totals.select(
                col("node").alias("region_id"),
                "cities",
                zeroifnull("direct_cities").alias("direct_cities"),
                "with_population",
                col("total_population").try_cast("bigint").alias("total_population"),
            )
        )


def infer_countries_from_regions(triples: DataFrame) -> DataFrame:
    """Infer each city's missing country from the nearest ancestor regions that have one.

    Countries propagate down the hierarchy, and only through entities with no country of their own.
    """
    country_edges = facts.links(triples, terms.COUNTRY)
    propagation_edges = materialize(
        join_skewed(
            facts.links(triples, terms.LOCATED_IN),
            country_edges.select("source").distinct(),
            ["source"],
            "left_anti",
        )
    )
    start_nodes = join_skewed(
        country_edges.toDF("node", "origin"),
        propagation_edges.select(col("target").alias("node")).distinct(),
        ["node"],
        "left_semi",
    )
    nearest_countries = (
        reachable(start_nodes, reverse_edges(propagation_edges))
        .groupBy(col("node").alias("city_id"), "hops")
        .agg(F.min("origin").alias("country_id"), count("*").alias("candidates"))
        .groupBy("city_id")
        .agg(F.min(struct("hops", "country_id", "candidates")).alias("nearest"))
    )
    return (
        facts.cities(triples, facts.FIRST_COUNTRY)
        .filter(col("country_id").isNull())
        .join(nearest_countries, "city_id", "left")
        .select("city_id", "nearest.country_id", "nearest.hops", "nearest.candidates")
        .fillna({"candidates": 0})
    )


def find_region_cycles(triples: DataFrame) -> DataFrame:
    """Find entities in containment cycles, grouped by strongly connected component."""
    cycle_members = loop_members(facts.links(triples, terms.LOCATED_IN))
    return add_component_stats(cycle_members).withColumnRenamed("node", "entity_id")


def resolve_id_redirects(records: DataFrame, triples: DataFrame) -> DataFrame:
    """Resolve each stored ID that was merged in the graph to the final ID in its redirect chain.

    Chains that lead into a cycle cannot be resolved and produce nulls.
    """
    redirects = materialize(
        facts.stated(triples, terms.MERGED_INTO)
        .groupBy(col("subject").alias("source"))
        .agg(F.min("object").alias("target"))
    )
    terminal_ids = (
        redirects.select("target").distinct().subtract(redirects.select("source"))
    )
    start_nodes = terminal_ids.select("target", "target").toDF("origin", "node")
    chains = reachable(start_nodes, reverse_edges(redirects)).toDF(
        "final_id", "city_id", "hops"
    )

    published_ids = records.select("city_id").distinct()
    merged_ids = published_ids.join(
        redirects.toDF("city_id", "successor"), "city_id", "left_semi"
    )
    resolved = merged_ids.join(chains, "city_id", "left")
    ids_by_flag = {
        "final_is_city": facts.get_city_ids(triples),
        "final_is_published": published_ids,
    }
    for flag, ids in ids_by_flag.items():
        flagged_ids = ids.toDF("final_id").withColumn(flag, lit(True))
        resolved = join_skewed(resolved, flagged_ids, ["final_id"], "left").fillna(
            {flag: False}
        )
    return resolved.select("city_id", "final_id", "hops", *ids_by_flag)


def _traverse_ancestors(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return cities with their `origin`, and each origin's ancestors with `hops` from its cities.

    Cities with the same single parent share an origin, so their ancestors are traversed once. Only
    a city with multiple parents is its own origin.
    """
    first_parent = col("first_parent")
    last_parent = col("last_parent")
    start_id = when(first_parent == last_parent, first_parent).otherwise(col("city_id"))
    cities = materialize(
        facts.cities(
            triples,
            facts.Attribute("first_parent", terms.LOCATED_IN, F.min),
            facts.Attribute("last_parent", terms.LOCATED_IN, F.max),
        )
        .filter(first_parent.isNotNull())
        .withColumn(
            "origin",
            struct(
                start_id.alias("start"),
                (first_parent == last_parent).alias("is_shared"),
            ),
        )
        .drop(first_parent, last_parent)
    )
    edges = facts.links(triples, terms.LOCATED_IN)
    start_nodes = join_skewed(edges.toDF("city_id", "node"), cities, ["city_id"])
    parent_ids = facts.stated(triples, terms.LOCATED_IN).select(
        col("object").alias("source")
    )
    region_edges = join_skewed(edges, parent_ids.distinct(), ["source"], "left_semi")
    ancestors = reachable(start_nodes.select("origin", "node").distinct(), region_edges)
    return cities, ancestors.withColumnRenamed("node", "region_id").withColumn(
        "hops", ancestors.hops + 1
    )
