import itertools
import math
import random
import string
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct, when

from placebook.algorithms import rollup, similarity, spatial, traversal
from placebook.algorithms.components import connected_components
from placebook.algorithms.ordering import range_partition_split_ties, add_row_numbers
from placebook.algorithms.similarity import find_similar_text_pairs
from placebook.algorithms.spatial import find_nearest_sites, build_proximity_edges
from placebook.functions.geo import unit_vector
from tests import brute_force
from tests.helpers import (
    collect_rows,
    settings,
    table,
    collect_unique_tuples,
    written_plans,
)


def make_chain_edges(prefix, length):
    return [(f"{prefix}{index}", f"{prefix}{index + 1}") for index in range(length)]


def make_cycle_edges(prefix, length):
    return [
        *make_chain_edges(prefix, length - 1),
        (f"{prefix}{length - 1}", f"{prefix}0"),
    ]


def make_random_edges(prefix, num_nodes, num_edges):
    rng = random.Random(num_edges)
    return [
        tuple(f"{prefix}{rng.randrange(num_nodes)}" for _ in "st")
        for _ in range(num_edges)
    ]


def hub(prefix, num_spokes):
    names = [f"{prefix}{index}" for index in range(1, num_spokes + 1)]
    return [
        edge for name in names for edge in ((f"{prefix}0", name), (name, f"{prefix}0"))
    ]


GRAPHS = {
    "empty": [],
    "long": [
        *make_chain_edges("a", 600),
        ("a600", "b5"),
        *make_cycle_edges("b", 257),
        ("b9", "c0"),
        *make_cycle_edges("c", 2),
        ("d0", "d0"),
    ],
    "tangled": [
        *make_random_edges("a", 60, 75),
        *make_random_edges("b", 12, 60),
        ("a0", "b0"),
    ],
    "hub": [*hub("a", 300), *make_chain_edges("b", 5), ("a7", "b0")],
    # The path through the hubs has fewer edges than the path around them but needs more iterations.
    "detour": [
        *make_chain_edges("a", 24),
        *(edge for name in "pqrstu" for edge in hub(name, 20)),
        *itertools.pairwise(["a0", "p0", "q0", "r0", "s0", "t0", "u0", "a15"]),
    ],
}


def create_edges_df(spark, edges):
    return table(spark, "source string, target string", edges)


def collect_groups(members_df):
    groups = defaultdict(set)
    for node, group in collect_unique_tuples(members_df, "node", "group"):
        groups[group].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("name", GRAPHS)
def test_reachable_returns_shortest_path_lengths(spark, name):
    edges = GRAPHS[name]
    origins = ["a0", "a3", "b1", "unknown"]
    starts_df = table(spark, "origin string, node string", zip(origins, origins))
    expected = {
        (origin, node, hops)
        for origin in origins
        for node, hops in (
            brute_force.shortest_path_lengths(origin, edges) | {origin: 0}
        ).items()
    }
    reachable_df = traversal.reachable(starts_df, create_edges_df(spark, edges))
    assert collect_unique_tuples(reachable_df, "origin", "node", "hops") == expected


def test_disconnected_hub_adds_no_iterations_to_chain_traversal(spark):
    starts_df = table(spark, "origin string, node string", [("a0", "a0")])
    write_counts = []
    for edges in (
        make_chain_edges("a", 40),
        make_chain_edges("a", 40) + hub("z", 2100),
    ):
        with written_plans(spark) as plans:
            assert (
                traversal.reachable(starts_df, create_edges_df(spark, edges)).count()
                == 41
            )
        write_counts.append(len(plans))
    assert write_counts[0] == write_counts[1] < 20


def test_rollup_counts_each_node_once_per_ancestor(spark):
    edges = [
        *GRAPHS["tangled"],
        *make_chain_edges("c", 9),
        ("c9", "d1"),
        *make_cycle_edges("d", 3),
        ("e0", "e0"),
    ]
    edges += [
        *make_chain_edges("f", 6),
        ("f6", "f3"),
        ("f6", "c4"),
        ("g0", "f1"),
        ("g0", "f2"),
    ] * 2
    nodes = sorted({node for edge in edges for node in edge} | {"unlinked"})
    weights = {node: 3 ** (index % 30) for index, node in enumerate(nodes) if index % 5}
    expected = Counter()
    for node, weight in weights.items():
        expected.update(
            dict.fromkeys(
                brute_force.shortest_path_lengths(node, edges).keys() - {node}, weight
            )
        )
    weights_df = table(spark, "node string, weight bigint", weights.items())
    totals_df = rollup.sum_descendant_weights(weights_df, create_edges_df(spark, edges))
    assert collect_unique_tuples(totals_df.filter("weight != 0")) == set(
        expected.items()
    )
    assert rollup.sum_descendant_weights(
        weights_df.limit(0), create_edges_df(spark, [])
    ).isEmpty()


def test_rollup_avoids_transitive_closure_on_chains(spark, monkeypatch):
    pair_counts = []

    def reachable_spy(starts, links):
        reachable_df = traversal.reachable(starts, links)
        pair_counts.append(reachable_df.count())
        return reachable_df

    monkeypatch.setattr(rollup, "reachable", reachable_spy)
    edges_df = create_edges_df(
        spark, [*make_chain_edges("a", 500), ("a500", "b"), ("a500", "c")]
    )
    weights_df = table(
        spark, "node string, weight bigint", [(f"a{n}", 1) for n in range(501)]
    )
    expected = {(f"a{n}", n) for n in range(1, 501)} | {("b", 501), ("c", 501)}
    assert (
        collect_unique_tuples(rollup.sum_descendant_weights(weights_df, edges_df))
        == expected
    )
    assert pair_counts == [2]


@pytest.mark.parametrize("name", GRAPHS)
def test_loop_members_returns_cyclic_strongly_connected_components(spark, name):
    edges = GRAPHS[name]
    reachability = {
        source: brute_force.shortest_path_lengths(source, edges) for source, _ in edges
    }
    expected = {
        frozenset(other for other in reached if node in reachability.get(other, ()))
        for node, reached in reachability.items()
        if node in reached
    }
    assert (
        collect_groups(traversal.loop_members(create_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(spark, name):
    edges = GRAPHS[name] + make_random_edges("z", 300, len(GRAPHS[name]) // 4)
    # Small batches keep any one task from seeing a whole component.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        components_df = connected_components(
            create_edges_df(spark, edges), links_per_block=20
        )
    assert collect_groups(components_df) == brute_force.find_connected_components(edges)


def generate_clustered_points(seed, per_cluster):
    """Generate clusters of widely varying density, including the antimeridian and both poles."""
    rng = random.Random(seed)
    clusters = [
        (48, 11, 1.5),
        (48.2, 11.2, 0.02),
        (48.2, 11.2, 1e-6),
        (0, 180, 0.4),
        (0, 0, 0.3),
    ]
    points = [(48.3, 11.3)] * per_cluster + [(90, 0), (90, 77), (-90, 5), (-30, -60)]
    for _ in range(per_cluster):
        points.append((90 - rng.uniform(0, 0.5), rng.uniform(-180, 180)))
        for latitude, longitude, spread in clusters:
            raw_lon = longitude + rng.uniform(-spread, spread)
            points.append(
                (latitude + rng.uniform(-spread, spread), (raw_lon + 180) % 360 - 180)
            )
    return {f"P{index:05}": point for index, point in enumerate(points)}


def create_points_df(spark, points, id_column):
    rows = [(name, *map(float, point)) for name, point in points.items()]
    df = table(spark, f"{id_column} string, latitude double, longitude double", rows)
    return df.select(
        id_column, unit_vector(struct("latitude", "longitude")).alias("at")
    )


@pytest.mark.parametrize("radius_km", [3, 50, math.inf])
def test_nearest_sites_match_brute_force(spark, radius_km):
    sites = generate_clustered_points(4, 300)
    probes = generate_clustered_points(5, 25) | {
        "lonely": (-50, 100),
        "opposite": (30, 120),
    }
    input_dfs = create_points_df(spark, probes, "probe"), create_points_df(
        spark, sites, "site"
    )
    actual = {
        row["probe"]: row
        for row in collect_rows(find_nearest_sites(*input_dfs, radius_km))
    }

    for probe, point in probes.items():
        distances = {
            name: brute_force.distance_km(point, coords)
            for name, coords in sites.items()
        }
        distance, site = min(zip(distances.values(), distances))
        assert (probe in actual) == (distance <= radius_km)
        if probe in actual:
            matched_site = actual[probe]["site"]
            assert actual[probe]["distance_km"] == pytest.approx(distance, abs=1e-8)
            assert distances[matched_site] == pytest.approx(distance, abs=1e-8)
            assert matched_site == site or sites[matched_site] != sites[site]


def test_nearby_site_limits_probe_fan_out_across_cells(spark, monkeypatch):
    rng, probe_counts = random.Random(8), []
    probes, sites = (
        create_points_df(
            spark, {n: (rng.uniform(0, 3), rng.uniform(0, 3)) for n in ids}, name
        )
        for name, ids in (
            ("probe", map(str, range(500))),
            ("site", map(str, range(1000))),
        )
    )

    def cut_spy(active_probes, cells, original_cut=spatial._cut):
        probe_counts.append(active_probes.count())
        return original_cut(active_probes, cells)

    monkeypatch.setattr(spatial, "_cut", cut_spy)
    assert find_nearest_sites(probes, sites, 50).count() == 500
    assert sum(probe_counts) < 3 * 500


def test_nearest_sites_handles_null_duplicate_and_cell_boundary_probes(spark):
    def create_nullable_points_df(id_column, rows):
        df = table(
            spark, f"{id_column} string, latitude double, longitude double", rows
        )
        position = unit_vector(struct("latitude", "longitude"))
        return df.select(
            id_column, when(col("latitude").isNotNull(), position).alias("at")
        )

    # The equator is a cell boundary, so only the farther site is on the same side as "south".
    sites = [
        ("edge", 0.0, 10.0),
        ("far", -0.1, 10.0),
        ("B", 40.0, 5.0),
        ("A", 40.0, 5.0),
    ]
    sites = create_nullable_points_df("site", [*sites, ("nowhere", None, None)])
    probes = [("south", -0.01, 10.0), ("lonely", 70.0, 70.0), ("nowhere", None, None)]
    probes += [("twice", 40.1, 5.0)] * 2 + [
        ("moved", 40.2, 5.0),
        ("moved", -0.11, 10.0),
    ]
    probes = create_nullable_points_df("probe", [*probes, (None, 40.0, 5.0)])

    actual = collect_unique_tuples(
        find_nearest_sites(probes, sites, 50), "probe", "site"
    )
    assert actual == {("south", "edge"), ("twice", "A"), ("moved", "far"), (None, "A")}
    assert find_nearest_sites(probes, sites.limit(0), 50).isEmpty()
    assert find_nearest_sites(probes.limit(0), sites, 50).isEmpty()


def test_proximity_edges_preserve_connected_components(spark):
    points = generate_clustered_points(6, 150)
    # Three dense clusters in a row: the first two just within the radius, the third just outside.
    rng = random.Random(7)
    for cluster, latitude in enumerate([10, 10.0455, 10.0916]):
        for index in range(200):
            point = latitude + rng.uniform(0, 1e-3), rng.uniform(20, 20.01)
            points[f"C{cluster}-{index}"] = point

    close_pairs = (
        (first, second)
        for first, second in itertools.combinations(points, 2)
        if brute_force.distance_km(points[first], points[second]) <= 5
    )
    edges = collect_rows(
        build_proximity_edges(create_points_df(spark, points, "node"), 5)
    )
    assert brute_force.find_connected_components(
        edge.values() for edge in edges
    ) == brute_force.find_connected_components(close_pairs)
    assert len(edges) < 4 * len(points)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(3, 5)], ids=str)
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(8)
    texts = {
        ("x", text)
        for text in ("a", "ab", "aaa", "aaaa", "abab", "baba", "abcab", "bcabc")
    }
    for _ in range(160):
        text = "".join(
            rng.choices("abcde𠮷", k=rng.choice([4, 6, 9, 14, 30, 46, 52, 90]))
        )
        for _ in range(4):
            edit_pos = rng.choice([0, len(text), rng.randrange(len(text))])
            group, edit = rng.choice("xxy"), rng.choice(["", "a", "fg"])
            texts.add((group, text[:edit_pos] + edit + text[edit_pos + 1 :]))

    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)} for _, text in texts
    }
    expected = {
        (group, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for (group, a), (other_group, b) in itertools.combinations(sorted(texts), 2)
        if group == other_group
        and len(trigrams[a] & trigrams[b])
        >= threshold * len(trigrams[a] | trigrams[b])
        > 0
    }
    assert len(expected) > 100
    pairs_df = find_similar_text_pairs(
        table(spark, "group string, text string", texts), threshold
    )
    assert collect_unique_tuples(pairs_df) == expected


@pytest.mark.parametrize("length", [42, 43, 300])
def test_unrelated_texts_produce_few_candidate_pairs(spark, length):
    rng = random.Random(length)
    letters = string.ascii_lowercase
    rows = [("x", "".join(rng.choices(letters, k=length)), n) for n in range(1500)]
    token_sets = similarity._sort_tokens_by_frequency(
        table(spark, "group string, text string, id bigint", rows)
    )
    num_pairs = len(rows) * (len(rows) - 1) / 2
    assert (
        similarity._candidates(token_sets, Fraction(4, 5)).count()
        < num_pairs * (length / 600) ** 3
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = range(5000)
    df = table(
        spark, "is_rare boolean, key int", [(key % 100 == 0, key) for key in keys[::-1]]
    )
    numbered = collect_unique_tuples(
        add_row_numbers(df, ["is_rare"], ["key"], "place"), "key", "place"
    )
    groups = keys[::100], [key for key in keys if key % 100]
    assert numbered == {
        (key, row_no) for group in groups for row_no, key in enumerate(group, 1)
    }


def test_skewed_key_is_split_across_partitions_and_numbered_without_gaps(spark):
    df = spark.range(0, 8000, 1, 16).selectExpr(
        "0 AS group", "if(id % 10 = 0, id, -1) AS key"
    )
    partition_sizes = (
        range_partition_split_ties(df, "group", "key")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 3000
    numbered = collect_unique_tuples(
        add_row_numbers(df, ["group"], ["key"], "place"), "place", "key"
    )
    assert numbered == set(enumerate([-1] * 7200 + list(range(0, 8000, 10)), 1))
