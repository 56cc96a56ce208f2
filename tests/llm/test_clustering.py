import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placebook.llm import queries, queries_sql
from placebook.llm.clustering import (
    DictionaryEncodedBlock,
    cluster_vectors,
    quantize_vectors,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table,
    collect_unique_tuples,
)

# The extra columns deliberately collide with output column names.
EMBEDDING_SCHEMA = (
    "vec_id bigint, embedding array<double>, cluster string, vector string, id string"
)
COMPONENTS = st.integers(-3, 3) | st.sampled_from([-(2**70), 2**31, 2**62])
POINTS = st.lists(st.lists(COMPONENTS, min_size=3, max_size=3), min_size=1, max_size=40)


def nearest(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, num_clusters, iterations, seed):
    """Compute the final centroids with Lloyd's algorithm, using exact Python integers."""

    def sampling_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:num_clusters]]
    for _ in range(iterations):
        members_by_cluster = [[] for _ in centroids]
        for _, vector in rows:
            members_by_cluster[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or centroid
            for members, centroid in zip(members_by_cluster, centroids)
        ]
    return centroids


def assert_matches_reference_clustering(
    spark, rows, num_clusters, iterations=10, partitions=3
):
    embeddings_df = table(spark, EMBEDDING_SCHEMA, rows).repartition(partitions)
    vectors_df = quantize_vectors(
        embeddings_df, "vec_id", "embedding", dimensions=2, scale=4
    )
    result = cluster_vectors(vectors_df, num_clusters, iterations, seed=5)

    quantized_rows = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert result.centroids == reference_k_means(
        quantized_rows, num_clusters, iterations, seed=5
    )
    expected = []
    for vec_id, vector in quantized_rows:
        cluster, distance = nearest(vector, result.centroids)
        bigint_distance = distance if distance < 2**63 else None
        expected.append({"id": vec_id, "cluster": cluster, "distance": bigint_distance})
    assert_same_rows(collect_rows(result.members), expected)
    return result


def test_stored_embedding_clusters_match_sql(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    actual_df = queries.embedding_clusters(spark, data_dir)
    assert_matches_sql(actual_df, queries_sql.EMBEDDING_CLUSTERS, embeddings=embeddings)


@settings(deadline=None)
@given(POINTS, POINTS)
def test_dictionary_encoded_block_computes_exact_distances_and_totals(
    vectors, centroids
):
    block = DictionaryEncodedBlock.of(np.array(vectors, np.float64))
    expected = [nearest(vector, centroids) for vector in vectors]
    assert list(zip(*block.nearest(centroids))) == expected
    assert len(block.values) == sum(len(set(column)) for column in zip(*vectors))

    totals = np.zeros((len(centroids), 5), object)
    for vector, (cluster, distance) in zip(vectors, expected):
        totals[cluster] += np.array([1, distance, *vector], object)
    assert block.totals(centroids).tolist() == totals.tolist()


@pytest.mark.parametrize(("iterations", "partitions"), [(0, 1), (2, 7), (10, 3)])
def test_handles_ties_duplicates_null_ids_and_skew(spark, iterations, partitions):
    rng = random.Random(1)
    rows = [(n, [rng.uniform(-2, 2), rng.uniform(-2, 0)]) for n in range(120)]
    rows += [(n, [-0.25, -0.25]) for n in range(120, 200)]
    rows += [*rows[:20], (None, [1.0, 1.0]), (None, [-1e-9, 0.0]), (7, [0.0, 0.0])]
    assert_matches_reference_clustering(spark, rows, 20, iterations, partitions)


def test_keeps_vectors_of_any_magnitude(spark):
    rows = [(1, [1e30, -3e38]), (2, [0.5, 1.0]), (3, [1.5, 1.0]), (4, [1e16, 2.0])]
    four_clusters = assert_matches_reference_clustering(spark, rows, 4)
    assert collect_unique_tuples(
        four_clusters.clusters.select("inertia").distinct()
    ) == {(0,)}
    one_cluster = assert_matches_reference_clustering(spark, rows, 1)
    assert collect_unique_tuples(
        one_cluster.clusters, "size", "cluster_inertia", "inertia"
    ) == {(4, None, None)}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_centroid_count_is_capped_at_vector_count(spark, count):
    result = assert_matches_reference_clustering(
        spark, [(n, [1.0, 1.0]) for n in range(count)], 8
    )
    sizes = [row["size"] for row in collect_rows(result.clusters.orderBy("cluster"))]
    assert sizes == [count, 0, 0][:count]


def test_filters_out_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings_df = table(spark, EMBEDDING_SCHEMA, enumerate([[-0.3, 2.625], *invalid]))
    vectors_df = quantize_vectors(
        embeddings_df, "vec_id", "embedding", dimensions=2, scale=4
    )
    assert collect_rows(vectors_df) == [{"id": 0, "vector": [-2.0, 10.0]}]
