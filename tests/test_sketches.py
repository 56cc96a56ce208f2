"""Tests for sketch error bounds, including on a graph whose groups exceed sketch capacity."""

import bisect
import itertools

import pytest
from pyspark.sql.functions import concat, expr, lit

from placebook.plans import sketches
from placebook.plans.fragments_sql import CITIES, NAMES, POPULATIONS, links
from placebook.sources.tables import Tables
from tests.helpers import run_sql, table, collect_unique_tuples


@pytest.fixture(scope="module", params=["stored", "large"])
def graph_dir(request, spark, data_dir, tmp_path_factory):
    if request.param == "stored":
        return data_dir
    facts_expr = """inline(array(
        ('P31', 'Q515', null),
        ('P17', concat('C', id % 3), null),
        ('P131', if(id % 90 = 0, 'heavy', if(id % 250 = 1, 'light', concat('R', id))), null),
        ('P1082', string(id * id % 1000003), null),
        ('label', if(id % 2 = 0, 'a', ''), 'en'),
        ('label', if(id % 3 = 0, 'b', null), 'de')))"""
    triples_df = spark.range(200_000).select(concat(lit("Q"), "id"), expr(facts_expr))
    output_dir = tmp_path_factory.mktemp("graph")
    triples_df = triples_df.toDF("subject", "predicate", "object", "lang")
    triples_df.write.parquet(f"{output_dir}/triples.parquet")
    languages_df = table(
        spark, "languages", [("la", 3), ("en", 1), ("de", 2), ("eo", 4)]
    )
    languages_df.write.parquet(f"{output_dir}/languages.parquet")
    return str(output_dir)


def run_exact_query(query, input_dir):
    return [tuple(row.values()) for row in run_sql(query, input_dir).to_pylist()]


def test_graph_profile(spark, graph_dir):
    count_exprs = "count(*), count(*) - count(object), count(DISTINCT subject), count(DISTINCT object)"
    expected = sorted(
        run_exact_query(
            f"SELECT predicate, {count_exprs} FROM triples GROUP BY ALL", graph_dir
        )
    )
    estimates = sorted(
        collect_unique_tuples(sketches.approx_graph_profile(spark, graph_dir))
    )
    for estimate, exact in zip(estimates, expected, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_population_quantiles(spark, graph_dir):
    query = f"""
        SELECT target, list(population ORDER BY population)
        FROM {CITIES} JOIN {POPULATIONS} USING (city_id) JOIN {links("P17")} ON source = city_id
        WHERE population > 0 GROUP BY ALL"""
    populations = dict(run_exact_query(query, graph_dir))
    estimates = collect_unique_tuples(
        sketches.approx_population_quantiles(spark, graph_dir)
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        itertools.product(populations, (10, 50, 90, 99))
    )
    for country, percentile, city_count, population in estimates:
        min_rank = bisect.bisect_left(populations[country], population) + 1
        max_rank = bisect.bisect_right(populations[country], population)
        tolerance = city_count / 100 + 1
        assert city_count == len(populations[country])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= city_count * percentile / 100
            <= max_rank + tolerance
        )


def test_heavy_link_targets(spark, graph_dir):
    query = """
        SELECT predicate, object, count(*), (sum(count(*)) OVER (PARTITION BY predicate))::BIGINT
        FROM triples WHERE predicate IN ('P31', 'P17', 'P131') AND object IS NOT NULL
        GROUP BY predicate, object"""
    heavy_hitters = collect_unique_tuples(
        sketches.approx_heavy_link_targets(spark, graph_dir)
    )
    estimates = {row[:2]: row[2:] for row in heavy_hitters}
    for predicate, target, count, total in run_exact_query(query, graph_dir):
        if (predicate, target) in estimates:
            assert count >= total / 200
            assert estimates.pop((predicate, target)) == (
                pytest.approx(count, abs=total / 200),
                total,
            )
        else:
            assert count < total / 100
    assert not estimates


def test_language_overlap(spark, graph_dir):
    query = f"SELECT lang, list(entity_id) FROM {NAMES} WHERE entity_id IN {CITIES} GROUP BY 1"
    ids_by_language = dict(run_exact_query(query, graph_dir))
    estimates = collect_unique_tuples(
        sketches.approx_language_overlap(spark, graph_dir)
    )
    pairs = itertools.combinations(Tables(spark, graph_dir).languages(), 2)
    assert sorted(row[:2] for row in estimates) == sorted(pairs)
    for language_a, language_b, intersection_size, union_size in estimates:
        a = set(ids_by_language.get(language_a, ()))
        b = set(ids_by_language.get(language_b, ()))
        assert 0 <= intersection_size <= union_size
        tolerance = max(2, 0.03 * len(a | b))
        assert (intersection_size, union_size) == pytest.approx(
            (len(a & b), len(a | b)), abs=tolerance
        )
