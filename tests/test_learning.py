"""Tests that evaluate each model against a simple baseline on held-out entities."""

import itertools
import logging
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from placebook.learning import alignment
from placebook.learning.countries import predict_countries
from placebook.learning.places import score_places
from placebook.learning.population import estimate_populations
from placebook.learning.transliteration import transliterate_names
from placebook.learning.updates import score_updates
from placebook.plans import fragments_sql as sql
from placebook.plans import learning
from placebook.sources.tables import Tables
from tests.brute_force import distance_km
from tests.helpers import (
    city,
    get_executed_plan,
    record,
    records,
    collect_rows,
    run_sql,
    table,
    collect_unique_tuples,
)

LABEL_TAGS = """(SELECT count(DISTINCT lang) FROM triples
    WHERE subject = city_id AND predicate = 'label') AS tags"""


@pytest.fixture(autouse=True)
def reports(caplog):
    caplog.set_level(logging.INFO, "placebook")


def split(rows, target_col):
    """Split rows into train, test and missing-target sets, each keyed by city ID."""
    splits = {"train": {}, "test": {}, None: {}}
    for row in rows:
        role = "test" if row["city_id"][-1] in "01" else "train"
        splits[None if row[target_col] is None else role][row["city_id"]] = row
    return splits.values()


def collect_by_id(df):
    return {row[0]: row[1:] for row in collect_unique_tuples(df)}


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def test_country_predictions_match_nearest_neighbor_baseline(spark, data_dir, caplog):
    query = f"""
        SELECT city_id, [latitude, longitude] AS point,
            (SELECT min(target) FROM {sql.links("P17")} WHERE source = city_id) AS country
        FROM {sql.CITIES} JOIN {sql.VALID_LOCATIONS} USING (city_id)"""
    train, test, missing = split(run_sql(query, data_dir).to_pylist(), "country")
    predictions = collect_by_id(learning.predict_missing_country(spark, data_dir))

    def find_nearest_country(point):
        _, key = min(
            (distance_km(point, row["point"]), key) for key, row in train.items()
        )
        return train[key]["country"]

    assert predictions == {
        key: (
            "test" if key in test else "missing",
            row["country"],
            find_nearest_country(row["point"]),
        )
        for key, row in (test | missing).items()
    }
    accuracy = np.mean([predictions[key][1] == predictions[key][2] for key in test])
    assert caplog.messages == [f"accuracy on the held-out cities: {accuracy:.3f}"]


def test_population_rmse_meets_label_count_regression_baseline(spark, data_dir, caplog):
    query = f"""
        SELECT city_id, ln(population) AS size, {LABEL_TAGS}
        FROM {sql.CITIES} LEFT JOIN (FROM {sql.POPULATIONS} WHERE population > 0) USING (city_id)"""
    train, test, missing = split(run_sql(query, data_dir).to_pylist(), "size")
    result_df = learning.estimate_missing_population(spark, data_dir)
    estimates = dict(
        collect_unique_tuples(result_df, "city_id", "predicted_population")
    )
    assert estimates.keys() == test.keys() | missing.keys()
    assert all(0 < estimate < np.inf for estimate in estimates.values())

    def compute_rmse(predict):
        return np.sqrt(
            np.mean([(predict(row) - row["size"]) ** 2 for row in test.values()])
        )

    coeffs = np.polyfit(
        *zip(*((np.log1p(row["tags"]), row["size"]) for row in train.values())), 1
    )
    model_rmse = compute_rmse(lambda row: np.log(estimates[row["city_id"]]))
    assert model_rmse <= 1.05 * compute_rmse(
        lambda row: np.polyval(coeffs, np.log1p(row["tags"]))
    )
    assert caplog.messages[0].endswith(f"{model_rmse:.3f}")

    is_test_target = (col("predicate") == "P1082") & col("subject").rlike("[01]$")
    triples_df = Tables(spark, data_dir).read("triples")
    masked_df = triples_df.withColumn(
        "object", when(is_test_target, "1").otherwise(col("object"))
    )
    masked_estimates = dict(
        collect_unique_tuples(
            estimate_populations(masked_df), "city_id", "predicted_population"
        )
    )
    assert masked_estimates == pytest.approx(estimates)


def test_place_score_auc_meets_label_count_baseline(spark, data_dir, caplog):
    query = f"""
        SELECT DISTINCT city_id, {LABEL_TAGS},
            (SELECT bool_or(target = 'Q515') FROM {sql.links("P31")} WHERE source = city_id)
            AS is_city
        FROM {sql.POINTS}"""
    _, test, untyped = split(run_sql(query, data_dir).to_pylist(), "is_city")
    predictions = collect_by_id(learning.classify_untyped_places(spark, data_dir))
    assert {key: row[:2] for key, row in predictions.items()} == {
        key: ("test" if key in test else "untyped", row["is_city"])
        for key, row in (test | untyped).items()
    }
    assert all(0 <= score <= 1 for _, _, score in predictions.values())

    labels = [row["is_city"] for row in test.values()]
    model_auc = area_under_curve([predictions[key][2] for key in test], labels)
    assert (
        model_auc
        >= area_under_curve([row["tags"] for row in test.values()], labels) - 0.02
    )
    assert float(caplog.messages[0].split()[-1]) == pytest.approx(model_auc, abs=0.002)


def test_models_handle_empty_or_minimal_training_data(spark):
    inference_triples = [
        *city("Q10"),
        ("Q10", "P17", "A"),
        ("Q10", "P1082", "5"),
        ("Q7", "P625", "Point(0 0)"),
    ]
    no_training_df = table(spark, "triples", inference_triples)
    assert collect_unique_tuples(predict_countries(no_training_df)) == {
        ("Q10", "test", "A", None)
    }
    assert collect_unique_tuples(estimate_populations(no_training_df)) == {
        ("Q10", "test", 5, None)
    }
    neutral_scores = {("Q10", "test", True, 0.5), ("Q7", "untyped", None, 0.5)}
    assert collect_unique_tuples(score_places(no_training_df)) == neutral_scores

    antipode_triples = [
        *city("Q2", "Point(-178 -1)"),
        ("Q2", "P17", "B"),
        ("Q2", "P1082", "100"),
    ]
    with_training_df = table(spark, "triples", inference_triples + antipode_triples)
    assert collect_unique_tuples(predict_countries(with_training_df)) == {
        ("Q10", "test", "A", "B")
    }
    assert estimate_populations(
        with_training_df
    ).first().predicted_population == pytest.approx(100)


def test_transliteration_outperforms_english_fallback_on_held_out_names(
    spark, data_dir
):
    proposals = collect_rows(learning.transliterate_missing_names(spark, data_dir))
    test_rows = [row for row in proposals if row["role"] == "test"]
    model_accuracy, fallback_accuracy = (
        np.mean([row[prediction_col] == row["known_name"] for row in test_rows])
        for prediction_col in ("proposed_name", "english_name")
    )
    assert model_accuracy > max(0.6, 2 * fallback_accuracy)
    assert all(row["proposed_name"] and row["language"] != "en" for row in proposals)
    assert all(
        (row["role"] == "missing") == (row["known_name"] is None) for row in proposals
    )


def test_transliteration_learns_digraphs(spark):
    # Synthetic names are built from these graphemes.
    to_cyrillic = dict(
        zip("sh ch x s h c t k a o i u".split(), "ш ч кс с х ц т к а о и у".split())
    )
    rng = random.Random(10)
    triples = []
    expected = set()
    for index in range(900):
        graphemes = [
            rng.choice(group)
            for _ in range(4)
            for group in (list(to_cyrillic)[:8], "aoiu")
        ]
        english = "".join(graphemes)
        name = re.sub(
            "|".join(to_cyrillic), lambda match: to_cyrillic[match[0]], english
        ).title()
        triples += city(
            f"Q{index}9", en=english.title(), ru=name if index >= 50 else None
        )
        expected |= {("ru", f"Q{index}9", name)} if index < 50 else set()
    proposals_df = transliterate_names(
        table(spark, "triples", triples), ["en", "ru", "la"]
    )
    assert (
        collect_unique_tuples(proposals_df, "language", "city_id", "proposed_name")
        == expected
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(proposals_df))


def test_transliteration_runs_before_exploding_by_language(spark):
    # Synthetic scripts whose characters take one to four bytes in UTF-8.
    scripts = {"l1": "xyz", "l2": "абв", "l3": "東京都", "l4": "𠮷y都"}
    char_maps = {
        tag: str.maketrans("abc", alphabet) for tag, alphabet in scripts.items()
    }
    triples = []
    for index, english in enumerate(map("".join, itertools.product("abc", repeat=2))):
        names = {
            tag: english.translate(char_map) for tag, char_map in char_maps.items()
        }
        triples += city(f"Q{index}9", en=english, **names)
    inference_names = {"Q5": "cab" * 100 + "-ÿ", "Q6": "ab", "Q1": "ca"}
    for city_id, english in inference_names.items():
        triples += city(city_id, en=english, l1={"Q6": "xy", "Q1": "zx"}.get(city_id))

    proposals_df = transliterate_names(
        table(spark, "triples", triples), ["la", *scripts, "en"]
    )

    assert collect_unique_tuples(
        proposals_df, "language", "city_id", "proposed_name"
    ) == {
        (tag, city_id, english.translate(char_map))
        for (city_id, english), (tag, char_map) in itertools.product(
            inference_names.items(), char_maps.items()
        )
        if (city_id, tag) != ("Q6", "l1")
    }
    generate_node = re.search(r"Generate .*", get_executed_plan(proposals_df))[0]
    passthrough_columns = generate_node.rsplit("), [", 1)[1]
    assert "city_id" in passthrough_columns and "letters" not in passthrough_columns


def test_transliteration_is_empty_without_training_data(spark):
    triples_df = table(
        spark, "triples", city("Q5", en="A") + city("Q1", en="B", de="C")
    )
    assert transliterate_names(triples_df, ["en", "de"]).isEmpty()


def test_character_pair_costs_are_looked_up_once_per_batch(monkeypatch):
    original_reindex = pd.Series.reindex
    lookup_sizes = []

    def reindex_spy(costs, pairs, **kwargs):
        lookup_sizes.append(len(pairs))
        return original_reindex(costs, pairs, **kwargs)

    monkeypatch.setattr(pd.Series, "reindex", reindex_spy)
    aligned = alignment.align(
        ["abab$"] * 500, ["xyxy"] * 500, pd.Series({"ax": 0.0, "by": 0.0})
    )
    assert aligned == [["x", "y", "x", "y", ""]] * 500
    assert sum(lookup_sizes) == 6


def test_transliteration_keeps_all_rules_for_large_alphabet(spark):
    # Synthetic names that map 25,000 source characters one-to-one to target characters.
    name_pairs = [
        (chr(0x20000 + index), chr(0x28000 + index)) for index in range(25_000)
    ]
    triples = []
    for index, (english, name) in enumerate(name_pairs):
        triples += city(f"Q{index}8", en=english) + city(
            f"Q{index}9", en=english, xx=name
        )
    proposals_df = transliterate_names(table(spark, "triples", triples), ["en", "xx"])
    assert collect_unique_tuples(proposals_df, "english_name", "proposed_name") == set(
        name_pairs
    )


def test_alignments_have_minimum_cost():
    rng = random.Random(11)
    costs = {
        source_char + target_char: rng.uniform(0, 8)
        for source_char in "abc$"
        for target_char in "xy"
    }
    sources = [
        "".join(rng.choices("abc", k=rng.randint(1, 7))) + "$" for _ in range(80)
    ]
    targets = ["".join(rng.choices("xyz", k=rng.randint(1, 5))) for _ in sources]

    def compute_cost(source, target, positions):
        end = len(source) - 1
        steps = itertools.pairwise([-1, *positions])
        step_penalty = sum(abs(b - a - 1) for a, b in steps if a < end) + max(
            end - 1 - positions[-1], 0
        )
        pairs = (source[position] + char for position, char in zip(positions, target))
        return step_penalty + sum(
            costs.get(pair, alignment.UNSEEN_COST) for pair in pairs
        )

    aligned = alignment.align(sources, targets, pd.Series(costs))
    for source, target, segments in zip(sources, targets, aligned):
        assert "".join(segments) == target and len(segments) == len(source)
        actual_positions = [
            position for position, segment in enumerate(segments) for _ in segment
        ]
        candidates = itertools.combinations_with_replacement(
            range(len(source)), len(target)
        )
        min_cost = min(
            compute_cost(source, target, positions) for positions in candidates
        )
        assert compute_cost(source, target, actual_positions) == pytest.approx(min_cost)


def score_population_histories(spark, histories):
    """Score synthetic population histories, using the first value of each as the snapshot."""
    rows = [
        record(city_id, population=population) | {"run_id": run_id}
        for city_id, populations in histories.items()
        for run_id, population in enumerate(populations)
    ]
    fetched_df = table(
        spark, "fetched_cities", [row for row in rows if row["run_id"]] * 2
    )
    return score_updates(
        fetched_df, records(spark, *(row for row in rows if not row["run_id"]))
    )


def test_spike_is_suspect_until_it_persists_even_if_old_value_never_returns(spark):
    histories = {f"Q{index}2": [1000, 100_000, 1003, 1006] for index in range(20)}
    histories |= {
        "twice0": [50, 5000, 5000, 51],
        "lasting0": [50, 5000, 5000, 5000, 5001],
    }
    scored_df = score_population_histories(spark, histories).where(
        "city_id IN ('Q12', 'twice0', 'lasting0')"
    )
    predictions = sorted(
        collect_unique_tuples(scored_df, "city_id", "run_id", "is_suspect")
    )
    assert [is_suspect for _, _, is_suspect in predictions] == [
        *(True, False, False),
        *(True, True, False, False),
        *(True, True, False),
    ]


def test_frequently_reverted_changes_are_suspect(spark):
    histories = {f"Q{index}2": [1000, 100_000, 1000, 1010, 1010] for index in range(10)}
    histories |= {
        "glitch0": [50, 5000],
        "growth0": [50, 0, 51],
        "unheard0": [50, 5_000_000_000],
    }
    scored_df = score_population_histories(spark, histories)
    assert collect_unique_tuples(
        scored_df.select("old_value", "new_value", "is_suspect").distinct()
    ) == {
        ("1000", "100000", True),
        ("100000", "1000", False),
        ("1000", "1010", False),
        ("50", "5000", True),
        ("50", "51", False),
        ("50", "5000000000", True),
    }


def test_held_out_population_outliers_score_above_other_changes(spark, data_dir):
    query = """
        SELECT DISTINCT language, city_id, run_id FROM fetched_cities WHERE population <> 0
        QUALIFY population / median(population) OVER (PARTITION BY city_id)
            NOT BETWEEN 0.1 AND 10"""
    outliers = {tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()}
    scored_df = learning.score_suspect_updates(spark, data_dir)
    held_out_df = scored_df.where("field = 'population' AND city_id RLIKE '[01]$'")
    changes = list(
        collect_unique_tuples(held_out_df, "score", "language", "city_id", "run_id")
    )
    labels = [change[1:] in outliers for change in changes]
    assert area_under_curve([change[0] for change in changes], labels) > 0.9
