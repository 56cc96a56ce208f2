import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from placebook.llm import linking, queries
from placebook.llm.arrays import mix64
from placebook.llm.near_duplicates import (
    dart_signatures,
    drop_near_duplicates,
    near_duplicate_groups,
)
from placebook.llm.words import ShingleBags, ShingleConfig
from tests.helpers import read_stored_rows, table, collect_unique_tuples
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_words,
    shingles,
    find_group_representatives,
)


def expected_groups(texts):
    groups = find_group_representatives(
        [shingles(text, counted=True) for text in texts]
    )
    sizes = Counter(groups)
    return {
        (doc_id, group, sizes[group], doc_id != group)
        for doc_id, group in enumerate(groups)
    }


def spy_on_tiled_text_counts(monkeypatch):
    counts, original = [], linking.links_within_tiles

    def spy(tiled_df, *args):
        counts.append(tiled_df.count())
        return original(tiled_df, *args)

    monkeypatch.setattr(linking, "links_within_tiles", spy)
    return counts


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [1]),
        ([1], [4]),
        ([0.3, 2.5, 900], [0.9, 2.5, 300]),
        ([1] * 3000, [1] * 2000 + [3] * 1000),
        ([1] * 60_000, [2] * 60_000),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    elements = np.tile(mix64(np.arange(len(first), dtype=np.uint64)), 2)
    bags = ShingleBags(elements, np.array(first + second), np.arange(3) * len(first))
    first_signature, second_signature = dart_signatures(bags, 4096)
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (first_signature == second_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert len(set(first_signature)) == 4096


def test_find_near_duplicates_matches_all_pairs_reference(spark, data_dir):
    stored_rows = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = expected_groups([row["text"] for row in stored_rows])
    assert (
        collect_unique_tuples(queries.find_near_duplicates(spark, data_dir)) == expected
    )


def test_grouping_handles_transitive_matches_thresholds_weights_and_long_texts(spark):
    long_doc = generate_words(1, 60_000)
    chain_words = generate_words(2, 400)
    texts = [
        long_doc,
        replace_random_words(long_doc, 1, 100),
        long_doc[:30_000] + generate_words(3, 30_000),
    ]
    texts += [chain_words[start : start + 200] for start in range(0, 200, 20)]
    texts += [
        generate_words(4, 104),
        generate_words(4, 84),
        generate_words(5, 104),
        generate_words(5, 83),
    ]
    texts += [["again"] * 100, ["again"] * 90, ["again"] * 20]
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " \n",
        "A  b",
        "a\nB",
        "a b c",
    ]
    assert collect_unique_tuples(
        near_duplicate_groups(documents(spark, texts))
    ) == expected_groups(texts)


def test_skewed_bucket_finds_all_links_without_all_pairs_comparison(spark, monkeypatch):
    base = generate_words(6, 200)
    template = generate_words(7, 100)
    texts = [replace_random_words(base, seed, 1) for seed in range(300)]
    texts += [template + generate_words(f"own {seed}", 30) for seed in range(300)]
    texts += [
        replace_random_words(texts[400], 0, 1),
        replace_random_words(texts[500], 0, 1),
    ]
    texts = [" ".join(words) for words in texts]
    bags = ShingleConfig().bags(pa.array(texts))
    rows = zip(range(len(texts)), bags.digests().view(np.int64), [[0]] * len(texts))
    signatures_df = table(spark, f"id bigint, {linking.SIGNATURE_SCHEMA}", rows)
    docs_df = documents(spark, texts).withColumnRenamed("doc_id", "id")

    pair_counts, original = [], linking._verified

    def spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(linking, "_verified", spy)
    tiled_counts = spy_on_tiled_text_counts(monkeypatch)
    result_df = linking.find_similar_groups(
        signatures_df, lambda ids_df: ids_df.join(docs_df, "id"), ShingleConfig(), 0.8
    )

    groups_df = result_df.groupBy("group").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(row.nodes for row in groups_df.collect()) == [
        [*range(300)],
        [400, 600],
        [500, 601],
    ]
    assert sum(pair_counts) + sum(tiled_counts) < 2 * len(texts)


def test_documents_with_only_frequent_shingles_are_compared_in_tiles(
    spark, monkeypatch
):
    rng = random.Random(0)
    word_pairs = list(zip(generate_words(12, 400), generate_words(13, 400)))
    picks = [[rng.randrange(2) * (i % 8 == 4) for i in range(400)] for _ in range(2000)]
    for doc_id in range(1, 60):
        picks[doc_id][: 8 * doc_id - 8] = picks[doc_id - 1][: 8 * doc_id - 8]
    texts = [
        " ".join(pair[pick] for pair, pick in zip(word_pairs, doc_picks))
        for doc_picks in picks
    ]
    tiled_counts = spy_on_tiled_text_counts(monkeypatch)

    actual = collect_unique_tuples(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "group_id"
    )

    bags = [shingles(text) for text in texts]
    incidence = np.array(
        [[shingle in bag for bag in bags] for shingle in set().union(*bags)], float
    )
    overlaps = incidence.T @ incidence
    sizes = incidence.sum(axis=0)
    is_linked = overlaps / (sizes + sizes[:, None] - overlaps) >= 0.8
    groups = np.arange(len(texts))
    for _ in range(60):
        groups = np.where(is_linked, groups, len(texts)).min(axis=1)
    assert actual == set(enumerate(groups.tolist())) and len(set(groups)) < 1990
    assert 0 < sum(tiled_counts) < 20 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(8, 50))
    other_text = " ".join(generate_words(9, 50))
    schema = "row string, doc_id int, text string, group_id string, text_hash map<string, int>"
    rows = [
        ("b", 2, text),
        ("a", 2, text),
        ("a", 2, text),
        ("c", 3, text),
        ("d", 3, other_text),
    ]
    rows += [("e", None, text), ("f", None, text), ("g", 4, None, "kept"), ("h", 5, "")]
    input_df = table(spark, schema, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_unique_tuples(deduped_df, "row", "group_id") == {
        *((row, None) for row in "adef"),
        ("g", "kept"),
    }


def test_heavily_duplicated_row_counts_once_in_its_group(spark):
    words = generate_words(10, 200)
    input_df = documents(
        spark, [words, replace_random_words(words, 0, 1), generate_words(11, 200)]
    )
    repeats = sequence(lit(1), when(col("doc_id") == 1, 3000).otherwise(1))
    groups_df = near_duplicate_groups(input_df.withColumn("repeat", explode(repeats)))
    assert collect_unique_tuples(groups_df) == {
        (0, 0, 2, False),
        (1, 0, 2, True),
        (2, 2, 1, False),
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
