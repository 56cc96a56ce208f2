import re
from functools import reduce

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, spark_partition_id

from placebook.llm.fingerprints import Fingerprinter
from placebook.llm.neighbours import with_next_row
from placebook.session import overridden
from tests.helpers import get_executed_plan, collect_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    jaccard,
    generate_words,
    plan_uses_python,
    shingles,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = table(
        spark, "a string, b string", [tuple(map(" ".join, pair)) for pair in pairs]
    )
    fingerprints = (fingerprinter.fingerprint(col(name)) for name in "ab")
    rows = collect_rows(
        pairs_df.withColumn("likeness", fingerprinter.likeness(*fingerprints))
    )
    exact = [jaccard(shingles(row["a"]), shingles(row["b"])) for row in rows]
    return np.array([row["likeness"] for row in rows]), np.array(exact)


def spark_hash(*parts):
    """Compute Spark's `xxhash64` over multiple byte-encoded values."""
    return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)


def to_long_bytes(value):
    return value.to_bytes(8, "little")


def min_hash_per_bin(text):
    """Return the minimum shingle hash for each non-empty bin."""
    hashes = (
        spark_hash(*(to_long_bytes(spark_hash(word.encode())) for word in shingle))
        for shingle in shingles(text)
    )
    return {value >> 56 ^ 128: value for value in sorted(hashes, reverse=True)}


def murmur3_hash(*numbers):
    """Compute Spark's `hash` over ints: 32-bit MurmurHash3, each seeded with the previous hash."""

    def rotate_left(value, bits):
        value %= 2**32
        return value << bits | value >> 32 - bits

    state = 42
    for number in numbers:
        state ^= rotate_left(number * 0xCC9E2D51, 15) * 0x1B873593
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32 ^ 4
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_fingerprint(text):
    bins = min_hash_per_bin(text)

    def densify(empty_bin):
        bin_bytes = empty_bin.to_bytes(4, "little")
        probes = [murmur3_hash(empty_bin, step) % 256 for step in range(8)]
        probes += sorted(
            bins, key=lambda i: spark_hash(bin_bytes, i.to_bytes(4, "little")) ^ 2**63
        )
        return spark_hash(
            to_long_bytes(next(bins[i] for i in probes if i in bins)), bin_bytes
        )

    return "".join(
        f"{(bins[i] if i in bins else densify(i)) % 16:x}" for i in range(256)
    )


def test_bins_use_min_hash_or_densify_from_first_non_empty_probe(spark):
    docs_df = documents(
        spark,
        [None, *(generate_words(count, count) for count in (1, 5, 8, 40, 200, 60_000))],
    )
    for row in collect_rows(
        docs_df.withColumn("print", Fingerprinter().fingerprint(col("text")))
    ):
        assert row["print"] == reference_fingerprint(row["text"])


@pytest.mark.parametrize(("words", "bits"), [(12, 4), (100, 4), (100, 1), (2000, 8)])
def test_jaccard_estimate_is_unbiased(spark, words, bits):
    overlap = 3 * words // 4
    pairs = [
        (
            generate_words(n, words),
            generate_words(n, overlap) + generate_words(-n - 999, words - overlap),
        )
        for n in range(80)
    ]
    estimated, exact = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert abs((estimated - exact).mean()) < 0.02
    assert (estimated - exact).std() < 0.07


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    estimated, _ = compute_similarities(
        spark,
        [
            (generate_words(n, 1 + n), generate_words(-n - 999, 1 + n))
            for n in range(60)
        ],
    )
    assert estimated.min() == 0 and estimated.mean() < 0.015 and estimated.max() < 0.1


def test_fingerprints_are_deterministic_and_use_no_python_udfs(spark):
    fingerprinter = Fingerprinter()
    expr = fingerprinter.fingerprint(col("text"))
    result_df = documents(spark, EDGE_CASE_TEXTS * 2).select(
        "doc_id", expr, fingerprinter.likeness(expr, expr)
    )
    assert not plan_uses_python(result_df)
    _, actual, self_similarities = zip(*sorted(result_df.collect()))
    assert actual[: len(EDGE_CASE_TEXTS)] == actual[len(EDGE_CASE_TEXTS) :] and set(
        self_similarities
    ) == {1}
    assert (
        actual[0] == actual[1] == actual[2]
        and len(set(actual)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert all(re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in actual)
    assert documents(spark, []).select(expr).collect() == []


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [None, None, -(2**63) + 1, 3, 3, 3, 2**63 - 1],
        [n**3 for n in range(-900, 900)],
    ],
)
def test_with_next_row_pairs_consecutive_rows_and_wraps_around(spark, ids):
    input_df = table(
        spark, "key bigint, this int", [(key, i) for i, key in enumerate(ids)]
    )
    paired_df = with_next_row(input_df.repartition(3), "key")
    actual = sorted((row.this.this, row.next.this) for row in paired_df.collect())
    assert actual == [(i, (i + 1) % len(ids)) for i in range(len(ids))]
    assert "SinglePartition" not in get_executed_plan(paired_df)


@pytest.mark.parametrize("hot_id", ["NULL", "0"])
def test_tie_breaker_spreads_hot_key_across_partitions(spark, hot_id):
    skewed_df = spark.range(6000).selectExpr(
        f"if(id < 5000, {hot_id}, id) AS key", "id"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paired_df = with_next_row(skewed_df, "key", col("id"))
        rows = paired_df.select("this.id", "next.id", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [(n, (n + 1) % 6000) for n in range(6000)]
    assert np.bincount([row[2] for row in rows]).max() < 3000
