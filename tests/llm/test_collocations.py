import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placebook.llm import queries, queries_sql
from placebook.llm.collocations import rank_collocations, mine_collocations
from placebook.llm.phrases import PhraseCounter
from placebook.llm.tries import DEAD, ROOT, PhraseTrie
from tests.helpers import (
    assert_matches_sql,
    table,
    collect_unique_tuples,
    written_plans,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

# The extra columns deliberately collide with column names that the operator generates.
TEXT_SCHEMA = "lang string, text string, phrase int, section string, count string"
COUNT_SCHEMA = "lang string, phrase string, count bigint"
PHRASES = st.lists(
    st.integers(0, 40).map(lambda n: b"w%d" % n), min_size=1, max_size=4
).map(tuple)


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for size in range(1, max_words + 1):
                ngrams = (words[i : i + size] for i in range(len(words) - size + 1))
                counts.update((lang, " ".join(ngram)) for ngram in ngrams)
    return +counts


def reference_collocations(rows, min_count, max_words, per_language):
    counts = reference_counts(rows, max_words)
    scored = []
    frequent = {
        key: freq for key, freq in counts.items() if " " in key[1] and freq >= min_count
    }
    for (lang, phrase), freq in frequent.items():
        superphrase_counts = (
            count
            for (other_lang, other), count in frequent.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        )
        if 2 * max(superphrase_counts, default=0) < freq:
            spaces = (i for i, char in enumerate(phrase) if char == " ")
            parts = (
                (counts[lang, phrase[:i]], counts[lang, phrase[i + 1 :]])
                for i in spaces
            )
            splits = (
                (10**6 * freq * freq // (left * right), left, right)
                for left, right in parts
            )
            score, left, right = min(splits, key=lambda split: split[0])
            scored.append((lang, phrase, freq, left, right, counts[lang, ""], score))
    ranks, ranked = Counter(), set()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked.add((lang, ranks[lang], *rest))
    return {row for row in ranked if row[1] <= per_language}


def generate_texts(seed, count):
    """Generate (lang, text) rows with every separator type and a small vocabulary.

    The small vocabulary makes phrases repeat, overlap and tie.
    """
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york",
        "new york city",
        "x\xa0y",
        "～",
        "😀",
        "a a a",
    ]
    separators = [" "] * 12 + [*"\t.,;:!?\n\v\f\r", "  "]
    return [
        (
            rng.choice(["en", "en", "", "a b", None, "und"]),
            "".join(rng.choice(words) + rng.choice(separators) for _ in range(i % 30))
            + rng.choice(words),
        )
        for i in range(count)
    ]


def traverse_trie(trie, phrase):
    states = np.array([ROOT], np.int32)
    for word in phrase:
        states = trie.advance(states, trie.symbols(pa.array([word])))
    return states[0]


def test_top_collocations_matches_sql(spark, data_dir):
    documents_table = pq.read_table(f"{data_dir}/documents.parquet")
    result_df = queries.top_collocations(spark, data_dir)
    assert_matches_sql(
        result_df, queries_sql.TOP_COLLOCATIONS, documents=documents_table
    )


@settings(deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=60, unique=True), st.lists(PHRASES))
def test_trie_accepts_only_inserted_phrases(phrases, others):
    trie = PhraseTrie.of(pa.array(phrases, pa.list_(pa.binary())))
    assert [
        traverse_trie(trie, phrase) for phrase in phrases
    ] == trie.accepting.tolist()
    prefixes = {phrase[:stop] for phrase in phrases for stop in range(1, 5)}
    assert len({traverse_trie(trie, prefix) for prefix in prefixes} - {DEAD}) == len(
        prefixes
    )
    assert all(traverse_trie(trie, other) == DEAD for other in set(others) - prefixes)


@settings(deadline=None)
@given(st.lists(PHRASES, min_size=1, max_size=60, unique=True))
def test_trie_reconstructs_phrases_from_accepting_states(phrases):
    trie = PhraseTrie.of(pa.array(phrases, pa.list_(pa.binary())))
    assert list(map(tuple, trie.spell(trie.accepting).to_pylist())) == phrases
    assert trie.spell(trie.accepting[:0]).to_pylist() == []


def test_large_trie_is_densely_packed():
    rng = random.Random(2)
    phrases = {
        tuple(b"%d" % rng.paretovariate(0.3) for _ in range(3)) for _ in range(50_000)
    }
    trie = PhraseTrie.of(pa.array(list(phrases), pa.list_(pa.binary())))
    assert np.mean(trie.check > 0) > 0.9


@pytest.mark.parametrize(
    "counter",
    [
        PhraseCounter(min_count=1, max_words=2),
        PhraseCounter(
            min_count=3, max_words=4, section_bytes=40_000, trie_bytes=10_000
        ),
        PhraseCounter(min_count=300),
    ],
    ids=["every phrase", "several sections and tries", "a high minimum"],
)
def test_counts_are_exact_for_edge_case_long_and_duplicate_texts(spark, counter):
    rows = [*generate_texts(1, 400), *[("en", text) for text in EDGE_CASE_TEXTS] * 3]
    rows.append(("en", "hot pair " * 8000))
    result_df = counter.count(table(spark, TEXT_SCHEMA, rows).repartition(3))
    counts = reference_counts(rows, counter.max_words).items()
    expected = {(*key, n) for key, n in counts if n >= counter.min_count or not key[1]}
    assert collect_unique_tuples(result_df) == expected


def test_candidate_join_is_not_recomputed_per_trie(spark):
    rows = [*generate_texts(3, 60), (None, None), ("", "")] * 2
    with written_plans(spark) as plans:
        result_df = PhraseCounter(min_count=3, trie_bytes=8_000).count(
            table(spark, TEXT_SCHEMA, rows)
        )
    counts = reference_counts(rows, 3).items()
    assert collect_unique_tuples(result_df) == {
        (*key, n) for key, n in counts if n >= 3 or not key[1]
    }
    assert not any("Join" in plan for plan in plans)
    assert sum("hashpartitioning(place" in plan for plan in plans) > 1


def test_ties_splits_and_subphrases_match_reference(spark):
    rows = generate_texts(2, 300)
    counter = PhraseCounter(min_count=3, max_words=4)
    result_df = mine_collocations(table(spark, TEXT_SCHEMA, rows), 60, counter)
    assert collect_unique_tuples(result_df) == reference_collocations(rows, 3, 4, 60)


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    freq, left, right = 10**15, 10**15, 2 * 10**15 + 1
    counts = [
        ("en", "", 2**62),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", freq),
    ]
    result_df = rank_collocations(table(spark, COUNT_SCHEMA, counts), 5)
    assert collect_unique_tuples(result_df) == {
        ("en", 1, "x y", freq, left, right, 2**62, 499_999)
    }


@pytest.mark.parametrize("texts", [[], [None, "", ". ,"], ["one"], ["seen just once"]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, texts):
    assert mine_collocations(
        table(spark, TEXT_SCHEMA, [("en", text) for text in texts]), 5
    ).isEmpty()
