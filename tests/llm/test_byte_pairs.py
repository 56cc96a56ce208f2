import base64
import hashlib
import random
import string
import tracemalloc
import unicodedata
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from placebook.llm import queries
from placebook.llm.byte_pairs import BytePairCodec, PieceEncoder
from placebook.llm.word_cache import WordCache
from tests.helpers import collect_rows, read_stored_rows, table, collect_unique_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
VOCABULARIES = [queries.BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"]
ALPHABETS = [" \n\t\xa0\x1c'stlA1²!.,é", st.characters(exclude_categories=["Cn", "Cs"])]


def build_encoders(ranks):
    tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
    encoder = WordCache(PieceEncoder(tokens).encode_words, capacity=50)
    return encoder, tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def encoders_of(name):
    lines = map(
        bytes.split, Path(queries.tokenizer_path(name)).read_bytes().splitlines()
    )
    return build_encoders({base64.b64decode(token): int(rank) for token, rank in lines})


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    for text, ids in zip(texts, actual, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(
            text or ""
        )


def test_stored_documents_match_tiktoken_and_round_trip(spark, data_dir):
    reference = encoders_of(queries.BYTE_PAIR_RANKS)[1]
    expected = set()
    for row in read_stored_rows(data_dir, "documents"):
        text = row["text"] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert (
        collect_unique_tuples(queries.byte_pair_round_trip(spark, data_dir)) == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.one_of(*map(st.text, ALPHABETS))))
def test_token_ids_match_tiktoken_for_arbitrary_text(texts):
    assert_same_ids(encoders_of(queries.BYTE_PAIR_RANKS), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_token_ids_match_tiktoken_across_piece_lengths_and_scripts(name):
    rng = random.Random(1)
    pieces = [
        "".join(rng.choices("aabth", k=length)) for length in [*range(300), 20_000]
    ]
    assigned = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    unicode_text = "".join(f"{character}'s" for character in assigned)
    assert_same_ids(
        encoders_of(name),
        [*pieces, "=" * 255, "ab" * 128, unicode_text, *EDGE_CASE_TEXTS],
    )


def test_in_vocabulary_piece_is_not_split_and_ties_merge_leftmost():
    # Synthetic vocabulary in which no merge produces "xyz".
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz", b"aaa"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    assert_same_ids(
        build_encoders(ranks), ["xyz", "xyzx", *("a" * n for n in (3, 5, 7, 301))]
    )


def test_edge_case_long_and_duplicate_texts_round_trip(spark):
    codec = BytePairCodec(queries.tokenizer_path(queries.BYTE_PAIR_RANKS))
    input_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(generate_words(1, 1000) * 500)],
    )
    decoded_df = input_df.withColumn("back", codec.decode(codec.encode(col("text"))))
    assert all(
        row["back"] == (row["text"] or "").encode() for row in collect_rows(decoded_df)
    )
    assert documents(spark, []).select(codec.encode(col("text"))).collect() == []
    with pytest.raises(PythonException):
        spark.range(1).select(codec.decode(lit(b"\xff" * 4))).collect()


@pytest.mark.parametrize("seed", range(20))
def test_long_pieces_match_tiktoken_for_random_merge_ranks(seed):
    # Synthetic vocabulary in which a merge often creates a pair with a lower rank.
    rng = random.Random(seed)
    merges = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(40)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *merges]
    texts = ["".join(rng.choices("aab", k=rng.randint(257, 700))) for _ in range(5)]
    texts += ["a" * 500, "b" + "a" * 511, "ab" * 300, "aab" * 200]
    assert_same_ids(
        build_encoders({token: rank for rank, token in enumerate(tokens)}), texts
    )


@pytest.mark.parametrize("letters", ["a", string.ascii_lowercase])
def test_peak_memory_is_bounded_for_two_megabyte_piece(letters):
    encoder, reference = encoders_of(queries.BYTE_PAIR_RANKS)
    text = " " + "".join(random.Random(2).choices(letters, k=2_000_000))
    tracemalloc.start()
    try:
        (ids,) = encoder.encode(pa.array([text])).to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100e6
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(spark):
    codec = BytePairCodec(queries.tokenizer_path(queries.BYTE_PAIR_RANKS))
    reference = encoders_of(queries.BYTE_PAIR_RANKS)[1]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(generate_words(1, 1000) * 300)),
    ]
    input_df = table(spark, "doc_id int, text string, ids int, decoded int", rows)
    expected = [
        (
            doc_id,
            np.array(reference.encode_ordinary(text or ""), "<u4").tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    actual = (tuple(row.values()) for row in collect_rows(codec.round_trip(input_df)))
    assert Counter(actual) == Counter(expected)
    assert codec.round_trip(input_df.limit(0)).collect() == []
