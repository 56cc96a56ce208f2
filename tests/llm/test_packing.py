import itertools
import math
import random
import zlib
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from tokenizers import Tokenizer

from placebook.llm import queries
from placebook.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.helpers import (
    collect_rows,
    settings,
    read_stored_rows,
    table,
    collect_unique_tuples,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


def assert_packed(pieces, texts, tokenizer_path, sequence_length):
    """Assert that the pieces, in sequence order, cover each document exactly once with no gaps."""
    pieces = sorted(pieces, key=itemgetter("sequence_id", "offset"))
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    sort_keys = list(map(itemgetter("curve_key", "doc_id", "start"), pieces))
    assert sort_keys == sorted(sort_keys)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    remaining = dict(texts)
    for doc_id, doc_pieces in itertools.groupby(pieces, itemgetter("doc_id")):
        ids = [
            *tokenizer.encode(
                remaining.pop(doc_id) or "", add_special_tokens=False
            ).ids,
            2,
        ]
        start = 0
        for piece in doc_pieces:
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            start += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(
                np.array(ids[piece["start"] : start], "<u4")
            )
        assert start == len(ids)
    assert not remaining


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def split_mix(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_grid_cell(token_ids):
    """Project a document's hashed token counts onto a 4D grid and return the cell coordinates."""
    counts = Counter(split_mix(token) % 1024 for token in token_ids)
    norm = math.sqrt(sum(count**2 for count in counts.values())) or 1
    projection = [
        sum(
            n if split_mix(4 * bucket + axis << 32) >> 63 else -n
            for bucket, n in counts.items()
        )
        for axis in range(4)
    ]
    return [int((1 + math.tanh(0.85 * value / norm)) * 2**14) for value in projection]


def test_curve_key_is_hilbert_index_of_projected_token_counts(spark, path):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 3 * n)) for n in range(60))]
    encode = Tokenizer.from_file(path).encode
    cells = [
        reference_grid_cell(encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]
    first_pieces_df = pack_documents(documents(spark, texts), path, 2).filter(
        "start = 0"
    )
    expected = enumerate(hilbert_keys(np.array(cells), 15).tolist())
    assert collect_unique_tuples(first_pieces_df, "doc_id", "curve_key") == set(
        expected
    )


def test_stored_documents_are_packed_without_gaps(spark, data_dir, path):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    assert_packed(
        collect_rows(queries.packed_pieces(spark, data_dir)), texts, path, 4096
    )


def test_packing_edge_case_long_and_duplicate_texts_is_independent_of_partitioning(
    spark, path
):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(1, 30_000)),
        *["the same words"] * 200,
    ]
    input_df = documents(spark, texts)
    pieces_df = pack_documents(input_df, path, 2, 64).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )
    assert_packed(collect_rows(pieces_df), enumerate(texts), path, 64)
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        repacked_df = pack_documents(input_df.repartition(3), path, 2, 64)
    assert collect_unique_tuples(repacked_df) == collect_unique_tuples(
        pieces_df.drop("ids_crc32")
    )


def test_hilbert_order_clusters_documents_by_topic(spark, path):
    rng = random.Random(2)
    topics = [generate_words(topic, 12) for topic in range(6)]
    texts = [rng.choices(topics[i % 6], k=400) for i in range(300)]
    first_pieces_df = pack_documents(documents(spark, texts), path, 2).filter(
        "start = 0"
    )
    topic_ids = [
        row.doc_id % 6
        for row in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert np.mean([a == b for a, b in itertools.pairwise(topic_ids)]) > 0.75


@pytest.mark.parametrize(
    ("rows", "padded_tail"), [(10, [2, 2]), (11, [2, 2, 2, 9, 9, 9, 9, 9])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, rows, padded_tail
):
    input_df = table(
        spark, "doc_id int, text string, id int, ids int", [(None, None, 1, 1)] * rows
    )
    sequences_df = assemble_sequences(pack_documents(input_df, path, 2, 8), 9, 8)
    actual = [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(sequences_df.collect())
    ]
    assert actual == [[2] * 8, padded_tail]


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path, 2).collect() == []
