import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from placebook.errors import PlacebookError
from placebook.llm import queries
from placebook.llm.token_files import (
    TokenPart,
    read_index,
    read_token_files,
    write_token_files,
)
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    settings,
    read_stored_rows,
    table,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.STORAGE_TOKENIZER)


def reference_token_ids(path, texts, end_id=0):
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def round_trip(df, path, output_dir, end_id=0):
    """Write and read token files, check numbering and offsets, and return ordered (doc_id, ids)."""
    write_token_files(df, path, end_id, str(output_dir))
    rows = collect_rows(
        read_token_files(df.sparkSession, str(output_dir)).orderBy("document_no")
    )
    docs = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows]
    lengths = [len(ids) for _, ids in docs]
    expected = list(zip(range(len(rows)), accumulate(lengths, initial=0), lengths))
    assert [
        (row["document_no"], row["start"], row["n_tokens"]) for row in rows
    ] == expected
    return docs


def test_stored_tokens_match_reference_tokenizer(spark, data_dir, path):
    stored = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = reference_token_ids(path, (row["text"] for row in stored))
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(np.array(ids, "<u4")),
        }
        for row, ids, start in zip(
            stored, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(collect_rows(queries.stored_tokens(spark, data_dir)), expected)


@pytest.mark.parametrize(("end_id", "token_bytes"), [(0, 2), (2**32 - 1, 4)])
def test_edge_cases_round_trip_at_both_token_widths(
    spark, tmp_path, path, end_id, token_bytes
):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 500) * 500)]
    actual = round_trip(documents(spark, texts), path, tmp_path / "with space", end_id)
    assert actual == list(enumerate(reference_token_ids(path, texts, end_id)))
    index = collect_rows(read_index(spark, str(tmp_path / "with space")))
    assert {entry["token_bytes"] for entry in index} == {token_bytes}


def test_token_files_can_be_memory_mapped_as_flat_arrays(spark, tmp_path, path):
    texts = [" ".join(generate_words(i, i % 9)) for i in range(300)]
    write_token_files(documents(spark, texts).repartition(5), path, 0, str(tmp_path))
    expected = reference_token_ids(path, texts)
    seen = []

    index = collect_rows(read_index(spark, str(tmp_path)))
    for entry in index:
        assert (entry["document_base"], entry["token_base"]) == (
            len(seen),
            sum(map(len, seen)),
        )
        stem = tmp_path / entry["name"]
        tokens = np.memmap(f"{stem}.tokens", "<u2", "r")
        offsets = np.memmap(f"{stem}.offsets", "<u8", "r")
        part_docs = [ids.tolist() for ids in np.split(tokens, offsets[1:-1].tolist())]
        assert np.fromfile(f"{stem}.doc_ids", "<i8")[0] == len(seen)
        with TokenPart(tmp_path.as_uri(), entry) as part:
            assert [ids.tolist() for ids in part] == part_docs
        seen += part_docs
    assert seen == expected and len(index) > 1


def test_handles_null_and_skewed_ids_and_column_name_collisions(spark, tmp_path, path):
    rows = [(5, "same")] * 900 + [(None, "no id")] * 2 + [(-1, "a"), (2**63 - 1, None)]
    df = table(
        spark, f"{DOCUMENT_SCHEMA}, text_hash string, part string", rows
    ).repartition(8)
    with settings(spark, {"spark.sql.shuffle.partitions": "6"}):
        actual = round_trip(df, path, tmp_path)
    ordered = [*rows[900:903], *rows[:900], rows[-1]]
    encoded = reference_token_ids(path, (text for _, text in ordered))
    assert actual == [
        (doc_id, token_ids) for (doc_id, _), token_ids in zip(ordered, encoded)
    ]
    assert (
        max(
            entry["documents"]
            for entry in collect_rows(read_index(spark, str(tmp_path)))
        )
        < 300
    )


def test_empty_input_writes_empty_index(spark, tmp_path, path):
    assert round_trip(documents(spark, []), path, tmp_path) == []
    with pytest.raises(PlacebookError, match="not empty"):
        write_token_files(documents(spark, ["a"]), path, 0, str(tmp_path))


def test_ignores_orphaned_files_and_detects_truncation(spark, tmp_path, path):
    docs = round_trip(documents(spark, ["one text"]), path, tmp_path)
    (token_file,) = tmp_path.glob("*.tokens")
    # Simulate an orphaned file from a failed task attempt, then a truncated file.
    (tmp_path / "part-00000-999999.tokens").write_bytes(b"\x01")
    assert read_token_files(spark, str(tmp_path)).count() == len(docs)
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(PythonException, match="does not hold"):
        read_token_files(spark, str(tmp_path)).collect()
