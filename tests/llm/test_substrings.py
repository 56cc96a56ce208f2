import itertools

import pytest

from placebook.llm import queries
from placebook.llm.paragraphs import tune_bands
from placebook.llm.substrings import remove_duplicate_substrings, build_dedup_report
from placebook.session import overridden
from tests.helpers import collect_rows, read_stored_rows, table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    shingles,
    find_group_representatives,
)


def reference_paragraphs(text):
    """Split text into paragraphs using content-defined chunking.

    Each long line is its own paragraph. Short lines are merged up to and including
    a line whose trailing bytes have a low checksum.
    """
    paragraphs = [""]
    for line in (text or "").split("\n"):
        if (count := len(line.split())) >= 50:
            paragraphs += [line, ""]
        else:
            paragraphs[-1] += f"{line}\n"
            if int.from_bytes(line.encode()[-7:]) % 251 / 251 < count / 200:
                paragraphs.append("")
    return paragraphs


def find_repeated_word_indices(texts):
    """Return the word indices to remove per text by checking every window and paragraph pair."""
    removed = [set() for _ in texts]
    first_seen = {}
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        for offset in range(len(words) - 49):
            if (
                first_seen.setdefault(" ".join(words[offset : offset + 50]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(offset, offset + 50))
        offset = 0
        for paragraph in reference_paragraphs(text):
            if (count := len(paragraph.split())) >= 50:
                paragraphs.append(
                    (doc_id, range(offset, offset + count), shingles(paragraph))
                )
            offset += count
    representatives = find_group_representatives([bag for _, _, bag in paragraphs])
    for (doc_id, span, _), representative in zip(paragraphs, representatives):
        if paragraphs[representative][0] < doc_id:
            removed[doc_id].update(span)
    return removed


def assert_cleaned(report_df, texts):
    rows = sorted(collect_rows(report_df), key=lambda row: row["doc_id"])
    for row, text, removed in zip(
        rows, texts, find_repeated_word_indices(texts), strict=True
    ):
        reported = [
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["stop"])
        ]
        assert (reported, row["removed_words"]) == (sorted(removed), len(removed))
        if removed:
            expected_words = [
                word for i, word in enumerate(text.split()) if i not in removed
            ]
            assert row["text"].split() == expected_words
        else:
            assert row["text"] == text
    return rows


def test_tune_bands_selects_longest_bands_meeting_target_recall():
    assert tune_bands(0.8, 0.999) == (18, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.999)


def test_deduplicate_text_matches_brute_force_reference(spark, data_dir):
    stored_rows = sorted(
        read_stored_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    rows = assert_cleaned(
        queries.deduplicate_text(spark, data_dir), [row["text"] for row in stored_rows]
    )
    assert any(row["removed_paragraphs"] for row in rows)


def test_removes_duplicate_paragraphs_and_passages_at_any_offset(spark):
    paragraph = generate_words(1, 90)
    passage = generate_words(2, 50)
    long_doc = generate_words(3, 50_000)
    # No 50-word window matches exactly, so only paragraph similarity can detect this duplicate.
    reworded = [*paragraph[:45], "changed", *paragraph[46:]]
    texts = [[*paragraph, "\n", "own"], ["before", "\n", *reworded, "\n", "after"]]
    texts += [
        generate_words(f"a{n}", n) + passage + generate_words(f"b{n}", 70)
        for n in range(40)
    ]
    texts += [
        [*passage[:20], "\n", *passage[20:], "tail"],
        generate_words(4, 80) + passage[:49],
    ]
    texts += [
        long_doc,
        replace_random_words(long_doc, 5, 3000),
        generate_words(6, 9000) + long_doc[-60:],
        generate_words(7, 60) * 2,
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2

    report_df = build_dedup_report(documents(spark, texts)).select("row.doc_id", "*")
    rows = assert_cleaned(report_df, texts)
    assert (rows[1]["text"], rows[1]["removed_paragraphs"]) == ("before\nafter", 1)
    assert [row["removed_words"] for row in rows[2:44]] == [0] + [50] * 40 + [0]


def test_removes_near_duplicate_line_wrapped_text_at_any_offset(spark):
    def wrap_lines(*parts):
        return "\n".join(
            " ".join(line) for words in parts for line in itertools.batched(words, 10)
        )

    passage = generate_words(14, 3000)
    # No 50-word window matches exactly, and no line is long enough to be its own paragraph.
    reworded = ["changed" if i % 50 == 25 else word for i, word in enumerate(passage)]
    texts = [
        wrap_lines(generate_words(15, 333), passage),
        wrap_lines(generate_words(16, 777), reworded, generate_words(17, 500)),
    ]
    report_df = build_dedup_report(documents(spark, texts)).select("row.doc_id", "*")
    rows = assert_cleaned(report_df, texts)
    assert rows[0]["removed_words"] == 0 and 1500 < rows[1]["removed_words"] <= 3000


def test_drops_fully_duplicated_documents_and_preserves_other_columns(spark):
    text = " ".join(generate_words(8, 60))
    longer_text = f"{text}\nwhat is left"
    schema = "doc_id int, text string, n_chars int, row string, spans string, removed_words int"
    unchanged = [(1, text, 7, "a", "b", 1)] * 2 + [(None, text, None, None, None, None)]
    unchanged += [
        (3, "another text", 0, "", "", 0),
        (4, None, 4, "", "", 0),
        (5, "", 0, "", "", 0),
    ]
    input_df = table(
        spark, schema, [*unchanged, (2, text), *[(3, longer_text, 0, "c", "d", 2)] * 2]
    )
    cleaned_df = remove_duplicate_substrings(input_df)
    assert cleaned_df.dtypes == input_df.dtypes
    expected = unchanged + [(3, "what is left", 12, "c", "d", 2)] * 2
    assert sorted(map(tuple, cleaned_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_all_copies_of_heavily_duplicated_row_are_cleaned_identically(spark):
    paragraph = generate_words(9, 90)
    passage = generate_words(10, 70)
    original_text = " ".join([*paragraph, "\n", *generate_words(11, 60), *passage])
    repeated_text = " ".join(
        [
            *replace_random_words(paragraph, 12, 1),
            "\n",
            "own",
            *passage,
            *generate_words(13, 60),
        ]
    )
    input_df = table(
        spark, DOCUMENT_SCHEMA, [(0, original_text), *[(1, repeated_text)] * 600]
    ).repartition(4)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        grouped = build_dedup_report(input_df).groupBy(
            "row.doc_id", "removed_paragraphs", "removed_words"
        )
        assert sorted(map(tuple, grouped.count().collect())) == [
            (0, 0, 0, 1),
            (1, 1, 160, 600),
        ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
