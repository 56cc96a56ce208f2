"""Corpus pipeline tests. The low-quality texts are synthetic, deliberately corrupted prose."""

from collections import Counter

import pytest

import corpus_pipeline
from placebook.scratch import materialize
from tests.helpers import table, collect_unique_tuples
from tests.llm.corpora import replace_random_words, generate_words

INPUT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, score int, id int, row int"
PASSAGE = " ".join(generate_words("passage", 55))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {
        n: ("!!! " if n % 4 == 0 else " ").join(generate_words(n, 150))
        for n in range(80)
    }
    texts |= {
        100: texts[1],
        101: " ".join(replace_random_words(generate_words(2, 150), 0, 1)),
    }
    texts |= {
        n: " ".join([*generate_words(n, 90), PASSAGE, f"end{n}"]) for n in (102, 103)
    }
    texts |= {104: " ".join(generate_words(104, 40_000))}
    rows = [*texts.items(), (3, texts[3]), (None, texts[5]), (200, None), (201, "")]
    labels = [(n, int(n % 4 != 0)) for n in range(60)]

    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, INPUT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, filtered, deduped, cleaned = (
        {row.doc_id: row.text for row in result.collect() if row.text}
        for result in results[:-1]
    )
    assert raw.keys() - filtered.keys() == set(range(0, 80, 4))
    assert filtered.keys() - deduped.keys() == {100, 101}
    assert results[2].filter("doc_id = 3").count() == 1
    assert cleaned == deduped | {103: deduped[103].replace(f"{PASSAGE} ", "")}
    assert collect_unique_tuples(
        results[4].filter("start = 0"), "doc_id"
    ) == collect_unique_tuples(results[3], "doc_id")
    assert collect_unique_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_unique_tuples(results[4])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [200, 200, 201, 202, None]),
        ("near_dedup", [200, None]),
        ("substring_dedup", [200, 200, 201, 202, None]),
        ("packing", [200, 200, 201, 202, None]),
    ],
)
def test_stages_handle_unlabelled_rows_with_null_or_blank_text(
    spark, folder, name, kept
):
    input_df = table(
        spark,
        INPUT_SCHEMA,
        [(200, None), (200, None), (201, ""), (202, " \n"), (None, "")],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, folder)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, INPUT_SCHEMA, []), folder).collect() == []
