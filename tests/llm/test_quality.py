"""Quality classifier tests. The low-quality texts are synthetic, deliberately corrupted prose."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from placebook.llm import quality, queries
from tests.helpers import collect_rows, read_stored_rows, table, collect_unique_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
SHORT_TRAINING = quality.TrainingConfig(steps=80)


def compute_scores(spark, network, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", quality.quality_score(col("text"), network)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_classifier_meets_per_class_recall_on_held_out_documents(spark, data_dir):
    rows = collect_rows(queries.quality_scores(spark, data_dir))
    assert len(rows) == len(read_stored_rows(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)

    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    for label, min_recall in ((1, 0.97), (0, 0.9)):
        test_rows = [
            row
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in test_rows]) >= min_recall


def test_held_out_labels_and_extra_columns_do_not_affect_scores(spark):
    docs_df = documents(spark, [generate_words(seed, 20) for seed in range(40)])
    labels_df = table(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    conflicting_df = docs_df.repartition(3).withColumns(
        {"quality": lit(0), "label": col("doc_id")}
    )
    baseline_score = queries.fit_quality_score(docs_df, labels_df)
    perturbed_score = queries.fit_quality_score(
        conflicting_df, labels_df.withColumn("quality", flipped_label)
    )
    assert collect_unique_tuples(
        docs_df, "doc_id", baseline_score
    ) == collect_unique_tuples(conflicting_df, "doc_id", perturbed_score)


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    def make_clean_text(seed, count=60):
        return " ".join(generate_words(seed, count))

    def make_noisy_text(seed, count=60):
        return "### ".join(generate_words(seed, count))

    rows = [
        (n, make_clean_text(n) if n % 2 else make_noisy_text(n)) for n in range(40)
    ] * 2 + [(None, ""), (40, None)]
    labels = [(n, n % 2) for n in range(41)] + [(0, 1), (1, None), (None, 1), (99, 0)]
    training_dfs = table(spark, DOCUMENT_SCHEMA, rows), table(
        spark, LABEL_SCHEMA, labels
    )
    network = quality.train_classifier(*training_dfs, SHORT_TRAINING)

    long_text = make_clean_text(50, 20_000)
    clean_score, noisy_score, *edge_scores = compute_scores(
        spark,
        network,
        [long_text, long_text + make_noisy_text(51, 80_000), *EDGE_CASE_TEXTS * 2],
    )
    assert clean_score > 0.9 > 0.5 > noisy_score
    assert (
        edge_scores[0] == edge_scores[1]
        and edge_scores[: len(EDGE_CASE_TEXTS)] == edge_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert all(0 <= score <= 1 for score in edge_scores)


def test_all_texts_pass_when_training_set_is_empty(spark):
    network = quality.train_classifier(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert compute_scores(spark, network, [None, "any text"]) == pytest.approx(
        [0.9, 0.9]
    )
    assert compute_scores(spark, network, []) == []


def test_chunks_cover_every_convolution_window():
    texts = [
        np.random.default_rng(length).bytes(length)
        for length in (4, 128, 129, 253, 254, 999)
    ]
    for text in texts:
        chunks, _ = quality.split_into_chunks(pa.array([text]))
        windows = {bytes(chunk[i : i + 4]) for chunk in chunks for i in range(125)}
        assert {text[i : i + 4] for i in range(len(text) - 3)} <= windows
    assert quality.split_into_chunks(pa.array(texts))[1].tolist() == [1, 1, 2, 2, 3, 8]


def test_training_does_not_truncate_long_examples(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit", lambda chunks, *_: chunks)
    text = " ".join(generate_words(1, 5000))
    chunks = quality.train_classifier(
        documents(spark, [text]), table(spark, LABEL_SCHEMA, [(0, 1)])
    )
    assert chunks.size >= len(text.encode())
    assert np.array_equal(chunks, quality.split_into_chunks(pa.array([text]))[0])


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(1)
    shapes = [(quality.FILTER_BYTES, 256, 3), (3, 2), 2, 2, 1]
    network = quality.QualityNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))

    def reference_score(text):
        data = text.encode().ljust(128, b"\xff")
        num_strides = -(-(len(data) - 128) // 125)
        embeddings = []
        for start in (
            (len(data) - 128) * n // max(num_strides, 1) for n in range(num_strides + 1)
        ):
            windows = (data[i : i + 4] for i in range(start, start + 125))
            activations = [
                sum(network.filters[index] for index in enumerate(window))
                for window in windows
            ]
            embeddings.append(
                np.tanh(np.max(activations, 0) @ network.hidden + network.hidden_bias)
            )
        return 1 / (
            1
            + np.exp(-np.mean(embeddings, 0) @ network.output - network.output_bias[0])
        )

    texts = [" ".join(generate_words(count, count)) for count in (0, 3, 20, 90)]
    assert compute_scores(spark, network, texts) == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    chunks, counts = quality.split_into_chunks(
        pa.array([rng.bytes(300), rng.bytes(50)])
    )
    labels = np.array([1, 0])
    shapes = [(quality.FILTER_BYTES, 256, 3), (3, 2), 2, 2, 1]
    network = quality.QualityNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))

    def loss(network):
        probs = quality._forward_head(
            network, quality._max_pool(network, chunks), counts
        )[-1]
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        quality.compute_gradients(network, chunks, counts, labels)._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
