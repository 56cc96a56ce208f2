"""Find exact duplicates of passages from earlier documents, at arbitrary word offsets.

A word is a duplicate if it is in a window of `min_words` words that also occurs in a document with
a smaller id. Shuffling every window would move several times the corpus size, so windows are
grouped into runs. Each window's anchor is the minimum hash of its short word n-grams (winnowing:
Schleimer, Wilkerson and Aiken, SIGMOD 2003), and a run is a sequence of consecutive windows with
the same anchor. Identical windows have identical anchors, so:

- a run whose anchor occurs in no other document has no duplicate windows;
- a run that occurs in full in an earlier document is a duplicate in full;
- only the remaining runs, at the boundaries of duplicate passages, are compared window by window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from placebook.algorithms.skew import join_skewed
from placebook.llm.arrays import ragged_indices, text_slices
from placebook.llm.rows import DOCUMENT_KEY
from placebook.llm.words import hash_ngrams, split_words
from placebook.scratch import Workspace

_RUN_SCHEMA = (
    "doc_id bigint, text_hash bigint, first_word bigint, windows bigint, digest bigint"
)


def find_duplicate_passages(
    texts: DataFrame, min_words: int, workspace: Workspace
) -> DataFrame:
    """Return the DOCUMENT_KEY, `first_word` and `words` count of spans covering all duplicate words.

    `texts` is the output of `select_keyed_texts`. Spans may overlap. The result is materialized in
    `workspace`.
    """
    runs = workspace.table(_split_into_runs(texts, min_words))
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(
            (F.min("doc_id") != F.max("doc_id")).alias("is_shared"),
            (F.min("digest") != F.max("digest")).alias("has_variants"),
        )
        .filter("is_shared")
    )
    candidate_runs = workspace.table(
        join_skewed(runs, shared_anchors, ["anchor"]).drop("anchor", "is_shared")
    )
    workspace.discard(runs)
    runs_with_first_doc = workspace.table(_with_first_document(candidate_runs))
    workspace.discard(candidate_runs)

    boundary_runs = runs_with_first_doc.filter("doc_id = first_doc_id AND has_variants")
    windows = workspace.table(_explode_windows(boundary_runs, texts, min_words))
    occurrences = runs_with_first_doc.unionByName(
        _with_first_document(windows), allowMissingColumns=True
    )
    duplicate_spans = workspace.table(
        occurrences.filter("doc_id > first_doc_id").select(
            *DOCUMENT_KEY,
            "first_word",
            (col("windows") + (min_words - 1)).alias("words"),
        )
    )
    workspace.discard(runs_with_first_doc, windows)
    return duplicate_spans


def _with_first_document(df: DataFrame) -> DataFrame:
    first_docs = df.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"))
    return join_skewed(df, first_docs, ["digest"])


def _split_into_runs(texts: DataFrame, min_words: int) -> DataFrame:
    ngram_size = max(2 * min_words // 5, 1)

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = split_words(batch["text"][row_slice])
                doc_indices, positions = ragged_indices(
                    np.maximum(np.diff(words.offsets) - min_words + 1, 0)
                )
                window_starts = words.offsets[doc_indices] + positions
                ngram_hashes = hash_ngrams(words.hashes, ngram_size)
                anchors = _sliding_minimum(ngram_hashes, min_words - ngram_size + 1)[
                    window_starts
                ]
                run_starts = np.flatnonzero(
                    (positions == 0) | (anchors != np.roll(anchors, 1))
                )
                digests = np.add.reduceat(
                    hash_ngrams(words.hashes, min_words)[window_starts], run_starts
                )
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(doc_indices[run_starts])
                        for name in DOCUMENT_KEY
                    }
                    | {
                        "first_word": positions[run_starts],
                        "windows": np.diff(run_starts, append=len(doc_indices)),
                        "digest": digests.view(np.int64),
                        "anchor": anchors[run_starts].view(np.int64),
                    }
                )

    return texts.mapInArrow(generate_runs, f"{_RUN_SCHEMA}, anchor bigint")


def _explode_windows(runs: DataFrame, texts: DataFrame, min_words: int) -> DataFrame:
    """Explode `runs` into one row per window, each represented as a single-window run."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                sub_batch = batch[row_slice]
                words = split_words(sub_batch["text"])
                flat_runs = sub_batch["runs"].flatten()
                run_indices, positions = ragged_indices(
                    flat_runs.field("windows").to_numpy()
                )
                positions += flat_runs.field("first_word").to_numpy()[run_indices]
                doc_indices = ragged_indices(
                    pc.list_value_length(sub_batch["runs"]).to_numpy()
                )[0][run_indices]
                digests = hash_ngrams(words.hashes, min_words)[
                    words.offsets[doc_indices] + positions
                ]
                yield pa.record_batch(
                    {name: sub_batch[name].take(doc_indices) for name in DOCUMENT_KEY}
                    | {
                        "first_word": positions,
                        "windows": np.ones_like(positions),
                        "digest": digests.view(np.int64),
                    }
                )

    runs_by_doc = runs.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("first_word", "windows")).alias("runs")
    )
    return join_skewed(texts, runs_by_doc, DOCUMENT_KEY).mapInArrow(
        generate_windows, _RUN_SCHEMA
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
