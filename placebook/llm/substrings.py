"""Cross-document substring deduplication that keeps duplicated text only in the first document."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from placebook.llm.arrays import get_bytes_and_offsets, text_slices
from placebook.llm.paragraphs import find_duplicate_paragraphs
from placebook.llm.passages import find_duplicate_passages
from placebook.llm.rows import DOCUMENT_KEY, select_keyed_texts, text_hash
from placebook.llm.words import SHINGLE_WORDS, ShingleConfig, find_word_ranges
from placebook.scratch import Workspace, materialize


def build_dedup_report(
    documents: DataFrame,
    min_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 0.999,
) -> DataFrame:
    """Return each input row as a `row` struct, with its deduplicated `text` and removal details.

    Paragraphs of at least `min_words` words are clustered with MinHash LSH, with bands tuned to
    find a pair at `threshold` with probability `recall`, and removed from all but the document with
    the smallest `doc_id` in their cluster. A paragraph is a long line or a run of short lines.
    Paragraph similarity misses passages pasted into the middle of a paragraph, so an exact-match
    pass also removes every sequence of `min_words` words that occurs in an earlier document.
    Shorter duplicates, such as common phrases, and duplicates within one document are kept.

    `removed_paragraphs` counts the near-duplicate paragraphs and `removed_words` all removed words.
    `removed_spans` lists the removed words as zero-based index ranges with an exclusive `stop`.

    Every row is returned. Text with no removals, including null, is unchanged, and fully duplicated
    text becomes empty. Rows with the same id are never deduplicated against each other, so
    duplicate rows get identical results. Rows with a null id are excluded from comparison. Empty
    input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_keyed_texts(documents)
    shingling = ShingleConfig(shingle_words)
    with Workspace(documents.sparkSession) as workspace:
        paragraphs = find_duplicate_paragraphs(
            texts, min_words, shingling, threshold, recall, workspace
        )
        passages = find_duplicate_passages(texts, min_words, workspace)
        removals = materialize(_merged(paragraphs, passages))

    keyed_rows = documents.select("doc_id", text_hash(), struct("*").alias("row"))
    spans = coalesce("spans", array())
    removed_words = aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    return keyed_rows.join(removals, DOCUMENT_KEY, "left").select(
        "row",
        arrow_udf(_remove_spans, "string")("row.text", spans).alias("text"),
        coalesce("paragraphs", lit(0)).alias("removed_paragraphs"),
        removed_words.alias("removed_words"),
        spans.alias("removed_spans"),
    )


def remove_duplicate_substrings(documents: DataFrame, **options) -> DataFrame:
    """Return `documents` with duplicate text removed. `options` are passed to `build_dedup_report`.

    A document is dropped if all its words are removed. `n_chars`, if present, is recomputed where
    the text has changed. All other columns pass through, regardless of name.
    """
    has_removals = col("removed_words") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(has_removals, length).otherwise(col("row.n_chars"))
        )
    report = build_dedup_report(documents, **options).filter(
        ~has_removals | (col("text") != "")
    )
    return report.select(row.alias("row")).select("row.*")


def _merged(paragraphs: DataFrame, passages: DataFrame) -> DataFrame:
    """Merge each document's spans into disjoint ranges and count its duplicate paragraphs.

    Duplicate input rows produce identical spans, so spans are deduplicated before the window.
    """
    spans = paragraphs.withColumn("is_paragraph", lit(True)).union(
        passages.withColumn("is_paragraph", lit(False))
    )
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    stop = col("first_word") + col("words")
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    range_start = when(
        col("first_word") > coalesce(prev_max_stop, lit(-1)), col("first_word")
    )
    paragraph_starts = collect_set(when(col("is_paragraph"), col("first_word")))
    return (
        spans.distinct()
        .withColumn("opens", range_start)
        .withColumn("start", F.max("opens").over(window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max(stop).alias("stop"), size(paragraph_starts).alias("paragraphs"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "stop"))).alias("spans"),
            F.sum("paragraphs").alias("paragraphs"),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word ranges from texts. A gap becomes a newline if it contained one, else a space."""
    has_removals = pc.greater(pc.list_value_length(spans), 0)
    affected = texts.filter(has_removals)
    spans = spans.filter(has_removals)
    cleaned = []
    for chunk in text_slices(affected):
        data, offsets = get_bytes_and_offsets(affected[chunk])
        starts, stops = find_word_ranges(data, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        for (first, end), doc_spans in zip(
            pairwise(word_offsets), spans[chunk].to_pylist()
        ):
            cleaned.append(_cut(data, starts[first:end], stops[first:end], doc_spans))
    return pc.replace_with_mask(texts, has_removals, pa.array(cleaned, texts.type))


def _cut(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, spans: list[dict]
) -> bytes:
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["stop"])),
        len(starts),
    ]
    kept_ranges = [
        (starts[a], stops[b - 1]) for a, b in zip(bounds[::2], bounds[1::2]) if a < b
    ]
    segments = [data[start:stop].tobytes() for start, stop in kept_ranges[:1]]
    for (_, prev_stop), (start, stop) in pairwise(kept_ranges):
        segments.append(b"\n" if b"\n" in data[prev_stop:start].tobytes() else b" ")
        segments.append(data[start:stop].tobytes())
    return b"".join(segments)
