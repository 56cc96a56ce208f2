"""Find near-duplicates of paragraphs from earlier documents using MinHash LSH."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    get,
    inline,
    sequence,
    split,
    struct,
    transform,
)

from placebook.algorithms.skew import join_skewed
from placebook.functions.evaluation import evaluate_once
from placebook.llm.arrays import (
    get_bytes_and_offsets,
    ragged_indices,
    mix64,
    text_slices,
)
from placebook.llm.linking import (
    SIGNATURE_SCHEMA,
    signature_columns,
    find_similar_groups,
)
from placebook.llm.rows import DOCUMENT_KEY, with_row_ids
from placebook.llm.words import ShingleBags, ShingleConfig, find_word_ranges
from placebook.scratch import Workspace

MAX_HASHES = 128

# Target length of a paragraph merged from short lines, as a multiple of `min_words`.
_JOINED_LENGTH = 4
# A line's checksum is its trailing bytes, interpreted as an integer, modulo a prime.
_ENDING_BYTES = 7
_CHECKSUMS = 251


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the band count and rows per band that achieve `recall` at similarity `threshold`.

    More rows per band mean fewer false positives, so use as many as `max_hashes` allows.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        for num_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def minhash_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Return each bag's MinHash signature, using `num_hashes` random permutations."""
    elements = bags.elements.astype(np.uint32)
    multipliers = mix64(np.arange(num_hashes, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, bags.offsets[:-1])
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1)


def find_paragraph_boundaries(
    lines: pa.Array, line_numbers: np.ndarray, word_counts: np.ndarray, min_words: int
) -> np.ndarray:
    """Return paragraph offsets into `lines`, given per-document line numbers and line word counts.

    A line with at least `min_words` words is its own paragraph. Shorter lines, as in wrapped text
    or lists, are merged by content-defined chunking: a line with a low checksum ends the paragraph.
    The checksum depends only on the line's trailing bytes, so copies of a passage are split the
    same way regardless of their position or of edits elsewhere.
    """
    data, offsets = get_bytes_and_offsets(lines)
    data = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(lines), np.int64)
    for lookback in range(_ENDING_BYTES, 0, -1):
        positions = offsets[1:] - lookback
        suffixes = (
            suffixes << 8 | data[np.where(positions >= offsets[:-1], positions, -1)]
        )
    is_long = word_counts >= min_words
    ends_paragraph = is_long | (
        suffixes % _CHECKSUMS * _JOINED_LENGTH * min_words < _CHECKSUMS * word_counts
    )
    return np.flatnonzero(
        np.append((line_numbers == 0) | is_long | np.roll(ends_paragraph, 1), True)
    )


def find_duplicate_paragraphs(
    texts: DataFrame,
    min_words: int,
    shingle_config: ShingleConfig,
    threshold: float,
    recall: float,
    workspace: Workspace,
) -> DataFrame:
    """Return the DOCUMENT_KEY, `first_word` and `words` count of each paragraph to remove.

    Texts are split with `find_paragraph_boundaries`, and paragraphs shorter than `min_words` words
    are ignored. Candidate pairs are verified by exact Jaccard similarity and grouped into connected
    components. In each component, the document with the smallest id keeps its paragraphs. `texts`
    is the output of `select_keyed_texts`, and the result is materialized in `workspace`.
    """
    signatures = _compute_paragraph_signatures(
        texts, min_words, shingle_config, *tune_bands(threshold, recall)
    )
    paragraphs = workspace.table(with_row_ids(signatures))

    def extract_paragraph_text(row: Column) -> Column:
        paragraph_lines = transform(
            sequence(row.line, row.last_line), lambda i: get("lines", i)
        )
        return array_join(paragraph_lines, "\n")

    def with_text(df: DataFrame) -> DataFrame:
        line_ranges = df.join(
            paragraphs.select("id", *DOCUMENT_KEY, "line", "last_line"), "id"
        )
        ranges_by_doc = line_ranges.groupBy(*DOCUMENT_KEY).agg(
            collect_list(struct("line", "last_line", *df.columns)).alias("wanted")
        )
        doc_lines = join_skewed(texts, ranges_by_doc, DOCUMENT_KEY).select(
            "wanted", evaluate_once(split("text", "\n")).alias("lines")
        )
        rows_with_text = transform(
            "wanted", lambda row: row.withField("text", extract_paragraph_text(row))
        )
        return doc_lines.select(inline(rows_with_text)).dropDuplicates(["id"])

    components = find_similar_groups(paragraphs, with_text, shingle_config, threshold)
    members = paragraphs.join(components.withColumnRenamed("node", "id"), "id")
    first_docs = members.groupBy("group").agg(F.min("doc_id").alias("first_doc_id"))
    duplicate_spans = workspace.table(
        join_skewed(members, first_docs, ["group"])
        .filter("doc_id > first_doc_id")
        .select(*DOCUMENT_KEY, "first_word", "words")
    )
    workspace.discard(paragraphs)
    return duplicate_spans


def _compute_paragraph_signatures(
    texts: DataFrame,
    min_words: int,
    shingle_config: ShingleConfig,
    num_bands: int,
    rows_per_band: int,
) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                doc_lines = pc.split_pattern(batch["text"][row_slice], "\n")
                lines = doc_lines.flatten()
                doc_indices, line_numbers = ragged_indices(
                    pc.list_value_length(doc_lines).to_numpy()
                )
                data, offsets = get_bytes_and_offsets(lines)
                word_offsets = np.searchsorted(
                    find_word_ranges(data, offsets)[0], offsets
                )
                boundaries = find_paragraph_boundaries(
                    lines, line_numbers, np.diff(word_offsets), min_words
                )
                word_counts = np.diff(word_offsets[boundaries])
                eligible_indices = np.flatnonzero(word_counts >= min_words)
                if not len(eligible_indices):
                    continue
                paragraph_lines = pa.ListArray.from_arrays(
                    boundaries.astype(np.int32), lines
                ).take(eligible_indices)
                bags = shingle_config.bags(
                    pc.binary_join(paragraph_lines, pa.scalar("\n", lines.type))
                )
                starts = boundaries[eligible_indices]
                yield pa.record_batch(
                    {
                        name: batch[name][row_slice].take(doc_indices[starts])
                        for name in DOCUMENT_KEY
                    }
                    | {
                        "line": line_numbers[starts].astype(np.int32),
                        "last_line": line_numbers[
                            boundaries[eligible_indices + 1] - 1
                        ].astype(np.int32),
                        "first_word": word_offsets[starts]
                        - word_offsets[starts - line_numbers[starts]],
                        "words": word_counts[eligible_indices],
                    }
                    | signature_columns(
                        bags,
                        minhash_signatures(bags, num_bands * rows_per_band),
                        num_bands,
                    )
                )

    location_schema = "line int, last_line int, first_word bigint, words bigint"
    return texts.mapInArrow(
        compute_signatures,
        f"doc_id bigint, text_hash bigint, {location_schema}, {SIGNATURE_SCHEMA}",
    )
