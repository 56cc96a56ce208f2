"""Pack documents into training sequences so that related documents share a context window.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions.
Sorting along a Hilbert curve through that space places similar documents next to each other.
Their tokens are then concatenated in that order and split into fixed-length sequences.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from placebook.algorithms.ordering import range_partition_sorted
from placebook.llm.arrays import binary_array, get_bytes_and_offsets, mix64, text_slices
from placebook.llm.rows import text_hash, with_row_ids
from placebook.llm.word_cache import ENCODING_BYTES, ID_TYPE, library_encoder
from placebook.scratch import Workspace, materialize
from placebook.session import overridden

_HASH_BUCKETS = 1024
_KEY_BITS = 60


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    Each text is encoded with the `tokenizers` file at `tokenizer_path`, without special tokens, and
    `eos_id` is appended. The tokenizer must encode each word independently of its context, except
    for trailing whitespace or punctuation. A segment has `doc_id`, its `start` within the
    document's `doc_tokens` tokens, its `length`, its `sequence_id` and `offset` in that sequence,
    the document's `curve_key`, and its `ids` as little-endian unsigned 32-bit integers. Only the
    last sequence can be shorter than `sequence_length`.

    Every input row is a document, including duplicates and rows with a null id. Null or empty text
    encodes to just `eos_id`, and long text spans as many sequences as needed. Documents with the
    same curve key are ordered by id. Other columns are ignored. Empty input returns no rows.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequences need a length, and the curve 1 to {_KEY_BITS} dimensions"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    with overridden(
        documents.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        tokenized = materialize(
            with_row_ids(
                _tokenize_documents(documents, tokenizer_json, eos_id, dimensions)
            )
        )
    with_positions = tokenized.join(_compute_token_offsets(tokenized), "id")

    doc_start = col("position")
    seq_len = lit(sequence_length)
    doc_end = doc_start + col("doc_tokens")
    first_seq_id, last_seq_id = (
        call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1)
    )
    segment_start = greatest(doc_start, col("sequence_id") * seq_len)
    segment_end = least(doc_end, (col("sequence_id") + 1) * seq_len)
    id_size = ID_TYPE.itemsize
    return with_positions.withColumn(
        "sequence_id", explode(sequence(first_seq_id, last_seq_id))
    ).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        (segment_end - segment_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start % seq_len).alias("offset"),
        "curve_key",
        substring(
            "ids",
            (segment_start - doc_start) * id_size + 1,
            (segment_end - segment_start) * id_size,
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Return one row per sequence, with its `ids`, unpadded `length`, `doc_ids` and `offsets`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, segment: concat(acc, segment)
    )
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(
        sequence_length
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), pad_bytes
        ).alias("ids"),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = 2**level - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the bits of the transformed coordinates gives the Gray code of the key.
    key_bits = axes >> np.arange(bits)[::-1, None, None] & 1
    key_bits = np.bitwise_xor.accumulate(key_bits.reshape(bits * len(axes), -1))
    return 2 ** np.arange(len(key_bits))[::-1] @ key_bits


def curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the Hilbert key of each row in a ragged array of token ids."""
    num_docs = len(offsets) - 1
    buckets = mix64(
        np.arange(token_ids.max(initial=0) + 1, dtype=np.uint64)
    ) % np.uint64(_HASH_BUCKETS)
    doc_indices = np.arange(num_docs).repeat(np.diff(offsets))
    flat_indices = doc_indices * _HASH_BUCKETS + buckets.view(np.int64)[token_ids]
    counts = np.bincount(flat_indices, minlength=num_docs * _HASH_BUCKETS).reshape(
        num_docs, -1
    )

    # Integer counts and signs make the projection exact, so keys do not depend on batching.
    random_bits = mix64(
        np.arange(_HASH_BUCKETS * dimensions, dtype=np.uint64) << np.uint64(32)
    )
    signs = np.where(random_bits >> np.uint64(63), 1.0, -1.0).reshape(
        _HASH_BUCKETS, dimensions
    )
    points = (
        counts @ signs / np.sqrt(np.maximum((counts**2).sum(axis=1, keepdims=True), 1))
    )

    # The coordinates are roughly standard normal, so this sigmoid spreads them evenly over the grid.
    bits = _KEY_BITS // dimensions
    quantiles = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys(
        np.minimum((quantiles * 2**bits).astype(np.int64), 2**bits - 1), bits
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_json: str, eos_id: int, dimensions: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json)
        for batch in batches:
            for row_slice in text_slices(
                batch["text"], ENCODING_BYTES, per_row=_HASH_BUCKETS
            ):
                data, offsets = get_bytes_and_offsets(
                    encoder.encode(batch["text"][row_slice])
                )
                token_ids = data.view(ID_TYPE)
                offsets = offsets // ID_TYPE.itemsize
                ids_with_eos = np.insert(token_ids, offsets[1:], eos_id)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "text_hash": batch["text_hash"][row_slice],
                        "curve_key": curve_keys(token_ids, offsets, dimensions),
                        "doc_tokens": np.diff(offsets) + 1,
                        "ids": binary_array(
                            ids_with_eos, offsets + np.arange(len(offsets))
                        ),
                    }
                )

    schema = "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary"
    texts = documents.select(col("doc_id").cast("bigint"), text_hash(), "text")
    return texts.mapInArrow(tokenize, schema)


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the number of tokens preceding each `id` in Hilbert curve order.

    Each range partition computes its own prefix sum, so only the per-partition totals are shuffled
    to a single task.
    """
    sort_cols = ["curve_key", "doc_id", "text_hash", "id"]
    partitioned = range_partition_sorted(
        tokenized.select(*sort_cols, "doc_tokens"), *sort_cols
    )
    with Workspace(tokenized.sparkSession) as workspace:
        partitioned = workspace.table(
            partitioned.withColumn("range", spark_partition_id())
        )
        token_sum = F.sum("doc_tokens")
        base_offset = F.sum(token_sum).over(Window.orderBy("range")) - token_sum
        partition_offsets = partitioned.groupBy("range").agg(base_offset.alias("base"))
        local_offset = token_sum.over(
            Window.partitionBy("range").orderBy(*sort_cols)
        ) - col("doc_tokens")
        positions = partitioned.withColumn("within", local_offset).join(
            partition_offsets, "range"
        )
        return materialize(positions.selectExpr("id", "base + within AS position"))
