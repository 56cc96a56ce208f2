"""Read files of any size in parallel as chunks of bytes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lead,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

CHUNK_BYTES = 2**20

CHUNK_SCHEMA = (
    "path string, file_size bigint, block bigint, number bigint, content binary"
)
CHUNK_KEY = ["path", "block", "number"]

# Parquet options for chunk-sized rows. Spark reads thousands of rows from a row group at once and
# assigns files to tasks by on-disk size, so row groups are kept small and uncompressed.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * CHUNK_BYTES,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}

# Spark's text reader skips the three-byte UTF-8 byte order mark (BOM) at the start of a file.
_BOM_BYTES = 3


def read_chunks(
    spark: SparkSession, folder: str, separator: str, chunk_bytes: int, **options
) -> DataFrame:
    """Read the files selected by `options` as chunks of about `chunk_bytes` ending in `separator`.

    `block` and `number` order the chunks within a file. The last chunk ends with the one-byte
    `separator` even if the file does not; see `get_length_and_bom_flag`. Empty files produce no
    chunks.
    """

    def assemble_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["content"]).to_numpy()
            path_ids = pc.dictionary_encode(batch["path"]).indices
            chunk_keys = np.stack(
                [path_ids, batch["block"], (np.cumsum(sizes) - sizes) // chunk_bytes]
            )
            start_indices = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0))
            offsets = np.append(start_indices, len(batch)).astype(np.int32)
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["content"]), b""
            )
            yield batch.drop_columns("content").take(start_indices).append_column(
                "content", chunks
            )

    segments = spark.read.text(folder, lineSep=separator, **options).select(
        col("_metadata.file_path").alias("path"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("number"),
        concat("value", lit(separator)).cast("binary").alias("content"),
    )
    return segments.mapInArrow(assemble_chunks, CHUNK_SCHEMA)


def get_length_and_bom_flag(chunk_size: Column) -> tuple[Column, Column]:
    """Return the chunk's byte length without separator padding, and whether its file has a BOM."""
    file_window = Window.partitionBy("path")
    excess_bytes = F.sum(chunk_size).over(file_window) - col("file_size")
    is_last = lead("number").over(file_window.orderBy("block", "number")).isNull()
    is_padded = is_last & excess_bytes.isin(1, 1 - _BOM_BYTES)
    return chunk_size - is_padded.cast("int"), excess_bytes < 0


def concat_in_order(text_col: str, sort_cols: Sequence[str]) -> Column:
    """Concatenate a group's fragments in sort order, e.g. to reassemble a row spanning chunks."""
    return array_join(
        sort_array(collect_list(struct(*sort_cols, text_col)))[text_col], ""
    )
