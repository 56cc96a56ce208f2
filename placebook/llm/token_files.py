"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

    <folder>/<part>.tokens    the concatenated token ids of the part's documents
    <folder>/<part>.offsets   the start offset of each document, plus the end offset of the last
    <folder>/<part>.doc_ids   the id of each document
    <folder>/index/*.json     one line per part, following INDEX_SCHEMA

All numbers are little-endian. Tokens are uint16, or uint32 if the vocabulary requires it. Offsets
are uint64 and document ids are int64. A part's `token_base` and `document_base` count the tokens
and documents in all preceding parts, so tasks can write their parts independently. The first
`without_id` documents of a part have a null id.

Each task attempt writes its own files. The index is written last and lists only the attempts that
Spark accepted, so failed or duplicate attempts never corrupt what readers see.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from placebook.algorithms.ordering import range_partition_split_ties
from placebook.errors import PlacebookError
from placebook.files import FileSystemClient
from placebook.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    slice_by_budget,
    text_slices,
)
from placebook.llm.rows import text_hash
from placebook.llm.word_cache import ENCODING_BYTES, ID_TYPE, library_encoder
from placebook.session import get_shuffle_partitions

_PART_SCHEMA = "part int, name string, token_bytes int, documents bigint, without_id bigint, tokens bigint"
INDEX_SCHEMA = f"{_PART_SCHEMA}, document_base bigint, token_base bigint"

_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_TOKENS_PER_BATCH = 2**20
_DOCUMENTS_PER_READ = 2**16


def write_token_files(
    documents: DataFrame, tokenizer_path: str, eos_id: int, folder: str
) -> None:
    """Tokenize all documents and write them, ordered by id, to a new or empty `folder`.

    Each text is encoded with the `tokenizers` file at `tokenizer_path`, without adding special
    tokens, and terminated by `eos_id`. The tokenizer must encode each word, with its leading
    whitespace, independently of context. At most one part is written per shuffle partition.

    Every row is written as a document, including duplicates. Null ids sort first, and rows with the
    same id are ordered by text hash. Null or empty text encodes to just `eos_id`, and long text is
    never truncated. Empty input produces an empty index. Other columns are ignored.
    """
    if not 0 <= eos_id < 2**32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(eos_id, *Tokenizer.from_str(definition).get_vocab().values())
    token_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    fs = FileSystemClient(documents.sparkSession, folder)
    if fs.names(folder):
        raise PlacebookError(f"{folder} is not empty")
    fs.make_folder(folder)
    uri = fs.uri_for_tasks(folder)

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for chunk in text_slices(batch["text"], ENCODING_BYTES):
            data, offsets = get_bytes_and_offsets(
                library_encoder(definition).encode(batch["text"][chunk])
            )
            ends = offsets[1:] // ID_TYPE.itemsize
            tokens = np.insert(data.view(ID_TYPE).astype(token_dtype), ends, eos_id)
            yield batch["doc_id"][chunk], tokens, ends + np.arange(len(ends)) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(encode_batch, batches))
        if first_chunk := next(chunks, None):
            task = TaskContext.get()
            name = f"part-{task.partitionId():05}-{task.taskAttemptId()}"
            yield pa.record_batch(
                {
                    "part": pa.array([task.partitionId()], pa.int32()),
                    "name": [name],
                    "token_bytes": pa.array([token_dtype.itemsize], pa.int32()),
                }
                | _write_part(f"{uri}/{name}", chain([first_chunk], chunks))
            )

    texts = documents.select(col("doc_id").cast("bigint"), text_hash(), "text")
    parts = range_partition_split_ties(texts, "doc_id", "text_hash").mapInArrow(
        write_partition, _PART_SCHEMA
    )
    cumulative_window = Window.orderBy("part")
    index = parts.select(
        "*",
        (F.sum("documents").over(cumulative_window) - col("documents")).alias(
            "document_base"
        ),
        (F.sum("tokens").over(cumulative_window) - col("tokens")).alias("token_base"),
    )
    index.write.json(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus index, which has one row per part."""
    return spark.read.json(f"{folder}/index", INDEX_SCHEMA, mode="FAILFAST")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as rows of `doc_id`, `document_no`, `start`, `n_tokens` and `ids`.

    `document_no` and `start` are the global document index and token offset. `ids` holds
    little-endian uint32 token ids. The job fails if a file's size does not match the index.
    """
    index = read_index(spark, folder)
    uri = FileSystemClient(spark, folder).uri_for_tasks(folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenPart(uri, entry) as part:
                for start in range(0, len(part), _DOCUMENTS_PER_READ):
                    yield from part.batches(
                        start, min(start + _DOCUMENTS_PER_READ, len(part))
                    )

    schema = (
        "doc_id bigint, document_no bigint, start bigint, n_tokens bigint, ids binary"
    )
    return index.repartitionById(get_shuffle_partitions(spark), "part").mapInArrow(
        read_parts, schema
    )


class TokenPart(ExitStack):
    """Reader for the files of one index `entry`. `part[i]` returns the tokens of document `i`.

    Files on a locally mounted file system are memory-mapped. Others use range reads.
    """

    def __init__(self, folder_uri: str, entry: Mapping[str, Any]):
        super().__init__()
        self._entry = entry
        self._files = {}
        fs, stem = FileSystem.from_uri(f"{folder_uri}/{entry['name']}")
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        for suffix, dtype, count in [
            ("tokens", np.dtype(f"<u{entry['token_bytes']}"), entry["tokens"]),
            ("offsets", _OFFSET_TYPE, entry["documents"] + 1),
            ("doc_ids", _DOC_ID_TYPE, entry["documents"]),
        ]:
            file = self.enter_context(open_file(f"{stem}.{suffix}"))
            self._files[suffix] = file, dtype
            if file.size() != count * dtype.itemsize:
                self.close()
                raise PlacebookError(f"{stem}.{suffix} does not hold {count} numbers")

    def __len__(self) -> int:
        return self._entry["documents"]

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self._numbers(
            "tokens", *self._numbers("offsets", index, index + 2).tolist()
        )

    def batches(self, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        """Yield the documents in [start, stop) as batches with the `read_token_files` schema."""
        offsets = self._numbers("offsets", start, stop + 1).astype(np.int64)
        doc_ids = self._numbers("doc_ids", start, stop)
        doc_indices = np.arange(start, stop)
        for chunk in slice_by_budget(np.diff(offsets), _TOKENS_PER_BATCH):
            bounds = offsets[chunk.start : chunk.stop + 1]
            tokens = self._numbers("tokens", bounds[0], bounds[-1]).astype(ID_TYPE)
            is_null_id = doc_indices[chunk] < self._entry["without_id"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[chunk], mask=is_null_id),
                    "document_no": doc_indices[chunk] + self._entry["document_base"],
                    "start": bounds[:-1] + self._entry["token_base"],
                    "n_tokens": np.diff(bounds),
                    "ids": binary_array(tokens, bounds - bounds[0]),
                }
            )

    def _numbers(self, suffix: str, start: int, stop: int) -> np.ndarray:
        file, dtype = self._files[suffix]
        file.seek(start * dtype.itemsize)
        return np.frombuffer(file.read_buffer((stop - start) * dtype.itemsize), dtype)


def _write_part(
    uri: str, chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> dict[str, list[int]]:
    """Write chunks of (document ids, tokens, end offsets) to a new part and return its counts."""
    fs, stem = FileSystem.from_uri(uri)
    num_documents = num_null_ids = num_tokens = 0
    with (
        fs.open_output_stream(f"{stem}.tokens") as token_file,
        fs.open_output_stream(f"{stem}.offsets") as offset_file,
        fs.open_output_stream(f"{stem}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for doc_ids, tokens, ends in chunks:
            token_file.write(tokens)
            offset_file.write((ends + num_tokens).astype(_OFFSET_TYPE))
            id_file.write(doc_ids.fill_null(0).to_numpy().astype(_DOC_ID_TYPE))
            num_documents += len(doc_ids)
            num_null_ids += doc_ids.null_count
            num_tokens += len(tokens)
    return {
        "documents": [num_documents],
        "without_id": [num_null_ids],
        "tokens": [num_tokens],
    }
