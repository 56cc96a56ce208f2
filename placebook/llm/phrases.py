"""Compute exact counts of a corpus's frequent words and phrases using broadcast tries.

Nearly all phrases in a corpus are rare, so only candidates are added to the tries. A phrase is a
candidate if its prefix is a candidate and its hash bucket is frequent (Park, Chen and Yu, SIGMOD
1995). Both are at least as frequent as the phrase, so there are no false negatives. The tries then
provide exact counts: all positions in a block traverse a trie together, one word at a time, each
task counts the visited states, and Spark sums the partial counts.

Broadcast size does not grow with the corpus. Positions are partitioned into sections of bounded
size, and each section's buckets and tries are applied only to that section's positions.
"""

import math
import pickle
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from placebook.files import FileSystemClient
from placebook.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_budget,
)
from placebook.llm.broadcasts import CHUNK_SCHEMA, BroadcastBytes, chunk_bytes
from placebook.llm.phrase_blocks import (
    BLOCK_SCHEMA,
    PhraseBlock,
    SectionLayout,
    make_blocks,
    read_blocks,
)
from placebook.llm.rows import with_row_ids
from placebook.llm.tries import DEAD, ROOT, PhraseTrie
from placebook.scratch import Workspace, materialize
from placebook.session import get_shared_dir, get_shuffle_partitions

_COUNT_SCHEMA = "lang string, phrase binary, count bigint"

# Bucket counts are aggregated in pages, each by one task. There is about one bucket per phrase.
_PAGE_BITS = 16
_PAGE_BYTES = 2**_PAGE_BITS // 8
_TEXT_PER_BUCKET = 4
# A task emits one row per page once it has buffered this many phrases per page, on average.
_PHRASES_PER_COUNT_BATCH = 1024
_FILES_PER_SECTION = 64
_LISTED_LANGUAGES = 1000
# Trie overhead per candidate, excluding the bytes of its words.
_BYTES_PER_CANDIDATE = 32


@dataclass(frozen=True)
class PhraseCounter:
    """Finds phrases of up to `max_words` words that occur at least `min_count` times in a language.

    The other settings limit memory usage and do not affect results. Each section covers
    `section_bytes` of text, and its frequent-bucket bitmap is 1/32 of that size. A trie takes about
    `trie_bytes`. Up to `concurrent_sections` sections each hold one bitmap and one trie at a time.
    """

    min_count: int = 10
    max_words: int = 3
    section_bytes: int = 2**29
    trie_bytes: int = 2**25
    concurrent_sections: int = 4

    def __post_init__(self):
        if self.min_count < 1 or not 2 <= self.max_words <= 255:
            raise ValueError(
                "phrases must occur at least once and may have 2 to 255 words"
            )

    def count(self, documents: DataFrame) -> DataFrame:
        """Return the `lang`, `phrase` and `count` of every frequent word and phrase.

        Texts are lowercased (ASCII only) and split into segments on line breaks and `.,;:!?`, then
        into words on spaces and tabs. A phrase is a sequence of consecutive words in one segment,
        and overlapping occurrences are all counted. The empty phrase holds the total word count of
        its language.

        A null `lang` is treated as `und`. Null and empty texts have no words, long texts are not
        truncated, and rows are not deduplicated. Empty input returns no rows. Other columns are
        ignored.
        """
        spark = documents.sparkSession
        texts = documents.select(coalesce("lang", lit("und")).alias("lang"), "text")
        layout = self._sections(texts)
        num_pages = math.ceil(layout.size / _TEXT_PER_BUCKET / 2**_PAGE_BITS)

        fs = FileSystemClient(spark, get_shared_dir(spark))
        with fs.staging(get_shared_dir(spark), prefix="work") as staging_dir:
            blocks = self._store_blocks(texts, layout, f"{staging_dir}/blocks")
            count_section = partial(self._count_section, spark, staging_dir, num_pages)
            with ThreadPoolExecutor(self.concurrent_sections) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(spark)(count_section), section_id
                    )
                    for section_id in fs.numbers(f"{staging_dir}/blocks", "section")
                ]
                for future in futures:
                    future.result()

            self._store_word_counts(blocks, f"{staging_dir}/counts/words")
            reader = spark.read.schema(_COUNT_SCHEMA).option(
                "recursiveFileLookup", True
            )
            counts = reader.parquet(f"{staging_dir}/counts")
            return materialize(
                counts.withColumn("phrase", col("phrase").cast("string"))
            )

    def _sections(self, texts: DataFrame) -> SectionLayout:
        size_expr = zeroifnull(F.sum(octet_length("text"))).alias("size")
        sorted_sizes = texts.rollup("lang").agg(size_expr).orderBy(desc("size"), "lang")
        lang_sizes = dict(sorted_sizes.take(_LISTED_LANGUAGES))
        total_bytes = lang_sizes.pop(None, 0)
        return SectionLayout(lang_sizes, max(total_bytes, 1), self.section_bytes)

    def _store_blocks(
        self, texts: DataFrame, layout: SectionLayout, path: str
    ) -> DataFrame:
        def generate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from make_blocks(batch, layout, self.max_words)

        spark = texts.sparkSession
        blocks = (
            texts.mapInArrow(generate_blocks, BLOCK_SCHEMA)
            .withColumn("salt", spark_partition_id() % _FILES_PER_SECTION)
            .repartition(get_shuffle_partitions(spark), "section", "salt")
        )
        writer = blocks.drop("salt").write.option("parquet.enable.dictionary", False)
        writer.parquet(path, partitionBy="section", compression="none")
        return spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def _store_word_counts(self, blocks: DataFrame, path: str) -> None:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in read_blocks(batches):
                counts = np.bincount(
                    block.ids[block.reach > 0], minlength=len(block.words)
                )
                columns = [pa.repeat(block.lang, len(counts)), block.words, counts]
                yield pa.record_batch(columns, ["lang", "phrase", "count"]).filter(
                    counts > 0
                )

        total_count = F.sum("count").alias("count")
        with Workspace(blocks.sparkSession) as workspace:
            partial_counts = blocks.mapInArrow(count_words, _COUNT_SCHEMA)
            word_counts = workspace.table(
                partial_counts.groupBy("lang", "phrase").agg(total_count)
            )
            lang_totals = word_counts.groupBy("lang", lit(b"").alias("phrase")).agg(
                total_count
            )
            word_counts.filter(col("count") >= self.min_count).union(
                lang_totals
            ).write.parquet(path)

    def _count_section(
        self, spark: SparkSession, staging_dir: str, num_pages: int, section_id: int
    ) -> None:
        reader = spark.read.schema(BLOCK_SCHEMA).option(
            "basePath", f"{staging_dir}/blocks"
        )
        blocks = reader.parquet(f"{staging_dir}/blocks/section={section_id}")
        with Workspace(spark) as workspace:
            bitmap = workspace.table(self._frequent_buckets(blocks, num_pages))
            with BroadcastBytes(bitmap, num_pages * _PAGE_BYTES) as broadcast_bitmap:
                candidates_with_ids = with_row_ids(
                    self._candidates(blocks, broadcast_bitmap)
                )
                size_expr = F.sum(F.length("phrase") + _BYTES_PER_CANDIDATE)
                candidates, size_bytes = workspace.measured(
                    candidates_with_ids, size_expr
                )
            if not size_bytes:
                return
            trie_sizes = collect_set(F.array("trie", "size"))
            tries, trie_sizes = workspace.measured(
                self._tries(candidates, size_bytes), trie_sizes
            )
            for trie_id, size_bytes in trie_sizes:
                with BroadcastBytes(
                    tries.filter(col("trie") == trie_id), size_bytes
                ) as broadcast_trie:
                    phrase_counts = _decode_phrase_counts(
                        self._walk(blocks, broadcast_trie), broadcast_trie
                    )
                    phrase_counts.write.parquet(
                        f"{staging_dir}/counts/{section_id}-{trie_id}"
                    )

    def _frequent_buckets(self, blocks: DataFrame, num_pages: int) -> DataFrame:
        """Return a chunked bitmap of the buckets with at least `min_count` occurrences."""
        # Only reaching `min_count` matters, so partial counts are capped to fit a small dtype.
        count_dtype = np.min_scalar_type(self.min_count)

        def count_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_hashes = (
                block.phrase_hashes(self.max_words) for block in read_blocks(batches)
            )
            hash_arrays = (hashes for _, hashes in chain.from_iterable(block_hashes))
            for hashes in _coalesce_arrays(
                hash_arrays, num_pages * _PHRASES_PER_COUNT_BATCH
            ):
                buckets, counts = np.unique(
                    _buckets(hashes, num_pages), return_counts=True
                )
                offsets = np.flatnonzero(
                    np.diff(buckets >> _PAGE_BITS, prepend=-1, append=num_pages)
                )
                columns = [
                    buckets[offsets[:-1]] >> _PAGE_BITS,
                    binary_array(buckets.astype(np.uint16), offsets),
                    binary_array(
                        np.minimum(counts, self.min_count).astype(count_dtype), offsets
                    ),
                ]
                yield pa.record_batch(columns, ["page", "places", "counts"])

        def build_page_bitmap(table: pa.Table) -> pa.Table:
            bucket_indices = get_bytes_and_offsets(table["places"].combine_chunks())[
                0
            ].view(np.uint16)
            counts = get_bytes_and_offsets(table["counts"].combine_chunks())[0].view(
                count_dtype
            )
            bucket_totals = np.bincount(bucket_indices, counts, 2**_PAGE_BITS)
            bitmap = np.packbits(bucket_totals >= self.min_count, bitorder="little")
            return chunk_bytes(
                bitmap.tobytes(), offset=table["page"][0].as_py() * _PAGE_BYTES
            )

        partial_counts = blocks.mapInArrow(
            count_buckets, "page bigint, places binary, counts binary"
        )
        return partial_counts.groupBy("page").applyInArrow(
            build_page_bitmap, CHUNK_SCHEMA
        )

    def _candidates(
        self, blocks: DataFrame, broadcast_bitmap: BroadcastBytes
    ) -> DataFrame:
        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bitmap = np.frombuffer(broadcast_bitmap.read(), np.uint8)
            for block in read_blocks(batches):
                is_candidate = np.ones(len(block.ids), bool)
                for length, (starts, hashes) in enumerate(
                    block.phrase_hashes(self.max_words), 2
                ):
                    buckets = _buckets(hashes, len(bitmap) // _PAGE_BYTES)
                    is_candidate[starts] &= (
                        bitmap.take(buckets >> 3) >> (buckets & 7) & 1 == 1
                    )
                    phrases = block.distinct_phrases(
                        starts[is_candidate[starts]], length
                    )
                    columns = [pa.repeat(block.lang, len(phrases)), phrases]
                    yield pa.record_batch(columns, ["lang", "phrase"])

        return blocks.mapInArrow(
            generate_candidates, "lang string, phrase binary"
        ).distinct()

    def _tries(self, candidates: DataFrame, estimated_bytes: int) -> DataFrame:
        """Build tries and return their pickled chunks, tagged with the `trie` id and total `size`.

        The first element of every trie path is the candidate's language.
        """

        def build_trie(batch: pa.RecordBatch) -> pa.Table:
            serialized = pickle.dumps(PhraseTrie.of(_to_trie_paths(batch)))
            chunks = chunk_bytes(serialized)
            for name, value in (
                ("trie", batch["id"][0].as_py()),
                ("size", len(serialized)),
            ):
                chunks = chunks.append_column(name, pa.repeat(value, len(chunks)))
            return chunks

        def build_group_tries(group: pa.Table) -> pa.Table:
            group = group.combine_chunks().to_batches()[0]
            candidate_sizes = (
                pc.binary_length(group["phrase"]).to_numpy() + _BYTES_PER_CANDIDATE
            )
            row_slices = slice_by_budget(candidate_sizes, self.trie_bytes)
            return pa.concat_tables(
                build_trie(group[row_slice]) for row_slice in row_slices
            )

        # Leave 10% headroom so that random variation rarely makes a group need a second trie.
        num_groups = math.ceil(1.1 * estimated_bytes / self.trie_bytes)
        grouped = candidates.withColumn("group", pmod(xxhash64("id"), lit(num_groups)))
        return grouped.groupBy("group").applyInArrow(
            build_group_tries, f"{CHUNK_SCHEMA}, trie long, size long"
        )

    def _walk(self, blocks: DataFrame, broadcast_trie: BroadcastBytes) -> DataFrame:
        """Return the index (`place`) and `count` of each trie candidate that meets `min_count`."""

        def count_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trie = pickle.loads(broadcast_trie.read())
            visit_counts = np.zeros(len(trie.check), np.int64)
            state_arrays = (
                reached_states(trie, block) for block in read_blocks(batches)
            )
            for states in _coalesce_arrays(state_arrays, len(visit_counts)):
                visit_counts += np.bincount(states, minlength=len(visit_counts))
            counts = visit_counts[trie.accepting]
            matched_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"place": matched_indices, "count": counts[matched_indices]}
            )

        partial_counts = blocks.mapInArrow(
            count_candidates, "place bigint, count bigint"
        )
        counts = partial_counts.groupBy("place").agg(F.sum("count").alias("count"))
        return counts.filter(col("count") >= self.min_count)


def reached_states(trie: PhraseTrie, block: PhraseBlock) -> np.ndarray:
    """Traverse `trie` from every start position in `block` and return the state after each word."""
    lang_symbol = trie.symbols(pa.array([block.lang.encode()]))
    start_state = trie.advance(np.array([ROOT], np.int32), lang_symbol)
    vocab_symbols = trie.symbols(block.words)
    symbols = vocab_symbols[block.ids]
    starts = np.flatnonzero(block.reach)
    # All traversals share a start state, so compute the first transition once per distinct word.
    states = trie.advance(start_state.repeat(len(vocab_symbols)), vocab_symbols)[
        block.ids[starts]
    ]
    visited = [states]
    for length in range(1, block.reach.max()):
        can_extend = (states != DEAD) & (block.reach[starts] > length)
        starts = starts[can_extend]
        states = trie.advance(states[can_extend], symbols[starts + length])
        visited.append(states)
    return np.concatenate(visited)


def _decode_phrase_counts(
    counts: DataFrame, broadcast_trie: BroadcastBytes
) -> DataFrame:
    """Decode the candidate indices in `counts` using the trie, returning _COUNT_SCHEMA rows."""

    def decode_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = pickle.loads(broadcast_trie.read())
        for batch in batches:
            paths = trie.spell(trie.accepting[batch["place"].to_numpy()])
            lang = pc.list_element(paths, 0).cast(pa.string())
            phrase = pc.binary_join(pc.list_slice(paths, 1), b" ")
            yield pa.record_batch(
                {"lang": lang, "phrase": phrase, "count": batch["count"]}
            )

    return counts.mapInArrow(decode_phrases, _COUNT_SCHEMA)


def _to_trie_paths(candidates: pa.RecordBatch) -> pa.ListArray:
    """Return each candidate's trie path: its language followed by its words."""
    phrases = pc.split_pattern(candidates["phrase"], " ")
    words = phrases.flatten()
    lengths = pc.list_value_length(phrases).to_numpy()
    lang_indices = len(words) + np.arange(len(candidates))
    take_indices = np.insert(
        np.arange(len(words)), lengths_to_offsets(lengths)[:-1], lang_indices
    )
    path_elements = pa.concat_arrays(
        [words, candidates["lang"].cast(pa.binary())]
    ).take(take_indices)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths + 1).astype(np.int32), path_elements
    )


def _coalesce_arrays(
    arrays: Iterator[np.ndarray], min_length: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least `min_length` elements; the last may be shorter."""
    buffer, buffered_length = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_length += len(array)
        if buffered_length >= min_length:
            yield np.concatenate(buffer)
            buffer, buffered_length = [], 0
    if buffered_length:
        yield np.concatenate(buffer)


def _buckets(hashes: np.ndarray, num_pages: int) -> np.ndarray:
    return (hashes % np.uint64(num_pages << _PAGE_BITS)).view(np.int64)
