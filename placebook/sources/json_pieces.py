"""Split JSON files of any size or formatting into small JSON pieces for parallel parsing.

Whether a comma separates two values depends on the preceding text only through the parser state:
whether it is inside a string, and the nesting depth. Each chunk's change to that state is computed
independently, and running sums over the changes give every chunk's start state. The chunks are then
split at commas, and each piece is wrapped in the brackets that are open at its boundaries:

    {"cities": [1, 2, 3]}   becomes   {"cities": [1]}   {"cities": [2]}   {"cities": [3]}

A file is a single valid JSON value if and only if all its pieces are. Only a few numbers per chunk
are ever shuffled to a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    is_valid_utf8,
    last,
    lit,
    regexp_extract,
    right,
    substring,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placebook.scratch import Workspace
from placebook.sources import json_marks
from placebook.sources.chunks import (
    CHUNK_KEY,
    LARGE_ROW_WRITE_OPTIONS,
    get_length_and_bom_flag,
    concat_in_order,
)

cloudpickle.register_pickle_by_value(json_marks)

# This delimiter is frequent even without line breaks, and never occurs inside an escape sequence.
CHUNK_DELIMITER = "}"

# The largest piece that one task can parse. Content at nesting depth 3 or more is never split.
MAX_PIECE_BYTES = 2**30

_FRAGMENT_SCHEMA = (
    "path string, place bigint, start_depth int, end_depth int, content binary"
)
_FRAGMENTS_PER_CHUNK = 5
_PIECE_KEY = ["path", "place"]

# Captures the outer opening bracket, then the key and opening bracket of the first item.
_OPENING_PATTERN = r'\A\s*+([\[{])\s*+((?:"(?:[^"\\]++|\\.)*+"\s*+:\s*+)?[\[{])?'


def split_json_files(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Split the files in `chunks` into pieces, each with a `path`, `place` (sort key) and `body`.

    Pieces of the same top-level item share an `item` number, which increases through the file.
    `body` is null if splitting already shows that the file is not valid JSON, or if the piece
    `is_too_large`.
    """
    pieces = _merge_fragments(_materialize_fragments(chunks, workspace), workspace)
    text = col("text")
    start = col("start_depth")
    end = col("end_depth")

    opening_text = when(start == 0, text).when(
        (start == 1) & (end == 2), concat(lit("{"), text)
    )
    running_window = Window.partitionBy("path").orderBy("place")
    bracket_context = pieces.select(
        *_PIECE_KEY,
        "start_depth",
        regexp_extract(opening_text, _OPENING_PATTERN, 1).alias("outer"),
        regexp_extract(opening_text, _OPENING_PATTERN, 2).alias("inner"),
    ).select(
        *_PIECE_KEY,
        count_if(start < 2).over(running_window).alias("item"),
        first("outer").over(running_window).alias("outer"),
        last("inner", ignorenulls=True).over(running_window).alias("inner"),
    )

    brackets = list(enumerate([col("outer"), col("inner")]))
    prefixes = [when(start > depth, opening) for depth, opening in brackets]
    suffixes = [
        when(end > depth, _closing_bracket(opening))
        for depth, opening in reversed(brackets)
    ]
    is_valid = is_valid_utf8(text) & ~_has_stray_comma()
    body = when(is_valid, concat_ws("", *prefixes, text, *suffixes))
    return pieces.join(workspace.table(bracket_context), _PIECE_KEY).select(
        *_PIECE_KEY, "item", text.isNull().alias("is_too_large"), body.alias("body")
    )


def _materialize_fragments(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Materialize the fragments of all chunks. A file that cannot be JSON gets one empty fragment."""
    schema = to_arrow_schema(StructType.fromDDL(_FRAGMENT_SCHEMA))

    @arrow_udf("struct<quotes: bigint, outside: bigint, inside: bigint>")
    def compute_state_deltas(contents: pa.Array) -> pa.Array:
        deltas = [json_marks.effect(content) for content in contents.to_pylist()]
        return pa.Table.from_pylist(deltas).to_struct_array().combine_chunks()

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                fragment | {"path": path, "place": position}
                for path, start_position, *split_args in zip(
                    *batch.to_pydict().values()
                )
                for position, fragment in enumerate(
                    json_marks.split_chunk(*split_args), start_position
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    chunk_stats = {
        "size": F.length("content"),
        "effect": compute_state_deltas("content"),
    }
    chunks = workspace.table(chunks.withColumns(chunk_stats), **LARGE_ROW_WRITE_OPTIONS)
    # Materialize the start states so Spark knows their size and can broadcast them if small.
    chunks_with_state = chunks.join(
        workspace.table(_compute_start_states(chunks)), CHUNK_KEY
    ).select(
        "path", "place", substring("content", 1, col("length")), "in_string", "depth"
    )
    fragments = workspace.table(
        chunks_with_state.mapInArrow(split_chunks, _FRAGMENT_SCHEMA)
        .withColumns(
            {"size": F.length("content"), "text": col("content").cast("string")}
        )
        .drop("content"),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    workspace.discard(chunks)
    return fragments


def _compute_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's start state (`in_string` and `depth`) and the `length` to read."""
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("block", "number")
    quotes = col("effect.quotes")
    depth_delta = col("step")
    length, has_bom = get_length_and_bom_flag(col("size"))
    # Unbalanced quotes or brackets may leave no comma to split at in the rest of the file.
    is_balanced = (F.sum(quotes).over(file_window) % 2 == 0) & (
        F.sum(depth_delta).over(file_window) == 0
    )
    may_be_json = is_balanced & ~col("is_marked")
    return (
        chunks.withColumns({"length": length, "is_marked": has_bom})
        .withColumn("in_string", (F.sum(quotes).over(running_window) - quotes) % 2 == 1)
        # Ignore a closing bracket that was only added as padding to the last chunk.
        .withColumn(
            "step", expr("if(in_string, effect.inside, effect.outside) + size - length")
        )
        .select(
            *CHUNK_KEY,
            "in_string",
            (F.sum(depth_delta).over(running_window) - depth_delta).alias("depth"),
            ((count("*").over(running_window) - 1) * _FRAGMENTS_PER_CHUNK).alias(
                "place"
            ),
            when(may_be_json, col("length")).otherwise(0).alias("length"),
        )
        .where("length > 0 OR place = 0")
    )


def _merge_fragments(fragments: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge the fragments between split points. Only those at chunk boundaries are shuffled."""
    start = col("start_depth")
    end = col("end_depth")
    is_complete = start.isNotNull() & end.isNotNull()
    boundary_fragments = fragments.where(~is_complete)

    running_window = Window.partitionBy("path").orderBy("place")
    last_split = zeroifnull(
        F.max(when(start.isNotNull(), col("place"))).over(running_window)
    )
    is_within_limit = (
        F.sum("size").over(Window.partitionBy("path", "piece")) <= MAX_PIECE_BYTES
    )
    piece_mapping = boundary_fragments.withColumn("piece", last_split).select(
        *_PIECE_KEY, "piece", is_within_limit.alias("fits")
    )
    merged = (
        boundary_fragments.join(piece_mapping, _PIECE_KEY)
        .withColumn("text", when(col("fits"), col("text")))
        .groupBy("path", "piece", "fits")
        .agg(
            zeroifnull(F.max(start)).alias("start_depth"),
            zeroifnull(F.max(end)).alias("end_depth"),
            when(col("fits"), concat_in_order("text", ["place"])).alias("text"),
        )
        .select("path", col("piece").alias("place"), "start_depth", "end_depth", "text")
    )
    return (
        fragments.where(is_complete)
        .select(merged.columns)
        .union(workspace.table(merged, **LARGE_ROW_WRITE_OPTIONS))
    )


def _closing_bracket(opening: Column) -> Column:
    return translate(right(opening, lit(1)), "[{", "]}")


def _has_stray_comma() -> Column:
    """Check for a missing value next to a split comma, which adding brackets would hide."""
    lacks_first_value = col("text").rlike(r"\A\s*+(?:[\]}]|\z)")
    lacks_last_value = col("text").rlike(r"(?s)\A(?:\s*+\z|(?>.*\S)(?<=[\[{]))")
    return (col("start_depth") > 0) & lacks_first_value | (
        col("end_depth") > 0
    ) & lacks_last_value
