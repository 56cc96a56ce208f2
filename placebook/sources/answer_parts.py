"""Split large CSV responses at row boundaries so that each can be parsed in parallel.

A line break ends a row unless it is inside a quoted cell. A response stored in a table is a single
value, so the task that reads it finds the row boundaries in one pass. Files are read in splits
instead. For each chunk of lines, the final quote state is computed for both possible initial
states: outside and inside a quoted cell. A prefix scan over these transitions resolves each
chunk's actual state, and a row that spans chunks is reassembled in the chunk where it starts.

Each part is a self-contained response that starts with the header. `rows_before` is its row offset
in the original response.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    first,
    format_string,
    lag,
    last,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from placebook.functions.naming import decoded
from placebook.functions.text import normalize_newlines
from placebook.scratch import Workspace, materialize
from placebook.sources.answers import (
    RESPONSE_COLUMNS,
    CELL_PATTERN,
    LINE_PATTERN,
    QUOTED_TEXT_PATTERN,
    ROW_PATTERN,
    is_success,
)
from placebook.sources.chunks import (
    CHUNK_BYTES,
    CHUNK_KEY,
    LARGE_ROW_WRITE_OPTIONS,
    get_length_and_bom_flag,
    concat_in_order,
    read_chunks,
)

_PART_KEY = [*RESPONSE_COLUMNS, "place"]


def split_and_deduplicate_responses(
    responses: DataFrame, part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `split_responses` to a batch and deduplicate. The same shuffle parallelizes parsing."""
    if "rows_before" in responses.columns:
        return responses
    return split_responses(responses, part_bytes).dropDuplicates(
        [*RESPONSE_COLUMNS, "rows_before"]
    )


def is_large(part_bytes: int = CHUNK_BYTES) -> Column:
    """Return whether the response body exceeds `part_bytes`."""
    return zeroifnull(octet_length("body")) > part_bytes


def split_responses(responses: DataFrame, part_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Keep successful responses and split the large ones into parts with equal row counts.

    A part of average-sized rows is about `part_bytes` long. This is stateless, requires no shuffle,
    and works on both batch and streaming DataFrames.
    """
    body = col("body")
    header = col("header")
    needs_split = col("is_large")
    bodies = responses.filter(is_success()).withColumn("is_large", is_large(part_bytes))
    bodies = bodies.withColumn(
        "body", when(needs_split, normalize_newlines(body)).otherwise(body)
    )
    lines_per_byte = (regexp_count(body, lit(r"\n++")) + 1) / octet_length(body)
    with_part_sizes = bodies.withColumns(
        {
            "header": when(needs_split, regexp_extract(body, rf"\A{ROW_PATTERN}", 0)),
            "part_rows": when(needs_split, ceil(lines_per_byte * part_bytes)).otherwise(
                0
            ),
        }
    )
    part_pattern = format_string(
        rf"\G(?:\n++(?!\z){ROW_PATTERN}){{1,%d}}+", "part_rows"
    )
    part_texts = regexp_extract_all(substr(body, length(header) + 1), part_pattern, 0)
    exploded_parts = posexplode(
        when(needs_split, part_texts).otherwise(array(body))
    ).alias("place", "text")
    return with_part_sizes.select(
        *RESPONSE_COLUMNS, "status", "header", "part_rows", exploded_parts
    ).select(
        *RESPONSE_COLUMNS,
        "status",
        concat_ws("", header, "text").alias("body"),
        (col("place") * col("part_rows")).alias("rows_before"),
    )


def read_response_files(
    spark: SparkSession, folder: str, part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read responses stored as `<language>/<pass>/<number>.csv` and split them into parts.

    The parts are like those of `split_and_deduplicate_responses`. File numbers order the responses
    within a language and pass, and each response is its own batch.
    """
    read_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    path_segments = split(decoded("path"), "/")
    with Workspace(spark) as workspace:
        chunks = read_chunks(spark, folder, "\n", part_bytes, **read_options)
        chunks = workspace.table(chunks, **LARGE_ROW_WRITE_OPTIONS)
        sizes = chunks.withColumn("size", length("content"))
        lengths = sizes.select(
            *CHUNK_KEY, get_length_and_bom_flag(col("size"))[0].alias("length")
        )
        text = substring("content", 1, col("length")).cast("string")
        chunks = chunks.join(workspace.table(lengths), CHUNK_KEY).select(
            substring_index(element_at(path_segments, -1), ".", 1)
            .cast("long")
            .alias("response_id"),
            element_at(path_segments, -3).alias("language"),
            element_at(path_segments, -2).alias("pass_name"),
            struct("block", "number").alias("place"),
            normalize_newlines(text).alias("text"),
        )
        return _chunks_to_parts(chunks).withColumn("batch_id", col("response_id"))


def _chunks_to_parts(chunks: DataFrame) -> DataFrame:
    """Convert line-aligned chunks with `place` and `text` columns into response parts."""
    text, is_first = col("text"), col("is_first")
    with Workspace(chunks.sparkSession) as workspace:
        part_text = when(is_first, text).otherwise(concat(lit("\n"), text))
        parts = materialize(
            _align_chunks_to_rows(chunks, workspace).select(
                *_PART_KEY,
                part_text.alias("text"),
                when(is_first, regexp_extract(text, rf"\A{ROW_PATTERN}", 0)).alias(
                    "header"
                ),
                (regexp_count(part_text, lit(LINE_PATTERN)) - 1).alias("rows"),
            ),
            **LARGE_ROW_WRITE_OPTIONS,
        )
    preceding_window = _chunk_order_window().rowsBetween(Window.unboundedPreceding, -1)
    part_metadata = parts.select(
        *_PART_KEY,
        first("header").over(preceding_window).alias("lacking_header"),
        zeroifnull(F.sum("rows").over(preceding_window)).alias("rows_before"),
    )
    body = concat_ws("", "lacking_header", text).alias("body")
    return parts.join(materialize(part_metadata), _PART_KEY).select(
        *RESPONSE_COLUMNS, lit(200).alias("status"), body, "rows_before"
    )


def _align_chunks_to_rows(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Set each chunk's `text` to the complete rows that start in it, dropping chunks with none."""
    text = col("text")
    quote_prefixed_text = concat(lit('"'), "text")
    chunks = workspace.table(
        chunks.select(
            "*",
            length(text).alias("length"),
            _ends_inside_quotes(text).alias("from_outside"),
            _ends_inside_quotes(quote_prefixed_text).alias("from_inside"),
            (
                length(regexp_extract(quote_prefixed_text, rf"\A{ROW_PATTERN}\n?", 0))
                - 1
            ).alias("rest_of_row"),
        ),
        **LARGE_ROW_WRITE_OPTIONS,
    )
    continuation_length = col("lead")
    position = col("place")
    preceding_window = _chunk_order_window().rowsBetween(Window.unboundedPreceding, -1)
    boundaries = (
        _with_quote_states(chunks)
        .withColumn("lead", when(col("starts_quoted"), col("rest_of_row")).otherwise(0))
        .withColumn(
            "owner",
            F.max(when(continuation_length < col("length"), position)).over(
                preceding_window
            ),
        )
    )
    chunks = chunks.join(
        workspace.table(boundaries.select(*_PART_KEY, "lead", "owner")), _PART_KEY
    )
    continuations = (
        chunks.filter(continuation_length > 0)
        .withColumn("text", left(text, continuation_length))
        .groupBy(*RESPONSE_COLUMNS, "owner")
        .agg(concat_in_order("text", ["place"]))
        .toDF(*_PART_KEY, "ending")
    )
    return (
        chunks.filter(continuation_length < col("length"))
        .join(continuations, _PART_KEY, "left")
        .withColumn(
            "text", concat_ws("", substr(text, continuation_length + 1), "ending")
        )
        .withColumn("is_first", col("owner").isNull())
    )


def _with_quote_states(chunks: DataFrame) -> DataFrame:
    """Add `starts_quoted`. Each chunk preserves, toggles or overwrites the quote state."""
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_swapped = col("is_swapped")
    base_state = last(
        when(from_outside == from_inside, from_outside != is_swapped), ignorenulls=True
    )
    return (
        chunks.withColumn(
            "is_swapped",
            count_if(from_outside & ~from_inside).over(_chunk_order_window()) % 2 == 1,
        )
        .withColumn(
            "ends_quoted",
            base_state.over(_chunk_order_window()).eqNullSafe(True) != is_swapped,
        )
        .withColumn(
            "starts_quoted", lag("ends_quoted", 1, False).over(_chunk_order_window())
        )
    )


def _ends_inside_quotes(text: Column) -> Column:
    return text.rlike(rf'\A(?:{CELL_PATTERN}[,\n])*+"{QUOTED_TEXT_PATTERN}\z')


def _chunk_order_window() -> WindowSpec:
    return Window.partitionBy(*RESPONSE_COLUMNS).orderBy("place")
