"""Parse raw CSV responses from the query service.

Each response has its own header, and row order is the tiebreaker for deduplication. Spark's CSV
file reader supports neither, so bodies are split into rows and cells with regular expressions.
These functions accept batch and streaming DataFrames, including parts produced by `answer_parts`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from placebook.functions.evaluation import evaluate_once
from placebook.functions.text import normalize_newlines
from placebook.schemas import CORE_PASS

# CSV header names for the core pass and for the value column of each lookup pass.
CORE_COLUMNS = ["city", "label", "lat", "lon"]
VALUE_COLUMNS = {"country": "countryLabel", "population": "pop", "admin": "adminLabel"}

RESPONSE_COLUMNS = ["response_id", "language", "pass_name"]
_COLUMNS = [*CORE_COLUMNS, *VALUE_COLUMNS.values()]

# A quote is special only at the start of a cell. An unclosed quote extends to the end of the input.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CELL_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"?)?+[^,\n]*+'
ROW_PATTERN = rf"{CELL_PATTERN}(?:,{CELL_PATTERN})*+"
# Matches one line at a time, starting with the header. An empty first line is an empty header.
LINE_PATTERN = rf"(?:\A|(?=[^\n])){ROW_PATTERN}"


def is_success() -> Column:
    """Return whether the response has a 2xx status, or null for a timeout."""
    return col("status").between(200, 299)


def has_data_line() -> Column:
    """Return whether the response succeeded and has a non-empty line after the first."""
    return coalesce(is_success() & col("body").rlike(r"[\r\n][^\r\n]"), lit(False))


def parse_response_cells(responses: DataFrame) -> DataFrame:
    """Return the raw cell values of every data row in each successful response.

    Columns missing from the header and cells missing from a short row are null.
    """
    value = coalesce(_get_pass_value(), *VALUE_COLUMNS.values())
    return _parse_responses(responses).select(
        "response_id",
        "row_no",
        "language",
        "pass_name",
        *CORE_COLUMNS,
        value.alias("raw_value"),
    )


def parse_result_rows(responses: DataFrame) -> DataFrame:
    """Parse the complete rows of all responses into the input schema of `operators.results`.

    Rows shorter than their header are dropped. A coordinate missing from the header defaults to 0.
    """
    rows = _parse_responses(
        responses.filter(col("pass_name").isin(CORE_PASS, *VALUE_COLUMNS))
    )
    return rows.filter("is_complete").select(
        struct("response_id", "row_no").alias("ord"),
        "language",
        "pass_name",
        coalesce("city", lit("")).alias("city"),
        "label",
        coalesce("lat", lit("0")).alias("lat"),
        coalesce("lon", lit("0")).alias("lon"),
        _get_pass_value().alias("raw_value"),
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    bodies = responses.filter(is_success()).withColumn(
        "body", normalize_newlines("body")
    )
    with_headers = bodies.withColumn(
        "header",
        transform(
            _split_cells(regexp_extract("body", rf"\A{ROW_PATTERN}", 0)), _unquote
        ),
    )
    lines = posexplode(regexp_extract_all("body", lit(LINE_PATTERN), 0)).alias(
        "row_no", "line"
    )
    row_offset = col("rows_before") if "rows_before" in responses.columns else lit(0)
    rows = (
        with_headers.select(
            *RESPONSE_COLUMNS,
            "body",
            row_offset.cast("bigint").alias("rows_before"),
            zeroifnull(size("header")).alias("width"),
            *(_find_column_index(col("header"), name).alias(name) for name in _COLUMNS),
        )
        .select(*RESPONSE_COLUMNS, "rows_before", "width", *_COLUMNS, lines)
        .filter(col("row_no") > 0)
        .withColumn("cells", evaluate_once(_split_cells(col("line"))))
    )
    return rows.select(
        *RESPONSE_COLUMNS,
        (col("rows_before") + col("row_no")).alias("row_no"),
        (size("cells") >= col("width")).alias("is_complete"),
        *(_unquote(get("cells", col(name))).alias(name) for name in _COLUMNS),
    )


def _split_cells(line: Column) -> Column:
    quote_aware_cells = regexp_extract_all(
        concat(lit(","), line), lit(f",({CELL_PATTERN})"), 1
    )
    return when(line.contains('"'), quote_aware_cells).otherwise(split(line, ","))


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(cell, pattern, 2))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _find_column_index(header: Column, name: str) -> Column:
    """Return the index of the last column called `name`, or null if there is none."""
    position_from_end = nullif(array_position(reverse(header), name), lit(0))
    return (size(header) - position_from_end).cast("int")


def _get_pass_value() -> Column:
    """Select the value column that corresponds to each row's lookup pass."""
    return coalesce(
        *(
            when(col("pass_name") == pass_name, col(value_col))
            for pass_name, value_col in VALUE_COLUMNS.items()
        )
    )
