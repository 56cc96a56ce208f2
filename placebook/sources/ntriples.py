"""Read and parse graph dumps in N-Triples format, which has one statement per line."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    when,
)

from placebook.functions.evaluation import evaluate_once
from placebook.functions.text import PADDING_PATTERN, local_name
from placebook.vocabulary import LABEL

_IRI_CONTENT = r'[^<>"\s]*+'
_IRI = f"<({_IRI_CONTENT})>"
_BLANK_NODE = r'_:[^\s<>"]+'
_CODE_POINT = r"(?![Dd][89A-Fa-f])\p{XDigit}{4}"
_SURROGATE_PAIR = r"[Dd][89ABab]\p{XDigit}{2}\\u[Dd][C-Fc-f]\p{XDigit}{2}"
_ASTRAL = r"00(?:0[1-9A-Fa-f]|10)\p{XDigit}{4}"
_ESCAPE = rf"""\\(?:[tbnrf"'\\]|u{_CODE_POINT}|u{_SURROGATE_PAIR}|U0000{_CODE_POINT}|U{_ASTRAL})"""
_LANGUAGE_TAG = r"[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_LITERAL = rf'("(?:[^"\\]++|{_ESCAPE})*+)"(?:@({_LANGUAGE_TAG})|\^\^<{_IRI_CONTENT}>)?'
_WHITESPACE = r"[ \t]*+"

# Groups: 1 subject, 2 predicate, 3 object IRI, 4 literal with its opening quote, 5 tag, 6 dot.
_STATEMENT = (
    rf"\A{_WHITESPACE}(?:{_IRI}|{_BLANK_NODE}){_WHITESPACE}{_IRI}{_WHITESPACE}"
    rf"(?:{_IRI}|{_BLANK_NODE}|{_LITERAL}){_WHITESPACE}(\.){_WHITESPACE}\z"
)


@dataclass(frozen=True)
class Namespaces:
    """IRIs identifying fact and label predicates. Other namespaces reuse names such as P31."""

    fact_prefix: str = "http://graph.example/prop/direct/"
    label: str = "http://schema.example/rdf-schema#label"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed dump files as one row per line, with its source file path."""
    return spark.read.text(path).select(
        "_metadata.file_path", col("value").alias("line")
    )


def parse_dump(lines: DataFrame, namespaces: Namespaces = Namespaces()) -> DataFrame:
    """Parse a dump into facts, labels and malformed lines, using one regex match per line.

    Facts and labels have the columns of the triples table. A line that is not blank, a comment or a
    valid statement has its whole input row in the `malformed` struct instead. Duplicates are kept.
    """
    # Only the literal can contain spaces, so it goes last. Non-matching lines yield empty terms.
    terms = regexp_replace("line", rf"{_STATEMENT}|(?s)\A.*", "$1 $2 $3 $5 $6 $4")
    tokenized = lines.withColumn("terms", evaluate_once(split(terms, " ", 6)))
    subject, predicate, iri, tag, dot, literal = (
        col("terms")[index] for index in range(6)
    )

    is_malformed = (dot == "") & ~col("line").rlike(rf"\A{PADDING_PATTERN}(#|\z)")
    is_label = predicate == namespaces.label
    is_fact_or_label = (subject != "") & (
        is_label | predicate.startswith(namespaces.fact_prefix)
    )
    text = _unescape(substr(literal, lit(2)))
    return tokenized.filter(is_fact_or_label | is_malformed).select(
        local_name(subject).alias("subject"),
        when(is_label, LABEL).otherwise(local_name(predicate)).alias("predicate"),
        when(iri != "", local_name(iri)).when(literal != "", text).alias("object"),
        when(tag != "", tag).alias("lang"),
        when(is_malformed, struct(*lines.columns)).alias("malformed"),
    )


def select_triples(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("malformed").isNull()).drop("malformed")


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("malformed").isNotNull()).select("malformed.*")


def _unescape(text: Column) -> Column:
    """Decode the escape sequences in a literal that is already known to be well formed."""
    pieces = regexp_extract_all(text, lit(r"[^\\]++|(?:\\u.{4})++|\\U.{8}|\\."), 0)
    decoded = array_join(transform(pieces, _decode_piece), "")
    return when(text.contains("\\"), decoded).otherwise(text)


def _decode_piece(piece: Column) -> Column:
    def decode_hex(prefix: str, byte_order_mark: str, charset: str) -> Column:
        digits = concat(lit(byte_order_mark), replace(piece, lit(prefix)))
        return decode(unhex(digits), charset)

    return (
        when(piece.startswith("\\u"), decode_hex("\\u", "FEFF", "UTF-16"))
        .when(piece.startswith("\\U"), decode_hex("\\U", "0000FEFF", "UTF-32"))
        .when(
            piece.startswith("\\"), translate(piece.substr(2, 1), "tbnrf", "\t\b\n\r\f")
        )
        .otherwise(piece)
    )
