"""Text cleaning."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    collate,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

# Unicode whitespace and the four ASCII separator control characters. Excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex matching zero or more `WHITE_SPACE` characters.
PADDING_PATTERN = r"(?U:[\s\x1c-\x1f]*+)"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's default `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def non_blank(text: Column | str) -> Column:
    """Strip `text`, returning null if the result is empty."""
    return null_if_empty(strip(text))


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return coalesce(strip(text) == "", lit(True))


def match_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if `pattern` fully matches the stripped `text`, else null."""
    return get(
        regexp_extract_all(
            text, lit(rf"\A{PADDING_PATTERN}{pattern}{PADDING_PATTERN}\z"), 1
        ),
        0,
    )


def local_name(uri: Column | str) -> Column:
    """Return the last path segment of `uri`, or the whole string if it has no slash."""
    return substring_index(uri, "/", -1)


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return regexp_replace(text, r"\r\n?", "\n")


def search_form(name: Column | str) -> Column:
    """Strip and lowercase `name` independently of the JVM locale. Return null if it is blank."""
    return lower(collate(non_blank(name), "UNICODE")).cast("binary").cast("string")


def trigrams(text: Column | str) -> Column:
    """Extract the distinct code point trigrams from `text` in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
