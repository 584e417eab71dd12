"""String helpers for trimming, line splitting and number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sort_array,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_trailing(text: ColumnOrName, character: str) -> Column:
    """Remove all trailing occurrences of `character`."""
    escaped = re.escape(character)
    return regexp_replace(text, rf"(?<!{escaped}){escaped}++\z", "")


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return when(is_filled(text), as_column(text))


def is_filled(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def non_blank_lines(text: ColumnOrName) -> Column:
    """Split text on LF, CRLF or CR and return the trimmed, non-blank lines."""
    non_whitespace = r"\P{IsWhite_Space}"
    return regexp_extract_all(
        text, lit(rf"{non_whitespace}(?:[^\r\n]*{non_whitespace})?"), 0
    )


def parse_count(text: ColumnOrName) -> Column:
    """Parse a stored count as bigint. Return null unless the trimmed text is an optional sign and 1 to 18 digits."""
    return regexp_substr(trim(text), lit(r"\A[+-]?[0-9]{1,18}\z")).cast("bigint")


def format_boolean(flag: ColumnOrName) -> Column:
    """Format a boolean as 'True' or 'False', matching the catalog format."""
    return initcap(as_column(flag).cast("string"))


def join_sorted(items: ColumnOrName) -> Column:
    """Sort an array of strings by code point and join it with commas."""
    return array_join(sort_array(items), ",")


def escape_regex(text: ColumnOrName) -> Column:
    """Escape `text` so it matches literally in a regular expression."""
    return concat(lit(r"\Q"), replace(text, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E"))
