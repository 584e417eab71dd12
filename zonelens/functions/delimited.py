"""CSV record and header parsing (RFC 4180). Backslashes are not escape characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    concat,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column, let
from zonelens.functions.text import null_if_empty, trim

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\n]*+)'
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_TEXT}(?=")|(?<!")[^",]*+(?=,))"?,'
_LINE_END = r"\r?(?:\n|\z)"
# Only correctly quoted fields may span lines. Malformed input becomes a one-line record so it can't corrupt later ones.
_RECORD = rf"(?>(?:{_FIELD},)*+{_FIELD}(?={_LINE_END})|[^\n]++)"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\r?\z)({_RECORD})"
_OPEN_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_ENDS_INSIDE_QUOTES = rf"(?:(?!{_OPEN_RECORD}){_RECORD}\r?\n)*+{_OPEN_RECORD}"
# Match the rest of a record from inside a quoted field: the record either terminates or remains open.
_CLOSES_OPEN_RECORD = rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+{_LINE_END}'
_STAYS_INSIDE_QUOTES = rf'{_QUOTED_TEXT}(?:\z|",{_OPEN_RECORD})'


def records(content: ColumnOrName) -> Column:
    """Split CSV text into records, skipping empty lines. A stray or unclosed quote affects only its own line."""
    return transform(
        regexp_extract_all(content, lit(_NEXT_RECORD), 1), _strip_trailing_cr
    )


def first_record(content: ColumnOrName) -> Column:
    """Return the first CSV record, or null if there is none."""
    return null_if_empty(
        let(regexp_extract(content, rf"\A{_NEXT_RECORD}", 1), _strip_trailing_cr)
    )


def _strip_trailing_cr(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def quote_state_transition(lines: Column) -> Column:
    """Compute the quote state after a chunk of complete lines, starting both outside and inside a quoted field.

    Starting inside, the record stays open (`stays_inside`), ends after `closing_length` characters, or is malformed.
    """

    def build_transition(text: Column) -> Column:
        return struct(
            text.rlike(rf"\A{_ENDS_INSIDE_QUOTES}").alias("open_from_outside"),
            text.rlike(
                rf"\A(?:{_STAYS_INSIDE_QUOTES}|(?:{_CLOSES_OPEN_RECORD})?+{_ENDS_INSIDE_QUOTES})"
            ).alias("open_from_inside"),
            text.rlike(rf"\A{_STAYS_INSIDE_QUOTES}").alias("stays_inside"),
            length(regexp_extract(text, rf"\A{_CLOSES_OPEN_RECORD}", 0)).alias(
                "closing_length"
            ),
        )

    return let(lines, build_transition)


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them, stopping at the first field with malformed quoting."""
    record = as_column(record)
    unquoted = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    unescaped = transform(unquoted, lambda field: replace(field, lit('""'), lit('"')))
    return (
        when(record.contains('""'), unescaped)
        .when(record.contains('"'), unquoted)
        .otherwise(split(record, ","))
    )


def column_names(header: ColumnOrName) -> Column:
    """Parse a header into trimmed, lowercase column names, replacing spaces with underscores."""
    return transform(
        fields(header), lambda name: translate(lower(trim(name)), " ", "_")
    )


def validate_header(names: ColumnOrName, key_column: str) -> Column:
    """Return 'ok' if the column names are unique and include `key_column`, else 'empty', 'name_clash' or 'no_key'."""
    return (
        when(isnull(names), "empty")
        .when(array_size(array_distinct(names)) < array_size(names), "name_clash")
        .when(~array_contains(names, key_column), "no_key")
        .otherwise("ok")
    )
