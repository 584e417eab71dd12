"""Strict JSON parsing and validation."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)

from zonelens.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON text with `schema`. Fields with a type mismatch become null without affecting the others."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON object."""
    return _parse_strict_object(text, "").isNotNull()


def parse_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse text like `parse_json` into a struct of `fields_ddl`, returning null unless `is_json_object` is true.

    Parsing and validation take a single pass, except for the few inputs that are malformed or have a type mismatch.
    """
    return coalesce(
        let(
            _parse_strict_object(text, f"{fields_ddl},"),
            lambda parsed: parsed.dropFields("_seal"),
        ),
        when(is_json_object(text), parse_json(text, fields_ddl)),
    )


def _parse_strict_object(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse a JSON object, returning null on any syntax error or type mismatch.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped
    in an array and followed by a sentinel holding its checksum, which must parse as the second and last element.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_seal":"'), checksum, lit('"}]}'))

    def unwrap(parsed: Column) -> Column:
        is_valid = parsed["_corrupt_record"].isNull() & (
            F.slice(parsed["items"]["_seal"], 2, 2) == array(checksum)
        )
        return when(is_valid, get(parsed["items"], 0))

    return let(
        parse_json(
            wrapped,
            f"items array<struct<{fields_ddl} _seal string>>, _corrupt_record string",
        ),
        unwrap,
    )


def json_literal(value: list | dict, schema: str) -> Column:
    """Build an array or map literal, sending it to the JVM in one call rather than one call per element."""
    return from_json(lit(json.dumps(value)), schema)
