"""Extraction of tags, attributes and text from HTML.

Each pattern scans the page from left to right and consumes comments, scripts, styles and other tags whole,
so markup inside them is never matched as an element. Quantifiers are possessive to keep time and stack
usage linear in the page size.
"""

from __future__ import annotations

from collections.abc import Iterable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from zonelens.functions.columns import ColumnOrName, as_column, null_as_false, let
from zonelens.functions.documents import json_literal
from zonelens.functions.text import WHITE_SPACE, trim

_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+>?"""
_TAG = rf"</?[a-z]{_TAG_REST}"
_HIDDEN = (
    r"<(?:!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|script{_NAME_END}{_TAG_REST}.*?(?:</script{_NAME_END}[^>]*+>?|\z)"
    rf"|style{_NAME_END}{_TAG_REST}.*?(?:</style{_NAME_END}[^>]*+>?|\z)"
    r"|[!?][^>]*+>?)"
)

_TAG_OPENING = r"\A<[^\s/>]++"
_ATTRIBUTE_NAME = r"[^\s/>][^\s/>=]*+"
_SKIPPED_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_CAPTURED_VALUE = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)["']?+)?+"""

_NUMERIC_ENTITY = r"\A&#(?:[xX][0-9a-fA-F]++|[0-9]++);?"
_NAMED_ENTITY = r"\A&[A-Za-z][A-Za-z0-9]*+(?:;|(?!=))"
_REPLACEMENT_CHARACTER = "\ufffd"

# HTML decodes numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

_BLANK = "|".join(
    [
        r"\p{IsWhite_Space}",
        *(
            f"&{name}"
            for name in sorted(html5, key=len, reverse=True)
            if not html5[name].strip(WHITE_SPACE)
        ),
        f"&#0*+(?:{'|'.join(str(ord(space)) for space in WHITE_SPACE)})(?![0-9]);?",
        f"(?i:&#x0*+(?:{'|'.join(format(ord(space), 'x') for space in WHITE_SPACE)})(?![0-9a-f]);?)",
    ]
)


def start_tags(html: ColumnOrName, names: Iterable[str]) -> Column:
    """Extract the start tags with any of the given names, in document order."""
    return _extract_matches(html, f"<(?:{'|'.join(names)}){_NAME_END}{_TAG_REST}")


def extract_elements(html: ColumnOrName, name: str) -> Column:
    """Extract the start tag and content of each `name` element. Only for non-nesting elements like `a` or `title`."""
    content = rf"(?:[^<]++|{_HIDDEN}|(?!</?{name}{_NAME_END})(?:{_TAG}|<))*+"
    return _extract_matches(html, f"<{name}{_NAME_END}{_TAG_REST}{content}")


def extract_tags_with_text(html: ColumnOrName) -> Column:
    """Extract every start and end tag together with the content up to the next tag."""
    return _extract_matches(html, rf"{_TAG}(?:[^<]++|{_HIDDEN}|<(?!/?[a-z]))*+")


def _extract_matches(html: ColumnOrName, pattern: str) -> Column:
    return array_remove(
        regexp_extract_all(html, lit(f"(?is)(?=<)(?:{_HIDDEN}|({pattern})|{_TAG})"), 1),
        "",
    )


def tag_name(tag: ColumnOrName) -> Column:
    """Return the lowercase name of the leading tag."""
    return lower(regexp_extract(tag, r"\A</?([^\s/>]*+)", 1))


def attribute(tag: ColumnOrName, name: str) -> Column:
    """Extract an undecoded attribute value from a start tag; '' if it has no value, null if it is absent."""
    target_attr = rf"{name}(?![^\s/>=])"
    other_attrs = rf"(?:[\s/]*+(?!{target_attr}){_ATTRIBUTE_NAME}{_SKIPPED_VALUE})*+"
    return get(
        regexp_extract_all(
            tag,
            lit(
                rf"(?i){_TAG_OPENING}{other_attrs}[\s/]*+{target_attr}{_CAPTURED_VALUE}"
            ),
            1,
        ),
        0,
    )


def attributes(tag: ColumnOrName) -> Column:
    """Map a start tag's lowercase attribute names to undecoded values, keeping the first of any duplicates."""
    pattern = lit(
        rf"(?:{_TAG_OPENING}|\G(?!\A))[\s/]*+({_ATTRIBUTE_NAME}){_CAPTURED_VALUE}"
    )
    matches = struct(
        transform(regexp_extract_all(tag, pattern, 1), lambda name: lower(name)).alias(
            "names"
        ),
        regexp_extract_all(tag, pattern, 2).alias("texts"),
    )

    def to_map(pairs: Column) -> Column:
        names = array_distinct(pairs.names)
        values = transform(
            names,
            lambda name: get(
                pairs.texts, array_position(pairs.names, name).cast("int") - 1
            ),
        )
        return map_from_arrays(names, values)

    return let(matches, to_map)


def has_class(tag: ColumnOrName, class_name: str) -> Column:
    """Check whether a start tag has the given class (case-sensitive)."""
    return null_as_false(
        array_contains(split(attribute(tag, "class"), r"\s+"), class_name)
    )


def strip_tags(html: ColumnOrName) -> Column:
    """Remove tags, comments, scripts and styles, leaving entities encoded."""
    return regexp_replace(html, f"(?is)(?=<)(?:{_HIDDEN}|{_TAG})", "")


def has_text(encoded: ColumnOrName) -> Column:
    """Check whether undecoded text is non-blank. Entities such as &nbsp; count as whitespace."""
    return null_as_false(~as_column(encoded).rlike(rf"\A(?:{_BLANK})*+\z"))


def link_value(encoded: ColumnOrName) -> Column:
    """Decode and then trim an href value, as a browser does."""
    return trim(decode_entities(encoded))


def decode_entities(encoded: ColumnOrName) -> Column:
    """Decode named and numeric entities using HTML attribute rules, which leave `&copy=1` unchanged."""
    encoded = as_column(encoded)
    pieces = transform(split(encoded, "(?=&)"), _decode_leading_entity)
    return when(encoded.contains("&"), array_join(pieces, "")).otherwise(encoded)


def _decode_leading_entity(piece: Column) -> Column:
    def replace_entity(entity: Column) -> Column:
        named_char = try_element_at(_named_entity_map(), substr(entity, lit(2)))
        character = when(
            entity.startswith("&#"), let(_parse_code_point(entity), _decode_code_point)
        ).when(entity != "", named_char)
        return coalesce(concat(character, substr(piece, length(entity) + 1)), piece)

    return let(
        regexp_extract(piece, f"{_NUMERIC_ENTITY}|{_NAMED_ENTITY}", 0), replace_entity
    )


def _named_entity_map() -> Column:
    # Spark map lookups are linear scans, so put the more common low code points first.
    return json_literal(
        dict(sorted(html5.items(), key=lambda entry: entry[1])), "map<string,string>"
    )


def _parse_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, r"\A&#[xX]?0*([0-9a-fA-F]{1,8})", 1)
    return (
        when(entity.rlike("[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .cast("bigint")
    )


def _decode_code_point(code: Column) -> Column:
    return (
        when(
            (code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF),
            _REPLACEMENT_CHARACTER,
        )
        .when(
            code.between(128, 159),
            substr(lit(_WINDOWS_1252), (code - 127).cast("int"), lit(1)),
        )
        .otherwise(decode(unhex(format_string("0000FEFF%08X", code)), "UTF-32"))
    )
