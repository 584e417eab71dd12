r"""Chat template formatting and parsing.

    <s><|user|>
    Hello</s><|assistant|>
    Hi</s>

A control token inside a text is escaped with a backslash after its first character, as in `<\/s>`, even if it already
has backslashes there. As a result, text cannot open or close a turn, ordinary text is unchanged, and escaping is
reversible. Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

BEGIN = "<s>"
END_OF_TURN = "</s>"

# Covers the template's own markers and the instruction markers that common tokenizers treat as special tokens.
_CONTROL_START = r"(<(?=\\*+(?:/?s>|unk>|\|))|\[(?=\\*+/?INST\]))"


def escape(text: Column) -> Column:
    """Escape the control tokens in `text`."""
    return regexp_replace(text, _CONTROL_START, r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of `escape`."""
    return regexp_replace(text, rf"{_CONTROL_START}\\", "$1")


def header(role: Column) -> Column:
    """Build the role header that precedes a turn's text."""
    return concat(lit("<|"), url_encode(role), lit("|>\n"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the `role` and original `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "|>\n", 1)
        text = substr(substring_index(turn, END_OF_TURN, 1), length(role) + 4)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, r"<\|"), lambda _, index: index > 0), parse_turn
    )


def extract_targets(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a formatted window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(formatted, span.start + 1, span.stop - span.start)
        ),
    )
