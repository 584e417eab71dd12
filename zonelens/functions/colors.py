"""Colour contrast ratios as defined by WCAG 2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    transform,
    when,
)

from zonelens.functions.columns import let

# RGB channel weights for relative luminance.
_LUMINANCE_WEIGHTS = (0.2126, 0.7152, 0.0722)


def inline_contrast(style: Column) -> Column:
    """Compute the contrast ratio of an inline style that sets both text and background colours."""
    return contrast(text_color(style), background_color(style))


def contrast(color_a: Column, color_b: Column) -> Column:
    """Compute the contrast ratio (1 to 21) of two six-digit hex colours, or null if either is unknown."""
    luminances = transform(
        array(color_a, color_b),
        lambda color: when(color != "", _luminance(color) + 0.05),
    )
    return let(luminances, lambda pair: greatest(pair[0] / pair[1], pair[1] / pair[0]))


def text_color(style: Column) -> Column:
    """Extract an inline style's text colour as six hex digits; '' if the format is unsupported, null if inherited."""
    return _extract_css_color(style, "color")


def background_color(style: Column) -> Column:
    """Extract the background colour in the same format as `text_color`, treating transparent as inherited."""
    return _extract_css_color(style, "background(?:-color|-image)?")


def _extract_css_color(style: Column, css_property: str) -> Column:
    def to_hex(value: Column) -> Column:
        digits = regexp_extract(value, r"\A#([0-9a-f]{6}|[0-9a-f]{3})\z", 1)
        expanded = regexp_replace(digits, r"\A(.)(.)(.)\z", "$1$1$2$2$3$3")
        hex_color = (
            when(value == "black", "000000")
            .when(value == "white", "ffffff")
            .otherwise(expanded)
        )
        return when(~value.isin("", "inherit", "transparent", "none"), hex_color)

    last_value = regexp_extract(
        lower(style), rf"(?s)\A(?:.*;)?\s*+{css_property}\s*+:\s*+([^;!]*[^;!\s])", 1
    )
    return when(style.isNotNull(), let(last_value, to_hex))


def _luminance(color: Column) -> Column:
    def weight_channel(weight: Column, index: Column) -> Column:
        srgb = conv(substr(color, 2 * index + 1, lit(2)), 16, 10).cast("double") / 255
        return weight * when(srgb <= 0.04045, srgb / 12.92).otherwise(
            F.pow((srgb + 0.055) / 1.055, 2.4)
        )

    return aggregate(
        transform(lit(list(_LUMINANCE_WEIGHTS)), weight_channel),
        lit(0.0),
        lambda acc, x: acc + x,
    )
