"""Six lightweight accessibility checks for stored HTML. They don't need page structure, so no HTML is shuffled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, exists, get, regexp_replace, when

from zonelens.functions import markup
from zonelens.functions.columns import null_as_false, let

RULES = (
    "page_language",
    "page_title",
    "single_h1",
    "image_alt",
    "link_text",
    "zoom_allowed",
)


def count_violations(pages: DataFrame) -> DataFrame:
    """Replace `html` with one violation count column per rule. A count of 0 means the rule passes."""

    def get_tags(name: str) -> Column:
        return F.filter("tags", lambda tag: tag.rlike(rf"(?i)\A<{name}"))

    def count_matches(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter(items, predicate))

    violation_counts = {
        "page_language": (
            ~markup.has_text(markup.attribute(get(get_tags("html"), 0), "lang"))
        ).cast("int"),
        "page_title": (
            ~exists(markup.extract_elements("html", "title"), _has_text)
        ).cast("int"),
        "single_h1": F.abs(array_size(get_tags("h1")) - 1),
        "image_alt": count_matches(
            get_tags("img"), lambda image: markup.attribute(image, "alt").isNull()
        ),
        "link_text": count_matches(
            markup.extract_elements("html", "a"), _is_unnamed_link
        ),
        "zoom_allowed": count_matches(get_tags("meta"), _disables_zoom),
    }
    with_tags = pages.withColumn(
        "tags", markup.start_tags("html", ["html", "h1", "img", "meta"])
    )
    return with_tags.withColumns(violation_counts).drop("html", "tags")


def _has_text(element: Column) -> Column:
    return markup.has_text(markup.strip_tags(element))


def _is_unnamed_link(anchor: Column) -> Column:
    images = markup.start_tags(anchor, ["img"])
    has_image_alt = exists(
        images, lambda image: markup.has_text(markup.attribute(image, "alt"))
    )
    return (
        ~_has_text(anchor)
        & markup.attribute(anchor, "href").isNotNull()
        & ~has_image_alt
    )


def _disables_zoom(meta: Column) -> Column:
    content = let(markup.attribute(meta, "content"), markup.decode_entities)
    scaling_disabled = regexp_replace(content, r"\p{IsWhite_Space}", "").rlike(
        "(?i)user-scalable=(?:no|0)"
    )
    return null_as_false(
        markup.attribute(meta, "name").rlike(r"(?i)\Aviewport\z") & scaling_disabled
    )


def run_static_scan(snapshots: DataFrame) -> DataFrame:
    """Return an `outcome` of 'pass' or 'violation' for each rule and distinct snapshot with HTML.

    A rule passes if there is nothing for it to check.
    """
    counts = count_violations(
        snapshots.filter(col("html").isNotNull()).select("snapshot_id", "html")
    ).distinct()
    outcome = when(col("faults") == 0, "pass").otherwise("violation").alias("outcome")
    return counts.unpivot("snapshot_id", list(RULES), "rule", "faults").select(
        "snapshot_id", "rule", outcome
    )
