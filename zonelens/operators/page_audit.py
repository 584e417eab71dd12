"""Full accessibility audit of stored HTML.

Pages are exploded to one row per tag and annotated using window functions. Rules are evaluated as aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    first,
    flatten,
    inline,
    isnotnull,
    last,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    when,
)

from zonelens.errors import InputError
from zonelens.functions import colors, markup
from zonelens.functions.columns import null_as_false, last_where, length_or_zero
from zonelens.functions.text import empty_if_null, join_sorted, trim
from zonelens.operators.audit_rules import RULES_BY_STANDARD, Rule
from zonelens.operators.keyed import latest_per_key
from zonelens.operators.page_structure import (
    END_OF_PAGE,
    preceding_rows,
    deduplicate_pages,
    document_order_window,
    page_tags,
    sort_within_pages,
    next_non_null,
)

STANDARDS = tuple(RULES_BY_STANDARD)

# Flags derived from a start tag's own name and attributes.
_OWN_FACTS = {
    "is_link": "name = 'a' AND attrs.href IS NOT NULL",
    "is_main": "name = 'main' OR role = 'main'",
    "decorative": "role IN ('none', 'presentation')",
    "has_aria": "exists(map_keys(attrs), key -> key LIKE 'aria-%')",
    "focusable": """
        attrs.disabled IS NULL AND coalesce(
            try_cast(attrs.tabindex AS int) >= 0,
            name = 'a' AND attrs.href IS NOT NULL
            OR name IN ('button', 'select', 'textarea', 'input') AND type <> 'hidden')""",
}

# Predicates for elements whose state is inherited by all descendants.
_UNRENDERED = r"""
    name IN ('title', 'template', 'noscript') OR attrs.hidden IS NOT NULL
    OR attrs.style RLIKE r'(?i)display\s*:\s*none|visibility\s*:\s*hidden'"""
_UNEXPOSED = "unrendered AND NOT (name = 'title' AND parent = 'svg') OR attrs['aria-hidden'] ILIKE 'true'"
_CONTROL = "name = 'button' OR is_link OR role IN ('button', 'checkbox', 'radio', 'switch', 'tab')"
_LANDMARK = """
    name IN ('main', 'nav', 'header', 'footer', 'aside', 'search', 'dialog') OR name IN ('section', 'form') AND labelled
    OR role IN ('main', 'navigation', 'banner', 'contentinfo', 'complementary', 'search', 'dialog', 'region', 'form')"""


def annotate_tags(pages: DataFrame, once: Sequence[str] = ()) -> DataFrame:
    """Return the rows of `page_tags` with the derived columns used by the audit rules.

    - `shown`: false for content that is not rendered
    - `exposed`: the element is exposed to assistive technology
    - `labelled`: the element has an accessible name from an attribute or a referenced element
    - `has_content`: the element contains exposed text or images
    - `has_any_content`: like `has_content`, but includes hidden content
    - `contrast`: the contrast ratio of the tag's text, based on inherited inline colors
    """
    return _with_context(
        _resolve_references(_with_tag_flags(page_tags(pages, once=once)))
    )


def _with_tag_flags(tags: DataFrame) -> DataFrame:
    attrs = col("attrs")
    # End tags are only needed for the text that follows them.
    is_bare_end_tag = null_as_false(
        col("tag").rlike(r"\A</[^>]*+>\s*+\z") & (col("pos") > 0)
    )
    filtered = tags.filter(~is_bare_end_tag).withColumn(
        "parent", empty_if_null("parent.name")
    )
    parsed = sort_within_pages(filtered, "pos").withColumns(
        {
            "name": when(col("opens"), col("name")),
            "attrs": when(
                col("tag").rlike(r"\A<[^\s/>]++[\s/]"), markup.attributes("tag")
            ),
            "text": trim(markup.strip_tags("tag")),
        }
    )
    annotated = parsed.drop("tag").withColumns(
        {
            "role": lower(
                substring_index(F.trim(empty_if_null(attrs["role"])), " ", 1)
            ),
            "type": lower(empty_if_null(attrs["type"])),
            "has_text": markup.has_text("text"),
            "has_alt": markup.has_text(attrs["alt"]),
            "has_language": markup.has_text(attrs["lang"]),
            "labelled": markup.has_text(
                concat_ws("", attrs["aria-label"], attrs["title"])
            ),
            "label_ids": regexp_extract_all(attrs["aria-labelledby"], lit(r"\S+"), 0),
            "color": colors.text_color(attrs["style"]),
            "background": colors.background_color(attrs["style"]),
        }
    )
    return annotated.withColumns(
        {flag: null_as_false(expr(condition)) for flag, condition in _OWN_FACTS.items()}
    )


def _resolve_references(tags: DataFrame) -> DataFrame:
    """Resolve each tag's `aria-labelledby` references and inherited colors."""
    window = document_order_window()
    pos = col("pos")
    element_id = col("attrs")["id"]
    full_page = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_content = col("has_text") | col("has_alt") | col("labelled")

    def collect_declared_colors(column: str) -> Column:
        end = (
            when(col("name").isin("html", "body"), END_OF_PAGE)
            .otherwise(col("end"))
            .alias("end")
        )
        return collect_list(
            when(isnotnull(column), struct("pos", end, col(column).alias("value")))
        ).over(full_page)

    def get_inherited_color(column: str) -> Column:
        return last_where(
            column, lambda element: (element.pos <= pos) & (pos < element.end)
        ).value

    annotated = tags.withColumn("content_pos", when(is_content, pos)).withColumns(
        {
            "has_any_content": _has_content(col("has_text")),
            "wanted_ids": flatten(collect_set("label_ids").over(full_page)),
            "color": collect_declared_colors("color"),
            "background": collect_declared_colors("background"),
        }
    )
    is_label_source = array_contains("wanted_ids", element_id) & expr(
        "has_any_content OR has_alt OR labelled"
    )
    valid_label_ids = collect_set(when(is_label_source, element_id)).over(full_page)
    contrast = colors.contrast(
        get_inherited_color("color"), get_inherited_color("background")
    )
    resolved = annotated.withColumn(
        "contrast", when(col("has_text") & (array_size("color") > 0), contrast)
    )
    is_labelled = col("labelled") | null_as_false(
        arrays_overlap("label_ids", valid_label_ids)
    )
    return resolved.withColumn("labelled", is_labelled).drop(
        "wanted_ids", "color", "background"
    )


def _has_content(has_own_text: Column) -> Column:
    """Check whether an element contains text right after its start tag, or any row with a `content_pos`."""
    next_content = when(has_own_text, col("pos")).otherwise(
        next_non_null("content_pos", document_order_window())
    )
    return null_as_false(next_content < col("end"))


def _with_context(tags: DataFrame) -> DataFrame:
    window = document_order_window()

    def ancestor_matches(condition: str) -> Column:
        return null_as_false(
            F.max(when(expr(condition), col("end"))).over(preceding_rows(window))
            > col("pos")
        )

    def self_or_ancestor_matches(condition: str) -> Column:
        return null_as_false(expr(condition)) | ancestor_matches(condition)

    context_cols = {
        "shown": ~self_or_ancestor_matches("unrendered"),
        "exposed": col("opens") & ~self_or_ancestor_matches("unexposed"),
        # Text that follows a void element, such as an image, is not part of that element.
        "exposed_text": col("has_text")
        & ~ancestor_matches("unexposed")
        & ~expr("unexposed AND end > pos"),
        "in_label": ancestor_matches("name = 'label'"),
        "in_control": ancestor_matches(_CONTROL),
        "in_landmark": self_or_ancestor_matches(_LANDMARK),
    }
    heading_level = when(col("name").rlike(r"\Ah[1-6]\z"), substr("name", lit(2))).when(
        col("role") == "heading", coalesce(col("attrs")["aria-level"], lit("2"))
    )
    return (
        tags.withColumn("unrendered", null_as_false(expr(_UNRENDERED)))
        .withColumn("unexposed", null_as_false(expr(_UNEXPOSED)))
        .withColumns(context_cols)
        .withColumn(
            "content_pos",
            expr("IF(exposed_text OR exposed AND (has_alt OR labelled), pos, NULL)"),
        )
        .withColumn("has_content", _has_content(col("exposed_text")))
        .withColumn("heading", when(col("exposed"), heading_level.try_cast("smallint")))
        .withColumn(
            "previous_heading",
            last("heading", ignorenulls=True).over(preceding_rows(window)),
        )
    )


def _build_finding_sql(rule: Rule, standard: str) -> str:
    return f"""struct(
        '{rule.name}' AS rule,
        '{standard}' AS standard,
        CASE WHEN {rule.faults} > 0 THEN 'violation'
             WHEN {rule.applies} THEN IF({rule.undecided}, 'incomplete', 'pass') END AS outcome,
        bigint({rule.faults}) AS faults)"""


def _findings_per_page(snapshots: DataFrame, standards: Sequence[str]) -> DataFrame:
    if not standards or set(standards) - set(STANDARDS):
        raise InputError(f"standards must be some of {', '.join(STANDARDS)}")
    findings = ", ".join(
        _build_finding_sql(rule, standard)
        for standard in standards
        for rule in RULES_BY_STANDARD[standard]
    )
    pages = snapshots.filter(col("html").isNotNull()).select(
        "snapshot_id", "domain", "html"
    )
    tags = annotate_tags(deduplicate_pages(pages), once=["domain"])
    domain = first("domain", ignorenulls=True).alias("domain")
    return tags.groupBy("snapshot_id").agg(
        domain, expr(f"array({findings})").alias("findings")
    )


def audit_findings(
    snapshots: DataFrame, standards: Sequence[str] = STANDARDS
) -> DataFrame:
    """Return the outcome and violation count for each distinct snapshot and applicable rule.

    The outcome is 'pass', 'violation' or 'incomplete'.
    """
    findings = _findings_per_page(snapshots, standards).select(
        "snapshot_id", "domain", inline("findings")
    )
    return findings.filter(col("outcome").isNotNull())


def audit_pages(
    snapshots: DataFrame, standards: Sequence[str] = STANDARDS
) -> DataFrame:
    """Count rules by outcome and list the violated and incomplete rules for each distinct snapshot with HTML."""

    def get_rules(outcome: str) -> Column:
        return F.filter("findings", lambda finding: finding.outcome == outcome).rule

    return _findings_per_page(snapshots, standards).select(
        "snapshot_id",
        "domain",
        *(
            length_or_zero(get_rules(outcome)).alias(f"{outcome}_count")
            for outcome in ("pass", "violation", "incomplete")
        ),
        join_sorted(get_rules("violation")).alias("violated_rules"),
        join_sorted(get_rules("incomplete")).alias("undecided_rules"),
    )


def audit_sites(
    snapshots: DataFrame, standards: Sequence[str] = STANDARDS
) -> DataFrame:
    """Return page counts and the worst page per site and violated rule, using the latest snapshot of each URL."""
    latest = latest_per_key(
        snapshots.drop("html"), ["domain", "url"], ["fetched_at", "snapshot_id"]
    )
    findings = audit_findings(snapshots, standards).join(
        latest.select("snapshot_id", "url"), "snapshot_id"
    )
    summary = findings.groupBy("domain", "rule", "standard").agg(
        count("*").alias("pages_checked"),
        count_if(col("outcome") == "violation").alias("pages_violating"),
        F.sum("faults").alias("faults"),
        min_by("url", struct(-col("faults"), "url")).alias("worst_url"),
    )
    return summary.filter(col("pages_violating") > 0)
