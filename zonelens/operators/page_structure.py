"""Represent the HTML element hierarchy as a table, using window functions over each page's tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    struct,
    when,
)

from zonelens.functions import markup
from zonelens.functions.columns import null_as_false

# HTML void elements, followed by elements with optional tags whose end position no job needs.
_WITHOUT_EXTENT = """
    area base br col embed hr img input link meta param source track wbr
    html head body frame colgroup optgroup
""".split()

# Elements whose end tag may be omitted, mapped to the other tags that implicitly close them.
_ENDED_BY = {
    ("a",): (),
    ("li",): (),
    ("dt", "dd"): (),
    ("td", "th"): ("tr", "thead", "tbody", "tfoot"),
    ("tr",): ("thead", "tbody", "tfoot"),
    ("thead", "tbody", "tfoot"): (),
    ("option",): ("optgroup",),
    (
        "p",
    ): """
        address article aside blockquote body dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6
        header hr li main menu nav ol pre section table td th tr ul
    """.split(),
}
_IMPLIED_END = [name for names in _ENDED_BY for name in names]

_SELF_CLOSING = r"""\A<[^\s/>]++(?:[^>]*[\s"'])?/>"""
END_OF_PAGE = 2**31 - 1

# Memory budget shared by all sorts in a task. Each sort buffers one row per tag and a copy of the text.
# Much smaller tasks would be slower, because each task compiles generated code for many windows.
SORTED_BYTES_PER_TASK = 640 << 20
_SORTED_BYTES_PER_TAG = 800
_SORTED_COPIES_OF_TEXT = 5


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate on `snapshot_id`, sizing partitions by estimated sort memory. Scans `html` once for the estimate.

    Adaptive query execution would size partitions by the compressed HTML, which is far smaller than the exploded
    tag rows. Per-page windows and aggregations reuse this partitioning, so tag rows are never shuffled.
    """
    html_bytes = octet_length("html").cast("bigint")
    tag_count = html_bytes - octet_length(replace("html", lit("<")))
    sort_bytes = (
        pages.agg(
            F.sum(
                _SORTED_COPIES_OF_TEXT * html_bytes + _SORTED_BYTES_PER_TAG * tag_count
            )
        ).first()[0]
        or 0
    )
    cores = pages.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = sort_bytes // (cores * SORTED_BYTES_PER_TASK) + 1
    return pages.repartition(cores * tasks_per_core, "snapshot_id").dropDuplicates(
        ["snapshot_id"]
    )


def document_order_window() -> WindowSpec:
    """Return a window over tags in document order. Each window partition is limited to one page."""
    return Window.partitionBy("snapshot_id").orderBy("pos")


def sort_within_pages(tags: DataFrame, *order: str) -> DataFrame:
    """Sort each page's tags by `order` so downstream windows with the same ordering can skip their sort.

    A sort buffers all rows in its task while a window buffers only one page, so sort before deriving columns.
    """
    return tags.sortWithinPartitions("snapshot_id", *order)


def preceding_rows(window: WindowSpec) -> WindowSpec:
    """Set the frame of `window` to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def rows_through_current(window: WindowSpec) -> WindowSpec:
    """Set the frame of `window` to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def next_non_null(column: str, window: WindowSpec, nth: int = 1) -> Column:
    """Return the `nth` non-null value of `column` after the current row. Runs in linear time."""
    return expr(f"lead({column}, {nth:d}) IGNORE NULLS").over(window)


def page_tags(
    pages: DataFrame, only: Sequence[str] | None = None, once: Sequence[str] = ()
) -> DataFrame:
    """Explode the output of `deduplicate_pages` to one row per tag, replacing `html` with these columns:

    - `pos`, `name`, `opens`: the tag's position, its lowercase name, and whether it is a start tag
    - `tag`: the raw tag and any text up to the next tag
    - `end`: for a start tag, the element's end position; the element spans the rows in [`pos`, `end`)
    - `parent`: the parent element's `pos` and `name`; null at the top level or if the parent's end tag is optional

    If `only` is given, all other tags are ignored. Otherwise a page with no tags yields one row of nulls. Columns
    listed in `once` are null on all but the page's first row, so that sorts don't buffer a copy for every tag.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    tags = pages.select(
        *page_cols,
        posexplode_outer(markup.extract_tags_with_text("html")).alias("pos", "tag"),
    )
    tags = tags.withColumns(
        {name: when(~null_as_false(col("pos") > 0), col(name)) for name in once}
    )
    tags = _with_tag_info(sort_within_pages(tags, "pos"))
    if only:
        tags = tags.filter(col("name").isin(*only))

    # An element's start and end tags have the same depth, and all tags between them are nested deeper.
    sibling_window = Window.partitionBy("snapshot_id", "depth").orderBy("pos")
    with_depth = _with_depth(tags).drop("name", "opens", "step")
    with_end = _with_end_position(
        _with_tag_info(sort_within_pages(with_depth, "depth", "pos")), sibling_window
    )
    inside_sibling = null_as_false(
        F.max("end").over(preceding_rows(sibling_window)) > col("pos")
    )
    parent = when(
        ~inside_sibling,
        last("entered", ignorenulls=True).over(rows_through_current(sibling_window)),
    )
    return with_end.select(
        *page_cols, "pos", "name", "opens", "tag", "end", parent.alias("parent")
    )


def _with_tag_info(tags: DataFrame) -> DataFrame:
    """Derive `name`, `opens` and `step` (the change in nesting depth) from the raw tag."""
    parsed = tags.withColumns(
        {"name": markup.tag_name("tag"), "opens": ~col("tag").startswith("</")}
    )
    preserves_depth = col("name").isin(*_WITHOUT_EXTENT, *_IMPLIED_END) | col(
        "tag"
    ).rlike(_SELF_CLOSING)
    return parsed.withColumn(
        "step", when(preserves_depth, 0).when(col("opens"), 1).otherwise(-1)
    )


def _with_depth(tags: DataFrame) -> DataFrame:
    """Add `depth`, `entered` (the parent of a first child) and `left_at` (the parent's end for a last child)."""
    step = col("step")
    window = document_order_window()
    return tags.withColumns(
        {
            "depth": F.sum(step).over(rows_through_current(window))
            - greatest(step, lit(0)),
            "entered": when(
                step >= 0, lag(when(step == 1, struct("pos", "name"))).over(window)
            ),
            "left_at": when(step <= 0, lead(when(step == -1, col("pos"))).over(window)),
        }
    )


def _with_end_position(tags: DataFrame, sibling_window: WindowSpec) -> DataFrame:
    name = col("name")
    end_cols = {
        f"ends_{names[0]}": when(name.isin(*names, *closed_by), col("pos"))
        for names, closed_by in _ENDED_BY.items()
    }
    parent_end = coalesce("left_at", next_non_null("left_at", sibling_window))
    end = when(col("step") == 1, lead("pos").over(sibling_window))
    for names in _ENDED_BY:
        implied_end = least(
            next_non_null(f"ends_{names[0]}", sibling_window), parent_end
        )
        end = end.when(col("opens") & name.isin(*names), implied_end)
    return tags.withColumns(end_cols).withColumn(
        "end", coalesce(end.otherwise(col("pos")), lit(END_OF_PAGE))
    )
