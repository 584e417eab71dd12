"""Extract anchors and dropdown download links from stored HTML. Duplicate snapshots are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    last,
    lower,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from zonelens.functions import markup, urls
from zonelens.functions.columns import with_optimizer_barrier, null_as_false, let
from zonelens.operators.keyed import earliest_per_key
from zonelens.operators.ordering import add_row_numbers
from zonelens.operators.page_structure import (
    deduplicate_pages,
    document_order_window,
    page_tags,
    rows_through_current,
    next_non_null,
)

# Button label keywords that identify a dropdown as an account menu rather than a download menu.
ACCOUNT_WORDS = ("logout", "account", "profile")


def _extract_hrefs(name: str) -> Column:
    """Extract the undecoded hrefs from all elements with the given tag name."""
    return array_compact(
        transform(
            markup.start_tags("html", [name]), lambda tag: markup.attribute(tag, "href")
        )
    )


def _resolve_href(href: Column, base_col: str) -> Column:
    """Decode a raw href and resolve it against the URL in `base_col`."""
    inputs = struct(
        urls.url_parts(base_col).alias("base"),
        let(href, markup.link_value).alias("link"),
    )
    return let(
        inputs,
        lambda args: when(args.link.isNotNull(), urls.resolve(args.base, args.link)),
    )


def _base_url() -> Column:
    """Return the page's base URL: its first `<base>` href resolved against `url`, falling back to `url`."""
    return coalesce(
        when(
            col("html").rlike("(?i)<base"),
            _resolve_href(get(_extract_hrefs("base"), 0), "url"),
        ),
        "url",
    )


def anchors(snapshots: DataFrame, *carried: str) -> DataFrame:
    """Return the decoded `href` and absolute `target` of each `<a>` with an href, numbered in document order."""
    page_cols = ("snapshot_id", *carried)
    pages = snapshots.select(
        *page_cols, _base_url().alias("base"), _extract_hrefs("a").alias("hrefs")
    ).distinct()
    links = pages.withColumn("base", urls.url_parts("base")).select(
        "*", posexplode("hrefs").alias("pos", "href")
    )
    decoded = links.withColumns(
        {"link_no": col("pos") + 1, "href": markup.link_value("href")}
    )
    return decoded.select(
        *page_cols, "link_no", "href", urls.resolve("base", "href").alias("target")
    )


def extract_crawl_links(snapshots: DataFrame) -> DataFrame:
    """Extract anchors as (domain, page_url, absolute href), plus one row with a null href for each page."""
    links = anchors(snapshots, "domain", "url").select(
        "domain", "url", col("target").alias("href")
    )
    pages = snapshots.select("domain", "url")
    return links.unionByName(pages, allowMissingColumns=True).withColumnRenamed(
        "url", "page_url"
    )


def _filter_pages_containing(
    snapshots: DataFrame, text: str, *carried: str
) -> DataFrame:
    pages = snapshots.filter(col("html").contains(text)).select(
        "snapshot_id", *carried, "url", "html"
    )
    return deduplicate_pages(pages).withColumn("base", _base_url()).drop("url")


def _is_start_tag(name: str) -> Column:
    return col("opens") & (col("name") == name)


def _with_second_link(tags: DataFrame) -> DataFrame:
    """For each start tag, add the undecoded `href` of the first `<a>` in its second descendant `<li>`."""
    window = document_order_window()

    def build_link(name: str, href: Column) -> Column:
        return when(_is_start_tag(name), struct("pos", href.alias("href")))

    def get_descendant_href(next_link: Column) -> Column:
        return when(next_link["pos"] < col("end"), next_link["href"])

    return (
        tags.withColumn("anchor", build_link("a", markup.attribute("tag", "href")))
        .withColumn(
            "item",
            build_link("li", get_descendant_href(next_non_null("anchor", window))),
        )
        .withColumn("href", get_descendant_href(next_non_null("item", window, nth=2)))
    )


def menu_links(snapshots: DataFrame) -> DataFrame:
    """The absolute link in the second item of each `ul.dropdown-menu`. Menus without one still take a number."""
    tags = page_tags(
        _filter_pages_containing(snapshots, "dropdown-menu"),
        only=("ul", "ol", "menu", "li", "a"),
    )
    return (
        _with_second_link(tags.filter("opens"))
        .filter(_is_start_tag("ul") & markup.has_class("tag", "dropdown-menu"))
        .withColumn("menu_no", row_number().over(document_order_window()))
        .filter(col("href").isNotNull())
        .select(
            "snapshot_id", "menu_no", _resolve_href(col("href"), "base").alias("link")
        )
    )


def dropdowns(snapshots: DataFrame) -> DataFrame:
    """Return the `dropdown_no`, button `label` and `href` of each `div.dropdown` with a direct child button."""
    button = when(
        _is_start_tag("button"), struct("pos", "end", col("parent.pos").alias("owner"))
    )
    tags = _with_second_link(
        page_tags(_filter_pages_containing(snapshots, "dropdown", "domain"))
    ).withColumns(
        {
            "button": last(button, ignorenulls=True).over(
                rows_through_current(document_order_window())
            ),
            "is_dropdown": _is_start_tag("div") & markup.has_class("tag", "dropdown"),
        }
    )

    # Group each div with the rows inside its buttons, using the div's position as the grouping key.
    is_dropdown = col("is_dropdown")
    text = struct(
        col("button.pos").alias("button"), "pos", markup.strip_tags("tag").alias("text")
    )
    grouped = (
        tags.filter(is_dropdown | null_as_false(col("pos") < col("button.end")))
        .withColumn("text", when(~is_dropdown, text))
        .withColumn("pos", when(is_dropdown, col("pos")).otherwise(col("button.owner")))
        .groupBy("snapshot_id", "domain", "base", "pos")
        .agg(
            F.max(is_dropdown).alias("is_dropdown"),
            F.max(when(is_dropdown, col("href"))).alias("href"),
            sort_array(collect_list("text")).alias("texts"),
        )
    )
    first_button = F.filter(
        "texts", lambda fragment: fragment["button"] == col("texts")[0]["button"]
    )
    return grouped.filter(is_dropdown & (array_size("texts") > 0)).select(
        "snapshot_id",
        "domain",
        "base",
        row_number().over(document_order_window()).alias("dropdown_no"),
        let(array_join(first_button["text"], ""), markup.decode_entities).alias(
            "label"
        ),
        "href",
    )


def select_downloads(snapshots: DataFrame) -> DataFrame:
    """Return distinct dropdown links that contain their page's domain, numbered by first occurrence.

    Account menus and each page's first dropdown (its navigation menu) are skipped.
    """
    order = ["snapshot_id", "dropdown_no"]
    links = (
        dropdowns(snapshots)
        .filter(
            (col("dropdown_no") > 1) & ~lower("label").rlike("|".join(ACCOUNT_WORDS))
        )
        .select(
            *order,
            "domain",
            with_optimizer_barrier(_resolve_href(col("href"), "base")).alias("link"),
        )
        .filter(col("link").contains(col("domain")))
        .drop("domain")
    )
    return add_row_numbers(
        earliest_per_key(links, ["link"], order), order, "position"
    ).select("link", "position", *order)
