"""Measure site size and structure from browser-collected links and spider logs.

A site's links across all fetches form a graph with edges from `page_url` to `href`. URLs are not normalised, so URLs
that differ only by a fragment or trailing slash count as separate pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    format_string,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    row_number,
    struct,
    try_divide,
    when,
)

from zonelens.functions import urls
from zonelens.functions.columns import null_as_false, length_or_zero
from zonelens.functions.names import tld
from zonelens.functions.text import trim
from zonelens.lineage import checkpoint
from zonelens.operators.catalog import finished_rows
from zonelens.operators.graph.reach import compute_shortest_depths
from zonelens.operators.keyed import broadcast_if_small, join_lookup, latest_per_key

MAX_DEPTH = 5
MAX_PAGES = 300

RUN_ORDER = ("ran_at", "run_id")


def _build_edges(links: DataFrame, should_follow: Column) -> DataFrame:
    return links.select(
        "domain",
        col("page_url").alias("source"),
        when(should_follow, col("href")).alias("target"),
    )


def reachable_from_home(links: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return (domain, url, depth) for pages within `max_depth` on-site links of each home page."""
    edges = _build_edges(links, urls.is_on_site("href", "domain"))
    return compute_shortest_depths(
        edges, array(urls.home_url("domain")), max_depth=max_depth
    )


def reachable_from_url(
    links: DataFrame, start_url: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return (domain, url, depth) for pages within `max_depth` on-site links of `start_url`."""
    site_links = links.filter(urls.is_on_site(lit(start_url), "domain"))
    return compute_shortest_depths(
        _build_edges(site_links, urls.is_on_site("href", "domain")),
        lit([start_url]),
        max_depth=max_depth,
    )


def reachable_from_any_home(links: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Like `reachable_from_home`, but start from every loaded home URL variant, falling back to the default one."""
    page_url = col("page_url")
    home_variants = [
        format_string(f"{scheme}://%s{path}", "domain")
        for scheme in ("http", "https")
        for path in ("", "/")
    ]
    home_pages = links.groupBy("domain").agg(
        collect_set(when(page_url.isin(*home_variants), page_url)).alias("loaded")
    )
    home_pages = home_pages.select("domain", explode_outer("loaded").alias("url"))
    # Start the search one level up, at a virtual root node (not a web URL) that links to the home pages.
    virtual_root = lit("entrance")
    root_edges = home_pages.select(
        "domain", virtual_root, coalesce("url", urls.home_url("domain"))
    )
    edges = _build_edges(
        links.filter(page_url != virtual_root), urls.is_on_site("href", "domain")
    ).union(root_edges)
    depths = compute_shortest_depths(
        edges, array(virtual_root), max_depth=max_depth + 1
    )
    return depths.filter("depth > 0").withColumn("depth", col("depth") - 1)


def _reachable_by_prefix(links: DataFrame, enough_pages: int) -> DataFrame:
    edges = _build_edges(links, urls.has_site_prefix("href", "domain"))
    return compute_shortest_depths(
        edges, array(urls.start_url("domain")), enough_pages=enough_pages
    )


def count_reachable(links: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Count the pages per site reachable by a URL-prefix crawl, up to `max_pages`. Set `capped` if there are more."""
    return (
        _reachable_by_prefix(links, max_pages + 1)
        .groupBy("domain")
        .agg(
            least(count("*"), lit(max_pages)).alias("pages_count"),
            (count("*") > max_pages).alias("capped"),
        )
    )


def select_pages_to_visit(links: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Select the first `max_pages` pages per site for a URL-prefix crawl, ordered by depth and then URL.

    Spark applies the limit in each task before the shuffle, so a large site is pruned before it reaches the window.
    """
    position = row_number().over(Window.partitionBy("domain").orderBy("depth", "url"))
    return (
        _reachable_by_prefix(links, max_pages)
        .withColumn("position", position)
        .filter(col("position") <= max_pages)
    )


def find_orphan_pages(links: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Return the loaded pages that are unreachable or more than `max_depth` on-site links from the home page."""
    seed_urls = array(urls.start_url("domain"), urls.home_url("domain"))
    depths = compute_shortest_depths(
        _build_edges(links, urls.is_on_site("href", "domain")), seed_urls
    )
    loaded_pages = links.select("domain", "page_url").distinct()
    return (
        loaded_pages.join(
            depths.withColumnRenamed("url", "page_url"), ["domain", "page_url"], "left"
        )
        .filter(~null_as_false(col("depth") <= max_depth))
        .withColumn(
            "reason", when(col("depth").isNull(), "unreachable").otherwise("too_deep")
        )
    )


def get_url_states(links: DataFrame) -> DataFrame:
    """Return `first_seen` (time of the first on-site link) and `loaded` for each site and URL. Supports streaming."""
    page = struct(col("page_url").alias("url"), lit(True).alias("loaded"))
    target = struct(col("href").alias("url"), lit(False).alias("loaded"))
    url_events = when(urls.is_on_site("href", "domain"), array(page, target)).otherwise(
        array(page)
    )
    return (
        links.select("domain", "fetched_at", inline(url_events))
        .groupBy("domain", "url")
        .agg(
            F.min(when(~col("loaded"), col("fetched_at"))).alias("first_seen"),
            F.max("loaded").alias("loaded"),
        )
    )


def summarize_link_scopes(links: DataFrame) -> DataFrame:
    """Count each site's distinct links by scope, based on the host and URL-prefix same-site checks."""
    is_on_site = urls.is_on_site("href", "domain")
    has_prefix = urls.has_site_prefix("href", "domain")
    scope_conditions = {
        "both_tests": is_on_site & has_prefix,
        "host_only": is_on_site,
        "prefix_only": has_prefix,
        "external": urls.is_web_url("href"),
        "other": lit(True),
    }
    scope = coalesce(
        *(when(condition, i) for i, condition in enumerate(scope_conditions.values()))
    )
    return (
        links.select("link_id", "domain", scope.alias("scope"))
        .distinct()
        .groupBy("domain")
        .agg(
            count("*").alias("links"),
            *(
                count_if(col("scope") == i).alias(name)
                for i, name in enumerate(scope_conditions)
            ),
        )
    )


def spider_counts(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the page count for each domain.

    Uses the latest valid count in `catalog` (flagged as `reused`), falling back to the number of distinct URLs in the
    latest spider log.
    """
    catalog_counts = latest_per_key(
        finished_rows(catalog.select("domain", "row_no", "pages_count")),
        ["domain"],
        ["row_no"],
    )
    url_count = length_or_zero(
        when(~col("timed_out"), urls.mentioned_urls("log_text", "domain"))
    )
    log_counts = latest_per_key(
        logs.select("domain", *RUN_ORDER, url_count.alias("found")),
        ["domain"],
        RUN_ORDER,
    )
    return catalog_counts.join(log_counts, "domain", "full").select(
        "domain",
        coalesce("pages_count", "found").alias("pages_count"),
        col("pages_count").isNotNull().alias("reused"),
    )


def compare_crawlers(logs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the URL set sizes, their overlap and the Jaccard index for each site that both crawlers completed."""
    completed_runs = logs.filter(~col("timed_out")).select(
        "domain", *RUN_ORDER, urls.mentioned_urls("log_text", "domain").alias("urls")
    )
    spider_urls = latest_per_key(completed_runs, ["domain"], RUN_ORDER).select(
        "domain", explode_outer("urls").alias("url")
    )
    site_urls = array(
        *(
            when(urls.has_site_prefix(url_col, "domain"), col(url_col))
            for url_col in ("page_url", "href")
        )
    )
    browser_urls = links.select("domain", explode(site_urls).alias("url"))

    # Null URLs are excluded from the counts but still record that the crawler visited the site.
    by_spider = col("by_spider")
    by_browser = col("by_browser")
    has_url = col("url").isNotNull()
    return (
        spider_urls.withColumn("by_spider", lit(True))
        .unionByName(browser_urls.withColumn("by_spider", lit(False)))
        .groupBy("domain", "url")
        .agg(F.max(by_spider).alias("by_spider"), F.max(~by_spider).alias("by_browser"))
        .groupBy("domain")
        .agg(
            (F.max(by_spider) & F.max(by_browser)).alias("visited_by_both"),
            count_if(has_url & by_spider).alias("spider_urls"),
            count_if(has_url & by_browser).alias("browser_urls"),
            count_if(has_url & by_spider & by_browser).alias("common_urls"),
            try_divide(count_if(has_url & by_spider & by_browser), count("url")).alias(
                "agreement"
            ),
        )
        .filter("visited_by_both")
        .drop("visited_by_both")
    )


def count_pages_per_host(pages: DataFrame) -> DataFrame:
    """Return each web host with its distinct URL count and its TLD's host count. `pages` only needs a `url` column."""
    host = lower(regexp_extract("url", r"(?i)\Ahttps?://([^/?#:]*)", 1))
    hosts = checkpoint(
        pages.select(trim("url").alias("url"))
        .withColumn("host", host)
        .filter(col("host") != "")
        .groupBy("host")
        .agg(count_distinct("url").alias("pages_count"))
        .select("host", tld("host").alias("tld"), "pages_count")
    )
    site_counts = hosts.groupBy("tld").agg(count("*").alias("site_count"))
    return join_lookup(hosts, broadcast_if_small(site_counts), ["tld"])
