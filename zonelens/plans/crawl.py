"""Crawl jobs: page counts, reachability, and links within and between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelens.lineage import checkpoint
from zonelens.operators import crawl, link_graph, page_links
from zonelens.operators.crawl import MAX_DEPTH, MAX_PAGES
from zonelens.operators.domain_list import get_listed_domains
from zonelens.operators.keyed import join_lookup
from zonelens.sources import resume
from zonelens.sources.catalog import read_catalog_rows
from zonelens.sources.formats import TEXT
from zonelens.sources.stored import OutputStore, list_current_parts
from zonelens.sources.tables import read_pages, read_table


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_links")


def spider_page_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Append page counts for new listed domains to `spider_counts`, preferring valid catalog counts over the logs."""
    table = OutputStore(spark, out_dir).table(
        "spider_counts", "domain string, pages_count bigint, reused boolean"
    )
    input_tables = (
        ["domain_lines", "spider_logs"]
        if catalog_path
        else ["domain_lines", "spider_logs", "catalog_rows"]
    )
    fingerprint = resume.input_stamp(
        spark,
        data_dir,
        input_tables,
        catalog_path and list_current_parts(spark, str(catalog_path)),
    )
    if not resume.is_complete(table, fingerprint):
        logs = resume.filter_unsaved_observations(
            read_table(spark, data_dir, "spider_logs"), table
        )
        counts = crawl.spider_counts(
            logs, read_catalog_rows(spark, data_dir, catalog_path)
        )
        listed_domains = get_listed_domains(read_table(spark, data_dir, "domain_lines"))
        table.append_new(counts.join(listed_domains, "domain", "left_semi"), "domain")
        resume.mark_complete(table, fingerprint)
    return table.read()


def browser_page_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Append each site's reachable page count to `browser_counts`, skipping sites already in the table."""
    table = OutputStore(spark, out_dir).table(
        "browser_counts", "domain string, pages_count bigint, capped boolean"
    )
    pending_links = join_lookup(
        _read_links(spark, data_dir), table.read(), ["domain"], "left_anti"
    )
    table.append(crawl.count_reachable(pending_links, max_pages))
    return table.read()


def crawl_reach(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = MAX_DEPTH,
    start_url: str | None = None,
) -> DataFrame:
    """List the pages within `max_depth` links of each site's home page, or of `start_url` for a single site."""
    links = _read_links(spark, data_dir)
    return (
        crawl.reachable_from_url(links, start_url, max_depth)
        if start_url
        else crawl.reachable_from_home(links, max_depth)
    )


def crawl_visit_cap(
    spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Select the pages closest to each site's start page, up to a crawl budget of `max_pages`."""
    return crawl.select_pages_to_visit(_read_links(spark, data_dir), max_pages)


def orphan_pages(
    spark: SparkSession, data_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Find loaded pages that are not reachable within `max_depth` links of the home page."""
    return crawl.find_orphan_pages(_read_links(spark, data_dir), max_depth)


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every anchor from stored HTML and resolve its target to an absolute URL."""
    return page_links.anchors(read_table(spark, data_dir, "page_snapshots"))


def stored_site_reach(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = MAX_DEPTH,
    start_url: str | None = None,
) -> DataFrame:
    """Like `crawl_reach`, but following the anchors in stored and mirrored HTML.

    Every site with a stored page is included. Traversal starts from each stored variant of its home page URL: http or
    https, with or without a trailing slash. If none is stored, only `https://<domain>/` is returned for that site.
    """
    links = checkpoint(page_links.extract_crawl_links(read_pages(spark, data_dir)))
    return (
        crawl.reachable_from_url(links, start_url, max_depth)
        if start_url
        else crawl.reachable_from_any_home(links, max_depth)
    )


def link_scope_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how the two same-site checks, host equality and URL prefix, classify each site's links."""
    return crawl.summarize_link_scopes(_read_links(spark, data_dir))


def crawler_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the URLs found by the spider and by the browser on each site."""
    return crawl.compare_crawlers(
        read_table(spark, data_dir, "spider_logs"), _read_links(spark, data_dir)
    )


def stored_pages_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hosts in a general web page corpus, with their page counts and the number of sites per TLD."""
    return crawl.count_pages_per_host(read_table(spark, data_dir, "pages"))


def site_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page links into a weighted graph of links between sites."""
    return link_graph.build_site_edges(_read_links(spark, data_dir))


def unlisted_host_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write linked hosts not covered by the domain list to `unlisted_hosts`, as text ready for `list_import`."""
    hosts = checkpoint(
        link_graph.unlisted_hosts(
            _read_links(spark, data_dir), read_table(spark, data_dir, "domain_lines")
        )
    )
    OutputStore(spark, out_dir).store("unlisted_hosts", hosts.select("host"), TEXT)
    return hosts


def site_rank(
    spark: SparkSession, data_dir: str, iterations: int = link_graph.RANK_ITERATIONS
) -> DataFrame:
    """Score sites by the links between them, to decide which domains to enrich first."""
    return link_graph.rank_sites(_read_links(spark, data_dir), iterations)
