"""Site-level link graph. A site is a lowercase host with one leading 'www.' removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    lower,
)

from zonelens.functions import urls
from zonelens.functions.columns import with_optimizer_barrier
from zonelens.functions.names import parent_domains
from zonelens.lineage import checkpoint
from zonelens.operators.domain_list import parse_list_entries
from zonelens.operators.graph.pagerank import pagerank
from zonelens.operators.keyed import join_lookup

RANK_ITERATIONS = 20
DAMPING = 0.85


def get_web_links(links: DataFrame) -> DataFrame:
    """Return links to web hosts, adding the linking site as `source` and the linked site as `target`."""
    with_target = links.select(
        "*", with_optimizer_barrier(urls.linked_site("href")).alias("target")
    )
    return with_target.filter(col("target") != "").withColumn(
        "source", urls.normalize_host("domain")
    )


def get_outgoing_links(links: DataFrame) -> DataFrame:
    """Return the links from `get_web_links` that point to a different site."""
    return get_web_links(links).filter(col("source") != col("target"))


def build_site_edges(links: DataFrame) -> DataFrame:
    """Count distinct links, linking pages and target URLs for each pair of different sites."""
    return (
        get_outgoing_links(links)
        .groupBy("source", "target")
        .agg(
            count_distinct("link_id").alias("links"),
            count_distinct("page_url").alias("linking_pages"),
            count_distinct("href").alias("target_urls"),
        )
    )


def unlisted_hosts(links: DataFrame, lines: DataFrame) -> DataFrame:
    """Return linked hosts that are neither listed (with or without 'www.') nor subdomains of a listed domain."""
    hosts = checkpoint(
        get_web_links(links)
        .groupBy(col("target").alias("host"), "domain")
        .agg(
            count_distinct("link_id").alias("links"),
            F.min("fetched_at").alias("first_seen"),
        )
        .groupBy("host")
        .agg(
            count("*").alias("linking_sites"),
            F.sum("links").alias("links"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    listed_domains = (
        parse_list_entries(lines).select(lower("domain").alias("name")).distinct()
    )
    # The leading dot makes `parent_domains` include 'www.<host>' itself.
    candidates = hosts.select(
        "host", explode(parent_domains(concat(lit(".www."), "host"))).alias("name")
    )
    return hosts.join(
        join_lookup(candidates, listed_domains, ["name"], "left_semi"),
        "host",
        "left_anti",
    )


def rank_sites(
    links: DataFrame, iterations: int = RANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the in-degree and PageRank of every crawled or linked site."""
    pairs = links.select(
        urls.normalize_host("domain").alias("source"),
        urls.linked_site("href").alias("target"),
    )
    pairs = checkpoint(pairs.distinct())
    edges = pairs.filter((col("target") != "") & (col("target") != col("source")))
    crawled_sites = pairs.select(col("source").alias("node"))
    return pagerank(crawled_sites, edges, iterations, damping).withColumnRenamed(
        "node", "site"
    )
