"""Approximate queries using sketches and Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelens.functions import rdap
from zonelens.operators import bloom, sketches
from zonelens.operators.domain_list import get_listed_domains
from zonelens.sources.catalog import read_catalog_rows
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table, scan_table


def approx_sites_per_tld(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Estimate the distinct domains per TLD in the list, the catalog and both, from the stored `name_sketches`."""
    lines = read_table(spark, data_dir, "domain_lines")
    catalog_rows = read_catalog_rows(spark, data_dir, catalog_path)
    name_sketches = OutputStore(spark, out_dir).store(
        "name_sketches", sketches.build_name_sketches(lines, catalog_rows)
    )
    return sketches.estimate_sites(name_sketches)


def approx_rolling_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct URLs seen by the crawl per day and over a rolling seven-day window."""
    return sketches.estimate_rolling_urls(read_table(spark, data_dir, "page_links"))


def page_count_quantiles(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Estimate page count quantiles per TLD."""
    return sketches.estimate_size_quantiles(
        read_catalog_rows(spark, data_dir, catalog_path)
    )


def frequent_link_hosts(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the hosts that receive at least `share` of all outgoing links, with estimated counts."""
    return sketches.find_frequent_hosts(
        read_table(spark, data_dir, "page_links"), share
    )


def approx_resume_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test the listed domains against `answered_filter`, a stored Bloom filter of successful RDAP lookups.

    A domain not flagged `maybe_done` is definitely pending, so a restart only needs an exact check on flagged domains.
    """
    successful_responses = scan_table(spark, data_dir, "rdap_responses").filter(
        rdap.is_http_ok()
    )
    bloom_filter = OutputStore(spark, out_dir).store(
        "answered_filter", bloom.build_filter(successful_responses, "domain")
    )
    listed_domains = get_listed_domains(
        read_table(spark, data_dir, "domain_lines")
    ).select("domain")
    return bloom.probe_filter(listed_domains, "domain", bloom_filter, "maybe_done")
