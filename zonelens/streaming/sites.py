"""Streaming jobs over the domain list, DNS lookups, crawled links and accessibility scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from zonelens.functions.names import tld
from zonelens.lineage import checkpoint
from zonelens.operators import crawl, dns, scans
from zonelens.operators.domain_list import parse_list_entries
from zonelens.operators.keyed import join_lookup
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import stream_table
from zonelens.streaming.runner import (
    BYTES_PER_BATCH,
    UpsertTable,
    run_available_now,
    deduplicate_stream,
    materialize_aggregate,
    foreach_batch_sink,
)

_RETRIES_SCHEMA = "attempt_id bigint, scan_id bigint, domain string, retry_attempt_id bigint, outcome string"


def stream_new_domains(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Append each domain to the `domains` table the first time it appears in a list file."""
    entries = parse_list_entries(
        stream_table(spark, data_dir, "domain_lines", bytes_per_batch)
    )
    new_domains = deduplicate_stream(entries.select("domain")).withColumn(
        "tld", tld("domain")
    )
    return materialize_aggregate(
        OutputStore(spark, out_dir), "domains", new_domains, ["domain"]
    )


def stream_dns_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Upsert the addresses from the latest answered A lookup for each query name."""
    addresses = dns.get_last_known_addresses(
        stream_table(spark, data_dir, "dns_lookups", bytes_per_batch)
    )
    return materialize_aggregate(
        OutputStore(spark, out_dir), "addresses", addresses, ["query_name"]
    )


def stream_crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain the `frontier` table of each site's URLs that have been discovered but not fetched.

    Fetched URLs are tracked only in the streaming state, so they never re-enter the frontier or get rewritten.
    """
    outputs = OutputStore(spark, out_dir)
    frontier_table = outputs.table(
        "frontier", "domain string, url string, first_seen timestamp_ntz"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_urls = checkpoint(batch_df)
        unchanged_urls = frontier_table.read().join(
            changed_urls, ["domain", "url"], "left_anti"
        )
        frontier_table.replace(
            unchanged_urls.unionByName(
                changed_urls.filter(~col("loaded")).drop("loaded")
            )
        )

    url_states = crawl.get_url_states(
        stream_table(spark, data_dir, "page_links", bytes_per_batch)
    )
    run_available_now(outputs, frontier=foreach_batch_sink(url_states, process_batch))
    return frontier_table.read()


def stream_scan_retries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Track the outcome of each failed first scan attempt: 'recovered', 'failed', or 'pending' if not yet retried.

    Attempts can arrive out of order, so both are stored, and each batch rematches the attempts of the affected scans.
    """
    outputs = OutputStore(spark, out_dir)
    candidates = scans.get_retry_candidates(
        stream_table(spark, data_dir, "a11y_attempts", bytes_per_batch)
    )
    attempts_table = UpsertTable(
        outputs, "attempts", candidates.schema, [*scans.SCAN_KEYS, "attempt_id"]
    )
    retries_table = UpsertTable(outputs, "retries", _RETRIES_SCHEMA, ["attempt_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempts_table.upsert(batch_df, batch_id)
        affected_scans = (
            attempts_table.changes(batch_id).select(*scans.SCAN_KEYS).distinct()
        )
        recent = attempts_table.read().filter(
            col("scan_id") >= affected_scans.agg(F.min("scan_id")).scalar()
        )
        retries_table.upsert(
            scans.match_retries(
                join_lookup(recent, affected_scans, scans.SCAN_KEYS, "left_semi")
            ),
            batch_id,
        )

    run_available_now(outputs, retries=foreach_batch_sink(candidates, process_batch))
    return retries_table.read()
