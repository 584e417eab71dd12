"""Work queues and progress reports for the collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from zonelens.functions import rdap
from zonelens.functions.names import tld
from zonelens.operators import directory, queues, subdomains, traffic
from zonelens.operators.domain_list import parse_list_entries
from zonelens.operators.queues import LOOKUP_BATCH_SIZE, SCAN_BATCH_SIZE
from zonelens.operators.registrations import filter_valid_responses
from zonelens.sources.resume import HighWaterMark
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table, scan_table


def rdap_work_queue(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = LOOKUP_BATCH_SIZE,
    nl_gate: bool = True,
    nl_first: bool = True,
) -> DataFrame:
    """Build the queue of pending registry requests.

    `nl_gate` drops batches without .nl domains, and `nl_first` sorts .nl domains first within each batch.
    """
    entries_df = parse_list_entries(
        read_table(spark, data_dir, "domain_lines")
    ).withColumn("tld", tld("domain"))
    registries = directory.registry_map(
        read_table(spark, data_dir, "registry_bootstrap")
    )
    completed_df = filter_valid_responses(read_table(spark, data_dir, "rdap_responses"))
    return queues.build_registry_queue(
        directory.join_registries(entries_df, registries),
        completed_df,
        batch_size,
        nl_gate,
        nl_first,
    )


def dns_work_queue(
    spark: SparkSession, data_dir: str, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Build the queue of domains with pending DNS lookups, in three priority tiers per batch."""
    lines_df = read_table(spark, data_dir, "domain_lines")
    return queues.build_dns_queue(
        lines_df, scan_table(spark, data_dir, "dns_lookups"), batch_size
    )


def subdomain_work_queue(
    spark: SparkSession, data_dir: str, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Build the queue of domains pending subdomain discovery. Each batch is sorted .nl first, then alphabetically."""
    lines_df = read_table(spark, data_dir, "domain_lines")
    return queues.build_subdomain_queue(
        lines_df, scan_table(spark, data_dir, "subdomain_runs"), batch_size
    )


def batch_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 100,
) -> DataFrame:
    """Rebuild `finished_batches` and `high_water_mark` from the saved subdomain discovery runs."""
    outputs = OutputStore(spark, out_dir)
    lines_df = read_table(spark, data_dir, "domain_lines")
    progress_df = queues.compute_batch_progress(
        lines_df, scan_table(spark, data_dir, "subdomain_runs"), batch_size
    )
    outputs.store("finished_batches", progress_df.filter("finished").select("batch_no"))
    HighWaterMark(outputs).move_to(progress_df, count_if("under_mark"))
    return progress_df


def high_water_mark(spark: SparkSession, out_dir: str) -> int:
    """Return the last batch a restart can skip, as stored by `batch_ledger`, or 0 if missing or unreadable."""
    return HighWaterMark(OutputStore(spark, out_dir)).read()


def dns_probe_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual DNS lookups still pending for each listed domain."""
    return queues.get_pending_lookups(
        read_table(spark, data_dir, "domain_lines"),
        scan_table(spark, data_dir, "dns_lookups"),
    )


def brute_force_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate common hostnames for domains with no passive discovery results, and flag those that resolve."""
    runs_df = read_table(spark, data_dir, "subdomain_runs")
    return subdomains.generate_candidate_hosts(
        runs_df, read_table(spark, data_dir, "dns_lookups")
    )


def scan_targets(
    spark: SparkSession, data_dir: str, batch_size: int = SCAN_BATCH_SIZE
) -> DataFrame:
    """Assign each listed domain a batch and start URLs for crawling and accessibility scanning."""
    return queues.scan_targets(read_table(spark, data_dir, "domain_lines"), batch_size)


def rate_limit_switch(
    spark: SparkSession,
    data_dir: str,
    threshold: int = traffic.SWITCH_THRESHOLD,
    per_registry: bool = False,
) -> DataFrame:
    """Flag the registry requests made after rate limiting triggered the switch to the proxy."""
    responses_df = scan_table(spark, data_dir, "rdap_responses")
    return traffic.mark_proxy_switch(
        responses_df, threshold, ["registry"] if per_registry else []
    )


def proxy_rotation(spark: SparkSession, data_dir: str, routes: int = 3) -> DataFrame:
    """Assign registry requests to routes in round-robin order."""
    return traffic.assign_routes_round_robin(
        scan_table(spark, data_dir, "rdap_responses"), routes
    )


def rdap_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each registry's requests by outcome: saved, rate limited, failed or redundant."""
    return traffic.summarize_outcomes(read_table(spark, data_dir, "rdap_responses"))


def rdap_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a retry with backoff for each domain whose requests have all failed."""
    return traffic.plan_retries(read_table(spark, data_dir, "rdap_responses"))


def registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed domains in each TLD with no matching registry. These domains cannot be queried."""
    registries = directory.registry_map(
        read_table(spark, data_dir, "registry_bootstrap")
    )
    return directory.find_unmatched_tlds(
        parse_list_entries(read_table(spark, data_dir, "domain_lines")), registries
    )


def stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection stage's coverage of the domain list, by TLD."""
    lookups_df = scan_table(spark, data_dir, "dns_lookups").withColumnRenamed(
        "query_name", "domain"
    )
    completed_by_stage = {
        "rdap_done": scan_table(spark, data_dir, "rdap_responses").filter(
            rdap.is_http_ok()
        ),
        "subdomains_done": scan_table(spark, data_dir, "subdomain_runs").filter(
            col("exit_code") == 0
        ),
        "dns_done": lookups_df.filter(col("stdout").isNotNull()),
        "pages_done": scan_table(spark, data_dir, "spider_logs").filter(
            ~col("timed_out")
        ),
        "a11y_done": scan_table(spark, data_dir, "a11y_attempts").filter(
            col("result").isNotNull()
        ),
    }
    return queues.compute_stage_coverage(
        read_table(spark, data_dir, "domain_lines"), completed_by_stage
    )
