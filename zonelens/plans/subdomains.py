"""Subdomain discovery: counts, a clean inventory, and a comparison of the tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelens.operators import subdomains
from zonelens.operators.domain_list import get_listed_domains
from zonelens.operators.ordering import assign_batches
from zonelens.operators.queues import LOOKUP_BATCH_SIZE
from zonelens.sources import resume
from zonelens.sources.resume import AUTO_BATCHES_PER_COMMIT
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table


def subdomain_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = LOOKUP_BATCH_SIZE,
    batches_per_commit: int = AUTO_BATCHES_PER_COMMIT,
    reset: bool = False,
) -> DataFrame:
    """Append each listed domain's subdomain count to `subdomain_counts`, using the first tool with results.

    Completed batches and saved domains are skipped; `reset` clears both.
    """
    batches_per_commit = resume.max_batches_per_commit(batch_size, batches_per_commit)
    outputs = OutputStore(spark, out_dir)
    table = outputs.table(
        "subdomain_counts", "domain string, tool string, subdomain_count bigint"
    )

    def build_batches() -> DataFrame:
        return assign_batches(
            get_listed_domains(read_table(spark, data_dir, "domain_lines")),
            ["line_no"],
            batch_size,
        )

    def build_counts() -> DataFrame:
        runs_df = read_table(spark, data_dir, "subdomain_runs")
        return subdomains.count_by_first_tool(
            resume.filter_unsaved_observations(runs_df, table)
        )

    input_digest = resume.input_stamp(
        spark,
        data_dir,
        ("domain_lines", "subdomain_runs"),
        batch_size,
        batches_per_commit,
    )
    return resume.save_in_batches(
        outputs,
        table,
        input_digest,
        build_batches,
        build_counts,
        batches_per_commit,
        reset,
    )


def subdomain_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all discovery output into a host inventory, keeping only actual subdomains of each domain."""
    return subdomains.build_host_inventory(
        read_table(spark, data_dir, "subdomain_runs")
    )


def subdomain_tool_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the discovery tools by failures, output and hosts unique to each tool."""
    return subdomains.summarize_tool_runs(read_table(spark, data_dir, "subdomain_runs"))
