"""Parse and summarize subdomain discovery output. Each run's `stdout` contains one host per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    substring_index,
    when,
)

from zonelens.functions.columns import length_or_zero
from zonelens.functions.names import is_subdomain, strip_root_dot
from zonelens.functions.text import non_blank_lines, join_sorted
from zonelens.operators.dns import get_latest_records
from zonelens.operators.keyed import latest_per_key

# Tools in fallback order. The last one brute-forces hostnames; the others use passive lookups.
PASSIVE_TOOLS = ("assetfinder", "subfinder", "amass")
TOOLS = (*PASSIVE_TOOLS, "dnsx")

# Subdomain prefixes used for brute-force enumeration.
COMMON_PREFIXES = ("www", "mail", "ftp", "ns1", "ns2", "webmail", "blog", "cpanel")

RUN_ORDER = ("ran_at", "run_id")


def _succeeded() -> Column:
    return col("exit_code").eqNullSafe(0)


def _output_line_count() -> Column:
    """Return the number of non-blank output lines in a run, or 0 if the run failed."""
    return length_or_zero(when(_succeeded(), non_blank_lines("stdout")))


def count_by_first_tool(runs: DataFrame) -> DataFrame:
    """Return the first `tool` per domain whose latest run produced output.

    `subdomain_count` is that run's line count, or 0 if no tool qualifies.
    """
    latest_runs = latest_per_key(
        runs.select("domain", "tool", *RUN_ORDER, _output_line_count().alias("found")),
        ["domain", "tool"],
        RUN_ORDER,
    )
    is_eligible = (col("found") > 0) & col("tool").isin(*TOOLS)
    tool_rank = when(is_eligible, array_position(lit(list(TOOLS)), col("tool")))
    return latest_runs.groupBy("domain").agg(
        min_by("tool", tool_rank).alias("tool"),
        coalesce(min_by("found", tool_rank), lit(0)).alias("subdomain_count"),
    )


def generate_candidate_hosts(runs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Generate common hostnames for domains with no passive tool results. `resolves` is null without a DNS answer."""
    has_passive_results = col("tool").isin(*PASSIVE_TOOLS) & (_output_line_count() > 0)
    candidates = (
        runs.groupBy("domain")
        .agg(F.max(has_passive_results).alias("found"))
        .filter(~col("found"))
        .select("domain", explode(lit(list(COMMON_PREFIXES))).alias("prefix"))
        .withColumn("host", concat_ws(".", "prefix", "domain"))
    )
    candidate_lookups = lookups.filter(
        substring_index("query_name", ".", 1).isin(*COMMON_PREFIXES)
    )
    dns_answers = get_latest_records(candidate_lookups, "A").select(
        col("query_name").alias("host"), (array_size("records") > 0).alias("resolves")
    )
    return candidates.join(dns_answers, "host", "left").select(
        "domain", "prefix", "host", "resolves"
    )


def findings(runs: DataFrame) -> DataFrame:
    """Return hosts from successful runs that are subdomains of the run's domain, as (domain, tool, ran_at, host)."""
    line = explode(non_blank_lines("stdout"))
    lines = runs.filter(_succeeded()).select(
        "domain", "tool", "ran_at", line.alias("host")
    )
    hosts = lines.withColumn("host", strip_root_dot(lower("host")))
    return hosts.filter(is_subdomain("host", lower("domain")))


def build_host_inventory(runs: DataFrame) -> DataFrame:
    """Return each domain's distinct hosts, with the tools that reported them and the first and last seen times."""
    return (
        findings(runs)
        .groupBy("domain", "host")
        .agg(
            join_sorted(collect_set("tool")).alias("tools"),
            F.min("ran_at").alias("first_seen"),
            F.max("ran_at").alias("last_seen"),
        )
    )


def summarize_tool_runs(runs: DataFrame) -> DataFrame:
    """Count each tool's runs, failures, output lines, distinct findings and findings unique to that tool."""
    run_stats = (
        runs.select(
            "run_id",
            "tool",
            _succeeded().alias("succeeded"),
            _output_line_count().alias("lines"),
        )
        .distinct()
        .groupBy("tool")
        .agg(
            count("*").alias("runs"),
            count_if(~col("succeeded")).alias("failed_runs"),
            F.sum("lines").alias("lines"),
        )
    )
    finding_stats = (
        findings(runs)
        .groupBy("domain", "host")
        .agg(collect_set("tool").alias("tools"))
        .select(
            explode("tools").alias("tool"), (array_size("tools") == 1).alias("sole")
        )
        .groupBy("tool")
        .agg(count("*").alias("findings"), count_if("sole").alias("sole_findings"))
    )
    return run_stats.join(finding_stats, "tool", "left").fillna(0)
