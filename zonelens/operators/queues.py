"""Queues of pending work, in the order collectors should process it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from zonelens.functions import dns, names, urls
from zonelens.functions.columns import null_as_false
from zonelens.lineage import checkpoint
from zonelens.operators.domain_list import parse_list_entries, get_listed_domains
from zonelens.operators.keyed import broadcast_if_small, earliest_per_key, join_lookup
from zonelens.operators.ordering import assign_batches, position_in_batch

LOOKUP_BATCH_SIZE = 50_000
SCAN_BATCH_SIZE = 5_000


def build_registry_queue(
    links: DataFrame,
    completed: DataFrame,
    batch_size: int,
    require_priority: bool,
    priority_first: bool,
) -> DataFrame:
    """Return the distinct, non-empty `rdap_link` values of list entries whose `domain` is not in `completed`.

    If `require_priority` is set, batches with no linked priority domain are dropped entirely. If `priority_first`
    is set, priority domains sort first within their batch. Otherwise list order is preserved.
    """
    is_priority = col("tld") == names.PRIORITY_TLD
    entries = links.select("rdap_link", "domain", "tld", "line_no", "entry_no")
    linked = assign_batches(entries, ["line_no", "entry_no"], batch_size).filter(
        col("rdap_link") != ""
    )
    if require_priority:
        priority_batches = broadcast_if_small(
            linked.filter(is_priority).select("batch_no").distinct()
        )
        linked = linked.join(priority_batches, "batch_no", "left_semi")
    pending = join_lookup(
        linked, completed.select("domain").distinct(), ["domain"], "left_anti"
    )
    order_cols = [*([~is_priority] if priority_first else []), "line_no", "entry_no"]
    return earliest_per_key(pending, ["rdap_link"], ["batch_no", *order_cols]).select(
        "rdap_link",
        "domain",
        "tld",
        "line_no",
        "batch_no",
        position_in_batch(*order_cols).alias("position"),
    )


def build_dns_queue(lines: DataFrame, lookups: DataFrame, batch_size: int) -> DataFrame:
    """Return domains with no DNS lookup, ranked within each batch by priority tier, then list order."""
    pending = _get_pending_domains(
        lines,
        lookups.select(col("query_name").alias("domain")),
        batch_size,
        first_batch=1,
    )
    tiered = pending.withColumn("tier", names.priority_tier("domain"))
    return tiered.withColumn("position", position_in_batch("tier", "line_no"))


def build_subdomain_queue(
    lines: DataFrame, runs: DataFrame, batch_size: int
) -> DataFrame:
    """Return domains with no discovery run, in zero-based batches ranked by priority TLD first, then by name."""
    pending = _get_pending_domains(
        lines, runs.select("domain"), batch_size, first_batch=0
    )
    return pending.select(
        "domain",
        "batch_no",
        position_in_batch(~names.has_priority_tld("domain"), "domain").alias(
            "position"
        ),
    )


def _get_pending_domains(
    lines: DataFrame, completed: DataFrame, batch_size: int, first_batch: int
) -> DataFrame:
    """Return the listed domains that are not in `completed`.

    Batches are assigned before deduplication and the anti join, so batch numbers stay stable as work proceeds.
    """
    return (
        assign_batches(parse_list_entries(lines), ["line_no"], batch_size, first_batch)
        .groupBy("domain")
        .agg(F.min("line_no").alias("line_no"), F.min("batch_no").alias("batch_no"))
        .join(completed.distinct(), "domain", "left_anti")
    )


def compute_batch_progress(
    lines: DataFrame, completed: DataFrame, batch_size: int
) -> DataFrame:
    """Count the list entries in each batch whose `domain` is in `completed`.

    `under_mark` is true if the batch and all earlier ones are finished, so a single high-water mark can skip it.
    """
    batched = assign_batches(parse_list_entries(lines), ["line_no"], batch_size)
    completed = completed.select("domain").distinct().withColumn("done", lit(True))
    batches = checkpoint(
        join_lookup(batched, completed, ["domain"], "left")
        .groupBy("batch_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count("*").alias("line_count"),
            count("done").alias("done_count"),
        )
        .withColumn("finished", col("done_count") == col("line_count"))
    )
    first_unfinished = batches.filter(~col("finished")).agg(F.min("batch_no")).scalar()
    return batches.withColumn(
        "under_mark", ~null_as_false(col("batch_no") >= first_unfinished)
    )


def get_pending_lookups(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return pending lookups for listed domains, with failure counts. Any non-null `stdout` completes a lookup."""
    probes = [*dns.RECORD_TYPES, "DMARC"]
    direct_probe = struct(
        col("query_name").alias("domain"), col("query_type").alias("probe")
    )
    dmarc_probe = struct(
        dns.extract_dmarc_domain("query_name").alias("domain"),
        lit("DMARC").alias("probe"),
    )
    # Aggregate into a map per domain so the join has one row per listed domain instead of nine.
    probe_states = (
        lookups.filter(col("query_type").isin(*dns.RECORD_TYPES))
        .select(
            inline(
                when(dns.is_dmarc_lookup(), array(direct_probe, dmarc_probe)).otherwise(
                    array(direct_probe)
                )
            ),
            when(col("stdout").isNull(), col("lookup_id")).alias("failed_id"),
        )
        .groupBy("domain", "probe")
        .agg(
            F.max(isnull("failed_id")).alias("settled"),
            count_distinct("failed_id").alias("failures"),
        )
        .groupBy("domain")
        .agg(
            map_from_entries(
                collect_list(struct("probe", struct("settled", "failures")))
            ).alias("tried")
        )
    )
    required = (
        get_listed_domains(lines)
        .join(probe_states, "domain", "left")
        .select("*", explode(lit(probes)).alias("probe"))
    )
    state = try_element_at("tried", col("probe"))
    is_dmarc = col("probe") == "DMARC"
    return required.filter(~null_as_false(state.settled)).select(
        "domain",
        "probe",
        concat(when(is_dmarc, dns.DMARC_PREFIX).otherwise(""), "domain").alias(
            "query_name"
        ),
        when(is_dmarc, "TXT").otherwise(col("probe")).alias("query_type"),
        coalesce(state.failures, lit(0)).alias("failed_attempts"),
    )


def scan_targets(lines: DataFrame, batch_size: int) -> DataFrame:
    """Return each listed domain with its batch number and the start URLs for the crawler and the scanner.

    The scanner treats any name starting with 'http' as a URL; `has_scheme` is false for those that are not URLs.
    """
    domain = col("domain")
    scan_url = when(domain.startswith("http"), domain).otherwise(
        concat(lit("http://"), domain)
    )
    return assign_batches(get_listed_domains(lines), ["line_no"], batch_size).select(
        "domain",
        "batch_no",
        urls.start_url(domain).alias("crawl_url"),
        scan_url.alias("scan_url"),
        urls.is_web_url(scan_url).alias("has_scheme"),
    )


def compute_stage_coverage(
    lines: DataFrame, completed_by_stage: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the listed domains per TLD, and how many have completed each stage, all stages and no stage.

    Each source sets one bit in a per-domain bitmask, so a single aggregation replaces a join per stage.
    """
    sources = {"listed": parse_list_entries(lines), **completed_by_stage}
    source_bits = {name: 1 << index for index, name in enumerate(sources)}
    tagged_sources = (
        df.select("domain", lit(source_bits[name]).alias("seen"))
        for name, df in sources.items()
    )
    bitmask = col("seen")
    return (
        reduce(DataFrame.unionByName, tagged_sources)
        .groupBy("domain")
        .agg(bit_or(bitmask).alias("seen"))
        .filter(bitmask.bitwiseAND(source_bits["listed"]) != 0)
        .groupBy(names.tld("domain").alias("tld"))
        .agg(
            *(
                count_if(bitmask.bitwiseAND(bit) != 0).alias(name)
                for name, bit in source_bits.items()
            ),
            count_if(bitmask == sum(source_bits.values())).alias("all_done"),
            count_if(bitmask == source_bits["listed"]).alias("untouched"),
        )
    )
