"""Results of browser-based accessibility scans.

A scan consists of the attempts that share `scan_id` and `domain`. An attempt succeeded if its `result` is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    avg,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    when,
)

from zonelens.functions import rdap
from zonelens.functions.columns import null_as_false, length_or_zero
from zonelens.functions.dates import epoch_seconds
from zonelens.functions.text import empty_if_null, join_sorted
from zonelens.operators.keyed import earliest_per_key, latest_per_key
from zonelens.operators.ordering import KeyedSequences, rank_by_count
from zonelens.operators.registrations import get_latest_fields

SCAN_KEYS = ("scan_id", "domain")
ATTEMPT_ORDER = ("attempt_no", "attempt_id")
MAX_ATTEMPTS = 2

# Status values for a completed scan.
SUCCEEDED = "✅"
FAILED = "❌"

# Maps each count column to its rule array in `result`.
COUNT_COLUMNS = {
    "pass_count": "passes",
    "violation_count": "violations",
    "incomplete_count": "incomplete",
}


def _result_rules(field_name: str) -> Column:
    return coalesce(col("result")[field_name], array())


def rule_count(field_name: str) -> Column:
    """Return the size of a rule array in `result`, or 0 if null. Reading one field allows nested column pruning."""
    return length_or_zero(f"result.{field_name}.node_count")


def scan_results(attempts: DataFrame) -> DataFrame:
    """Return each completed scan with the counts from its first success, or the error from its last allowed attempt."""
    succeeded = col("result").isNotNull()
    outcomes = attempts.select(
        *SCAN_KEYS,
        *ATTEMPT_ORDER,
        *(
            when(succeeded, rule_count(field_name)).alias(name)
            for name, field_name in COUNT_COLUMNS.items()
        ),
        when(succeeded, SUCCEEDED).otherwise(FAILED).alias("a11y_status"),
        when(succeeded, "").otherwise(col("error")).alias("error"),
    )
    row = struct("attempt_no", *COUNT_COLUMNS, "a11y_status", "error")
    sort_key = struct(*ATTEMPT_ORDER)
    first_success = min_by(row, when(col("a11y_status") == SUCCEEDED, sort_key))
    final_attempt = max_by(row, when(col("attempt_no") >= MAX_ATTEMPTS, sort_key))
    scans = outcomes.groupBy(*SCAN_KEYS).agg(
        coalesce(first_success, final_attempt).alias("decisive")
    )
    return scans.filter(col("decisive").isNotNull()).select(*SCAN_KEYS, "decisive.*")


def get_latest_scans(attempts: DataFrame, **exprs: Column) -> DataFrame:
    """Return the given expressions evaluated on the `result` of each domain's latest successful attempt."""
    order_cols = ("started_at", "attempt_id")
    successes = (
        attempts.filter(col("result").isNotNull())
        .withColumns(exprs)
        .select("domain", *order_cols, *exprs)
    )
    return latest_per_key(successes, ["domain"], order_cols).drop(*order_cols)


def rank_rules(attempts: DataFrame) -> DataFrame:
    """Rank rules by violating sites in the latest scans, with counts of checked sites and violating elements."""

    def summarize_rule(rule_id: Column) -> Column:
        violations = F.filter(
            _result_rules("violations"), lambda violation: violation.rule_id == rule_id
        )
        node_count = aggregate(
            array_compact(violations.node_count),
            lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        return struct(
            rule_id.alias("rule_id"),
            (array_size(violations) > 0).alias("violated"),
            node_count.alias("nodes"),
        )

    checked_rules = array_distinct(
        array_compact(
            concat(*(_result_rules(field).rule_id for field in COUNT_COLUMNS.values()))
        )
    )
    rule_stats = (
        get_latest_scans(attempts, rules=transform(checked_rules, summarize_rule))
        .select(inline("rules"))
        .groupBy("rule_id")
        .agg(
            count("*").alias("checked_sites"),
            count_if("violated").alias("violating_sites"),
            (count_if("violated") / count("*")).alias("violation_rate"),
            F.sum("nodes").alias("violating_nodes"),
        )
    )
    return rank_by_count(rule_stats, [], "violating_sites").drop("total")


def compare_standards(attempts: DataFrame) -> DataFrame:
    """Count checked and violation-free sites in the latest scans per rule tag, such as a WCAG level."""

    def extract_tags(field_name: str) -> Column:
        return array_compact(flatten(array_compact(_result_rules(field_name).tags)))

    checked_tags = array_distinct(concat(*map(extract_tags, COUNT_COLUMNS.values())))
    sites = get_latest_scans(
        attempts,
        checked=checked_tags,
        violated=array_distinct(extract_tags("violations")),
    )
    has_no_violations = ~array_contains("violated", col("tag"))
    return (
        sites.select("violated", explode("checked").alias("tag"))
        .groupBy("tag")
        .agg(
            count("*").alias("checked_sites"),
            count_if(has_no_violations).alias("clean_sites"),
        )
        .withColumn("clean_share", col("clean_sites") / col("checked_sites"))
    )


def find_regressions(attempts: DataFrame) -> DataFrame:
    """Compare each site's consecutive successful scans to find introduced, resolved and persisting violations."""
    violated_rules = array_distinct(
        array_compact(coalesce("result.violations.rule_id", array()))
    ).alias("violated")
    successes = attempts.filter(col("result").isNotNull()).select(
        *SCAN_KEYS, *ATTEMPT_ORDER, violated_rules
    )
    scans = earliest_per_key(successes, SCAN_KEYS, ATTEMPT_ORDER).drop(*ATTEMPT_ORDER)
    paired = KeyedSequences.of(scans, ["domain"], ["scan_id"]).with_previous(
        "before", struct("scan_id", "violated")
    )
    return (
        paired.rows()
        .filter(col("before").isNotNull())
        .select(
            "domain",
            "scan_id",
            col("before.scan_id").alias("previous_scan_id"),
            join_sorted(array_except("violated", "before.violated")).alias(
                "introduced"
            ),
            join_sorted(array_except("before.violated", "violated")).alias("resolved"),
            array_size(array_intersect("violated", "before.violated")).alias(
                "persisting"
            ),
        )
    )


def compare_registrars(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate violations from each site's latest successful attempt by current registrar ('' if unknown)."""
    sites = get_latest_scans(
        attempts,
        violations=rule_count("violations"),
        critical=null_as_false(array_contains("result.violations.impact", "critical")),
    )
    return (
        sites.join(
            get_latest_fields(responses, registrar_name=rdap.registrar_name),
            "domain",
            "left",
        )
        .groupBy(empty_if_null("registrar_name").alias("registrar_name"))
        .agg(
            count("*").alias("sites"),
            count_if(col("violations") == 0).alias("clean_sites"),
            count_if("critical").alias("critical_sites"),
            avg("violations").alias("mean_violations"),
            min_by("domain", struct(-col("violations"), "domain")).alias(
                "worst_domain"
            ),
        )
    )


def get_retry_candidates(attempts: DataFrame) -> DataFrame:
    """Return failed first attempts and all retries, with a `succeeded` flag in place of `result`."""
    flagged = attempts.select(
        *SCAN_KEYS,
        *ATTEMPT_ORDER,
        "started_at",
        col("result").isNotNull().alias("succeeded"),
    )
    return flagged.filter(
        (col("attempt_no") == 2) | ((col("attempt_no") == 1) & ~col("succeeded"))
    )


def match_retries(candidates: DataFrame) -> DataFrame:
    """Match each failed first attempt to the earliest retry that started at or after it.

    Expects the deduplicated output of `get_retry_candidates`. This as-of join traverses each scan's attempts in
    reverse chronological order, which avoids generating every attempt-retry pair.
    """
    is_retry = col("attempt_no") == 2
    retry = col("retry")
    reverse_sort_keys = {
        "_time": -epoch_seconds("started_at"),
        "_is_first": ~is_retry,
        "_id": bitwise_not("attempt_id"),
    }
    paired = (
        KeyedSequences.of(
            candidates.withColumns(reverse_sort_keys),
            SCAN_KEYS,
            list(reverse_sort_keys),
        )
        .with_previous("retry", when(is_retry, struct("attempt_id", "succeeded")))
        .rows()
    )
    outcome = (
        when(retry.isNull(), "pending")
        .when(retry.succeeded, "recovered")
        .otherwise("failed")
    )
    return paired.filter(~is_retry).select(
        "attempt_id",
        *SCAN_KEYS,
        retry.attempt_id.alias("retry_attempt_id"),
        outcome.alias("outcome"),
    )
