"""Operators for the input domain list, given as rows of `line_no` and `line`.

A listed domain is a distinct trimmed, non-blank line. Names are compared exactly unless documented otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    right,
    row_number,
    when,
)

from zonelens.functions import names
from zonelens.functions.columns import with_optimizer_barrier
from zonelens.functions.text import trim
from zonelens.lineage import checkpoint, write_with_observation
from zonelens.operators.keyed import join_lookup
from zonelens.operators.ordering import add_row_numbers


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines as (line_no, domain), keeping duplicates."""
    return lines.select("line_no", trim("line").alias("domain")).filter(
        col("domain") != ""
    )


def get_listed_domains(lines: DataFrame) -> DataFrame:
    """Return each listed domain with its lowest `line_no`."""
    return (
        parse_list_entries(lines)
        .groupBy("domain")
        .agg(F.min("line_no").alias("line_no"))
    )


def build_lookup(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Return each list entry with the total entry `count` and its `tld`.

    With `distinct`, domains are deduplicated and `line_no` is dropped. The entries are then counted during
    deduplication, so the list is scanned only once.
    """
    entries = parse_list_entries(lines)
    if distinct:
        domain_counts, total = write_with_observation(
            checkpoint, entries.groupBy("domain").count(), F.sum("count")
        )
        domains = domain_counts.select("domain")
        entry_count = lit(total).cast("bigint")
    else:
        domains = entries
        entry_count = entries.agg(count("*")).scalar()
    return domains.withColumns({"count": entry_count, "tld": names.tld("domain")})


def build_deduplicated_lookup(lines: DataFrame, source_col: str) -> DataFrame:
    """Like `build_lookup`, but keep each domain's first line, with its `source_col` and the domain's `occurrences`."""
    entries = lines.withColumn("domain", trim("line")).filter(col("domain") != "")
    deduplicated = entries.groupBy("domain").agg(
        F.min("line_no").alias("line_no"),
        min_by(source_col, "line_no").alias(source_col),
        count("*").alias("occurrences"),
    )
    return deduplicated.withColumns(
        {"count": entries.agg(count("*")).scalar(), "tld": names.tld("domain")}
    )


def sort_by_priority(df: DataFrame) -> DataFrame:
    """Sort rows by `domain`, placing those with the priority TLD first."""
    return df.orderBy(~names.has_priority_tld("domain"), "domain")


def number_by_priority(lines: DataFrame) -> DataFrame:
    """Return each listed domain with its `position` in priority order."""
    domains = get_listed_domains(lines).select(
        "domain", names.has_priority_tld("domain").alias("is_nl")
    )
    return add_row_numbers(domains, [desc("is_nl"), "domain"], "position")


def top_n_by_priority(lines: DataFrame, n: int) -> DataFrame:
    """Return the first `n` listed domains in priority order, without a global sort."""
    top_domains = sort_by_priority(get_listed_domains(lines).select("domain")).limit(n)
    # The unpartitioned window processes at most `n` rows.
    position = row_number().over(
        Window.orderBy(~names.has_priority_tld("domain"), "domain")
    )
    return top_domains.select(position.alias("position"), "domain")


def audit_names(lines: DataFrame) -> DataFrame:
    """Validate every line and return (line_no, name, problem), where `problem` is null for a valid line.

    A well-formed name is flagged as a 'repeat' if it duplicates an earlier line, ignoring case.
    """
    trimmed = lines.select(
        "line_no", with_optimizer_barrier(trim("line")).alias("name")
    )
    validated = trimmed.withColumn("problem", names.domain_validation_error("name"))
    first_lines = (
        validated.filter(col("problem").isNull())
        .groupBy(lower("name"))
        .agg(F.min("line_no").alias("line_no"))
        .select("line_no", lit(True).alias("is_first"))
    )
    problem = coalesce("problem", when(col("is_first").isNull(), "repeat"))
    return validated.join(first_lines, "line_no", "left").select(
        "line_no", "name", problem.alias("problem")
    )


def diff_lists(old_lines: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """Return the domains in only one list as 'added' or 'dropped', ignoring byte order marks in archive members."""
    without_bom = when(
        col("line_no") == 1, regexp_replace("line", r"\A\uFEFF", "")
    ).otherwise(col("line"))
    new = parse_list_entries(archive_lines.withColumn("line", without_bom)).withColumn(
        "is_new", lit(True)
    )
    old = parse_list_entries(old_lines).withColumn("is_new", lit(False))
    presence = (
        new.unionByName(old)
        .groupBy("domain")
        .agg(F.max("is_new").alias("new"), (~F.min("is_new")).alias("old"))
    )
    return presence.filter(col("new") != col("old")).select(
        "domain",
        names.tld("domain").alias("tld"),
        when(col("new"), "added").otherwise("dropped").alias("change"),
    )


def match_parents(lines: DataFrame) -> DataFrame:
    """Match listed subdomains to their nearest (`parent`) and topmost (`root`) listed ancestors, ignoring case."""
    domains = (
        parse_list_entries(lines).select(lower("domain").alias("domain")).distinct()
    )
    candidates = domains.select(
        "domain", explode(names.parent_domains("domain")).alias("ancestor")
    )
    ancestors = join_lookup(
        candidates,
        domains.select(col("domain").alias("ancestor")),
        ["ancestor"],
        "left_semi",
    )
    matched = ancestors.groupBy("domain").agg(
        right("domain", F.max(length("ancestor"))).alias("parent"),
        right("domain", F.min(length("ancestor"))).alias("root"),
    )
    return matched.withColumn(
        "levels", names.dot_count("domain") - names.dot_count("root")
    )
