"""Accessibility jobs: browser scan results and static audits of stored HTML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonelens.operators import page_audit, page_checks, scans
from zonelens.sources.formats import QUOTED_CSV
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_pages, read_table

ALL_STANDARDS = ",".join(page_audit.STANDARDS)


def accessibility_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the rule counts or final error of each new completed scan to the fully quoted CSV `scan_results`."""
    results = scans.scan_results(read_table(spark, data_dir, "a11y_attempts"))
    table = OutputStore(spark, out_dir).table(
        "scan_results", results.schema, QUOTED_CSV
    )
    table.append_new(results, *scans.SCAN_KEYS)
    return table.read()


def a11y_static_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored HTML against six accessibility rules that don't require a browser."""
    return page_checks.run_static_scan(read_table(spark, data_dir, "page_snapshots"))


def a11y_full_audit(
    spark: SparkSession,
    data_dir: str,
    standards: str = ALL_STANDARDS,
    store: str = "page_snapshots",
) -> DataFrame:
    """Count passed, violated and inconclusive rules per stored page for the comma-separated `standards`."""
    return page_audit.audit_pages(
        read_pages(spark, data_dir, store), _parse_standards(standards)
    )


def a11y_audit_findings(
    spark: SparkSession,
    data_dir: str,
    standards: str = ALL_STANDARDS,
    store: str = "page_snapshots",
) -> DataFrame:
    """List the outcome and violation count of each applicable rule in `standards` for each stored page."""
    return page_audit.audit_findings(
        read_pages(spark, data_dir, store), _parse_standards(standards)
    )


def a11y_site_audit(
    spark: SparkSession,
    data_dir: str,
    standards: str = ALL_STANDARDS,
    store: str = "site_mirrors",
) -> DataFrame:
    """Report how widely each rule is violated on each mirrored site, to identify template-level violations."""
    return page_audit.audit_sites(
        read_pages(spark, data_dir, store), _parse_standards(standards)
    )


def _parse_standards(standards: str | Sequence[str]) -> Sequence[str]:
    return (
        standards.replace(",", " ").split() if isinstance(standards, str) else standards
    )


def a11y_rule_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accessibility rules by the number of sites that currently violate them."""
    return scans.rank_rules(read_table(spark, data_dir, "a11y_attempts"))


def a11y_by_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scanned sites with no current violations for each rule tag, including WCAG levels."""
    return scans.compare_standards(read_table(spark, data_dir, "a11y_attempts"))


def a11y_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rules that regressed or were fixed between consecutive scans of each site."""
    return scans.find_regressions(read_table(spark, data_dir, "a11y_attempts"))


def a11y_by_registrar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registrars by the accessibility of their customers' sites."""
    attempts = read_table(spark, data_dir, "a11y_attempts")
    return scans.compare_registrars(
        attempts, read_table(spark, data_dir, "rdap_responses")
    )
