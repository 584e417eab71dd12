"""Predict the probability that a browser scan finds many violations on a site, using only its stored HTML."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, log1p

from zonelens.models.training import fit_classifier, with_risk_score
from zonelens.operators.keyed import latest_per_key
from zonelens.operators.page_checks import RULES, count_violations
from zonelens.operators.scans import get_latest_scans, rule_count

# Minimum number of violated rules for a site to be labelled poor.
POOR_SCAN_THRESHOLD = 3


def build_examples(snapshots: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build one example per domain, with violation features from its latest HTML and a label from its latest scan.

    The `poor` label is null for unscanned domains. Domains whose name length is divisible by 3 are `held_out`, which
    keeps the split stable as new data arrives.
    """
    order_cols = ("fetched_at", "snapshot_id")
    violation_counts = count_violations(
        snapshots.filter(col("html").isNotNull()).select("domain", *order_cols, "html")
    )
    features = latest_per_key(violation_counts, ["domain"], order_cols).select(
        "domain", *(log1p(rule).alias(rule) for rule in RULES)
    )
    labels = get_latest_scans(
        attempts, poor=rule_count("violations") >= POOR_SCAN_THRESHOLD
    )
    return features.withColumn("held_out", length("domain") % 3 == 0).join(
        labels, "domain", "left"
    )


def fit(sites: DataFrame) -> PipelineModel:
    """Train a classifier on the labelled rows from `build_examples`, excluding the holdout set."""
    return fit_classifier(
        sites.filter(~col("held_out") & col("poor").isNotNull()),
        RULES,
        "poor",
        size=256,
    )


def score(model: PipelineModel, sites: DataFrame) -> DataFrame:
    """Predict the `risk` score for each example."""
    return with_risk_score(model, sites).select("domain", "held_out", "poor", "risk")
