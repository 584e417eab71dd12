"""Model training jobs. Each saves its model, scores with the saved copy, and reports on held-out rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from zonelens.lineage import checkpoint
from zonelens.models import page_risk, segments, site_size, throttling
from zonelens.models.training import evaluate_auc, save_model
from zonelens.sources.catalog import read_catalog_rows
from zonelens.sources.stored import OutputStore
from zonelens.sources.tables import read_table, scan_table

log = logging.getLogger(__name__)


def throttle_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: str = "2025-03-22",
) -> DataFrame:
    """Train a model to predict registry rate limiting, and evaluate it on requests from `hold_out_from` onward."""
    outputs = OutputStore(spark, out_dir)
    responses = scan_table(spark, data_dir, "rdap_responses")
    requests = checkpoint(throttling.examples(responses, hold_out_from))
    model = save_model(spark, throttling.fit(requests), outputs.path("throttle_model"))
    predictions = throttling.score(model, requests)
    _report_quality_metrics(
        outputs, "throttle_model_quality", evaluate_auc(predictions, "limited")
    )
    return predictions


def page_count_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Train a model on registry and DNS features to estimate site size for domains without a page count."""
    outputs = OutputStore(spark, out_dir)
    sites = checkpoint(
        site_size.examples(read_catalog_rows(spark, data_dir, catalog_path))
    )
    model = save_model(spark, site_size.fit(sites), outputs.path("site_size_model"))
    predictions = site_size.score(model, sites)
    _report_quality_metrics(
        outputs, "site_size_model_quality", site_size.evaluate_rmse(predictions)
    )
    return predictions


def a11y_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on stored HTML to predict which sites have many violations, to prioritize costly browser scans."""
    outputs = OutputStore(spark, out_dir)
    snapshots = read_table(spark, data_dir, "page_snapshots")
    sites = checkpoint(
        page_risk.build_examples(
            snapshots, read_table(spark, data_dir, "a11y_attempts")
        )
    )
    model = save_model(spark, page_risk.fit(sites), outputs.path("page_risk_model"))
    predictions = page_risk.score(model, sites)
    _report_quality_metrics(
        outputs, "page_risk_model_quality", evaluate_auc(predictions, "poor")
    )
    return predictions


def domain_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clusters: int = 8,
    catalog_path: str | None = None,
) -> DataFrame:
    """Cluster the catalog's domains into segments such as parked, mail-only, small and large sites."""
    outputs = OutputStore(spark, out_dir)
    domains = checkpoint(
        segments.examples(read_catalog_rows(spark, data_dir, catalog_path))
    )
    model = save_model(
        spark, segments.fit(domains, clusters), outputs.path("segment_model")
    )
    outputs.store("segment_profiles", segments.summarize_clusters(model, domains))
    return segments.score(model, domains)


def _report_quality_metrics(
    outputs: OutputStore, name: str, metrics: DataFrame
) -> None:
    log.info("%s: %s", name, outputs.store(name, metrics).first().asDict())
