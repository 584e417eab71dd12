"""Segment domains with k-means and label each cluster based on its centroid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    log10,
    when,
)

from zonelens.lineage import checkpoint
from zonelens.models.profiles import build_domain_profiles

_FEATURES = ("address", "mail", "text", "dnssec", "pages", "subdomains", "age")

# Thresholds for segment labels, as log10(1 + pages): about two, seven and twenty pages.
_SMALL_THRESHOLD = 0.5
_MEDIUM_THRESHOLD = 0.9
_LARGE_THRESHOLD = 1.3


def examples(catalog: DataFrame) -> DataFrame:
    """Build clustering features per domain. Scaling is fixed, so having mail counts as much as 10x the pages.

    Missing page counts are imputed from the address and mail flags, so those sites don't form a separate cluster.
    """

    def encode_flag(column: str, weight: float) -> Column:
        return (
            when(col(column) == "yes", weight)
            .when(col(column) == "no", 0.0)
            .otherwise(weight / 2)
        )

    def log_scale(column: str) -> Column:
        return F.round(log10(col(column) + 1), 1)

    imputed_log_pages = encode_flag("has_address", 1.0) * (
        0.5 + encode_flag("has_mail", 0.5)
    )
    age_decades = least(
        greatest((2020 - col("registration_year")) / 10, lit(-1.0)), lit(3.0)
    )
    return build_domain_profiles(catalog).select(
        "domain",
        encode_flag("has_address", 2.0).alias("address"),
        encode_flag("has_mail", 1.0).alias("mail"),
        encode_flag("has_text", 0.2).alias("text"),
        (col("signed").cast("int") * 0.1).alias("dnssec"),
        least(coalesce(log_scale("pages_count"), imputed_log_pages), lit(4.0)).alias(
            "pages"
        ),
        least(coalesce(log_scale("subdomain_count"), lit(0.0)), lit(3.0)).alias(
            "subdomains"
        ),
        when(col("registration_year").isNull(), 0.0)
        .otherwise(F.round(age_decades / 5, 1))
        .alias("age"),
    )


def fit(domains: DataFrame, cluster_count: int) -> PipelineModel:
    """Fit k-means on `examples`. Features are coarse, so identical points are deduplicated and weighted by count."""
    points = domains.groupBy(*_FEATURES).agg(count("*").cast("double").alias("weight"))
    # Add a point at the origin with negligible weight so that k-means can still fit an empty catalog.
    origin = domains.sparkSession.range(1, numPartitions=1).select(
        lit(1e-9).alias("weight")
    )
    points = (
        points.unionByName(origin, allowMissingColumns=True)
        .fillna(0.0)
        .sortWithinPartitions(*_FEATURES)
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    k_means = KMeans(
        k=cluster_count,
        weightCol="weight",
        predictionCol="segment_id",
        seed=1,
        tol=1e-2,
        solver="row",
    )
    return Pipeline(stages=[assembler, k_means]).fit(checkpoint(points))


def score(model: PipelineModel, domains: DataFrame) -> DataFrame:
    """Assign each domain a cluster id (`segment_id`) and its label (`segment`)."""
    return _assign_segments(model, domains).select("domain", "segment_id", "segment")


def summarize_clusters(model: PipelineModel, domains: DataFrame) -> DataFrame:
    """Return the number of `domains` and the mean of each feature per cluster."""
    means = (F.round(avg(feature), 2).alias(feature) for feature in _FEATURES)
    return (
        _assign_segments(model, domains)
        .groupBy("segment_id", "segment")
        .agg(count("*").alias("domains"), *means)
    )


def _assign_segments(model: PipelineModel, domains: DataFrame) -> DataFrame:
    labels = [
        _label_centroid(dict(zip(_FEATURES, centroid)))
        for centroid in model.stages[-1].clusterCenters()
    ]
    return model.transform(domains).withColumn(
        "segment", get(lit(labels), "segment_id")
    )


def _label_centroid(centroid: Mapping[str, float]) -> str:
    if centroid["address"] >= 1 and centroid["pages"] >= _SMALL_THRESHOLD:
        if centroid["pages"] >= _LARGE_THRESHOLD:
            return "large_site"
        return "medium_site" if centroid["pages"] >= _MEDIUM_THRESHOLD else "small_site"
    if centroid["mail"] >= 0.5:
        return "mail_only"
    return "parked" if centroid["address"] >= 1 else "unused"
