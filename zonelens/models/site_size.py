"""Predict a site's page count from registry and DNS features, using ridge regression on ln(1 + pages)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    expm1,
    greatest,
    least,
    length,
    lit,
    log1p,
    sqrt,
    when,
)

from zonelens.models.profiles import build_domain_profiles
from zonelens.models.training import build_feature_hasher, add_prior_examples

_FEATURES = (
    "services",
    "dns_provider",
    "log_subdomains",
    "subdomains_known",
    "decades",
)

# Upper bound for log-scale predictions, since page counts have at most 18 digits.
_MAX_LOG_PAGES = 42.0


def examples(catalog: DataFrame) -> DataFrame:
    """Build features for each domain. Domains whose name length is divisible by 5 are `held_out`."""
    # A domain without an A record hosts no site, regardless of its age or DNS provider.
    is_online = col("has_address") != "no"
    return build_domain_profiles(catalog).select(
        "domain",
        (length("domain") % 5 == 0).alias("held_out"),
        "pages_count",
        concat_ws("/", "has_address", "has_mail", "has_text").alias("services"),
        when(is_online, col("dns_provider")).alias("dns_provider"),
        when(is_online, log1p("subdomain_count")).alias("log_subdomains"),
        col("subdomain_count").isNotNull().alias("subdomains_known"),
        when(is_online, (col("registration_year") - 2020) / 10).alias("decades"),
    )


def fit(sites: DataFrame) -> PipelineModel:
    """Train in a single pass on the `examples` with a known page count, excluding the holdout set."""
    labelled = sites.filter(~col("held_out") & col("pages_count").isNotNull())
    training = labelled.select(
        *_FEATURES, log1p("pages_count").alias("label"), lit(1.0).alias("weight")
    )
    regression = LinearRegression(weightCol="weight", regParam=0.02, solver="normal")
    return Pipeline(stages=[build_feature_hasher(_FEATURES, 512), regression]).fit(
        add_prior_examples(training, 0.01)
    )


def score(model: PipelineModel, sites: DataFrame) -> DataFrame:
    """Return `predicted_pages` for each example, clipped to a finite, non-negative range."""
    log_pages = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_PAGES))
    predicted_pages = F.round(expm1(log_pages), 6).alias("predicted_pages")
    return model.transform(sites).select(
        "domain", "held_out", "pages_count", predicted_pages
    )


def evaluate_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout RMSE of ln(1 + pages) for the model (`error`) and a training-mean baseline."""
    labelled = predictions.filter(col("pages_count").isNotNull())
    actual = log1p("pages_count")
    training_mean = labelled.filter(~col("held_out")).agg(avg(actual)).scalar()
    return (
        labelled.filter("held_out")
        .withColumn("baseline", training_mean)
        .agg(
            count("*").alias("held_out_rows"),
            sqrt(avg((actual - log1p("predicted_pages")) ** 2)).alias("error"),
            sqrt(avg((actual - col("baseline")) ** 2)).alias("baseline_error"),
        )
    )
