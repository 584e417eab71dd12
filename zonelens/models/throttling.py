"""Predict the probability that a registry rate-limits a request, using only the registry and the request time."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, weekday, when

from zonelens.functions import rdap
from zonelens.models.training import fit_classifier, with_risk_score

_FEATURES = ("registry", "hour", "registry_daypart", "day_kind")


def examples(responses: DataFrame, holdout_start: str) -> DataFrame:
    """Build features for each distinct request. Requests at or after `holdout_start` (UTC) are `held_out`."""
    hour = F.hour("requested_at")
    requests = responses.select(
        "request_id",
        "requested_at",
        "registry",
        rdap.is_rate_limited().alias("limited"),
    )
    return requests.distinct().withColumns(
        {
            "held_out": col("requested_at") >= lit(holdout_start).cast("timestamp_ntz"),
            "hour": hour.cast("string"),
            "registry_daypart": concat_ws("@", "registry", floor(hour / 6)),
            "day_kind": when(weekday("requested_at") < 5, "weekday").otherwise(
                "weekend"
            ),
        }
    )


def fit(requests: DataFrame) -> PipelineModel:
    """Train a classifier on the `examples`, excluding the holdout set."""
    return fit_classifier(
        requests.filter(~col("held_out")), _FEATURES, "limited", size=1 << 14
    )


def score(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Predict the `risk` score for each example."""
    return with_risk_score(model, requests).select(
        "request_id", "held_out", "limited", "risk"
    )
