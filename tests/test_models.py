"""Tests that evaluate models on holdout data and check that holdout labels do not leak into training."""

import math
from datetime import datetime
from statistics import fmean

import pytest

from tests.support import append_input_file, to_multiset, read_table_rows
from zonelens.models import throttling
from zonelens.models.training import load_model
from zonelens.plans import predictions
from zonelens.sources.stored import read_stored
from zonelens.sources.tables import read_table


def area_under_roc(rows, label_col):
    positives, negatives = (
        [r.risk for r in rows if r.held_out and r[label_col] is label]
        for label in (True, False)
    )
    return fmean(
        (positive > negative) + (positive == negative) / 2
        for positive in positives
        for negative in negatives
    )


def copy_table(source_dir, target_dir, table, get_overrides=lambda row: {}):
    rows = [
        tuple({**row, **get_overrides(row)}.values())
        for row in read_table_rows(source_dir, table)
    ]
    return append_input_file(target_dir, table, rows)


def test_throttle_risk(spark, sample_dir, tmp_path):
    rows = predictions.throttle_risk_model(spark, sample_dir, tmp_path).collect()
    metrics = read_stored(spark, str(tmp_path / "throttle_model_quality")).first()

    assert len(rows) == len(
        {row["request_id"] for row in read_table_rows(sample_dir, "rdap_responses")}
    )
    assert metrics.area_under_roc == pytest.approx(area_under_roc(rows, "limited"))
    assert metrics.area_under_roc >= 0.77

    def mark_holdout_rate_limited(row):
        return (
            {"http_status": 429} if row["requested_at"] >= datetime(2025, 3, 22) else {}
        )

    perturbed_df = predictions.throttle_risk_model(
        spark,
        copy_table(sample_dir, tmp_path, "rdap_responses", mark_holdout_rate_limited),
    )
    assert to_multiset(perturbed_df.select("request_id", "risk")) == to_multiset(
        (row.request_id, row.risk) for row in rows
    )

    new_requests_dir = append_input_file(
        tmp_path / "new",
        "rdap_responses",
        [(1, datetime(2026, 1, 1), "a.nl", "unseen.example")],
    )
    examples_df = throttling.examples(
        read_table(spark, new_requests_dir, "rdap_responses"), "2025-03-22"
    )
    assert (
        0
        < throttling.score(
            load_model(spark, str(tmp_path / "throttle_model")), examples_df
        )
        .first()
        .risk
        < 1
    )


def test_page_count(spark, sample_dir, tmp_path):
    rows = predictions.page_count_model(spark, sample_dir, tmp_path).collect()
    metrics = read_stored(spark, str(tmp_path / "site_size_model_quality")).first()

    labeled_rows = [row for row in rows if row.pages_count is not None]
    train_mean = fmean(
        math.log1p(row.pages_count) for row in labeled_rows if not row.held_out
    )
    holdout_pairs = [
        (math.log1p(row.pages_count), math.log1p(row.predicted_pages))
        for row in labeled_rows
        if row.held_out
    ]
    assert metrics.error == pytest.approx(
        math.sqrt(
            fmean((actual - predicted) ** 2 for actual, predicted in holdout_pairs)
        )
    )
    assert metrics.baseline_error == pytest.approx(
        math.sqrt(fmean((actual - train_mean) ** 2 for actual, _ in holdout_pairs))
    )
    assert metrics.error <= 0.8 * metrics.baseline_error

    def inflate_holdout_page_count(row):
        return {"pages_count": "5000"} if len(row["domain"] or "") % 5 == 0 else {}

    perturbed_df = predictions.page_count_model(
        spark,
        copy_table(sample_dir, tmp_path, "catalog_rows", inflate_holdout_page_count),
    )
    assert to_multiset(perturbed_df.select("domain", "predicted_pages")) == to_multiset(
        (row.domain, row.predicted_pages) for row in rows
    )


def test_page_risk(spark, sample_dir, tmp_path):
    rows = predictions.a11y_risk_model(spark, sample_dir, tmp_path).collect()
    metrics = read_stored(spark, str(tmp_path / "page_risk_model_quality")).first()

    assert metrics.area_under_roc == pytest.approx(area_under_roc(rows, "poor"))
    assert metrics.area_under_roc >= 0.65

    def clear_holdout_violations(row):
        return {"result": {"violations": []}} if len(row["domain"]) % 3 == 0 else {}

    copy_table(sample_dir, tmp_path, "page_snapshots")
    perturbed_df = predictions.a11y_risk_model(
        spark,
        copy_table(sample_dir, tmp_path, "a11y_attempts", clear_holdout_violations),
    )
    assert to_multiset(perturbed_df.select("domain", "risk")) == to_multiset(
        (row.domain, row.risk) for row in rows
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "highest"),
    [
        (predictions.throttle_risk_model, 1),
        (predictions.a11y_risk_model, 1),
        (predictions.page_count_model, 1e19),
    ],
)
def test_predictions_stay_in_range_on_any_input(spark, request, tables, job, highest):
    assert all(
        0 <= row[-1] <= highest
        for row in job(spark, request.getfixturevalue(tables)).collect()
    )


def test_segmentation_recovers_synthetic_domain_clusters(spark, tmp_path):
    # Values: subdomain count, A record, MX record, TXT record and page count.
    segment_profiles = {
        "unused": ("0", "", "", "", "0"),
        "parked": ("0", "192.0.2.1", None, "", "1"),
        "mail_only": ("0", None, "10 mx.test.", "v=spf1", "0"),
        "small_site": ("0", "192.0.2.2", "", "", "4"),
        "medium_site": ("2", "192.0.2.2", "10 mx.test.", "", "8"),
        "large_site": ("40", "192.0.2.3", "10 mx.test.", "v=spf1", "400"),
    }
    samples = [
        (f"{segment}.{i}", f"{2010 + i}-01-01", features)
        for segment, features in segment_profiles.items()
        for i in range(12)
    ]
    rows = [
        (n, domain, "nl", "", registration_date, "", "", "", "False", *features)
        for n, (domain, registration_date, features) in enumerate(samples)
    ]

    segments_df = predictions.domain_segments(
        spark, append_input_file(tmp_path, "catalog_rows", [*rows, (99, None)])
    )

    assert to_multiset(segments_df.select("domain", "segment")) == to_multiset(
        (domain, domain.split(".")[0]) for domain, *_ in samples
    )
