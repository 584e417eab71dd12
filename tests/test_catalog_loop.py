"""Tests for catalog reuse by later runs and downstream jobs, and for enrichment of user-supplied tables."""

import inspect
import re
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import (
    append_input_file,
    assert_matches_sql,
    to_multiset,
    get_final_plan,
    create_df,
)
from zonelens.errors import InputError
from zonelens.jobs import discover_all_jobs
from zonelens.operators.widening import widen
from zonelens.plans import catalog_build
from zonelens.sources.formats import BUCKETED
from zonelens.sources.stored import StoredTable, read_stored
from zonelens.sources.tables import SCHEMAS

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 20)
SIGNED_RDAP_RESPONSE = """{"status": ["ok"], "secureDNS": {"delegationSigned": true},
    "events": [{"eventAction": "registration", "eventDate": "2020-02-03T04:05:06Z"}]}"""
CATALOG_READER_JOBS = [
    name
    for name, job in discover_all_jobs().items()
    if "catalog_path" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def observed(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("observed")
    tables = {
        "domain_lines": [(1, "b.nl"), (2, "a.nl")],
        "catalog_rows": [(7, "old.nl", "nl")],
        "rdap_responses": [
            (1, EARLY, "a.nl", "r", 200, 1, SIGNED_RDAP_RESPONSE),
            (2, LATE, "b.nl", "r", 200, 1, "{}"),
        ],
        "spider_logs": [
            (1, EARLY, "a.nl", False, "https://a.nl/1 https://a.nl/2"),
            (2, LATE, "a.nl", False, ""),
        ],
        "subdomain_runs": [(1, LATE, "a.nl", "amass", 0, "www.a.nl")],
    }
    for table in SCHEMAS:
        append_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


@pytest.fixture(scope="module")
def published(spark, sample_dir, tmp_path_factory):
    """Return a directory containing a built catalog and all sample tables except `catalog_rows`."""
    published_dir = tmp_path_factory.mktemp("published")
    catalog_build.domain_catalog_build(spark, sample_dir, published_dir)
    for table in SCHEMAS.keys() - {"catalog_rows"}:
        (published_dir / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    return published_dir


def test_each_run_reuses_page_counts_and_appends_only_changes(
    spark, observed, tmp_path
):
    catalog_build.catalog_rollover(spark, observed, tmp_path, seen_before="2025-03-15")
    for _ in range(2):
        catalog_build.catalog_rollover(spark, observed, tmp_path, table="rolled")

    saved_df = spark.newSession().table("rolled")
    columns = [
        "row_no",
        "run_no",
        "domain",
        "registration_date",
        "delegation_signed",
        "subdomain_count",
        "pages_count",
    ]
    assert sorted(saved_df.select(columns).collect()) == [
        (7, 0, "old.nl", None, None, None, None),
        (8, 1, "a.nl", "2020-02-03", "True", None, "2"),
        (9, 2, "a.nl", "2020-02-03", "True", "1", "2"),
        (10, 2, "b.nl", "", "False", None, None),
    ]
    assert (
        "registrant_email"
        in read_stored(spark, str(tmp_path / "runs" / "3" / "catalog")).columns
    )


def test_downstream_stages_skip_logs_of_dropped_domains(spark, tmp_path, monkeypatch):
    tables = {
        "domain_lines": [(1, "a.nl"), (2, "dropped.nl")],
        "rdap_responses": [
            (1, EARLY, "a.nl", "r", 200, 1, "{}"),
            (2, EARLY, "dropped.nl", "r", 404, 1, ""),
        ],
        "subdomain_runs": [
            (1, LATE, "a.nl", "amass", 0, "www.a.nl"),
            (2, LATE, "dropped.nl", "amass", 0, "x"),
        ],
    }
    for table in SCHEMAS:
        append_input_file(tmp_path, table, tables.get(table, []))
    stage = catalog_build.STAGES["subdomains"]
    received_domains = []

    def compute_spy(runs_df):
        received_domains.extend(row.domain for row in runs_df.collect())
        return stage.compute(runs_df)

    monkeypatch.setitem(
        catalog_build.STAGES, "subdomains", replace(stage, compute=compute_spy)
    )
    catalog_df = catalog_build.domain_catalog_build(
        spark, str(tmp_path), table="sieved"
    )
    assert received_domains == ["a.nl"]
    assert catalog_df.select("domain", "subdomain_count").collect() == [("a.nl", 1)]


@pytest.mark.parametrize("job", CATALOG_READER_JOBS)
def test_job_reads_published_catalog_instead_of_catalog_rows(spark, published, job):
    assert discover_all_jobs()[job](
        spark, str(published), catalog_path=str(published / "catalog")
    ).collect()


def test_bucketed_stage_is_not_shuffled_in_join(spark, published):
    path = str(published / "stage_dns")
    stage_df = StoredTable(
        spark, path, read_stored(spark, path).schema, BUCKETED
    ).read()
    joined_df = stage_df.join(
        create_df(spark, [("a.nl", 1)], "domain string, added int").hint("merge"),
        "domain",
        "left",
    )
    assert to_multiset(row[:-1] for row in joined_df.collect()) == to_multiset(
        read_stored(spark, path)
    )
    assert len(re.findall(r"\bExchange", get_final_plan(joined_df))) == 1


def test_enrichment_preserves_user_columns_and_rows(spark, observed, tmp_path):
    schema = "`my.note` array<int>, Status string, domain string, subdomain_count int"
    rows = [
        ([1], "mine", " a.nl", 9),
        ([1], "mine", " a.nl", 9),
        (None, "mine", "b.nl", 9),
        ([], "mine", None, 9),
    ]
    create_df(spark, rows, schema).write.parquet(str(tmp_path / "own"))

    enriched_df = catalog_build.own_table_enrich(
        spark, observed, tmp_path, tmp_path / "own", "subdomains,registry"
    )
    rerun_df = catalog_build.own_table_enrich(
        spark, observed, tmp_path, tmp_path / "enriched", "registry,subdomains"
    )

    assert enriched_df.columns[:5] == [
        "my.note",
        "Status",
        "domain",
        "subdomain_count",
        "ldh_name",
    ]
    expected = [([1], "ok", " a.nl", 1, "")] * 2 + [
        (None, "", "b.nl", 9, ""),
        ([], "mine", None, 9, None),
    ]
    assert sorted(repr(row[:5]) for row in enriched_df.collect()) == sorted(
        map(repr, expected)
    )
    assert sorted(map(repr, rerun_df.collect())) == sorted(
        map(repr, enriched_df.collect())
    )


def test_enrichment_filters_unrelated_domains_before_parsing_and_joining(
    spark, tmp_path, monkeypatch
):
    domains = list(enumerate(["a.nl", "other.nl", None]))
    # Synthetic collector output.
    tables = {
        "catalog_rows": list(
            enumerate([" a.nl", "a.nl", "a.nl", None, " ", "unseen.nl"])
        ),
        "rdap_responses": [
            (n, EARLY, name, "r", 200, 1, SIGNED_RDAP_RESPONSE) for n, name in domains
        ]
        * 2,
        "subdomain_runs": [(n, EARLY, name, "amass", 0, "host") for n, name in domains],
        "dns_lookups": [
            *((n, EARLY, name, "A", "Address: 192.0.2.1") for n, name in domains),
            (5, EARLY, "192.0.2.1", "PTR", "Name: host.example"),
            (6, EARLY, "_dmarc.a.nl", "TXT", 'name\ttext = "v=DMARC1"'),
        ],
        "a11y_attempts": [
            (n, EARLY, n, name, 2, None, "timeout") for n, name in domains
        ],
    }
    for table, rows in tables.items():
        append_input_file(tmp_path, table, rows)
    stage = catalog_build.STAGES["registry"]
    parsed_domains = set()
    joined_domains = set()

    def compute_spy(responses_df):
        parsed_domains.update(row.domain for row in responses_df.collect())
        return stage.compute(responses_df)

    def widen_spy(df, result_dfs):
        joined_domains.update(
            row.domain for result_df in result_dfs for row in result_df.collect()
        )
        return widen(df, result_dfs)

    monkeypatch.setitem(
        catalog_build.STAGES, "registry", replace(stage, compute=compute_spy)
    )
    monkeypatch.setattr(catalog_build, "widen", widen_spy)
    enriched_df = catalog_build.own_table_enrich(spark, str(tmp_path))

    assert (parsed_domains, joined_domains) == ({"a.nl", None}, {"a.nl"})
    assert (
        enriched_df.filter(
            "nslookupptr = 'host.example' and nslookuptxt_dmarc = 'v=DMARC1'"
        ).count()
        == 3
    )
    assert_matches_sql(enriched_df, "own_table_enrich", str(tmp_path))


def test_widest_result_is_joined_last(spark):
    result_dfs = [
        create_df(spark, [("a.nl", 1, 2)], "domain string, wide int, wider int"),
        create_df(spark, [("b.nl", 3)], "domain string, narrow int"),
        create_df(spark, [("a.nl", 4)], "domain string, slim int"),
    ]
    joined_df = widen(
        create_df(spark, [("a.nl",), ("b.nl",)], "domain string"), result_dfs
    )
    assert to_multiset(joined_df) == to_multiset(
        [("a.nl", 1, 2, None, 4), ("b.nl", None, None, 3, None)]
    )
    assert (
        re.findall(r"LocalTableScan \[domain#\d+, (\w+)", get_final_plan(joined_df))[-1]
        == "result_0"
    )


def test_enrichment_raises_descriptive_error_on_invalid_input(
    spark, observed, tmp_path
):
    (tmp_path / "own.csv").write_text("name\na.nl\n")
    for path, stages, message in [
        ("own.csv", "dns", "lacks"),
        ("none", "dns", "not found"),
        ("none", "x", "stages"),
    ]:
        with pytest.raises(InputError, match=message):
            catalog_build.own_table_enrich(
                spark, observed, tmp_path, tmp_path / path, stages
            )
