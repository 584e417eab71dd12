"""Test that interrupted, repeated and incremental runs produce the same rows as a single clean run."""

from datetime import datetime

import pytest

from tests.support import (
    append_input_file,
    assert_matches_sql,
    to_multiset,
    read_data_files,
)
from zonelens.errors import InputError
from zonelens.jobs import discover_all_jobs
from zonelens.operators import crawl, registrations
from zonelens.operators import subdomains as discovery
from zonelens.plans import catalog, catalog_build, registry, scheduling, subdomains
from zonelens.sources.stored import StoredTable, read_stored

FIXED_TIMESTAMP = datetime(2025, 3, 1)


class InjectedFailure(Exception):
    pass


def inject_failure(monkeypatch, method_name, table_name, call=1):
    """Patch a `StoredTable` method to fail on invocation number `call` for the given table."""
    original_method = getattr(StoredTable, method_name)
    calls = []

    def failing_method(table, df):
        if table.path.endswith(f"/{table_name}"):
            calls.append(df)
            if len(calls) == call:
                raise InjectedFailure
        original_method(table, df)

    monkeypatch.setattr(StoredTable, method_name, failing_method)


@pytest.fixture
def inputs(spark, tmp_path):
    """Create an input directory with four listed domains and one discovery run for each."""
    domains = list(enumerate(["a.test", "b.nl", "c.test", "d.nl"], 1))
    append_input_file(
        tmp_path / "in",
        "subdomain_runs",
        [(n, FIXED_TIMESTAMP, name, "amass", 0, "host\n" * n) for n, name in domains],
    )
    return append_input_file(tmp_path / "in", "domain_lines", domains)


@pytest.mark.parametrize(
    "job",
    [
        "spider_page_count",
        "browser_page_count",
        "accessibility_results",
        "domain_table_append",
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, job):
    discover_all_jobs()[job](spark, odd_dir, tmp_path)
    assert_matches_sql(discover_all_jobs()[job](spark, odd_dir, tmp_path), job, odd_dir)


@pytest.mark.parametrize(
    ("job", "module", "parser"),
    [
        ("rdap_enrich", registrations, "sort_answers"),
        ("rdap_enrich_short", registrations, "first_records"),
        ("subdomain_count", discovery, "count_by_first_tool"),
        ("spider_page_count", crawl, "spider_counts"),
    ],
)
def test_rerun_on_unchanged_input_skips_parsing(
    spark, odd_dir, tmp_path, monkeypatch, job, module, parser
):
    first_run_rows = to_multiset(discover_all_jobs()[job](spark, odd_dir, tmp_path))
    monkeypatch.delattr(module, parser)
    assert (
        to_multiset(discover_all_jobs()[job](spark, odd_dir, tmp_path))
        == first_run_rows
    )


def test_restart_resumes_after_high_water_mark_without_duplicates(
    spark, inputs, tmp_path, monkeypatch
):
    def run_job():
        processed_df = registry.rdap_mark_resume(spark, inputs, tmp_path, batch_size=1)
        return sorted(
            processed_df.select("domain", "batch_no", "run_no", "request_id").collect()
        )

    append_input_file(inputs, "domain_lines", [(9, "b.nl")])
    append_input_file(
        inputs,
        "rdap_responses",
        [
            (1, FIXED_TIMESTAMP, "b.nl", "r", 200, 1, "{}"),
            (2, FIXED_TIMESTAMP, "d.nl", "r", 200, 1, "{}"),
        ],
    )
    inject_failure(monkeypatch, "replace", "registry_mark", call=2)
    with pytest.raises(InjectedFailure):
        run_job()

    append_input_file(
        inputs, "rdap_responses", [(3, FIXED_TIMESTAMP, "a.test", "r", 200, 1, "{}")]
    )
    assert run_job() == [
        ("a.test", 1, 1, None),
        ("b.nl", 2, 1, 1),
        ("c.test", 3, 2, None),
        ("d.nl", 4, 2, 2),
    ]
    assert read_data_files(spark, tmp_path / "registry_mark") == ["5\n"]

    # Simulate a corrupt high-water mark file.
    max(tmp_path.glob("registry_mark/*/part-*")).write_bytes(b"?")
    assert run_job() == [
        ("a.test", 1, 3, 3),
        ("b.nl", 2, 1, 1),
        ("c.test", 3, 3, None),
        ("d.nl", 4, 2, 2),
    ]


@pytest.mark.parametrize("table", ["subdomain_counts", "subdomain_counts_batches"])
def test_job_resumes_after_failure_in_second_commit(
    spark, inputs, tmp_path, monkeypatch, table
):
    inject_failure(monkeypatch, "append", table, call=2)
    with pytest.raises(InjectedFailure):
        subdomains.subdomain_count(spark, inputs, tmp_path, batch_size=2)
    ledger_df = read_stored(spark, str(tmp_path / "subdomain_counts_batches"))
    assert to_multiset(ledger_df.select("batch_no", "domains", "saved")) == to_multiset(
        [(1, 2, 2)]
    )

    monkeypatch.delattr(discovery, "count_by_first_tool")
    resumed_df = subdomains.subdomain_count(spark, inputs, tmp_path, batch_size=2)

    assert_matches_sql(resumed_df, "subdomain_count", inputs)
    assert to_multiset(
        read_stored(spark, str(tmp_path / "subdomain_counts_batches")).select(
            "batch_no"
        )
    ) == to_multiset([(1,), (2,)])


def test_cleared_output_or_changed_domain_list_invalidates_completed_batches(
    spark, inputs, tmp_path
):
    counts_df = subdomains.subdomain_count(spark, inputs, tmp_path)
    StoredTable(spark, str(tmp_path / "subdomain_counts"), counts_df.schema).clear()
    assert subdomains.subdomain_count(spark, inputs, tmp_path).count() == 4

    append_input_file(inputs, "domain_lines", [(0, "new.nl")])
    append_input_file(
        inputs,
        "subdomain_runs",
        [(9, FIXED_TIMESTAMP, "new.nl", "dnsx", 0, "www.new.nl")],
    )
    assert_matches_sql(
        subdomains.subdomain_count(spark, inputs, tmp_path), "subdomain_count", inputs
    )


def test_stored_counts_are_unchanged_until_reset(spark, inputs, tmp_path):
    first_run_rows = to_multiset(subdomains.subdomain_count(spark, inputs, tmp_path))
    append_input_file(
        inputs,
        "subdomain_runs",
        [(9, FIXED_TIMESTAMP, "a.test", "assetfinder", 0, "host\n" * 9)],
    )
    assert (
        to_multiset(subdomains.subdomain_count(spark, inputs, tmp_path))
        == first_run_rows
    )
    assert_matches_sql(
        subdomains.subdomain_count(spark, inputs, tmp_path, reset=True),
        "subdomain_count",
        inputs,
    )


def test_failed_domains_are_retried_and_malformed_bodies_are_quarantined(
    spark, inputs, tmp_path
):
    responses = [
        ("a.test", 200, '{"ldhName": "saved"}'),
        ("b.nl", 429, None),
        ("c.test", 200, "<html>"),
    ]
    append_input_file(
        inputs,
        "rdap_responses",
        [
            (n, FIXED_TIMESTAMP, r[0], "r", r[1], 1, r[2])
            for n, r in enumerate(responses, 5)
        ],
    )
    assert to_multiset(
        registry.rdap_enrich(spark, inputs, tmp_path).select("domain")
    ) == to_multiset([("a.test",)])

    retry_responses = [
        (n, FIXED_TIMESTAMP, r[0], "r", 200, 1, '{"ldhName": "retried"}')
        for n, r in enumerate(responses)
    ]
    records_df = registry.rdap_enrich(
        spark, append_input_file(inputs, "rdap_responses", retry_responses), tmp_path
    )

    expected = [("a.test", "saved"), ("b.nl", "retried"), ("c.test", "retried")]
    assert to_multiset(records_df.select("domain", "ldh_name")) == to_multiset(expected)
    assert to_multiset(
        read_stored(spark, str(tmp_path / "bad_bodies")).select("request_id", "body")
    ) == to_multiset([(7, "<html>")])


def test_short_records_are_written_in_order_and_appended_to_wide_table(
    spark, inputs, many_partitions, tmp_path
):
    body = '{"nameservers": [{"ldhName": "ns.test"}]}'
    append_input_file(
        inputs, "rdap_responses", [(1, FIXED_TIMESTAMP, "a.test", "r", 200, 1, body)]
    )
    registry.rdap_enrich(spark, inputs, tmp_path)
    append_input_file(
        inputs,
        "rdap_responses",
        [
            (2, FIXED_TIMESTAMP, "d.nl", "r", 200, 1, body),
            (3, FIXED_TIMESTAMP, "b.nl", "r", 200, 1, body),
        ],
    )
    for _ in range(2):
        registry.rdap_enrich_short(spark, inputs, tmp_path, extend_registrations=True)

    file_contents = read_data_files(spark, tmp_path / "short_registrations")
    assert [
        line.split(",")[0] for text in file_contents for line in text.splitlines()[1:]
    ] == ["b.nl", "d.nl", "a.test"]
    wide_df = read_stored(spark, str(tmp_path / "registrations")).select(
        "domain", "registrar_city", "nameservers"
    )
    assert to_multiset(wide_df) == to_multiset(
        [
            ("a.test", "", "ns.test"),
            ("b.nl", None, "ns.test"),
            ("d.nl", None, "ns.test"),
        ]
    )


def test_catalog_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = to_multiset(
        catalog.catalog_upsert(spark, odd_dir, tmp_path).drop("action")
    )
    second_run_df = catalog.catalog_upsert(spark, odd_dir, tmp_path)
    assert to_multiset(second_run_df.drop("action")) == first_run_rows
    assert {row.action for row in second_run_df.collect()} == {"kept", "unchanged"}


def test_pipeline_resumes_after_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    inject_failure(monkeypatch, "replace", "stage_dns")
    with pytest.raises(InjectedFailure):
        catalog_build.domain_catalog_build(spark, tiny_dir, tmp_path)

    catalog_df = catalog_build.domain_catalog_build(spark, tiny_dir, tmp_path)

    assert_matches_sql(catalog_df, "domain_catalog_build", tiny_dir)
    assert {part.name for part in tmp_path.glob("*/*")} == {"000001-base"}
    exported_df = catalog.filtered_export(
        spark, tiny_dir, catalog_path=str(tmp_path / "catalog"), tld="nl"
    )
    assert to_multiset(exported_df.drop("site_count")) == to_multiset(
        spark.table("domain_catalog").filter("tld = 'nl'")
    )


def test_pipeline_fails_on_missing_required_column(spark, tmp_path):
    spark.range(1).toDF("line_no").write.parquet(str(tmp_path / "domain_lines.parquet"))
    with pytest.raises(
        InputError, match="domain_lines lacks the required columns line"
    ):
        catalog_build.domain_catalog_build(spark, str(tmp_path))


def test_high_water_mark_stops_before_first_incomplete_batch_and_is_zero_when_unreadable(
    spark, inputs, tmp_path
):
    append_input_file(inputs, "domain_lines", [(5, "open.nl"), (6, "a.test")])
    assert scheduling.high_water_mark(spark, tmp_path) == 0

    scheduling.batch_ledger(spark, inputs, tmp_path, batch_size=1)
    assert scheduling.high_water_mark(spark, tmp_path) == 4
    assert to_multiset(
        read_stored(spark, str(tmp_path / "finished_batches"))
    ) == to_multiset([(1,), (2,), (3,), (4,), (6,)])

    # Simulate a corrupt high-water mark file.
    next(tmp_path.glob("high_water_mark/*/part-*")).write_bytes(b"\xff4x")
    assert scheduling.high_water_mark(spark, tmp_path) == 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("rdap_mark_resume", "registry_mark"),
        ("rdap_enrich", "registrations_batches"),
        ("subdomain_count", "subdomain_counts_batches"),
    ],
)
def test_commit_size_keeps_doubling_for_small_batches(
    spark, inputs, tmp_path, job, table
):
    append_input_file(
        inputs,
        "domain_lines",
        [(line_no, f"{line_no}.test") for line_no in range(5, 2**10)],
    )
    append_input_file(
        inputs, "rdap_responses", [(1, FIXED_TIMESTAMP, "1000.test", "r", 200, 1, "{}")]
    )
    discover_all_jobs()[job](spark, inputs, tmp_path, batch_size=1)
    assert len(list(tmp_path.glob(f"{table}/*/_SUCCESS"))) == 10


def test_explicit_batches_per_commit_is_respected(spark, inputs, tmp_path):
    append_input_file(
        inputs, "rdap_responses", [(1, FIXED_TIMESTAMP, "b.nl", "r", 200, 1, "{}")]
    )
    registry.rdap_mark_resume(
        spark, inputs, tmp_path, batch_size=1, batches_per_commit=1
    )
    assert [
        int(file.read_text())
        for file in sorted(tmp_path.glob("registry_mark/*/part-*"))
    ] == [1, 2, 3, 4]
