"""Tests for job parameters, side outputs and the CLI."""

import re
from datetime import datetime

import pytest

from tests.support import append_input_file, to_multiset, run_sql, read_table_rows
from zonelens import cli
from zonelens.jobs import discover_all_jobs
from zonelens.plain_sql import load_statement
from zonelens.plans import catalog, crawl, domains, scheduling
from zonelens.sources.formats import CSV
from zonelens.sources.stored import read_stored

FIXED_TIMESTAMP = datetime(2025, 3, 1)


@pytest.mark.parametrize(
    "job", ["rdap_work_queue", "dns_work_queue", "subdomain_work_queue", "scan_targets"]
)
def test_queues_with_many_small_batches(spark, odd_dir, many_partitions, job):
    _, expected = run_sql(odd_dir, re.sub(r"// 50+\b", "// 3", load_statement(job)))
    assert to_multiset(
        discover_all_jobs()[job](spark, odd_dir, batch_size=3)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("nl_gate", "nl_first", "expected"),
    [
        (True, True, "b.nl a.test"),
        (True, False, "a.test b.nl"),
        (False, True, "b.nl a.test c.test"),
    ],
)
def test_nl_priority_filter_and_ordering_can_be_disabled(
    spark, tmp_path, nl_gate, nl_first, expected
):
    append_input_file(tmp_path, "domain_lines", enumerate(["a.test", "b.nl", "c.test"]))
    append_input_file(
        tmp_path,
        "registry_bootstrap",
        [
            (
                1,
                FIXED_TIMESTAMP,
                '{"services": [[["nl", "test"], ["https://r.example"]]]}',
            )
        ],
    )
    queue_df = scheduling.rdap_work_queue(
        spark, append_input_file(tmp_path, "rdap_responses", []), 2, nl_gate, nl_first
    )
    assert [
        row.domain for row in queue_df.orderBy("batch_no", "position").collect()
    ] == expected.split()


def test_rate_limits_can_be_counted_per_registry(spark, tmp_path):
    requests = [
        (1, FIXED_TIMESTAMP, "a.nl", "one", 429),
        (2, FIXED_TIMESTAMP, "a.nl", "two", 429),
        (3, FIXED_TIMESTAMP, "a.nl", "one", None),
    ]
    flagged_df = scheduling.rate_limit_switch(
        spark,
        append_input_file(tmp_path, "rdap_responses", requests),
        1,
        per_registry=True,
    )
    assert to_multiset(flagged_df) == to_multiset(
        [(1, 0, False), (2, 0, False), (3, 1, True)]
    )


def test_export_writes_matching_rows_to_timestamped_path(spark, odd_dir, tmp_path):
    sql = "SELECT *, count(DISTINCT domain) OVER (PARTITION BY tld) FROM catalog_rows WHERE registrar_country = 'NL'"

    exported_df = catalog.filtered_export(
        spark, odd_dir, tmp_path, tld="", registrar_country="NL"
    )

    [export_path] = tmp_path.iterdir()
    assert re.fullmatch(r"export_\d{8}_\d{6}_\w+", export_path.name)
    assert (
        to_multiset(exported_df)
        == to_multiset(CSV.read(spark, [str(export_path)], exported_df.schema))
        == to_multiset(run_sql(odd_dir, sql)[1])
    )


def test_filters_can_ignore_case(spark, odd_dir):
    exported_df = catalog.filtered_export(
        spark, odd_dir, registrar_country="Nl", ignore_case=True
    )
    assert {row.registrar_country for row in exported_df.collect()} == {"NL", "nl"}


def test_export_prevents_sql_injection_and_skips_write_when_empty(
    spark, odd_dir, tmp_path, caplog
):
    assert catalog.filtered_export(
        spark, odd_dir, tmp_path, registrar_name="%' OR '1' = '1"
    ).isEmpty()
    assert "No rows match" in caplog.text
    assert not list(tmp_path.iterdir())


def test_valid_and_invalid_lines_reconcile_with_input(spark, odd_dir, tmp_path):
    invalid_df = domains.domain_name_audit(spark, odd_dir, tmp_path).select("line_no")
    valid_df = read_stored(spark, str(tmp_path / "sound_lines")).select("line_no")
    assert to_multiset(invalid_df.union(valid_df)) == to_multiset(
        (row["line_no"],) for row in read_table_rows(odd_dir, "domain_lines")
    )


def test_sorted_view_replaces_existing_view(spark, odd_dir, tmp_path):
    domains.sorted_domain_view(spark, odd_dir)
    domains.sorted_domain_view(
        spark,
        append_input_file(tmp_path, "domain_lines", enumerate(["a.test", "b.nl"])),
    )
    assert [row.domain for row in spark.table("sorted_domains").collect()] == [
        "b.nl",
        "a.test",
    ]


def test_stored_sites_are_traversed_from_each_homepage_url_variant(spark, tmp_path):
    pages = [
        ("a.nl", "https://a.nl/", "no anchors"),
        ("b.nl", "https://b.nl", "<a href=/x>"),
        ("c.nl", "http://c.nl/", "<a href=x>"),
        ("d.nl", "https://d.nl/inner", None),
    ]
    append_input_file(
        tmp_path,
        "page_snapshots",
        [(i, FIXED_TIMESTAMP, *page) for i, page in enumerate(pages)],
    )
    input_dir = append_input_file(
        tmp_path,
        "site_mirrors",
        [(2, FIXED_TIMESTAMP, "c.nl", "http://c.nl/x", "<a href=y>")],
    )
    assert sorted(
        crawl.stored_site_reach(spark, input_dir).drop("domain").collect()
    ) == [
        ("http://c.nl/", 0),
        ("http://c.nl/x", 1),
        ("http://c.nl/y", 2),
        ("https://a.nl/", 0),
        ("https://b.nl", 0),
        ("https://b.nl/x", 1),
        ("https://d.nl/", 0),
    ]
    reachable_df = crawl.stored_site_reach(spark, input_dir, start_url="http://c.nl/x")
    assert sorted(reachable_df.collect()) == [
        ("c.nl", "http://c.nl/x", 0),
        ("c.nl", "http://c.nl/y", 1),
    ]


def test_cli_runs_job_with_options(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["scan_targets", str(tmp_path)]) == 2
    assert "Input not found" in capsys.readouterr().err

    input_dir = append_input_file(
        tmp_path, "domain_lines", enumerate(["a.test", "b.nl"])
    )
    assert (
        cli.main(
            [
                "scan_targets",
                input_dir,
                "--batch-size",
                "1",
                "--save",
                str(tmp_path / "targets"),
            ]
        )
        == 0
    )
    assert "https://b.nl" in capsys.readouterr().out
    assert to_multiset(
        read_stored(spark, str(tmp_path / "targets")).select("batch_no")
    ) == to_multiset([(1,), (2,)])


def test_cli_parses_boolean_flags_and_enforces_required_options():
    parser = cli.build_parser()
    assert (
        parser.parse_args(
            ["subdomain_count", "in", "--out-dir", "out", "--reset"]
        ).reset
        is True
    )
    assert parser.parse_args(["rdap_work_queue", "in", "--no-nl-gate"]).nl_gate is False
    with pytest.raises(SystemExit):
        parser.parse_args(["subdomain_count", "in"])
