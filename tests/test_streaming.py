import random
from datetime import datetime, timedelta

import pytest

from tests import odd_tables
from tests.support import append_input_file, assert_matches_sql, to_multiset, create_df
from zonelens.jobs import discover_all_jobs
from zonelens.sources.stored import OutputStore, read_stored
from zonelens.streaming import registry, sites
from zonelens.streaming.runner import UpsertTable

INPUTS = {
    "stream_new_domains": "domain_lines",
    "stream_rdap_ingest": "rdap_responses",
    "stream_rate_limit_switch": "rdap_responses",
    "stream_registry_health": "rdap_responses",
    "stream_throttle_bursts": "rdap_responses",
    "stream_dns_upsert": "dns_lookups",
    "stream_scan_retries": "a11y_attempts",
    "stream_crawl_frontier": "page_links",
}


def delete_last_commits(output_dir):
    """Delete each checkpoint's last commit to simulate a crash after the write and force a micro-batch replay."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", INPUTS)
def test_output_is_independent_of_arrival_order_batch_boundaries_and_replays(
    spark, tmp_path, job
):
    rows = odd_tables.build()[INPUTS[job]]
    random.Random(1).shuffle(rows)
    run_job = discover_all_jobs()[job]
    input_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"

    append_input_file(input_dir, INPUTS[job], rows[0::3])
    append_input_file(input_dir, INPUTS[job], rows[1::3])
    assert_matches_sql(
        run_job(spark, input_dir, output_dir, bytes_per_batch=1), job, input_dir
    )

    delete_last_commits(output_dir)
    append_input_file(input_dir, INPUTS[job], rows[2::3])
    assert_matches_sql(
        run_job(spark, input_dir, output_dir, bytes_per_batch=1), job, input_dir
    )
    assert all(
        (commits_dir / "2").exists()
        for commits_dir in output_dir.glob("checkpoints/*/commits")
    )


def test_domains_are_deduplicated_across_batches(spark, tmp_path):
    for lines in (["a.nl", " a.nl"], ["a.nl", "b.nl"], ["a.nl"]):
        sites.stream_new_domains(
            spark,
            append_input_file(tmp_path / "in", "domain_lines", enumerate(lines)),
            tmp_path / "out",
        )
    assert to_multiset(
        read_stored(spark, str(tmp_path / "out" / "domains"))
    ) == to_multiset([("a.nl", "nl", 0), ("b.nl", "nl", 1)])


def test_late_request_merges_adjacent_bursts_without_rewriting_older_ones(
    spark, tmp_path
):
    def at_minute(minute):
        return datetime(2025, 3, 1) + timedelta(minutes=minute)

    def ingest_and_get_bursts(*minutes):
        input_dir = append_input_file(
            tmp_path / "in",
            "rdap_responses",
            [(n, at_minute(n), "a.nl", "r", 429) for n in minutes],
        )
        return to_multiset(
            registry.stream_throttle_bursts(spark, input_dir, tmp_path / "out").drop(
                "registry"
            )
        )

    assert ingest_and_get_bursts(0, 20, 22, 32) == to_multiset(
        [
            (at_minute(0), at_minute(0), 1, 1),
            (at_minute(20), at_minute(22), 2, 1),
            (at_minute(32), at_minute(32), 1, 1),
        ]
    )
    assert ingest_and_get_bursts(27) == to_multiset(
        [(at_minute(0), at_minute(0), 1, 1), (at_minute(20), at_minute(32), 4, 1)]
    )
    written_df = read_stored(spark, str(tmp_path / "out" / "bursts")).filter(
        "batch_id = 1"
    )
    assert to_multiset(written_df.select("first_at", "superseded")) == to_multiset(
        [(at_minute(20), False), (at_minute(32), True)]
    )


def test_stored_frontier_excludes_visited_urls(spark, tmp_path):
    def ingest_and_get_frontier(*links):
        rows = [
            (
                1,
                datetime(2025, 3, 1),
                "a.nl",
                f"https://a.nl/{source}",
                f"https://a.nl/{target}",
            )
            for source, target in links
        ]
        sites.stream_crawl_frontier(
            spark,
            append_input_file(tmp_path / "in", "page_links", rows),
            tmp_path / "out",
        )
        return sorted(
            row.url[-1]
            for row in read_stored(spark, str(tmp_path / "out" / "frontier")).collect()
        )

    assert ingest_and_get_frontier("ab", "ac") == ["b", "c"]
    assert ingest_and_get_frontier("ba", "bd") == ["c", "d"]


def test_malformed_body_is_quarantined_once(spark, tmp_path):
    for _ in range(2):
        input_dir = append_input_file(
            tmp_path / "in",
            "rdap_responses",
            [(1, datetime(2025, 3, 1), "a.nl", "r", 200, 1, "[]")],
        )
        assert registry.stream_rdap_ingest(spark, input_dir, tmp_path / "out").isEmpty()
    quarantine_df = read_stored(spark, str(tmp_path / "out" / "quarantine"))
    assert to_multiset(quarantine_df.select("request_id", "body")) == to_multiset(
        [(1, "[]")]
    )


def test_compaction_and_replays_preserve_latest_rows(spark, tmp_path):
    schema = "key string, value bigint"
    table = UpsertTable(
        OutputStore(spark, tmp_path), "table", schema, ["key"], compact_every=2
    )
    for batch_id, rows in [
        (0, [("a", 0), ("b", 0)]),
        (1, [("a", 1)]),
        (2, [("b", 2)]),
        (2, [("b", 2)]),
    ]:
        table.upsert(create_df(spark, rows, schema), batch_id)

    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2)])
    assert to_multiset(table.read(before=2)) == to_multiset([("a", 1), ("b", 0)])
    assert read_stored(spark, str(tmp_path / "table")).count() == 3
