"""Tests for raw file ingestion and the output files written by the intake jobs."""

import csv
import io
import os
import random
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import (
    append_input_file,
    to_multiset,
    create_df,
    settings,
    read_data_files,
    read_table_rows,
    build_zip,
)
from zonelens.errors import InputError
from zonelens.operators import archives
from zonelens.plans import crawl, intake
from zonelens.sources.stored import read_stored, require_parts


def file_name(row_id, suffix):
    return f"{row_id + 100:06d} a+b{suffix}"


def test_merges_archives_and_quarantines_unreadable_files(spark, data_dir, tmp_path):
    input_dir = tmp_path / "downloads"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    unreadable_files = set()
    for row in read_table_rows(data_dir, "list_archives"):
        name = file_name(row["archive_id"], row["file_name"][-4:])
        (input_dir / name).write_bytes(row["content"])
        if (
            name.endswith(".zip")
            and brute_force.read_archive_lines(row["content"]) is None
        ):
            unreadable_files.add(name)
    expected = [
        (file_name(row[0], ".zip"), *row[1:])
        for row in brute_force.archive_unpack_merge(data_dir)
    ]

    lines_df = intake.archive_unpack_merge(spark, str(input_dir), out_dir)

    assert to_multiset(lines_df) == to_multiset(expected)
    assert "".join(read_data_files(spark, out_dir / "merged_list")) == "".join(
        f"{row[-1]}\n" for row in sorted(expected)
    )
    quarantined = dict(
        read_stored(spark, str(out_dir / "unreadable_archives")).collect()
    )
    assert (
        unreadable_files
        and set(quarantined) == unreadable_files
        and all(quarantined.values())
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_zip_member_is_split_across_partitions_without_changing_lines(spark):
    content = build_zip(
        ("list.txt", "".join(f"é{number}.nl\r\n\n" for number in range(2000)).encode())
    )
    files_df = create_df(
        spark, [("a.zip", content)], "file_name string, content binary"
    )
    lines_df, _ = archives.unpack_archives(files_df, block_characters=99)
    assert to_multiset(lines_df.drop("file_name")) == to_multiset(
        brute_force.read_archive_lines(content)
    )
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_archives_are_read_regardless_of_size_or_name(spark, tmp_path):
    input_dir = tmp_path / "downloads"
    input_dir.mkdir()
    (input_dir / "_nl.zip").write_bytes(build_zip(("list", b"underscore.nl")))
    (input_dir / ".dot.zip").write_bytes(build_zip(("list", b"dot.nl")))
    # Sparse files larger than 2 GiB. The corruption is synthetic.
    for name, trailing_bytes in {
        "large.zip": build_zip(("list", b"large.nl")),
        "damaged.zip": b"no archive",
    }.items():
        with open(input_dir / name, "wb") as file:
            file.seek(2**31)
            file.write(trailing_bytes)

    lines_df = intake.archive_unpack_merge(spark, str(input_dir), tmp_path)

    assert to_multiset(lines_df.select("line")) == to_multiset(
        [("underscore.nl",), ("dot.nl",), ("large.nl",)]
    )
    assert to_multiset(
        read_stored(spark, str(tmp_path / "unreadable_archives")).select("file_name")
    ) == to_multiset([("damaged.zip",)])


def test_corruption_in_one_split_rejects_entire_archive(spark, tmp_path):
    content = build_zip(
        *((f"{number}.txt", b"%d.nl" % number) for number in range(20)), compression=0
    )
    (tmp_path / "sound.zip").write_bytes(content)
    # Synthetic corruption.
    (tmp_path / "flipped.zip").write_bytes(content.replace(b"17.nl", b"71.nl"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        lines_df = intake.archive_unpack_merge(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        ("sound.zip", number + 1, f"{number}.txt", 1, f"{number}.nl")
        for number in range(20)
    )


@pytest.mark.parametrize("partitions", [4, 7])
def test_merged_list_is_numbered_in_input_order(
    spark, many_partitions, tmp_path, partitions
):
    lines = [f"{number}.nl" for number in range(600)]
    members = [
        (str(-start), "\n".join(lines[start : start + 10]).encode())
        for start in range(0, 600, 10)
    ]
    (tmp_path / "a.zip").write_bytes(build_zip(*members[:45]))
    (tmp_path / "b.zip").write_bytes(build_zip(*members[45:]))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.files.maxPartitionBytes": 500,
        },
    ):
        intake.archive_unpack_merge(spark, str(tmp_path), tmp_path / "out")
        assert to_multiset(
            intake.list_import(spark, str(tmp_path / "out" / "merged_list"))
        ) == to_multiset(enumerate(lines, 1))


def test_intake_writes_list_for_downstream_jobs_and_returns_link_per_domain(
    spark, many_partitions, tmp_path
):
    services = '{"services": [[["nl"], ["https://r.example/"]], [["nl"], ["https://later.example"]]]}'
    append_input_file(
        tmp_path, "registry_bootstrap", [(1, datetime(2025, 3, 1), services)]
    )
    (tmp_path / "1.zip").write_bytes(build_zip(("z", b"b.test\n\n"), ("a", b" a.nl ")))
    (tmp_path / "2.zip").write_bytes(build_zip(("z", b"a.nl\rc.nl")))

    links_df = intake.archive_list_intake(spark, str(tmp_path), tmp_path)

    assert sorted(links_df.collect()) == [
        (
            "a.nl",
            3,
            "1.zip",
            2,
            4,
            "nl",
            "https://r.example/",
            "https://r.example/domain/a.nl",
        ),
        ("b.test", 1, "1.zip", 1, 4, "test", None, ""),
        (
            "c.nl",
            5,
            "2.zip",
            1,
            4,
            "nl",
            "https://r.example/",
            "https://r.example/domain/c.nl",
        ),
    ]
    assert (
        "".join(read_data_files(spark, tmp_path / "merged_list"))
        == "b.test\n\n a.nl \na.nl\nc.nl\n"
    )
    assert intake.list_diff(spark, str(tmp_path), archive_dir=str(tmp_path)).isEmpty()


def test_csv_files_load_by_column_name_even_when_split(spark, data_dir, tmp_path):
    input_dir = tmp_path / "links"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    contents = {
        row["file_id"]: row["content"].encode()
        for row in read_table_rows(data_dir, "csv_files")
    }
    for file_id, content in contents.items():
        (input_dir / file_name(file_id, ".csv")).write_bytes(content)
    expected_rejects = []
    for file_id, columns, header_status, records in brute_force.csv_files(data_dir):
        reasons = (
            ["field_count" for record in records if len(record) != len(columns)]
            if header_status == "ok"
            else [header_status]
        )
        expected_rejects += [(file_name(file_id, ".csv"), reason) for reason in reasons]

    split_bytes = max(map(len, contents.values())) // 4
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        loaded_df = intake.raw_table_load(
            spark, str(input_dir), out_dir, view="links_view"
        )

    assert to_multiset(loaded_df) == to_multiset(
        (*row[:-1], file_name(row[-1], ".csv"))
        for row in brute_force.raw_table_load(data_dir)
    )
    assert to_multiset(
        read_stored(spark, str(out_dir / "rejected_links")).select(
            "file_name", "reason"
        )
    ) == to_multiset(expected_rejects)
    view_domains = [row.domain for row in spark.table("links_view").collect()]
    assert view_domains == sorted(
        view_domains, key=lambda domain: (not domain.endswith(".nl"), domain)
    )


def test_stray_quote_rejects_only_the_malformed_record(spark, tmp_path):
    # Synthetic malformed record.
    (tmp_path / "a.csv").write_text(
        'domain,tld\nstr"ay.nl,nl\nkept.nl,"two\nlines"\nlast.nl,nl'
    )
    loaded_df = intake.raw_table_load(spark, str(tmp_path))
    assert to_multiset(loaded_df.select("domain", "tld")) == to_multiset(
        [("kept.nl", "two\nlines"), ("last.nl", "nl")]
    )


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_trailing_or_unclosed_quote_rejects_one_record_even_across_splits(
    spark, tmp_path, split_bytes
):
    # Synthetic malformed records.
    malformed_lines = ['trailing.nl,nl"', 'unclosed.nl,"nl', '"unclosed.test,test']
    valid_batches = [
        [(f"{part}-{number}.nl", "nl") for number in range(100)] for part in range(3)
    ]
    parts = (
        f"{malformed_line}\n" + "".join(f"{domain},nl\n" for domain, _ in rows)
        for malformed_line, rows in zip(malformed_lines, valid_batches)
    )
    (tmp_path / "_b.csv").write_text(
        "domain,tld\n" + "".join(parts) + 'kept.nl,"two\nlines"\nlast.nl,"open'
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        loaded_df = intake.raw_table_load(spark, str(tmp_path), tmp_path / "out")
    assert to_multiset(loaded_df.select("domain", "tld")) == to_multiset(
        [*sum(valid_batches, []), ("kept.nl", "two\nlines")]
    )
    rejected_rows = read_stored(
        spark, str(tmp_path / "out" / "rejected_links")
    ).collect()
    assert sorted(row.record for row in rejected_rows) == sorted(
        [*malformed_lines, 'last.nl,"open']
    )


@pytest.mark.parametrize("split_bytes", [7, 150])
def test_embedded_quotes_and_newlines_are_preserved_across_splits(
    spark, tmp_path, split_bytes
):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        (str(n), *("".join(rng.choices('"\n\n,é\r', k=8)) for _ in range(2)))
        for n in range(300)
    ]
    csv.writer(buffer).writerows(
        [[], [], [], [], ("rdap", "tld", "domain"), *(row[::-1] for row in rows)]
    )
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert to_multiset(
            intake.raw_table_load(spark, str(tmp_path)).select("domain", "tld", "rdap")
        ) == to_multiset(rows)


def test_audit_and_loader_handle_byte_order_mark_consistently(spark, tmp_path):
    content = "\ufeffdomain\na.nl\n"
    (tmp_path / "a.csv").write_bytes(content.encode())
    assert intake.raw_table_load(spark, str(tmp_path), tmp_path).isEmpty()
    audit_df = intake.csv_header_audit(
        spark, append_input_file(tmp_path, "csv_files", [(1, "a.csv", content)])
    )
    assert (
        audit_df.first().verdict
        == read_stored(spark, str(tmp_path / "rejected_links")).first().reason
        == "no_key"
    )


def test_all_named_columns_are_loaded_and_published_for_other_sessions(spark, tmp_path):
    (tmp_path / ".a.csv").write_text("Own.Note,domain,,File Name\nx,b.test,lost,f\n")
    (tmp_path / "b.csv").write_text("domain,a`b,own.note\nz.nl,y,\nb.test,late,late\n")
    (tmp_path / "c.csv").write_text("unused,domain\n")
    (tmp_path / "d.csv").write_text("refused\nx\n")

    intake.csv_open_schema_load(
        spark, str(tmp_path), tmp_path / "out put", table="own_links", view="own_view"
    )

    view_df = spark.newSession().table("own_view")
    assert view_df.columns == ["own.note", "domain", "file_name", "a`b", "unused"]
    assert view_df.collect() == [
        (None, "z.nl", None, "y", None),
        ("x", "b.test", "f", None, None),
    ]


def test_managed_table_is_never_overwritten(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(InputError, match="managed table"):
        intake.raw_table_load(spark, str(tmp_path), table="precious")
    assert spark.table("precious").count() == 3


def test_malformed_service_entries_are_skipped(spark, tmp_path):
    malformed_services = '[["be"],[{"a":1}]], [[["nl"]],["https://u"]], [[1],["https://u"]], "[[\\"de\\"],[\\"u\\"]]", 7, null'
    body = f'{{"services": [{malformed_services}, [["fr"], []], [["ok"], ["https://u", "https://v"]]]}}'
    input_dir = append_input_file(
        tmp_path, "registry_bootstrap", [(1, datetime(2025, 3, 1), body)]
    )
    assert to_multiset(intake.registry_map_build(spark, input_dir)) == to_multiset(
        [(1, "ok", "https://u")]
    )


def test_reload_overwrites_table(spark, tmp_path):
    input_dir = tmp_path / "links"
    input_dir.mkdir()
    for domain in ("old.nl", "new.nl"):
        (input_dir / "a.csv").write_text(f"domain\n{domain}\n")
        loaded_df = intake.raw_table_load(spark, str(input_dir), tmp_path / "out")
    assert to_multiset(loaded_df) == to_multiset(
        [("new.nl", None, None, None, None, "a.csv")]
    )


def test_download_list_is_written_in_order(spark, odd_dir, many_partitions, tmp_path):
    links = (
        intake.download_link_select(spark, odd_dir, tmp_path)
        .orderBy("position")
        .collect()
    )
    assert "".join(read_data_files(spark, tmp_path / "downloads")) == "".join(
        f"{row.link}\n" for row in links
    )


def test_registry_map_is_written_and_invalid_documents_are_reported(
    spark, odd_dir, tmp_path
):
    intake.registry_map_build(spark, odd_dir, tmp_path)
    [text] = read_data_files(spark, tmp_path / "registry_map")
    assert text.splitlines()[:3] == [
        "tld,rdap",
        "nl,https://one.example//",
        "twice,https://one.example//",
    ]
    assert {
        row.fetch_id
        for row in read_stored(
            spark, str(tmp_path / "unreadable_directories")
        ).collect()
    } == {3, 4, 5}


def test_registry_map_uses_latest_readable_bootstrap_file(spark, tmp_path):
    input_dir = tmp_path / "fetched"
    input_dir.mkdir()
    for name, mtime in {"new": 7200, "old": 3600}.items():
        (input_dir / f"{name}.json").write_text(
            f'{{"services":\n[[["nl"],\n["https://{name}.example"]]]}}'
        )
        os.utime(input_dir / f"{name}.json", (mtime, mtime))
    (input_dir / "unfinished.json").write_text("")

    fetches_df = intake.directory_import(spark, str(input_dir), tmp_path)

    assert fetches_df.filter("fetch_id = 1").first().fetched_at == datetime(
        1970, 1, 1, 2
    )
    assert to_multiset(intake.registry_map_build(spark, str(tmp_path))) == to_multiset(
        [(1, "nl", "https://new.example")]
    )


def test_discovered_hosts_can_be_read_by_the_lookup_job(spark, tiny_dir, tmp_path):
    hosts_df = crawl.unlisted_host_discovery(spark, tiny_dir, tmp_path)
    [host_list_path] = require_parts(spark, str(tmp_path / "unlisted_hosts"))
    intake.list_import(spark, host_list_path, tmp_path / "data")
    lookup_df = intake.list_tld_counts(spark, str(tmp_path / "data"))
    assert to_multiset(lookup_df.select("domain")) == to_multiset(
        hosts_df.select("host")
    )


def test_list_import_preserves_file_and_line_order(spark, many_partitions, tmp_path):
    lines = [f"{number}.nl" for number in range(300)]
    (tmp_path / "b.txt").write_text("\r\n".join(lines[200:]))
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        assert to_multiset(intake.list_import(spark, str(tmp_path))) == to_multiset(
            enumerate(lines, 1)
        )
