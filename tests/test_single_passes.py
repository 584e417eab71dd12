"""Test that catalog build stages scan their input tables once, regardless of the data."""

from datetime import datetime

import pytest

from tests.support import to_multiset, get_final_plan, create_df
from zonelens.operators import catalog, dns
from zonelens.operators.bloom import BroadcastBloomFilter
from zonelens.plans.catalog_build import STAGES
from zonelens.sources.tables import SCHEMAS

FIXED_TIMESTAMP = datetime(2025, 3, 1)


def create_df_with_read_counter(spark, table_name, rows):
    """Return a DataFrame with the table's schema and an accumulator that counts the rows read from it."""
    read_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return (
        create_df(spark, rows, SCHEMAS[table_name]).mapInArrow(
            count_rows, SCHEMAS[table_name]
        ),
        read_counter,
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (
            ["a.nl", " a.nl", None, " ", "b.test"],
            [("a.nl", 3, "nl"), ("b.test", 3, "test")],
        ),
        ([None, ""], []),
        ([], []),
    ],
)
def test_links_stage_scans_domain_list_once(spark, texts, expected):
    lines_df, read_counter = create_df_with_read_counter(
        spark, "domain_lines", enumerate(texts)
    )
    links_df = STAGES["links"].compute(
        lines_df, create_df(spark, [], SCHEMAS["registry_bootstrap"])
    )
    assert to_multiset(links_df.select("domain", "count", "tld")) == to_multiset(
        expected
    )
    assert read_counter.value == len(texts)


@pytest.mark.parametrize(
    ("saved", "fresh", "expected"),
    [
        (
            [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (9, "gone")],
            [("a", "y"), ("b", "y")],
            [(10, "b", "y")],
        ),
        (
            [(None, "a", "x"), (7, None, "x")],
            [("a", None), (None, "x")],
            [(8, None, "x"), (9, "a", None)],
        ),
        ([(7, None)], [("a", "x")], [(8, "a", "x")]),
        ([], [("a", "x")], [(1, "a", "x")]),
        ([(1, "a", "x")], [], []),
        ([], [], []),
    ],
)
def test_changed_rows_are_detected_and_numbered_in_one_pass(
    spark, saved, fresh, expected
):
    existing_df, existing_reads = create_df_with_read_counter(
        spark, "catalog_rows", saved
    )
    incoming_df, incoming_reads = create_df_with_read_counter(
        spark, "catalog_rows", [(None, *row) for row in fresh]
    )
    changed_df = catalog.get_changed_rows(existing_df, incoming_df.drop("row_no"))
    assert to_multiset(changed_df.select("row_no", "domain", "tld")) == to_multiset(
        expected
    )
    assert (existing_reads.value, incoming_reads.value) == (len(saved), len(fresh))


def test_bloom_filter_with_known_key_count_is_built_in_one_pass(spark):
    lines_df, read_counter = create_df_with_read_counter(
        spark, "domain_lines", [(1, "a.nl"), (2, "b.nl")]
    )
    BroadcastBloomFilter(lines_df, "line", keys=2)
    assert read_counter.value == 2


def test_dmarc_records_are_aggregated_with_other_dns_columns(spark):
    # Synthetic resolver output.
    policy = 'name\ttext = "v=DMARC1"'
    lookups = [
        (1, FIXED_TIMESTAMP, "a.nl", "MX", None),
        *[(2, FIXED_TIMESTAMP, "_dmarc.a.nl", "TXT", policy)] * 2,
        (3, FIXED_TIMESTAMP, "b.nl", "TXT", ""),
        (4, FIXED_TIMESTAMP, "_dmarc.b.nl", "TXT", None),
        (5, FIXED_TIMESTAMP, "_dmarc.unasked.nl", "TXT", policy),
        (6, FIXED_TIMESTAMP, None, "TXT", policy),
        (7, FIXED_TIMESTAMP, "untyped.nl", None, policy),
    ]
    records_df = dns.wide_records(create_df(spark, lookups, SCHEMAS["dns_lookups"]))
    actual = [
        (row.domain, row.nslookuptxt, row.nslookuptxt_dmarc, row.failed_lookups)
        for row in records_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [
            ("a.nl", None, "v=DMARC1", 1),
            ("_dmarc.a.nl", "v=DMARC1", None, 0),
            ("b.nl", "", None, 0),
            ("_dmarc.b.nl", None, None, 1),
            ("_dmarc.unasked.nl", "v=DMARC1", None, 0),
            (None, "v=DMARC1", None, 0),
        ]
    )
    assert get_final_plan(records_df.select("*")).count("Scan ExistingRDD") == 3
