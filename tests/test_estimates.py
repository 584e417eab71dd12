"""Tests that compare approximate results with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, expr, format_string, lit, when

from tests import brute_force
from tests.support import get_final_plan, create_df, run_sql, read_table_rows
from zonelens.operators import bloom, sketches
from zonelens.plain_sql import load_statement
from zonelens.plans import estimates
from zonelens.sources.stored import read_stored


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2) if exact_count else 0


def read_distinct_names(data_dir, table, column):
    return {(row[column] or "").strip() for row in read_table_rows(data_dir, table)} - {
        ""
    }


def test_sites_per_tld(spark, data_dir):
    listed_domains = read_distinct_names(data_dir, "domain_lines", "line")
    catalog_domains = read_distinct_names(data_dir, "catalog_rows", "domain")
    exact_counts = [
        Counter(name.rpartition(".")[2] if "." in name else "" for name in names)
        for names in (listed_domains, catalog_domains, listed_domains | catalog_domains)
    ]
    rows = estimates.approx_sites_per_tld(spark, data_dir).collect()
    assert {tld: counts for tld, *counts in rows} == {
        tld: [approx_count(tld_counts[tld]) for tld_counts in exact_counts]
        for tld in exact_counts[2]
    }


def test_rolling_urls(spark, data_dir):
    urls_by_day = defaultdict(set)
    for row in read_table_rows(data_dir, "page_links"):
        if row["href"]:
            urls_by_day[row["fetched_at"].date()].add(row["href"])

    def get_trailing_week_urls(day):
        return set().union(
            *(urls_by_day.get(day - timedelta(days=offset), ()) for offset in range(7))
        )

    rows = estimates.approx_rolling_urls(spark, data_dir).collect()
    assert {day: counts for day, *counts in rows} == {
        day: [approx_count(len(urls)), approx_count(len(get_trailing_week_urls(day)))]
        for day, urls in urls_by_day.items()
    }


def test_page_count_quantiles(spark, data_dir):
    sql = f"SELECT coalesce(tld, ''), list(pages_count) FROM ({load_statement('catalog_compact')}) GROUP BY ALL"
    page_counts = dict(run_sql(data_dir, sql)[1])

    rows = estimates.page_count_quantiles(spark, data_dir).collect()

    assert {row.tld: row.sites for row in rows} == {
        tld: len(counts) for tld, counts in page_counts.items()
    }
    for row in rows:
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in page_counts[row.tld]
            assert (
                sum(count < row[name] for count in page_counts[row.tld])
                <= (quantile + 0.01) * row.sites
            )
            assert (
                sum(count <= row[name] for count in page_counts[row.tld])
                >= (quantile - 0.01) * row.sites
            )


def assert_heavy_hitters(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {
        host for host, link_count in exact_counts.items() if link_count >= 0.01 * total
    } <= set(estimated_counts)
    for host, link_count in estimated_counts.items():
        assert (
            exact_counts[host] >= 0.005 * total >= abs(link_count - exact_counts[host])
        )


def test_frequent_hosts(spark, data_dir):
    exact_counts = Counter(
        target
        for source, target in brute_force.read_site_pairs(data_dir)
        if target not in ("", source)
    )
    assert_heavy_hitters(
        dict(estimates.frequent_link_hosts(spark, data_dir).collect()), exact_counts
    )


def test_frequent_hosts_when_cardinality_exceeds_sketch_capacity(spark):
    host = expr(
        "CASE WHEN id % 100 = 0 THEN 'just.in' WHEN id % 202 = 1 THEN 'just.out' ELSE string(id) END"
    )
    links_df = spark.range(200_000).select(
        lit("a.nl").alias("domain"), concat(lit("http://"), host).alias("href")
    )
    exact_counts = Counter(
        {"just.in": 2000, "just.out": 991, **dict.fromkeys(range(197_009), 1)}
    )
    assert_heavy_hitters(
        dict(sketches.find_frequent_hosts(links_df).collect()), exact_counts
    )


def test_resume_filter_has_no_false_negatives_and_stores_no_domain_names(
    spark, data_dir, tmp_path
):
    listed_domains = read_distinct_names(data_dir, "domain_lines", "line")
    completed_domains = {
        row["domain"]
        for row in read_table_rows(data_dir, "rdap_responses")
        if row["http_status"] == 200
    }

    membership = dict(
        estimates.approx_resume_filter(spark, data_dir, tmp_path).collect()
    )

    assert set(membership) == listed_domains
    assert all(membership[domain] for domain in listed_domains & completed_domains)
    assert sum(
        membership[domain] for domain in listed_domains - completed_domains
    ) <= max(5, 0.01 * len(listed_domains - completed_domains))
    assert {
        dtype
        for _, dtype in read_stored(spark, str(tmp_path / "answered_filter")).dtypes
    } == {"bigint"}


def test_large_bloom_filter_has_low_false_positive_rate(spark):
    keys_df = spark.range(200_000).select(
        "id", format_string("site%d.nl", "id").alias("name")
    )
    bloom_filter = bloom.build_filter(keys_df.filter("id < 100000"), "name")
    matches_df = bloom.probe_filter(keys_df, "name", bloom_filter, "maybe").filter(
        "maybe"
    )
    assert matches_df.filter("id < 100000").count() == 100_000
    assert matches_df.filter("id >= 100000").count() < 100


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(1 << 20, 20), (10_000, 1000), (100, 10_000)]
)
def test_bloom_filter_of_any_size_keeps_matching_and_null_keys_without_shuffle(
    spark, max_bytes, most_others
):
    df = spark.range(-1, 20_000).withColumn(
        "name", when(col("id") >= 0, col("id").cast("string"))
    )
    filtered_df = bloom.BroadcastBloomFilter(
        df.filter("id between 0 and 9999"), "name", max_bytes
    ).thin(df, col("name"))
    ids = sorted(row.id for row in filtered_df.collect())
    assert ids[:10_001] == list(range(-1, 10_000))
    assert len(ids) - 10_001 <= most_others
    assert "hashpartitioning" not in get_final_plan(filtered_df)


def test_empty_bloom_filter_keeps_only_null_keys(spark):
    df = create_df(spark, [("a.nl",), (None,)], "name string")
    assert bloom.BroadcastBloomFilter(df.limit(0), "name").thin(
        df, col("name")
    ).collect() == [(None,)]
