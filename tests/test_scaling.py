"""Test the query plan properties required to scale to large inputs."""

import re
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import (
    NO_COALESCE_CONF,
    append_input_file,
    to_multiset,
    get_final_plan,
    settings,
)
from zonelens.functions import rdap
from zonelens.lineage import checkpoint
from zonelens.operators import catalog, crawl, traffic
from zonelens.operators.keyed import broadcast_if_small, join_lookup, latest_per_key
from zonelens.operators.ordering import KeyedSequences
from zonelens.plans import registry
from zonelens.sources.tables import read_table

# Disable auto-broadcast and lower the skew thresholds so small inputs reproduce large-cluster behaviour.
LARGE_SCALE_CONF = {
    **NO_COALESCE_CONF,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def create_skewed_df(spark):
    ids_df = spark.range(120_000, numPartitions=12)
    return ids_df.selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1001) AS key", "rand(1) AS x"
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("x"))
        .collect()
    )
    return max(size.rows for size in partition_sizes) / sum(
        size.rows for size in partition_sizes
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    skewed_df = create_skewed_df(spark)
    totals_df = skewed_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert max_partition_fraction(skewed_df.join(totals_df, "key")) > 0.5
        assert max_partition_fraction(join_lookup(skewed_df, totals_df, ["key"])) < 0.15


def test_lookup_is_broadcast_only_within_size_limit(spark):
    skewed_df = create_skewed_df(spark)
    totals_df = skewed_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" in get_final_plan(
            join_lookup(
                skewed_df, broadcast_if_small(totals_df, max_bytes=100_000), ["key"]
            )
        )
        assert "Broadcast" not in get_final_plan(
            join_lookup(
                skewed_df, broadcast_if_small(totals_df, max_bytes=10_000), ["key"]
            )
        )


def test_single_tld_export_avoids_partition_skew(spark):
    domains_df = create_skewed_df(spark).selectExpr(
        "string(id) AS domain", "IF(id >= 0, 'nl', '') AS tld", "x"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert max_partition_fraction(catalog.with_site_counts(domains_df)) < 0.15


def test_skewed_key_is_split_in_running_aggregates(spark):
    with settings(spark, LARGE_SCALE_CONF):
        counts_df = (
            KeyedSequences.of(create_skewed_df(spark), ["key"], ["id"])
            .with_count_before("earlier", lit(True))
            .rows()
        )
        assert max_partition_fraction(counts_df.withColumn("x", col("earlier"))) < 0.25


def test_latest_per_key_partially_aggregates_before_shuffle(spark):
    latest_df = latest_per_key(create_skewed_df(spark), ["key"], ["id"])
    latest_df.collect()
    assert re.search(
        r"(?s)Exchange hashpartitioning\(key.*partial_max_by", get_final_plan(latest_df)
    )


def test_crawl_limit_is_applied_before_shuffle(spark, tiny_dir):
    pages_df = crawl.select_pages_to_visit(read_table(spark, tiny_dir, "page_links"))
    pages_df.collect()
    assert re.search(r"WindowGroupLimit .*300, Partial", get_final_plan(pages_df))


def test_burst_detection_aggregates_time_slots_before_window(spark, tiny_dir):
    bursts_df = traffic.find_burst_starts(read_table(spark, tiny_dir, "rdap_responses"))
    bursts_df.collect()
    assert re.search(
        r"(?s)Window \[lag.*HashAggregate\(keys=\[registry#\d+, slot",
        get_final_plan(bursts_df),
    )


def test_parsing_is_not_repeated_for_each_field_or_filter(spark, tiny_dir):
    responses_df = read_table(spark, tiny_dir, "rdap_responses")
    single_parse_plan = get_final_plan(
        responses_df.select(rdap.parse_document("body").alias("document"))
    )
    report_plan = get_final_plan(registry.registration_cohorts(spark, tiny_dir))
    assert report_plan.count("from_json(") == single_parse_plan.count("from_json(")


def test_short_records_are_flattened_before_shuffle_and_joined_without_reshuffle(
    spark, tmp_path, monkeypatch
):
    def make_response(request_id, day, domain, body):
        return request_id, datetime(2025, 3, day), domain, "r", 200, 1, body

    # Synthetic RDAP responses, including one with a truncated body.
    responses = [
        make_response(
            1,
            3,
            "a.test",
            '{"ldhName": "later", "entities": [{"roles": ["registrar"], "vcardArray": [1, 2]}]}',
        ),
        *[make_response(2, 2, "a.test", '{"ldhName": "first"}')] * 2,
        make_response(3, 1, "a.test", '{"ldhName": '),
        make_response(4, 1, "b.nl", None),
        make_response(5, 2, "b.nl", "{}"),
        make_response(6, 1, None, "{}"),
        make_response(7, 1, "", "{}"),
        make_response(8, 1, "unlisted.nl", "{}"),
    ]
    append_input_file(tmp_path, "rdap_responses", responses)
    append_input_file(
        tmp_path,
        "domain_lines",
        enumerate(["a.test", None, "", " b.nl", "a.test", "unanswered.nl"]),
    )
    plans = []

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        plans.append(get_final_plan(df))
        return checkpointed_df

    monkeypatch.setattr(registry, "checkpoint", spy_checkpoint)
    with settings(spark, LARGE_SCALE_CONF):
        records_df = registry.rdap_enrich_short(spark, str(tmp_path))

    assert to_multiset(
        records_df.select("position", "domain", "ldh_name")
    ) == to_multiset([(1, "b.nl", ""), (2, "a.test", "first")])
    [plan] = plans
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange") == 2
    assert not re.search(
        "document|registrar_addr", re.search("partial_min_by.*", plan)[0]
    )
