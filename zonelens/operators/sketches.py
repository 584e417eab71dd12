"""Approximate aggregations using small, mergeable sketches, where an exact result would shuffle every value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    to_date,
    when,
)

from zonelens.errors import InputError, require_positive
from zonelens.functions.names import tld
from zonelens.functions.text import is_filled, empty_if_null, trim
from zonelens.lineage import checkpoint
from zonelens.operators.catalog import compact_catalog
from zonelens.operators.link_graph import get_outgoing_links

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.2%.
_KLL_SIZE = 2_000
# Table-wide sketches are built in this many groups, so no single task has to merge one sketch per input split.
_SKETCH_GROUPS = 512

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_name_sketches(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the distinct trimmed names per `tld` and `source` ('listed' or 'catalog')."""
    listed_names = lines.select(
        lit("listed").alias("source"), trim("line").alias("name")
    )
    catalog_names = catalog.select(
        lit("catalog").alias("source"), trim("domain").alias("name")
    )
    return (
        listed_names.unionByName(catalog_names)
        .filter(is_filled("name"))
        .groupBy("source", tld("name").alias("tld"))
        .agg(hll_sketch_agg("name", _HLL_PRECISION).alias("sketch"))
    )


def estimate_sites(sketches: DataFrame) -> DataFrame:
    """Estimate distinct names per TLD in each source and their union, using only `build_name_sketches` output."""

    def estimate_distinct(*sources: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("source").isin(*sources), col("sketch")), True)
        )

    return sketches.groupBy("tld").agg(
        estimate_distinct("listed").alias("listed_sites"),
        estimate_distinct("catalog").alias("catalog_sites"),
        estimate_distinct("listed", "catalog").alias("combined_sites"),
    )


def estimate_rolling_urls(links: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct link targets for each day with links and for its trailing window of `days` calendar days."""
    require_positive(days=days)
    daily_sketches = (
        links.filter(is_filled("href"))
        .groupBy(to_date("fetched_at").alias("day"))
        .agg(hll_sketch_agg("href", _HLL_PRECISION).alias("sketch"))
    )
    return (
        daily_sketches.select(
            "*", explode(sequence(lit(0), lit(days - 1))).alias("age")
        )
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "day_urls"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_urls"),
        )
        .filter(col("day_urls").isNotNull())
    )


def estimate_size_quantiles(catalog: DataFrame) -> DataFrame:
    """Count sites with a valid page count per TLD and estimate the page count `QUANTILES`, without interpolation."""
    sketches = (
        compact_catalog(catalog.select("row_no", "domain", "tld", "pages_count"))
        .groupBy(empty_if_null("tld").alias("tld"))
        .agg(
            count("*").alias("sites"),
            kll_sketch_agg_bigint("pages_count", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def find_frequent_hosts(links: DataFrame, share: float = 0.01) -> DataFrame:
    """Find hosts that receive at least `share` of all outgoing links. Hosts below half of `share` are never returned.

    Builds a frequent-items sketch per group of input splits and sums the counts of their top hosts. A sketch with m
    counters has an error below 3.5 / m of its links, and a host outside its top k has at most 1 / k of them plus
    twice that error. m and k are sized to undercount by less than 0.25 * `share`, so the cutoff is 0.75 * `share`.
    """
    if not 0.0001 <= share <= 1:
        raise InputError(f"share must lie between 0.0001 and 1, not {share}")
    top_k = call_function(
        "approx_top_k",
        col("target"),
        lit(math.ceil(8 / share)),
        lit(math.ceil(56 / share)),
    )
    grouped = get_outgoing_links(links).select(
        "target", (spark_partition_id() % _SKETCH_GROUPS).alias("group")
    )
    partial_counts = checkpoint(
        grouped.groupBy("group").agg(top_k.alias("top"), count("*").alias("total"))
    )
    return (
        partial_counts.select(inline("top"))
        .groupBy(col("item").alias("host"))
        .agg(F.sum("count").alias("links"))
        .filter(
            col("links") >= 0.75 * share * partial_counts.agg(F.sum("total")).scalar()
        )
    )
