"""Shared hosting detection based on the addresses in A lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
)

from zonelens.functions import dns
from zonelens.lineage import checkpoint
from zonelens.operators.dns import LOOKUP_ORDER, get_latest_records
from zonelens.operators.domain_list import get_listed_domains
from zonelens.operators.graph.components import connected_components
from zonelens.operators.keyed import broadcast_if_small, join_lookup


def find_shared_addresses(lookups: DataFrame) -> DataFrame:
    """Return addresses that two or more names have resolved to, with how many still do in their latest lookup."""
    order_key = struct(*LOOKUP_ORDER)
    address_lookups = lookups.filter(col("query_type") == "A")
    observations = (
        address_lookups.select(
            "query_name",
            *LOOKUP_ORDER,
            explode(dns.parse_record_values("stdout", "A")).alias("address"),
        )
        .groupBy("address", "query_name")
        .agg(
            F.min("looked_up_at").alias("first_seen"),
            F.max(order_key).alias("last_sighting"),
        )
    )
    latest_lookups = address_lookups.groupBy("query_name").agg(
        F.max(order_key).alias("last_call")
    )
    return (
        join_lookup(observations, latest_lookups, ["query_name"])
        .groupBy("address")
        .agg(
            count("*").alias("names_ever"),
            count_if(col("last_sighting") == col("last_call")).alias("names_now"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_sighting.looked_up_at").alias("last_seen"),
        )
        .filter(col("names_ever") >= 2)
    )


def cluster_domains(lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Group listed domains transitively by shared current addresses, labelling each `cluster` by its lowest domain.

    Connected components are computed over addresses, and only domains with multiple addresses contribute edges.
    A parking address with millions of domains is therefore a single node.
    """
    hosted_domains = checkpoint(
        get_latest_records(lookups, "A")
        .withColumnRenamed("query_name", "domain")
        .filter(array_size("records") > 0)
        .join(get_listed_domains(lines), "domain", "left_semi")
        .withColumn("node", array_min("records"))
    )
    components = connected_components(
        hosted_domains.select(col("node").alias("a"), explode("records").alias("b"))
    )
    component_id = coalesce("component", "node").alias("network")
    members = checkpoint(
        join_lookup(hosted_domains, components, ["node"], "left").select(
            "domain", component_id
        )
    )
    clusters = members.groupBy("network").agg(
        F.min("domain").alias("cluster"), count("*").alias("cluster_size")
    )
    return join_lookup(members, broadcast_if_small(clusters), ["network"]).drop(
        "network"
    )
