"""PageRank (Page, Brin, Motwani and Winograd, 1999).

A node's score is a uniform base score plus the inflow from its incoming edges. Dangling nodes (no outgoing edges)
distribute their score over all nodes. Their total score is the complement of that of the source nodes (those with
outgoing edges), so only edges between source nodes are needed until the last iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
)

from zonelens.errors import require_positive
from zonelens.lineage import checkpoint, write_with_observation
from zonelens.operators.keyed import join_lookup

EDGES_PER_SHARD = 100_000


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return (node, in_degree, score) for every `node` in `nodes` or in the distinct (source, target) `edges`.

    Edges are partitioned once and cached, so each iteration shuffles only scores. To limit skew, the outgoing edges
    of a high-degree node are split into shards, and its score is replicated to each shard.
    """
    require_positive(iterations=iterations)
    degrees = checkpoint(_compute_degrees(nodes, edges))
    is_source = col("out_degree") > 0
    node_count, source_count, edge_count = degrees.agg(
        count("*"), count_if(is_source), F.sum("out_degree")
    ).first()
    if not node_count:
        return degrees.select("node", "in_degree", lit(0.0).alias("score"))

    def compute_base_score(previous_base: float, source_inflow: float | None) -> float:
        return (
            1 - damping * (source_count * previous_base + (source_inflow or 0.0))
        ) / node_count

    sharded_edges = checkpoint(
        _shard_edges(edges, degrees.filter(is_source), edges_per_shard)
    )
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(edge_count // edges_per_shard + 1, max_partitions)
    non_dangling_edges = sharded_edges.filter(
        col("target_shards").isNotNull()
    ).repartition(num_partitions, "source", "shard")
    non_dangling_edges = non_dangling_edges.sortWithinPartitions(
        "source", "shard"
    ).persist()

    inflows = sharded_edges.select(
        "target", "target_shards", lit(0.0).alias("inflow")
    ).limit(0)
    base_score, total_inflow = 1 / node_count, 0.0
    try:
        for _ in range(iterations - 1):
            next_inflows, base_score = _propagate_scores(
                non_dangling_edges, inflows, base_score, damping
            ), compute_base_score(base_score, total_inflow)
            inflows, total_inflow = write_with_observation(
                checkpoint, next_inflows, F.sum("inflow")
            )
    finally:
        non_dangling_edges.unpersist()

    final_inflows = _propagate_scores(
        sharded_edges, inflows, base_score, damping
    ).withColumnRenamed("target", "node")
    score = coalesce("inflow", lit(0.0)) + compute_base_score(base_score, total_inflow)
    return degrees.join(final_inflows, "node", "left").select(
        "node", "in_degree", score.alias("score")
    )


def _compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot([], ["source", "target"], "side", "node").unionByName(
        nodes, allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        count_if(col("side") == "source").alias("out_degree"),
        count_if(col("side") == "target").alias("in_degree"),
    )


def _shard_edges(
    edges: DataFrame, source_degrees: DataFrame, edges_per_shard: int
) -> DataFrame:
    """Add each edge's source `out_degree`, its `shard` within that source, and the number of `target_shards`."""
    num_shards = ceil(col("out_degree") / edges_per_shard).cast("int")
    sources = source_degrees.select(col("node").alias("source"), "out_degree")
    targets = source_degrees.select(
        col("node").alias("target"), num_shards.alias("target_shards")
    )
    joined = join_lookup(
        join_lookup(edges, sources, ["source"]), targets, ["target"], "left"
    )
    return joined.withColumn("shard", pmod(F.hash("target"), num_shards))


def _propagate_scores(
    sharded_edges: DataFrame, inflows: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Compute the next iteration's inflows over `sharded_edges` from the source nodes' current `inflows`."""
    shard = explode(sequence(lit(0), col("target_shards") - 1))
    shard_inflows = inflows.select(
        col("target").alias("source"), shard.alias("shard"), "inflow"
    )
    contribution = (
        (coalesce("inflow", lit(0.0)) + base_score) * damping / col("out_degree")
    )
    joined = sharded_edges.join(
        shard_inflows.hint("merge"), ["source", "shard"], "left"
    )
    return joined.groupBy("target", "target_shards").agg(
        F.sum(contribution).alias("inflow")
    )
