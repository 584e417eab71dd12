"""Resolve pointer chains to their terminal nodes by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, struct

from zonelens.lineage import checkpoint, materialize, write_with_observation
from zonelens.operators.keyed import join_lookup


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Follow `next` from each unique `node` and return its terminal node (`end`) and the number of `hops` to it.

    Both are null for a node on a cycle or leading into one. Each iteration doubles the distance covered, so a chain
    of length n takes about log2(n) iterations, and only unresolved nodes are rewritten. A chain contains subchains
    of every shorter length, so once an iteration resolves no node, the remaining chains never terminate.
    """
    initial_cols = {"hops": lit(1).cast("bigint"), "ended": lit(False)}
    pending = checkpoint(pointers.select("node", "next").withColumns(initial_cols))
    resolved, should_continue = pending.limit(0), True
    while should_continue:
        is_partially_resolved = bool_or("ended") & ~bool_and("ended")
        updated, should_continue = write_with_observation(
            materialize,
            _jump_pointers(pending, pending.unionByName(resolved)),
            is_partially_resolved,
        )
        resolved = resolved.unionByName(updated.filter("ended"))
        pending = updated.filter("not ended")
    terminals = resolved.select(
        "node", col("next").alias("end"), col("hops").cast("int")
    )
    return terminals.unionByName(pending.select("node"), allowMissingColumns=True)


def _jump_pointers(pending: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each pending node to its successor's `next`, setting `ended` once that is known to be terminal."""
    successors = all_nodes.select(
        col("node").alias("next"), struct("next", "hops", "ended").alias("ahead")
    )
    return join_lookup(pending, successors, ["next"], "left").select(
        "node",
        coalesce("ahead.next", "next").alias("next"),
        (col("hops") + coalesce("ahead.hops", lit(0))).alias("hops"),
        coalesce("ahead.ended", lit(True)).alias("ended"),
    )
