"""Connected components by iterative graph contraction.

Each task runs union-find on its partition's edges, one bounded chunk at a time. A node assigned different roots in
different chunks connects those roots, and these edges form the next, smaller graph. Roots are chosen by a hash that
is reseeded every iteration, so that long paths also shrink geometrically (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). A node's edges never need to be colocated in one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    collect_set,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)

from zonelens.lineage import checkpoint, write_with_observation
from zonelens.operators.keyed import join_lookup
from zonelens.session import pickle_by_value

CHUNK_EDGES = 1_000_000

_TASKS_PER_CHUNK = 10


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (a, b) with a representative node as its `component`."""
    levels = []
    for seed in count():
        edges, edge_count = write_with_observation(
            checkpoint, edges.filter(F.col("a") != F.col("b")).distinct(), F.count("*")
        )
        # Sparse partitions barely contract, so reduce the partition count as the graph shrinks.
        num_partitions = edge_count * _TASKS_PER_CHUNK // chunk_size + 1
        roots = checkpoint(
            _find_roots_per_node(edges.coalesce(num_partitions), seed, chunk_size)
        )
        levels.append(roots.select("node", "component"))
        multi_root_nodes = roots.filter(array_size("roots") > 1)
        if multi_root_nodes.isEmpty():
            break
        edges = multi_root_nodes.select(
            F.col("component").alias("a"), explode("roots").alias("b")
        )

    components = levels.pop()
    for level in reversed(levels):
        component_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged")
        )
        components = join_lookup(level, component_mapping, ["component"], "left")
        components = checkpoint(
            components.select(
                "node", coalesce("merged", "component").alias("component")
            )
        )
    return components


def _find_roots_per_node(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return each node's `roots`, at most one per chunk, and the lowest-ranked root as its `component`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_roots_in_chunk, _iter_chunks(batches, chunk_size))

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a", "b", *(xxhash64(lit(seed), col).alias(f"{col}_rank") for col in ("a", "b"))
    )
    # Sorting makes the chunks deterministic, so a retried task produces the same roots.
    chunk_roots = ranked.sortWithinPartitions("a", "b").mapInArrow(
        pickle_by_value(contract_partition), f"node {node_type}, root {node_type}"
    )
    roots = chunk_roots.groupBy("node").agg(collect_set("root").alias("roots"))
    lowest = array_min(
        transform(
            "roots", lambda root: struct(xxhash64(lit(seed), root), root.alias("root"))
        )
    )
    return roots.withColumn("component", lowest.root)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(start, chunk_size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots_in_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks, kind="stable")
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    # Nodes are now indexed by rank. Link each root to its lowest adjacent root, compress paths, and repeat.
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
