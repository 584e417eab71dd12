"""Shortest paths from each site's start pages, using breadth-first search (BFS).

Sites are independent, and nearly all are small. Small sites need a single shuffle regardless of depth: each task
reads links grouped by site and searches a few sites at a time, so memory use is independent of the number of sites.

A site that exceeds the per-task link limit uses a distributed BFS with one join per level. At increasing intervals,
links that can no longer affect the result are pruned. The rest are split into connected components, and each component
that fits in a task is finished locally, regardless of depth. Both strategies produce the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from zonelens.lineage import checkpoint, materialize, write_with_observation
from zonelens.operators.graph.components import connected_components
from zonelens.operators.keyed import broadcast_if_small, join_lookup
from zonelens.session import pickle_by_value

LINKS_PER_TASK = 500_000

# A link's weight increases by one per this many bytes of text, so that link limits also bound memory use.
_BYTES_PER_LINK = 256
# Small sites are buffered until they total this many links, then searched as one batch.
_LINKS_PER_SEARCH = 30_000
# Pruning links and finding components costs as much as several levels, so it runs at levels 0, 4, 16, 64 and so on.
_SHEDDING_FACTOR = 4
# Reached pages are materialized at this interval of levels, which keeps query plans small on very deep sites.
_LEVELS_PER_MERGE = 16


def compute_shortest_depths(
    edges: DataFrame,
    start_urls: Column,
    max_depth: int | None = None,
    enough_pages: int | None = None,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return (domain, url, depth) for every page reachable over the (domain, source, target) `edges`.

    `start_urls` is an array column derived from `domain`. A row with a null target includes its site without adding
    a link. With `enough_pages`, a site's result stops after the level at which it reaches that many pages. A link
    with long URLs counts as several towards `links_per_task`.
    """
    is_large = F.col("links") > links_per_task
    size_metrics = struct(
        count_if(is_large), F.sum(when(~is_large, F.col("links") + 1))
    )
    link_counts = edges.groupBy("domain").agg(_weighted_link_count().alias("links"))
    sites, (large_site_count, small_row_count) = write_with_observation(
        checkpoint, link_counts, size_metrics
    )

    def get_start_pages(condition: Column) -> DataFrame:
        return sites.filter(condition).select(
            "domain", explode(start_urls).alias("url")
        )

    links = edges.filter(F.col("target").isNotNull()).select(
        "domain", "source", "target"
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        (small_row_count or 0) // links_per_task + 1,
    )
    if not large_site_count:
        return _search_sites(
            links, get_start_pages(~is_large), num_partitions, max_depth, enough_pages
        )

    large_sites = broadcast_if_small(sites.filter(is_large).select("domain"))
    small_links, large_links = (
        links.join(large_sites, "domain", how) for how in ("left_anti", "left_semi")
    )
    large_result = _search_by_joins(
        large_links.distinct(),
        get_start_pages(is_large),
        max_depth,
        enough_pages,
        links_per_task,
    )
    small_result = _search_sites(
        small_links, get_start_pages(~is_large), num_partitions, max_depth, enough_pages
    )
    return small_result.unionByName(
        large_result
        if enough_pages is None
        else _limit_levels(large_result, enough_pages)
    )


def _weighted_link_count() -> Column:
    """Count the rows with a non-null target, weighting each by its size in bytes."""
    size_bytes = octet_length(concat_ws("", "domain", "source", "target"))
    return coalesce(
        F.sum(
            when(F.col("target").isNotNull(), floor(size_bytes / _BYTES_PER_LINK) + 1)
        ),
        lit(0),
    )


def _search_by_joins(
    links: DataFrame,
    start_pages: DataFrame,
    max_depth: int | None,
    enough_pages: int | None,
    links_per_task: int,
) -> DataFrame:
    frontier = reached = materialize(start_pages.distinct().withColumn("depth", lit(0)))
    local_results, next_prune_depth = [], 0
    for depth in count() if max_depth is None else range(max_depth):
        levels_left = None if max_depth is None else max_depth - depth
        if enough_pages is not None:
            active_sites = broadcast_if_small(
                reached.groupBy("domain").count().filter(F.col("count") < enough_pages)
            )
            if active_sites.isEmpty():
                break
            frontier = frontier.join(active_sites, "domain", "left_semi")
        if depth == next_prune_depth and (
            depth == 0 or levels_left is None or levels_left > _SHEDDING_FACTOR
        ):
            next_prune_depth = _SHEDDING_FACTOR * max(1, depth)
            links, total_weight = write_with_observation(
                materialize,
                _prune_links(links, frontier, reached),
                _weighted_link_count(),
            )
            component_links = (
                _pieces(links)
                if depth and total_weight > links_per_task
                else links.withColumn("piece", lit(0))
            )
            component_weights = component_links.groupBy("domain", "piece").agg(
                _weighted_link_count().alias("count")
            )
            oversized = broadcast_if_small(
                component_weights.filter(F.col("count") > links_per_task)
            )
            oversized_weight = oversized.agg(F.sum("count")).first()[0] or 0
            if oversized_weight < total_weight:
                local_links, links = (
                    join_lookup(component_links, oversized, ["domain", "piece"], how)
                    for how in ("anti", "semi")
                )
                num_partitions = (total_weight - oversized_weight) // links_per_task + 1
                local_results.append(
                    _finish_search_locally(
                        local_links, frontier, num_partitions, depth, levels_left
                    )
                )
            if not oversized_weight:
                break
        frontier, frontier_size = write_with_observation(
            materialize, _follow(links, frontier, reached, depth + 1), F.count("*")
        )
        if not frontier_size:
            break
        reached = reached.unionByName(frontier)
        if (depth + 1) % _LEVELS_PER_MERGE == 0:
            reached = materialize(reached)
    return reduce(DataFrame.unionByName, local_results, reached)


def _follow(
    links: DataFrame, frontier: DataFrame, reached: DataFrame, depth: int
) -> DataFrame:
    """Return the unvisited pages that the frontier links to."""
    outgoing_links = links.join(
        frontier.withColumnRenamed("url", "source"), ["domain", "source"], "left_semi"
    )
    targets = outgoing_links.select("domain", F.col("target").alias("url")).distinct()
    return targets.join(reached, ["domain", "url"], "left_anti").withColumn(
        "depth", lit(depth)
    )


def _prune_links(
    links: DataFrame, frontier: DataFrame, reached: DataFrame
) -> DataFrame:
    """Keep links to unvisited pages whose source is on the frontier or is itself an unvisited link target."""
    candidates = links.join(
        reached.withColumnRenamed("url", "target"), ["domain", "target"], "left_anti"
    )
    sources = frontier.select("domain", F.col("url").alias("source")).union(
        candidates.select("domain", "target")
    )
    return join_lookup(
        candidates, sources.distinct(), ["domain", "source"], "semi"
    ).select("domain", "source", "target")


def _pieces(links: DataFrame) -> DataFrame:
    """Add each link's connected component as `piece`. Hashing pages is safe: a collision only merges components."""
    source_id, target_id = (xxhash64("domain", col) for col in ("source", "target"))
    components = connected_components(
        links.select(source_id.alias("a"), target_id.alias("b"))
    ).toDF("page", "piece")
    joined = join_lookup(
        links.withColumn("page", source_id), components, ["page"], "left"
    )
    return materialize(
        joined.withColumn("piece", coalesce("piece", "page")).drop("page")
    )


def _finish_search_locally(
    component_links: DataFrame,
    frontier: DataFrame,
    num_partitions: int,
    depth: int,
    max_levels: int | None,
) -> DataFrame:
    """Search each component within one task, returning the pages up to `max_levels` beyond the frontier at `depth`."""
    links = component_links.withColumn("graph", xxhash64("domain", "piece")).drop(
        "piece"
    )
    outgoing_links = links.join(
        frontier.withColumnRenamed("url", "source"), ["domain", "source"], "left_semi"
    )
    start_pages = outgoing_links.select(
        "graph", "domain", F.col("source").alias("target")
    ).distinct()
    reached = _search_graphs(
        links.unionByName(start_pages, allowMissingColumns=True),
        num_partitions,
        max_levels,
        None,
    )
    return reached.filter(F.col("depth") > 0).withColumn(
        "depth", F.col("depth") + depth
    )


def _limit_levels(pages: DataFrame, enough_pages: int) -> DataFrame:
    """Keep each site's levels through the one that reaches `enough_pages`. The window processes one row per level."""
    pages = checkpoint(pages)
    preceding_page_count = F.sum("count").over(
        Window.partitionBy("domain").orderBy("depth")
    ) - F.col("count")
    levels = (
        pages.groupBy("domain", "depth")
        .count()
        .withColumn("nearer", preceding_page_count)
    )
    required_levels = broadcast_if_small(levels.filter(F.col("nearer") < enough_pages))
    return join_lookup(pages, required_levels, ["domain", "depth"], "left_semi")


def _search_sites(
    links: DataFrame,
    start_pages: DataFrame,
    num_partitions: int,
    max_depth: int | None,
    enough_pages: int | None,
) -> DataFrame:
    edges = links.unionByName(
        start_pages.withColumnRenamed("url", "target"), allowMissingColumns=True
    )
    return _search_graphs(
        edges.withColumn("graph", xxhash64("domain")),
        num_partitions,
        max_depth,
        enough_pages,
    )


def _search_graphs(
    edges: DataFrame,
    num_partitions: int,
    max_depth: int | None,
    enough_pages: int | None,
) -> DataFrame:
    """Run a local BFS per `graph`, the hash of a site or component. A collision only batches two graphs together."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for links in _rebatch_by_graph(batches):
            yield from _breadth_first(links, max_depth, enough_pages).to_batches(
                _LINKS_PER_SEARCH
            )

    sorted_edges = edges.repartition(num_partitions, "graph").sortWithinPartitions(
        "graph"
    )
    return sorted_edges.mapInArrow(
        pickle_by_value(search_partition), "domain string, url string, depth int"
    )


def _rebatch_by_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by `graph` into small tables, without splitting a graph across tables."""

    def estimate_weight(links: pa.RecordBatch) -> int:
        return max(len(links), links.nbytes // _BYTES_PER_LINK)

    buffer, buffered_weight = [], 0
    for batch in filter(len, batches):
        graph_ids = batch["graph"].to_numpy()
        last_graph_start = int(np.searchsorted(graph_ids, graph_ids[-1]))
        has_boundary = (
            last_graph_start
            or buffer
            and buffer[-1]["graph"][-1].as_py() != graph_ids[0]
        )
        complete_graphs = batch.slice(0, last_graph_start)
        if (
            has_boundary
            and buffered_weight + estimate_weight(complete_graphs) >= _LINKS_PER_SEARCH
        ):
            yield pa.Table.from_batches([*buffer, complete_graphs])
            buffer = []
            buffered_weight = 0
            batch = batch.slice(last_graph_start)
        buffer.append(batch)
        buffered_weight += estimate_weight(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _dictionary_encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a shared string dictionary and each column's indices into it. Only distinct strings are copied."""
    strings = pa.chunked_array(
        [chunk for column in columns for chunk in column.cast(pa.large_string()).chunks]
    )
    chunks = pc.dictionary_encode(strings, null_encoding="encode").chunks
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in chunks])
    return chunks[-1].dictionary, indices.reshape(len(columns), -1)


def _breadth_first(
    links: pa.Table, max_depth: int | None, enough_pages: int | None
) -> pa.Table:
    """Run an in-memory BFS over complete sites. A row with a null source marks its target as a start page."""
    domains, domain_ids = _dictionary_encode(links["domain"])
    urls, url_ids = _dictionary_encode(links["source"], links["target"])

    # Assign a page ID to each distinct (site, URL) pair.
    pages = pc.dictionary_encode((domain_ids.astype(np.int64) << 32 | url_ids).ravel())
    site, url = np.divmod(pages.dictionary.to_numpy(), 1 << 32)
    source, target = np.split(pages.indices.to_numpy(), 2)

    # CSR adjacency: the targets of page p are neighbours[offset[p] : offset[p] + degree[p]].
    neighbours = target[np.argsort(source)]
    degree = np.bincount(source, minlength=len(url))
    offset = np.cumsum(degree) - degree

    depth = np.full(len(url), -1, np.int32)
    pages_per_site = np.zeros(len(domains), np.int64)
    frontier = np.unique(target[links["source"].is_null().to_numpy()])
    level = 0
    while len(frontier) and (max_depth is None or level <= max_depth):
        depth[frontier] = level
        if enough_pages is not None:
            np.add.at(pages_per_site, site[frontier], 1)
            frontier = frontier[pages_per_site[site[frontier]] < enough_pages]
        fan_out = degree[frontier]
        edge_indices = np.repeat(
            offset[frontier] - (np.cumsum(fan_out) - fan_out), fan_out
        ) + np.arange(fan_out.sum())
        candidates = neighbours[edge_indices]
        frontier = np.unique(candidates[depth[candidates] < 0])
        level = level + 1

    reached = depth >= 0
    return pa.table(
        {
            "domain": domains.take(site[reached]),
            "url": urls.take(url[reached]),
            "depth": depth[reached],
        }
    )
