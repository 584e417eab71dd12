import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.support import to_multiset, create_df, settings
from zonelens.operators import crawl
from zonelens.operators.graph import reach
from zonelens.operators.graph.chains import resolve_chains
from zonelens.operators.graph.components import connected_components
from zonelens.operators.graph.pagerank import pagerank
from zonelens.operators.graph.reach import compute_shortest_depths

pytestmark = pytest.mark.usefixtures("many_partitions")

SITE_EDGES_SCHEMA = "domain string, source string, target string"


def generate_random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (str(rng.randrange(num_nodes)), str(rng.randrange(num_nodes)))
        for _ in range(num_edges)
    ]


def breadth_first_search(edges, max_depth, page_threshold=math.inf):
    for site in {edge[0] for edge in edges}:
        visited, frontier, depth = set(), {"0"}, 0
        while (
            frontier
            and len(visited) < page_threshold
            and (max_depth is None or depth <= max_depth)
        ):
            yield from ((site, page, depth) for page in frontier)
            visited |= frontier
            frontier = (
                {
                    target
                    for domain, page, target in edges
                    if domain == site and page in frontier
                }
                - visited
                - {None}
            )
            depth += 1


@pytest.mark.parametrize("max_depth", [None, 2])
@pytest.mark.parametrize(
    "links_per_task", [1000, 50], ids=["all sites in tasks", "large site by joins"]
)
def test_in_task_and_join_based_bfs_return_shortest_depths(
    spark, links_per_task, max_depth
):
    edges_by_site = {
        "large": generate_random_edges(60, 200, 1),
        "small": generate_random_edges(15, 30, 2),
        "bare": [("7", None)],
    }
    edges = [
        (site, *edge)
        for site, site_edges in edges_by_site.items()
        for edge in site_edges
    ]
    depths_df = compute_shortest_depths(
        create_df(spark, edges, SITE_EDGES_SCHEMA),
        lit(["0"]),
        max_depth,
        links_per_task=links_per_task,
    )
    assert to_multiset(depths_df) == to_multiset(breadth_first_search(edges, max_depth))


def test_large_site_is_fully_traversed_unless_depth_or_page_limit_is_set(spark):
    chain_df = create_df(
        spark,
        [("site", str(page), str(page + 1)) for page in range(22)],
        SITE_EDGES_SCHEMA,
    )
    unbounded_df = compute_shortest_depths(chain_df, lit(["0"]), links_per_task=5)
    depth_limited_df = compute_shortest_depths(
        chain_df, lit(["0"]), max_depth=4, links_per_task=20
    )
    page_limited_df = compute_shortest_depths(
        chain_df, lit(["0"]), enough_pages=3, links_per_task=5
    )
    assert to_multiset(unbounded_df) == to_multiset(
        ("site", str(page), page) for page in range(23)
    )
    assert to_multiset(depth_limited_df) == to_multiset(
        ("site", str(page), page) for page in range(5)
    )
    assert to_multiset(page_limited_df) == to_multiset(
        ("site", str(page), page) for page in range(3)
    )


@pytest.mark.parametrize("links_per_task", [1000, 100], ids=["in a task", "by joins"])
def test_page_threshold_is_consistent_across_site_sizes(spark, links_per_task):
    edges = [
        (site, *edge)
        for site, size in (("large", 200), ("small", 90))
        for edge in generate_random_edges(60, size, 1)
    ]
    depths_df = compute_shortest_depths(
        create_df(spark, edges, SITE_EDGES_SCHEMA), lit(["0"]), None, 40, links_per_task
    )
    assert to_multiset(depths_df) == to_multiset(breadth_first_search(edges, None, 40))


@pytest.mark.parametrize(
    ("clutter", "joins"), [("repeated", 0), ("orphaned", 0), ("unreachable ring", 5)]
)
def test_duplicate_or_unreachable_edges_do_not_force_a_join_per_level(
    spark, monkeypatch, clutter, joins
):
    chain = [("site", str(page), str(page + 1)) for page in range(40)]
    ring = [
        ("site", f"x{page}", target)
        for page in range(300)
        for target in (f"x{(page + 1) % 300}", "0")
    ]
    extra_edges = {
        "repeated": chain * 9,
        "orphaned": [("site", f"x{page}", "30") for page in range(300)],
    }.get(clutter, ring)
    original_follow, follow_calls = reach._follow, []
    monkeypatch.setattr(
        reach, "_follow", lambda *args: follow_calls.append(1) or original_follow(*args)
    )

    depths_df = compute_shortest_depths(
        create_df(spark, chain + extra_edges, SITE_EDGES_SCHEMA),
        lit(["0"]),
        links_per_task=100,
    )

    assert to_multiset(depths_df) == to_multiset(
        ("site", str(page), page) for page in range(41)
    )
    assert len(follow_calls) == joins


@pytest.mark.parametrize("chunk_edges", [3, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_edges):
    path = [(f"path{i:03d}", f"path{i + 1:03d}") for i in range(200)]
    star = [("hub", f"leaf{i}") for i in range(200)]
    edges = (
        path + star + [(a, b) for a, b in generate_random_edges(200, 120, 3) if a != b]
    )
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    rows = connected_components(
        create_df(spark, edges, "a string, b string"), chunk_edges
    ).collect()

    nodes_by_component = defaultdict(set)
    for node, component in rows:
        nodes_by_component[component].add(node)
    assert len(rows) == len(expected)
    assert {node: nodes_by_component[component] for node, component in rows} == expected


def test_chains_resolve_to_terminal_node_or_null_for_cycles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    cycle = [(f"o{i}", f"o{(i + 1) % 5}") for i in range(5)]
    looping_edges = [*cycle, ("into", "o2"), ("self", "self")]
    resolved_df = resolve_chains(
        create_df(spark, chain + looping_edges, "node string, next string")
    )
    expected = [(f"c{i}", "c70", 70 - i) for i in range(70)]
    assert to_multiset(resolved_df) == to_multiset(
        expected + [(node, None, None) for node, _ in looping_edges]
    )


@pytest.mark.parametrize("iterations", [1, 7])
def test_pagerank_is_unchanged_when_hub_is_sharded(spark, iterations):
    edges = {
        *generate_random_edges(30, 40, 4),
        *(("0", str(target)) for target in range(1, 60)),
    }
    scores_df = pagerank(
        create_df(spark, [("isolated",)], "node string"),
        create_df(spark, edges, "source string, target string"),
        iterations,
        damping=0.85,
        edges_per_shard=8,
    )
    expected = brute_force.pagerank({"isolated"}, edges, iterations)
    assert to_multiset(scores_df) == to_multiset(
        (node, *values) for node, values in expected.items()
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_bfs_handles_sites_spanning_arrow_batches(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(reach, "_LINKS_PER_SEARCH", 20)
    edges = [
        (f"site{size}", *edge)
        for size in range(1, 60)
        for edge in generate_random_edges(12, size, size)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert to_multiset(
            compute_shortest_depths(
                create_df(spark, edges, SITE_EDGES_SCHEMA), lit(["0"])
            )
        ) == to_multiset(breadth_first_search(edges, None))


@pytest.fixture
def many_small_sites(spark, monkeypatch):
    """Return one million links across 10,000 sites, each a chain of ten distinct links.

    Patches the BFS to raise MemoryError if a single call receives more than 45,000 links.
    """
    original_bfs = reach._breadth_first

    def bounded_bfs(links, *limits):
        if len(links) > 45_000:
            raise MemoryError(f"{len(links)} links at once")
        return original_bfs(links, *limits)

    monkeypatch.setattr(reach, "_breadth_first", bounded_bfs)
    links_df = spark.range(1_000_000).selectExpr(
        "concat(id div 100, '.test') AS domain", "int(id % 10) AS page"
    )
    url_template = "concat('https://', domain, repeat('/a', page + {}))"
    return links_df.selectExpr(
        "domain",
        f"{url_template.format(0)} AS page_url",
        f"{url_template.format(1)} AS href",
    )


def test_orphan_page_detection_processes_sites_in_bounded_batches(many_small_sites):
    counts_df = (
        crawl.find_orphan_pages(many_small_sites).groupBy("depth", "reason").count()
    )
    assert to_multiset(counts_df) == to_multiset(
        (depth, "too_deep", 10_000) for depth in range(6, 10)
    )


def test_crawl_page_selection_processes_sites_in_bounded_batches(many_small_sites):
    counts_df = (
        crawl.select_pages_to_visit(many_small_sites, max_pages=4)
        .groupBy("depth", "position")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset(
        (depth, depth + 1, 10_000) for depth in range(4)
    )


@pytest.mark.parametrize(
    ("sites", "pages"), [(1, 400), (200, 4)], ids=["one site", "many sites"]
)
def test_long_urls_reduce_bfs_batch_size(spark, monkeypatch, sites, pages):
    original_bfs = reach._breadth_first

    def bounded_bfs(links, *limits):
        if links.nbytes > 200_000:
            raise MemoryError(f"{links.nbytes} bytes at once")
        return original_bfs(links, *limits)

    monkeypatch.setattr(reach, "_breadth_first", bounded_bfs)
    monkeypatch.setattr(reach, "_LINKS_PER_SEARCH", 300)
    urls = ["0", *(f"{page}?{'x' * 2000}" for page in range(1, pages))]
    edges = [
        (f"site{site}", urls[page // 20], urls[page])
        for site in range(sites)
        for page in range(pages)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        depths_df = compute_shortest_depths(
            create_df(spark, edges, SITE_EDGES_SCHEMA),
            lit(["0"]),
            enough_pages=300,
            links_per_task=1000,
        )
        assert to_multiset(depths_df) == to_multiset(
            breadth_first_search(edges, None, 300)
        )


def test_large_site_is_not_split_once_page_threshold_is_reached(spark, monkeypatch):
    monkeypatch.setattr(
        reach, "_pieces", lambda links: pytest.fail("the rest of the site isn't needed")
    )
    chain_df = create_df(
        spark,
        [("site", str(page), str(page + 1)) for page in range(22)],
        SITE_EDGES_SCHEMA,
    )
    depths_df = compute_shortest_depths(
        chain_df, lit(["0"]), enough_pages=5, links_per_task=5
    )
    assert to_multiset(depths_df) == to_multiset(
        ("site", str(page), page) for page in range(5)
    )
