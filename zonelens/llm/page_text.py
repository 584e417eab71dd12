"""Extract the main text of web pages by diffing each page against those with the nearest URLs on the same host.

Pages close in URL order usually share a template. Their lines are aligned by longest common subsequence, and a line
is removed when enough neighbours share it. The threshold depends on the markup, since diffing alone would keep
adverts that change from page to page and would remove a sentence that two articles happen to share.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate, chain, groupby, zip_longest
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    get,
    length,
    lit,
    lower,
    md5,
    regexp_extract,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelens.errors import require_positive
from zonelens.functions.columns import null_as_false
from zonelens.lineage import materialize, write_with_observation
from zonelens.llm.alignment import find_lcs_indices
from zonelens.llm.corpus import whole_text
from zonelens.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, page_lines
from zonelens.llm.tasks import map_each_text
from zonelens.operators.keyed import broadcast_if_small, earliest_per_key, join_lookup
from zonelens.operators.ordering import add_row_numbers

NEIGHBOURS = 8
BLOCK_PAGES = 256
# A line inside a marked article is removed only if all neighbours share it and there are at least this many.
MIN_ARTICLE_REFERENCE_PAGES = 5
HIGH_OVERLAP_THRESHOLD = 0.9

_URL = r"(?s)\A\s*+(?:[a-zA-Z][a-zA-Z0-9+.-]*+:)?//(?:[^/?#]*@)?([^/?#]*+)([^#]*+)"
# Per line, `deleted` flags a definite removal, and `doubted` holds the hash of a candidate that one of the page's
# `sections` must confirm. The page's `lines` count towards `counts_in`: the sections that lack its previous version.
_CLASSIFICATION_SCHEMA = """key binary, deleted array<boolean>, doubted array<bigint>, lines array<bigint>,
    sections array<struct<depth int, id binary>>, counts_in array<struct<depth int, id binary>>"""


def extract_main_text(
    pages: DataFrame, neighbours: int = NEIGHBOURS, block_pages: int = BLOCK_PAGES
) -> DataFrame:
    """Return `page_id`, `url` and `text` per row: the lines retained from the full `html`, joined by blank lines.

    Lines marked up as boilerplate are always removed (`html_lines`). Unmarked lines are removed if half of the page's
    `neighbours` share them, and lines of a marked article if all do. Neighbours are the nearest distinct articles,
    however many pages lie between: the page's own duplicates and versions are skipped, so they don't remove each
    other's text, and those of another article count once.

    Neighbours can share real content by chance. A line of a marked article, or of a page contained in all its
    neighbours, is therefore removed only if its frequency across the host or one of the page's directories confirms it
    (`_find_common_lines`).

    Null html gives ''. A page whose URL is null or has no host has no neighbours. Equal URLs are ordered by content
    hash, duplicate rows get the same text, and no other column is read.

    Pages are compared by line hashes only, in blocks of `block_pages` regardless of the size of the host.
    """
    require_positive(neighbours=neighbours, block_pages=block_pages)
    content = map_each_text(
        page_lines, "title string, lines array<string>, zones array<tinyint>", "html"
    )
    host, path = (regexp_extract(whole_text("url"), _URL, group) for group in (1, 2))
    parsed = pages.select(
        "page_id",
        "url",
        lower(host).alias("host"),
        path.alias("path"),
        content.alias("content"),
    )
    hashed = parsed.withColumns(
        {
            "title": when(col("content.title") != "", xxhash64("content.title")),
            "hashes": transform("content.lines", lambda line: xxhash64(line)),
            "sizes": transform("content.lines", lambda line: length(line)),
            "zones": col("content.zones"),
        }
    )
    # Exclude boilerplate from the key, so pages that differ only in an advert are deduplicated.
    content_lines = F.filter(
        arrays_zip("hashes", "zones"), lambda line: line["zones"] != FURNITURE
    ).alias("own")
    hashed = hashed.withColumn(
        "key", unhex(md5(to_json(struct("host", "title", content_lines))))
    )

    fingerprints = earliest_per_key(
        hashed.drop("page_id", "url", "content"),
        ["key"],
        ["path", xxhash64("hashes", "zones")],
    )
    template_flags = broadcast_if_small(
        _find_template_lines(materialize(fingerprints), neighbours, block_pages)
    )
    lines = F.filter("content.lines", lambda _, i: get("zones", i) != FURNITURE).alias(
        "lines"
    )
    classified = join_lookup(
        hashed.select("page_id", "url", "key", lines), template_flags, ["key"], "left"
    )
    deleted = coalesce("deleted", array().cast("array<boolean>"))
    remaining = zip_with(
        "lines",
        deleted,
        lambda line, is_deleted: when(~null_as_false(is_deleted), line),
    )
    return classified.select(
        "page_id", "url", array_join(remaining, "\n\n").alias("text")
    )


class _Page:
    """A page's non-boilerplate line hashes. Its boilerplate is still used to detect template lines on other pages."""

    def __init__(self, row: dict) -> None:
        self.row, self.shown = row, set(row["hashes"])
        content_indices = [
            i for i, zone in enumerate(row["zones"]) if zone != FURNITURE
        ]
        self.hashes, self.sizes, self.zones = (
            [row[name][i] for i in content_indices]
            for name in ("hashes", "sizes", "zones")
        )
        self._held: dict[int, bool] = {}

    def sections(self) -> list[tuple[int, bytes]]:
        """Return (depth, id) for the host and each parent directory. Pages with a marked article get separate ids."""
        digest = hashlib.blake2b(bytes([ARTICLE in self.zones]), digest_size=16)
        sections = []
        for depth, name in enumerate(
            [self.row["host"], *self.row["path"].partition("?")[0].split("/")[1:-1]]
        ):
            digest.update(f"{name}/".encode())
            sections.append((depth, digest.digest()))
        return sections

    def shared_with(self, other: _Page) -> list[int]:
        return find_lcs_indices(self.hashes, other.row["hashes"])

    def is_version_of(self, other: _Page) -> bool:
        return self.is_held_by(other) and other.is_held_by(self)

    def is_held_by(self, other: _Page) -> bool:
        """Return whether `other` contains most of this page's text. Align lines only if unordered overlap suffices."""
        if other.shown.isdisjoint(self.hashes):
            return False
        if (position := other.row["position"]) not in self._held:
            overlap = [i for i, line in enumerate(self.hashes) if line in other.shown]
            self._held[position] = self._is_most(overlap, other) and self._is_most(
                self.shared_with(other), other
            )
        return self._held[position]

    def _is_most(self, shared_indices: list[int], other: _Page) -> bool:
        """Return whether the shared lines cover most of the text, or nearly all if they may be a large template."""
        shared_sizes = [self.sizes[i] for i in shared_indices]
        total = sum(self.sizes)
        title = self.row["title"]
        if 2 * sum(shared_sizes) <= total:
            return False
        is_similar = (
            title is not None
            and title == other.row["title"]
            and max(shared_sizes) == max(self.sizes)
        )
        return (
            is_similar
            or ARTICLE in self.zones
            or sum(shared_sizes) > HIGH_OVERLAP_THRESHOLD * total
        )


def _find_template_lines(
    fingerprints: DataFrame, neighbours: int, block_pages: int
) -> DataFrame:
    """Return a `deleted` mask over the non-boilerplate lines of each `key` that has lines to remove."""
    numbered = add_row_numbers(
        fingerprints, ["host", "path", "key"], "position", start=0
    )
    base_blocks = numbered.where(col("host") != "").withColumns(
        {
            "block": floor(col("position") / block_pages),
            "direction": lit(0),
            "is_short": lit(True),
        }
    )
    # `_select_reference_pages` scans at most this many articles, including the page's own.
    blocks = _add_boundary_articles(base_blocks, 2 * neighbours)
    classified = _map_blocks(
        blocks,
        lambda rows: _classify_block(rows, neighbours),
        StructType.fromDDL(_CLASSIFICATION_SCHEMA),
    )
    has_candidates = exists("doubted", lambda line: line.isNotNull())
    classified, any_candidates = write_with_observation(
        materialize, classified, bool_or(has_candidates)
    )
    if any_candidates:
        candidates = classified.select(
            "key", "sections", explode(array_compact("doubted")).alias("line")
        )
        common_lines = broadcast_if_small(
            _find_common_lines(
                classified, candidates.select("line").distinct(), neighbours
            )
        )
        section_candidates = candidates.select(
            "key", "line", explode("sections").alias("section")
        )
        confirmed = join_lookup(section_candidates, common_lines, ["section", "line"])
        classified = classified.join(
            confirmed.groupBy("key").agg(collect_set("line").alias("confirmed")),
            "key",
            "left",
        )
        deleted = zip_with(
            "deleted",
            "doubted",
            lambda is_deleted, line: is_deleted
            | null_as_false(array_contains("confirmed", line)),
        )
        classified = classified.withColumn("deleted", deleted)
    return classified.where(array_contains("deleted", True)).select("key", "deleted")


def _find_common_lines(
    classified: DataFrame, candidates: DataFrame, neighbours: int
) -> DataFrame:
    """Return the (`section`, `line`) pairs where a line of `candidates` belongs to the section's template.

    On a host, the line must occur in over half of the articles, and in at least `MIN_ARTICLE_REFERENCE_PAGES`. A
    directory may be barely larger than a page's neighbourhood, so there it must occur in nearly all articles, and in
    more than `neighbours`.
    """
    lines = classified.select("counts_in", explode("lines").alias("line"))
    lines = join_lookup(lines, broadcast_if_small(candidates), ["line"])
    section = explode("counts_in").alias("section")
    line_counts = (
        lines.select(section, "line")
        .groupBy("section", "line")
        .agg(count("*").alias("holding"))
    )
    section_sizes = (
        classified.select(section).groupBy("section").agg(count("*").alias("articles"))
    )
    frequency = col("holding")
    n_articles = col("articles")
    common_on_host = (2 * frequency > n_articles) & (
        frequency >= MIN_ARTICLE_REFERENCE_PAGES
    )
    common_in_dir = (frequency > HIGH_OVERLAP_THRESHOLD * n_articles) & (
        frequency > neighbours
    )
    stats = join_lookup(line_counts, broadcast_if_small(section_sizes), ["section"])
    return stats.where(
        when(col("section.depth") == 0, common_on_host).otherwise(common_in_dir)
    ).select("section", "line")


def _map_blocks(
    blocks: DataFrame, func: Callable[[list[dict]], Iterator[dict]], schema: StructType
) -> DataFrame:
    """Apply `func` to each block's rows in URL order and return the rows it yields."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(BLOCK_PAGES)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        for _, block in groupby(rows, itemgetter("block")):
            yield pa.RecordBatch.from_pylist(list(func(list(block))), arrow_schema)

    return (
        blocks.repartition("block")
        .sortWithinPartitions("block", "position")
        .mapInArrow(map_partition, schema)
    )


def _add_boundary_articles(blocks: DataFrame, n_articles: int) -> DataFrame:
    """Pad each block on both sides with one page from each of the `n_articles` nearest articles on the same host.

    Every block supplies padding to the next (`direction` 1) and the previous one (-1). Padding `is_short` while it has
    too few articles and the host may have more. The search distance then doubles, so n blocks of near-duplicate pages
    take log n iterations.
    """

    def emit_padding(rows: list[dict]) -> Iterator[dict]:
        for direction in (1, -1):
            yield from _select_boundary_pages(
                rows, rows[0]["block"] + direction, direction, n_articles
            )

    def merge_padding(rows: list[dict]) -> Iterator[dict]:
        for direction, candidates in groupby(rows, itemgetter("direction")):
            yield from _select_boundary_pages(
                list(candidates), rows[0]["block"], direction, n_articles
            )

    padding, any_incomplete = write_with_observation(
        materialize,
        _map_blocks(blocks, emit_padding, blocks.schema),
        bool_or("is_short"),
    )
    distance = 1
    while any_incomplete:
        incomplete = padding.where("is_short").withColumn("is_short", lit(False))
        shifted = padding.withColumn(
            "block", col("block") + col("direction") * distance
        )
        extra_padding = shifted.join(
            incomplete.select("block", "direction"), ["block", "direction"], "left_semi"
        )
        merged = _map_blocks(
            incomplete.unionByName(extra_padding), merge_padding, blocks.schema
        )
        merged, any_incomplete = write_with_observation(
            materialize, merged, bool_or("is_short")
        )
        padding = padding.where(~col("is_short")).unionByName(merged)
        distance = 2 * distance
    return blocks.unionByName(padding)


def _select_boundary_pages(
    rows: list[dict], block: int, direction: int, n_articles: int
) -> list[dict]:
    """Select from `rows` the nearest page of each of the `n_articles` articles closest to `block`."""
    rows, articles = rows[::-direction], []
    host = rows[0]["host"]
    for page in (_Page(row) for row in rows if row["host"] == host):
        if not any(map(page.is_version_of, articles)):
            articles.append(page)
            if len(articles) == n_articles:
                break
    is_incomplete = (
        len(articles) < n_articles and rows[-1]["host"] == host and rows[-1]["is_short"]
    )
    return [
        page.row | {"block": block, "direction": direction, "is_short": is_incomplete}
        for page in articles
    ]


def _classify_block(rows: list[dict], neighbours: int) -> Iterator[dict]:
    def upsert_article(articles: list[_Page], page: _Page) -> list[_Page]:
        """Prepend `page` to the articles seen so far (latest first), replacing its recent versions."""
        recent = articles[: 2 * neighbours]
        earlier = articles[2 * neighbours :]
        return [
            page,
            *(other for other in recent if not page.is_version_of(other)),
            *earlier,
        ]

    for _, host_rows in groupby(rows, itemgetter("host")):
        pages = list(map(_Page, host_rows))
        preceding, following = (
            list(accumulate(ordered[:-1], upsert_article, initial=[]))
            for ordered in (pages, pages[::-1])
        )
        for page, before, after in zip(pages, preceding, reversed(following)):
            if not page.row["direction"]:
                nearest = filter(None, chain.from_iterable(zip_longest(before, after)))
                previous_version = next(
                    filter(page.is_version_of, before[: 2 * neighbours]), None
                )
                yield _classify_page_lines(
                    page,
                    previous_version,
                    *_select_reference_pages(page, nearest, neighbours),
                )


def _classify_page_lines(
    page: _Page,
    previous_version: _Page | None,
    references: list[_Page],
    containing_pages: list[_Page],
) -> dict:
    shared = _flag_shared_lines(page, references, containing_pages)
    sections = page.sections()
    deleted = [
        is_shared and zone == UNMARKED and bool(references)
        for is_shared, zone in zip(shared, page.zones)
    ]
    counted_sections = set(previous_version.sections() if previous_version else ())
    return {
        "key": page.row["key"],
        "deleted": deleted,
        "doubted": [
            line if shared[i] and not deleted[i] else None
            for i, line in enumerate(page.hashes)
        ],
        "lines": list(set(page.hashes)),
        # A directory of containing pages may be one article with paginated replies, so only the host can confirm.
        "sections": sections if references else sections[:1],
        "counts_in": [
            section for section in sections if section not in counted_sections
        ],
    }


def _select_reference_pages(
    page: _Page, nearest: Iterator[_Page], neighbours: int
) -> tuple[list[_Page], list[_Page]]:
    """Return the nearest `neighbours` distinct articles, and those containing the page's text if there are that many.

    An article that contains most of the page may be a much longer version, so the next one is used instead. If
    `neighbours` distinct articles contain it, the page more likely consists of little but the template.
    """
    references, containing_pages = [], []
    for other in nearest:
        if not any(map(other.is_version_of, [page, *references, *containing_pages])):
            (containing_pages if page.is_held_by(other) else references).append(other)
            if neighbours in (len(references), len(containing_pages)):
                break
    return references, containing_pages if len(containing_pages) == neighbours else []


def _flag_shared_lines(
    page: _Page, references: list[_Page], containing_pages: list[_Page]
) -> list[bool]:
    """Flag the lines that enough neighbours share.

    Containing pages count towards the minimum for a marked article, but vote only if there are no reference pages.
    """
    voters = references or containing_pages
    votes = Counter(i for other in voters for i in page.shared_with(other))
    too_few_pages = (
        len(references) + len(containing_pages) < MIN_ARTICLE_REFERENCE_PAGES
    )
    min_votes = {
        UNMARKED: max(1, len(voters) / 2),
        ARTICLE: MIN_ARTICLE_REFERENCE_PAGES if too_few_pages else len(voters),
    }
    return [votes[i] >= min_votes[zone] for i, zone in enumerate(page.zones)]
