"""Exact substring deduplication with suffix arrays, stored as a Burrows-Wheeler transform and common prefixes.

Building this index column by column takes one pass per symbol of the longest string, so it suits many short
strings. Texts are therefore split into segments such that identical windows land in the same block (`anchors`):

1. Anchors are counted over the whole corpus. A segment with a unique anchor contains no duplicates.
2. The other segments are partitioned by anchor and deduplicated, keeping the earliest occurrence. Segments of a skewed
   anchor, too frequent for one block, are first split into single windows, which are partitioned by their own bytes.
3. Each block is indexed (`bwt`). Adjacent suffixes with a long enough common prefix start identical windows, and
   all but the earliest of them are removed.

Hashes only determine where bytes are compared, so a collision costs time but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from zonelens.errors import require_positive
from zonelens.functions.columns import let
from zonelens.lineage import materialize
from zonelens.llm import anchors
from zonelens.llm.bwt import collection_index
from zonelens.llm.corpus import document_key, whole_text
from zonelens.llm.spans import merge_spans
from zonelens.llm.tasks import (
    expand_counts,
    get_bytes_and_offsets,
    prefix_sums,
    iter_slices,
)
from zonelens.operators.keyed import broadcast_if_small, join_lookup

WINDOW_BYTES = 100
BLOCK_SEGMENTS = 2000
SEGMENTS_PER_ANCHOR = 20_000

_DOCUMENT_KEY = ["id", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_KEY = [*_POSITION_KEY, "stop"]
_SPAN_SCHEMA = "id bigint, variant bigint, start bigint, stop bigint"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove each byte of `text` covered by a substring of `window` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id or at a lower offset in the same one. Matches may overlap but never
    cross documents, and are evaluated on the input. Returns, per row: `doc_id`, `n_bytes`, the maximal removed `spans`
    as [`start`, `stop`) ranges, and the `kept` bytes. These are binary, as a span may end inside a character.

    A null text is treated as empty and a null id sorts last. Different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and get the same result. No other column is read.
    """
    require_positive(window=window, segments_per_anchor=segments_per_anchor)
    texts = docs.select(
        "doc_id", document_key().alias("key"), whole_text().cast("binary").alias("text")
    )
    texts = texts.select("doc_id", "key.*", "text")
    shared = _find_shared_segments(texts, window, segments_per_anchor)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                for table in _extract_segments(batch[row_slice], window):
                    yield from table.to_batches()

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _find_duplicate_spans(batches, window):
            yield from table.select(_SPAN_KEY).to_batches()

    segments = _with_distinct_parts(texts, shared, "segments").mapInArrow(
        extract_segments, f"{_SPAN_SCHEMA}, anchor bigint, bytes binary"
    )
    segments = materialize(segments)
    # Single windows have no anchor, so partition them by content hash to co-locate duplicates.
    keyed = segments.filter("bytes is not null").withColumn(
        "anchor", coalesce("anchor", xxhash64("bytes"))
    )
    duplicate_spans = materialize(
        keyed.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_duplicates, _SPAN_SCHEMA)
    )
    with_spans = _with_distinct_parts(
        texts,
        duplicate_spans.union(segments.filter("bytes is null").select(_SPAN_KEY)),
        "spans",
    )
    with_spans = with_spans.select(
        "doc_id", "text", merge_spans(col("spans")).alias("spans")
    )
    n_bytes = length("text").cast("bigint")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        _remove_spans(col("spans"), n_bytes).alias("kept"),
    )


def _find_shared_segments(
    texts: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return the segments whose anchor occurs at least twice. `anchor` is null above `skew_threshold` occurrences."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_anchors(batch[row_slice], window)
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_anchors, f"{_SPAN_SCHEMA}, anchor bigint, count bigint"
    )
    # One segment per corpus slice carries an anchor's count. The others are known repeats and are salted to avoid skew.
    salt = when(col("count") == 0, xxhash64(*_POSITION_KEY)).otherwise(0)
    totals = partial_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("anchor", salt))
    )
    shared = materialize(totals.filter("count = 0 or total > 1").drop("count"))
    skewed_anchors = (
        shared.filter(col("total") > skew_threshold)
        .select("anchor", lit(True).alias("crowded"))
        .distinct()
    )
    flagged = join_lookup(
        shared, broadcast_if_small(skewed_anchors), ["anchor"], "left"
    )
    return flagged.select(
        *_SPAN_KEY, when(isnull("crowded"), col("anchor")).alias("anchor")
    )


def _with_distinct_parts(
    texts: DataFrame, parts: DataFrame, output_col: str
) -> DataFrame:
    """Add each text's distinct `parts` as the array `output_col`, whose size is bounded by the text length."""
    part = struct(*(column for column in parts.columns if column not in _DOCUMENT_KEY))
    grouped = parts.groupBy(_DOCUMENT_KEY).agg(collect_set(part).alias(output_col))
    return join_lookup(texts, grouped, _DOCUMENT_KEY, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def _remove_spans(spans: Column, n_bytes: Column) -> Column:
    """Return the bytes of `text` outside `spans`. Casting between binary and string preserves the bytes."""
    starts = array_prepend(spans.stop, lit(0).cast("bigint"))
    stops = array_append(spans.start, n_bytes)

    def extract_gaps(text: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(text, start + 1, stop - start).cast("string"),
        )

    return array_join(let(col("text"), extract_gaps), "").cast("binary")


def _count_anchors(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    segments = anchors.segments(*get_bytes_and_offsets(docs["text"]), window)
    _, first_indices, inverse = np.unique(
        segments["anchor"], return_index=True, return_inverse=True
    )
    counts = np.zeros(len(inverse), np.int64)
    counts[first_indices] = np.bincount(inverse, 1 + segments["recurs"])
    doc_keys = {name: docs[name].take(segments["text"]) for name in _DOCUMENT_KEY}
    return pa.record_batch(
        {
            **doc_keys,
            **{name: segments[name] for name in ("start", "stop", "anchor")},
            "count": counts,
        }
    )


def _extract_segments(docs: pa.RecordBatch, window: int) -> Iterator[pa.Table]:
    """Extract the `bytes` of each document's segments, deduplicating them map-side before the shuffle."""
    data, offsets = get_bytes_and_offsets(docs["text"])
    doc_indices, _ = expand_counts(pc.list_value_length(docs["segments"]).to_numpy())
    start, stop, anchor = docs["segments"].flatten().flatten()
    content = _extract_substrings(
        data,
        offsets[doc_indices] + start.to_numpy(),
        stop.to_numpy() - start.to_numpy(),
    )
    columns = [
        *(docs[name].take(doc_indices) for name in _DOCUMENT_KEY),
        start,
        stop,
        anchor,
        content,
    ]
    distinct, duplicates = _split_duplicate_segments(
        pa.table(columns, [*_SPAN_KEY, "anchor", "bytes"])
    )
    yield duplicates
    yield distinct.filter(pc.is_valid(distinct["anchor"]))
    for skewed_batch in distinct.filter(pc.is_null(distinct["anchor"])).to_batches(
        BLOCK_SEGMENTS
    ):
        yield from _split_duplicate_segments(_explode_windows(skewed_batch, window))


def _explode_windows(segments: pa.RecordBatch, window: int) -> pa.Table:
    data, offsets = get_bytes_and_offsets(segments["bytes"])
    segment_indices, window_offsets = expand_counts(np.diff(offsets) - window + 1)
    start = segments["start"].to_numpy()[segment_indices] + window_offsets
    content = _extract_substrings(
        data,
        offsets[segment_indices] + window_offsets,
        np.full(len(segment_indices), window),
    )
    doc_keys = [segments[name].take(segment_indices) for name in _DOCUMENT_KEY]
    return pa.table(
        [
            *doc_keys,
            start,
            start + window,
            segments["anchor"].take(segment_indices),
            content,
        ],
        segments.schema.names,
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    max_length = lengths.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([data, np.zeros(max_length, np.uint8)]), max_length
    )
    content = rows[starts][np.arange(max_length) < lengths[:, None]]
    offsets = prefix_sums(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    )


def _split_duplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split segments into first occurrences, in corpus order, and later duplicates with null `bytes`."""
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEY])
    codes = segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(codes, return_index=True)
    positions = np.column_stack([segments[name].to_numpy() for name in _POSITION_KEY])
    duplicates = segments.drop_columns("bytes").filter(
        (positions != positions[first_indices[codes]]).any(axis=1)
    )
    return segments.take(first_indices), duplicates.append_column(
        "bytes", pa.nulls(duplicates.num_rows, pa.binary())
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.Table]:
    """Yield the spans to remove, given segments sorted by anchor. Only the last anchor is buffered between batches."""
    buffered = []
    for batch in batches:
        distinct, duplicates = _split_duplicate_segments(
            pa.concat_tables([*buffered, pa.table(batch)])
        )
        yield duplicates
        is_last_anchor = pc.equal(distinct["anchor"], batch["anchor"][-1])
        buffered = [distinct.filter(is_last_anchor)]
        yield from _find_spans_by_anchor(
            distinct.filter(pc.invert(is_last_anchor)), window
        )
    for remaining in buffered:
        yield from _find_spans_by_anchor(remaining, window)


def _find_spans_by_anchor(segments: pa.Table, window: int) -> Iterator[pa.Table]:
    """Yield duplicate spans, indexing whole anchor groups in blocks that fit the CPU cache.

    A segment that is alone in its group can only match itself.
    """
    _, inverse, group_sizes = np.unique(
        segments["anchor"].to_numpy(), return_inverse=True, return_counts=True
    )
    may_match = group_sizes[inverse] > 1
    subsegments = anchors.segments(
        *get_bytes_and_offsets(segments["bytes"].filter(~may_match).combine_chunks()),
        window,
    )
    may_match[~may_match] = (
        np.bincount(subsegments["text"], 1 + subsegments["recurs"]) > 1
    )
    segments = segments.filter(may_match)
    anchor = segments["anchor"].to_numpy()
    blocks = np.searchsorted(np.sort(anchor), anchor) // BLOCK_SEGMENTS
    for block in np.unique(blocks):
        yield _find_duplicate_windows(segments.filter(blocks == block), window)


def _find_duplicate_windows(segments: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows that duplicate an earlier window in `segments`, which must be in corpus order."""
    data, offsets = get_bytes_and_offsets(segments["bytes"].combine_chunks())
    with collection_index(data, offsets, window) as index:
        segment_indices, window_offsets, groups = index.equal_prefixes()

    doc_id, variant, start = (segments[name].to_numpy() for name in _POSITION_KEY)
    doc_rank = prefix_sums((doc_id[1:] != doc_id[:-1]) | (variant[1:] != variant[:-1]))
    positions = ((doc_rank << 32) + start)[segment_indices] + window_offsets
    earliest = np.minimum.reduceat(
        positions, np.flatnonzero(np.diff(groups, prepend=-1))
    )
    is_duplicate = np.zeros(len(data) + len(offsets), bool)
    # A padding slot after each segment prevents runs from merging across segments.
    padded_offsets = offsets + np.arange(len(offsets))
    is_duplicate[padded_offsets[segment_indices] + window_offsets] = (
        positions > earliest[groups]
    )

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(padded_offsets, run_starts, "right") - 1
    shift = start[segment_indices] - padded_offsets[segment_indices]
    return pa.table(
        [
            doc_id[segment_indices],
            variant[segment_indices],
            run_starts + shift,
            run_stops + shift + window - 1,
        ],
        _SPAN_KEY,
    )
