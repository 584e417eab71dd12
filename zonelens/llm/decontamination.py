"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenised into words: runs of digits, ASCII letters (lowercased) and non-ASCII characters. The
automaton holds every window of consecutive words (n-gram) of every benchmark item. One pass over a document finds all
matches, which are then mapped back to offsets in the original text.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from zonelens.errors import require_positive
from zonelens.lineage import materialize
from zonelens.llm.corpus import document_key, whole_text
from zonelens.llm.spans import merge_spans
from zonelens.llm.tasks import WorkerBroadcast, map_each_text
from zonelens.operators.keyed import join_lookup
from zonelens.operators.ordering import KeyedSequences

WINDOW_WORDS = 10
# A worker's automaton takes about 400 bytes of memory for each byte of benchmark text.
AUTOMATON_TEXT_BYTES = 512 << 10

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")
_POSITION_SCHEMA = "struct<word: bigint, offset: bigint>"
_MATCHES_SCHEMA = f"n_words bigint, spans array<struct<start: {_POSITION_SCHEMA}, stop: {_POSITION_SCHEMA}>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), `item_ids` and `spans` for each row of `docs`.

    Windows come from each of the benchmark's `fields`, such as question and answer; a field shorter than `window`
    words forms a single window. `item_ids` are distinct and sorted as strings. `spans` are the maximal runs of matched
    words, as [`start`, `stop`) in code points of the original text.

    Null texts have no words, and an empty benchmark matches nothing. An item with a null id still matches but is
    omitted from `item_ids`. Duplicate documents each get a result row, and no other column is read.

    The benchmark size is computed first. Up to `automaton_text_bytes`, one automaton is used and `docs` is not
    shuffled. A larger benchmark is processed in batches of that size, one pass per batch, with the same result.
    """
    scanned = _scan_for_matches(
        docs.select("doc_id", "text"), benchmark, fields, window, automaton_text_bytes
    )
    n_hit = aggregate(
        "found.spans",
        lit(0).cast("bigint"),
        lambda n, span: n + span.stop.word - span.start.word,
    )
    spans = transform(
        "found.spans",
        lambda span: struct(
            span.start.offset.alias("start"), span.stop.offset.alias("stop")
        ),
    )
    return scanned.select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        "found.item_ids",
        spans.alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns."""
    scanned = _scan_for_matches(docs, benchmark, fields, window, automaton_text_bytes)
    return scanned.filter(array_size("found.spans") == 0).select("row.*")


def _scan_for_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    max_bytes: int,
) -> DataFrame:
    """Return each input row as a `row` struct, with its benchmark matches in `found`."""
    require_positive(window=window, automaton_text_bytes=max_bytes)

    def search_batch(items: list[tuple]) -> DataFrame:
        matcher = WorkerBroadcast(docs.sparkSession, WindowMatcher, items, window)
        matches = map_each_text(
            lambda text: matcher.get().search(text), _MATCHES_SCHEMA, "text"
        )
        return docs.select(
            struct("*").alias("row"),
            document_key().alias("doc_key"),
            matches.alias("found"),
        )

    scans = map(search_batch, _iter_benchmark_batches(benchmark, fields, max_bytes))
    first_scan = next(scans)
    hits = [
        materialize(scan.filter(array_size("found.spans") > 0).drop("row").distinct())
        for scan in scans
    ]
    if not hits:
        return first_scan
    extra_hits = (
        reduce(DataFrame.union, hits)
        .groupBy("doc_key")
        .agg(collect_list("found").alias("more"))
    )
    return join_lookup(first_scan, extra_hits, ["doc_key"], "left").withColumn(
        "found", _merge_matches(col("found"), col("more"))
    )


def _merge_matches(matches: Column, extra_matches: Column) -> Column:
    all_matches = array_append(coalesce(extra_matches, array(matches)), matches)
    item_ids = sort_array(array_distinct(flatten(all_matches.item_ids)))
    spans = merge_spans(flatten(all_matches.spans), lambda position: position.word)
    return matches.withField("spans", spans).withField("item_ids", item_ids)


def _iter_benchmark_batches(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[tuple]]:
    """Yield at least one batch of (id, text). A batch may exceed `max_bytes` by less than the size of its last item."""
    texts = explode(array(*map(whole_text, fields)))
    items = benchmark.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield list(map(tuple, items.collect()))
        return
    with_offsets = (
        KeyedSequences.of(items, [], ["item_id", "text"])
        .with_sum_before("before", item_bytes)
        .rows()
    )
    with_offsets = materialize(
        with_offsets.withColumn("part", floor(col("before") / max_bytes))
    )
    for batch_id in range(math.ceil(total_bytes / max_bytes)):
        if (
            batch := with_offsets.filter(col("part") == batch_id)
            .select("item_id", "text")
            .collect()
        ):
            yield list(map(tuple, batch))


class WindowMatcher:
    """Aho-Corasick matcher for a batch of benchmark items. Patterns are space-padded to match only whole words."""

    def __init__(self, items: list[tuple[str | None, str]], window: int) -> None:
        ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            if words := _tokenize(text):
                for start in range(max(1, len(words) - window + 1)):
                    ids_by_pattern[_join_and_pad(words[start : start + window])].add(
                        item_id
                    )
        self._item_ids = [
            tuple(item_ids - {None}) for item_ids in ids_by_pattern.values()
        ]
        self._lengths = np.array([pattern.count(" ") - 1 for pattern in ids_by_pattern])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def search(self, text: str) -> tuple[int, list[tuple], list[str]]:
        """Return the word count, the matched spans with (word index, offset) endpoints, and the matching item ids."""
        words = _tokenize(text)
        normalized = _join_and_pad(words)
        matches = np.fromiter(
            self._automaton.iter(normalized) if self._item_ids else (), (np.int64, 2)
        )
        if not len(matches):
            return len(words), [], []
        ends, pattern_ids = matches.T
        spaces = np.flatnonzero(
            np.frombuffer(normalized.encode("latin-1"), np.uint8) == ord(" ")
        )
        stops = np.searchsorted(spaces, ends)
        start_counts = np.bincount(
            stops - self._lengths[pattern_ids], minlength=len(spaces)
        )
        is_hit = np.cumsum(start_counts - np.bincount(stops, minlength=len(spaces))) > 0
        runs = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
        word_offsets = np.fromiter(
            (word.span() for word in _WORD.finditer(text)), (np.int64, 2)
        )
        spans = [
            ((start, word_offsets[start, 0]), (stop, word_offsets[stop - 1, 1]))
            for start, stop in runs
        ]
        return (
            len(words),
            spans,
            sorted(
                {
                    item_id
                    for i in np.unique(pattern_ids)
                    for item_id in self._item_ids[i]
                }
            ),
        )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _join_and_pad(words: list[bytes]) -> str:
    """Join and pad words with spaces. Decoding one character per byte keeps the automaton's alphabet small."""
    return f" {b' '.join(words).decode('latin-1')} "
