"""Shuffle-free token counting using a two-tier lookup.

A text's token count is the sum over its pre-tokens. The corpus's frequent pre-tokens are encoded once, and their
token counts are broadcast as a compact hash table. On a table miss, the worker encodes the pre-token and caches its
count. The contents of the two tiers affect only performance, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.errors import require_positive
from zonelens.lineage import materialize, write_with_observation
from zonelens.llm.corpus import whole_text
from zonelens.llm.tasks import (
    BoundedCache,
    WorkerBroadcast,
    get_bytes_and_offsets,
    map_text_batches,
    to_python_strings,
    prefix_sums,
    iter_slices,
)
from zonelens.llm.vocabulary import pre_tokenize, read_model

LOOKUP_TABLE_WORDS = 1 << 16
MAX_CACHED_CHARACTERS = 4_000_000
SUMMARIES_PER_MERGE = 16

_KEY_BYTES = 15
_SLOTS_PER_WORD = 4
_SLOT_DTYPE = np.dtype([("low", np.uint64), ("high", np.uint64), ("tokens", np.uint8)])
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SUMMARY_SCHEMA = "words array<string>, counts array<bigint>"


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    frequent_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add `n_tokens`, the number of SentencePiece tokens in the full `text`, excluding special tokens.

    Pass a precomputed result of `find_frequent_pre_tokens` as `frequent_words` to scan `docs` only once. Null or
    empty text has 0 tokens. Rows are counted independently, including duplicates. Other columns pass through, even
    if null, and an existing `n_tokens` column is replaced.
    """
    model = read_model(model_path)
    table = build_token_count_table(
        model,
        find_frequent_pre_tokens(docs) if frequent_words is None else frequent_words,
    )
    counter = WorkerBroadcast(docs.sparkSession, TokenCounter, model, table)
    return docs.withColumn(
        "n_tokens",
        map_text_batches(lambda texts: counter.get().count(texts), "bigint", "text"),
    )


def find_frequent_pre_tokens(
    docs: DataFrame, size: int = LOOKUP_TABLE_WORDS
) -> list[str]:
    """Return the approximate top `size` pre-tokens that fit in a table key, in descending order of frequency.

    Each task maintains one summary of at most `size` entries, and the summaries are merged by tree aggregation.
    """
    require_positive(size=size)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][row_slice].cast(pa.string())
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        return _summary(map(_count_words, texts), size)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["words"], batch["counts"])
        )
        return _summary(
            (
                pa.table({"word": words.values, "count": counts.values})
                for words, counts in rows
            ),
            size,
        )

    summaries = docs.select(whole_text().alias("text")).mapInArrow(
        summarize_partition, _SUMMARY_SCHEMA
    )
    while True:
        summaries, count = write_with_observation(materialize, summaries, F.count("*"))
        if count <= 1:
            return summaries.first().words if count else []
        summaries = summaries.coalesce(
            math.ceil(count / SUMMARIES_PER_MERGE)
        ).mapInArrow(merge_summaries, _SUMMARY_SCHEMA)


def _count_words(texts: pa.Array) -> pa.Table:
    counts = pa.table(
        pre_tokenize(texts)[0].value_counts().flatten(), ["word", "count"]
    )
    return counts.filter(pc.less_equal(pc.binary_length(counts["word"]), _KEY_BYTES))


def _summary(counts: Iterable[pa.Table], size: int) -> Iterator[pa.RecordBatch]:
    """Yield one row with the approximate top `size` words and their counts, or nothing if there is no input."""
    running_top = []
    for table in counts:
        totals = (
            pa.concat_tables([*running_top, table])
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        totals = pa.table({"word": totals["word"], "count": totals["count_sum"]})
        running_top = [
            totals.take(
                pc.array_sort_indices(totals["count"], order="descending")[:size]
            )
        ]
    for top_words in running_top:
        list_arrays = [
            pa.ListArray.from_arrays([0, top_words.num_rows], column.combine_chunks())
            for column in top_words.columns
        ]
        yield pa.record_batch(list_arrays, ["words", "counts"])


def build_token_count_table(model: bytes, words: Iterable[str]) -> np.ndarray:
    """Build a hash table of token counts. Each 17-byte slot stores a full key; on collision, the first word is kept."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    words = [word for word in words if len(word.encode()) <= _KEY_BYTES]
    table = np.zeros(max(1, _SLOTS_PER_WORD * len(words)), _SLOT_DTYPE)
    low, high, slots = _keys(pa.array(words, pa.string()), len(table))
    slots, first_indices = np.unique(slots, return_index=True)
    table["low"][slots], table["high"][slots] = low[first_indices], high[first_indices]
    table["tokens"][slots] = [
        _encoded_length(tokenizer, words[index]) for index in first_indices
    ]
    return table


class TokenCounter:
    """A per-worker token counter backed by the broadcast lookup table and a local cache for misses."""

    def __init__(self, model: bytes, table: np.ndarray) -> None:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._table = table
        self.cache = BoundedCache(
            lambda word: _encoded_length(tokenizer, word), MAX_CACHED_CHARACTERS
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words, offsets = pre_tokenize(texts)
        low, high, slots = _keys(words, len(self._table))
        entries = self._table.take(slots)
        token_counts = entries["tokens"].astype(np.int64)
        miss_indices = np.flatnonzero(
            (entries["low"] != low) | (entries["high"] != high)
        )
        missed_words = words.take(miss_indices).dictionary_encode()
        lengths = np.fromiter(
            map(self.cache.__getitem__, to_python_strings(missed_words.dictionary)),
            np.int64,
        )
        token_counts[miss_indices] = lengths[missed_words.indices.to_numpy()]
        return pa.array(np.diff(prefix_sums(token_counts)[offsets]))


def _keys(
    words: pa.Array, slot_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two integers, and compute its hash table slot."""
    data, offsets = get_bytes_and_offsets(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    high = uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    high |= np.minimum(lengths, _KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
    hashes = (low * _HASH_MULTIPLIER + high) * _HASH_MULTIPLIER >> np.uint64(32)
    return low, high, (hashes * np.uint64(slot_count) >> np.uint64(32)).astype(np.int64)


def _encoded_length(tokenizer: sentencepiece.SentencePieceProcessor, word: str) -> int:
    """Return the number of tokens in a pre-token.

    The leading space is stripped because SentencePiece adds it back. It doesn't do so for empty input, so a lone
    space is explicitly counted as one token.
    """
    return len(tokenizer.encode(word[1:])) or 1
