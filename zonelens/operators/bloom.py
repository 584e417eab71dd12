"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine's memory.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one row and sets one bit in each
of that row's eight words. A membership test is a join on the block index.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from zonelens.functions.columns import ColumnOrName, null_as_false
from zonelens.lineage import checkpoint
from zonelens.operators.keyed import BROADCAST_THRESHOLD_BYTES

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_ROW_BYTES = 8 * (1 + len(_WORD_COLUMNS))

# Gives a false positive rate of about 0.03%.
BITS_PER_KEY = 20
# Below this, the false positive rate exceeds one third.
_MIN_BITS_PER_KEY = 4


def build_filter(
    df: DataFrame, key: str, bits_per_key: int = BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter on `key` as (blocks, block, word_0 ... word_7). The key values are not stored."""
    num_keys = df.agg(approx_count_distinct(key)).first()[0]
    num_blocks = num_keys * bits_per_key // _BLOCK_BITS + 1
    return _build_blocks(df, key, num_blocks).select(
        lit(num_blocks).cast("bigint").alias("blocks"), "*"
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`: whether `key` is in the filter. Has rare false positives but no false negatives."""
    metadata = bloom_filter.select("blocks").first()
    joined = df.withColumn(
        "block", _block_index(key, metadata.blocks if metadata else 1)
    ).join(bloom_filter, "block", "left")
    return joined.select(
        *df.columns, null_as_false(_all_bits_set(key)).alias(output_col)
    )


class BroadcastBloomFilter:
    """A broadcast Bloom filter of at most `max_bytes` on the `key` column of the materialized table `build_df`.

    It pre-filters a large table at scan time, whereas a join to `build_df` would have to shuffle that table first.
    False positives pass, as do all rows if there are too many keys for `max_bytes`, so an exact join must follow.
    The filter is sized for one key per row. Pass the key count as `keys`, if known, to avoid a scan of `build_df`.
    """

    def __init__(
        self,
        build_df: DataFrame,
        key: str,
        max_bytes: int = BROADCAST_THRESHOLD_BYTES,
        keys: int | None = None,
    ) -> None:
        keys = build_df.count() if keys is None else keys
        self._blocks = min(
            keys * BITS_PER_KEY // _BLOCK_BITS + 1, max_bytes // _ROW_BYTES
        )
        is_selective = self._blocks * _BLOCK_BITS > keys * _MIN_BITS_PER_KEY
        self._summary = (
            checkpoint(_build_blocks(build_df, key, self._blocks))
            if is_selective
            else None
        )

    def thin(self, df: DataFrame, key: Column) -> DataFrame:
        """Keep the rows whose `key` is null or in the filter, plus any false positives."""
        if self._summary is None:
            return df
        joined = df.join(
            broadcast(self._summary),
            _block_index(key, self._blocks) == col("block"),
            "left",
        )
        return joined.filter(key.isNull() | _all_bits_set(key)).select(*df.columns)


def _build_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    words = [bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS]
    return df.groupBy(_block_index(key, num_blocks).alias("block")).agg(*words)


def _all_bits_set(key: ColumnOrName) -> Column:
    return reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORD_COLUMNS),
    )


def _block_index(key: ColumnOrName, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_mask(key: ColumnOrName, word: str) -> Column:
    """Return the single-bit mask for `key` in `word`. Each word uses a different six-bit slice of a second hash."""
    bit_index = shiftrightunsigned(
        xxhash64(lit("bit"), key), 6 * _WORD_COLUMNS.index(word)
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
