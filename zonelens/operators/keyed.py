"""Picking and joining by key, safe when one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    min_by,
    octet_length,
    struct,
    to_json,
)

from zonelens.lineage import checkpoint, write_with_observation

BROADCAST_THRESHOLD_BYTES = 32 << 20


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Per key, the whole row that is highest in `order`. Each task shuffles at most one row per key."""
    return _select_row_per_key(rows, keys, order, max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Per key, the whole row that is lowest in `order`. Each task shuffles at most one row per key."""
    return _select_row_per_key(rows, keys, order, min_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    choose: Callable,
) -> DataFrame:
    others = [name for name in rows.columns if name not in keys]
    picked = rows.groupBy(*keys).agg(
        choose(struct(*others), struct(*order)).alias("_picked")
    )
    return picked.select(*keys, "_picked.*")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, in which a key may be very frequent, to a `lookup` with few rows per key. Null keys match.

    Adaptive execution broadcasts the lookup if its measured size allows, and otherwise splits the frequent
    key over many tasks. It can only split when both sides come straight from a shuffle, which is not so when the
    lookup was just aggregated by the same key. Null-safe equality partitions differently from that aggregate and
    so brings the shuffle back.
    """
    renamed = {key: f"_lookup_{key}" for key in keys}
    same_key = [col(key).eqNullSafe(col(other)) for key, other in renamed.items()]
    return rows.join(lookup.withColumnsRenamed(renamed), same_key, how).drop(
        *renamed.values()
    )


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Compute a lookup now, and mark it for broadcast if its measured size is at most `max_bytes`.

    Use this where there may be very few keys. Adaptive execution would find out only after it has shuffled the
    other side, and would then read that with no more tasks than there are keys.
    """
    lookup, size = write_with_observation(
        checkpoint, lookup, F.sum(octet_length(to_json(struct(*lookup.columns))))
    )
    return broadcast(lookup) if (size or 0) <= max_bytes else lookup
