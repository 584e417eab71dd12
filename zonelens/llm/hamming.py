"""Find pairs of 64-bit values within a small Hamming distance using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, such that the thresholds sum to d - m + 1.
Any two values within distance d are then within the threshold in at least one part (Qin et al., "GPH: Similarity
search in Hamming space", 2018). Correlated bits are grouped into the same part, so a value that is common in one
part tends to be rare in another. For each value, choose the thresholds with the lowest estimated cost, probe an
index of the parts, and verify the resulting candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from zonelens.errors import InputError, require_positive
from zonelens.lineage import materialize
from zonelens.operators.keyed import broadcast_if_small, join_lookup

BITS = 64
LARGEST_DISTANCE = 7
BUCKET_LIMIT = 256
# Cost of one additional probe, relative to verifying one candidate.
PROBE_COST = 2

_HISTOGRAM_BITS = 11
_BUCKET_KEY_COLUMNS = ["mask", "key"]


def find_close_pairs(
    values: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all pairs `a` < `b` within Hamming distance `max_distance`, possibly with duplicates.

    `values` must be materialized and have a `value` column without duplicates. Buckets larger than `bucket_limit`
    are split on additional bits, which bounds the candidates per probe without losing any pairs.
    """
    require_positive(bucket_limit=bucket_limit)
    if not 0 <= max_distance <= LARGEST_DISTANCE:
        raise InputError(
            f"max_distance must be from 0 to {LARGEST_DISTANCE}, not {max_distance}"
        )
    allocator = plan_thresholds(values, max_distance)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from allocator.probes(batch["value"].to_numpy())

    probes = values.mapInArrow(generate_probes, "mask bigint, key bigint, value bigint")
    masks = lit([_build_bitmask(part) for part in allocator.parts]).cast(
        "array<bigint>"
    )
    index = values.select(explode(masks).alias("mask"), "value").withColumn(
        "key", expr("value & mask")
    )
    # A bucket above this size has more than `max_distance` unmasked bits, so it can always be split.
    limit = max(bucket_limit, 1 << max_distance)
    pair_dfs = []
    while True:
        hot_keys = broadcast_if_small(
            index.groupBy(_BUCKET_KEY_COLUMNS)
            .count()
            .filter(col("count") > limit)
            .drop("count")
        )
        hot_masks = [row.mask for row in hot_keys.select("mask").distinct().collect()]
        pair_dfs.append(
            _verify_candidates(
                *(
                    join_lookup(df, hot_keys, _BUCKET_KEY_COLUMNS, "left_anti")
                    for df in (probes, index)
                ),
                max_distance,
            )
        )
        if not hot_masks:
            return reduce(DataFrame.union, pair_dfs)
        skewed_dfs = (
            join_lookup(df, hot_keys, _BUCKET_KEY_COLUMNS, "left_semi")
            for df in (probes, index)
        )
        probes, index = (
            materialize(_split_buckets(df, hot_masks, max_distance))
            for df in skewed_dfs
        )


def _verify_candidates(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    candidates = probes.withColumnRenamed("value", "a").join(
        index.withColumnRenamed("value", "b"), _BUCKET_KEY_COLUMNS
    )
    return candidates.filter(f"a < b and bit_count(a ^ b) <= {max_distance:d}").select(
        "a", "b"
    )


def _split_buckets(
    entries: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Extend each key with each of `max_distance` + 1 blocks of unmasked bits. Close pairs match on at least one."""
    blocks = lit(None)
    for mask in masks:
        unmasked_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        block_masks = [
            _build_bitmask(unmasked_bits[offset :: max_distance + 1])
            for offset in range(max_distance + 1)
        ]
        blocks = coalesce(
            when(col("mask") == mask, lit(block_masks).cast("array<bigint>")), blocks
        )
    exploded = entries.withColumn("block", explode(blocks))
    return exploded.selectExpr(
        "mask | block as mask", "key | (value & block) as key", "value"
    ).distinct()


def plan_thresholds(values: DataFrame, max_distance: int) -> ThresholdAllocator:
    """Group the bits into parts and build the histograms used for cost estimation.

    Both steps scan all values but collect only fixed-size statistics to the driver.
    """
    cooccurrences = _sum_batch_statistics(
        values, _count_bit_cooccurrences, (BITS, BITS)
    )
    count = max(1, values.count())
    # Keep parts wide enough that uniformly distributed data would have at most 64 values per bucket.
    part_count = min(max_distance + 1, max(2, BITS // max(1, count.bit_length() - 6)))
    parts = group_bits(cooccurrences / count, part_count)
    sections = [section for part in parts for section in _split_into_sections(part)]

    def build_histograms(batch: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(_extract_bits(batch, bits), minlength=1 << _HISTOGRAM_BITS)
                for bits in sections
            ]
        )

    frequencies = (
        _sum_batch_statistics(
            values, build_histograms, (len(sections), 1 << _HISTOGRAM_BITS)
        )
        / count
    )
    return ThresholdAllocator(
        parts, dict(zip(sections, frequencies)), count, max_distance
    )


def group_bits(joint_frequencies: np.ndarray, part_count: int) -> list[tuple[int, ...]]:
    """Group bits into evenly sized parts, greedily adding the bit most correlated with the current part.

    `joint_frequencies[i, j]` is the fraction of values with both bits i and j set.
    """
    marginals = joint_frequencies.diagonal()
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    correlation = np.abs(joint_frequencies - np.outer(marginals, marginals)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(part_count, 0, -1):
        size = len(unassigned) // remaining_parts
        part = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(
                    correlation[np.ix_(part, unassigned)].sum(axis=0).argmax()
                )
            )
        parts.append(tuple(part))
    return parts


class ThresholdAllocator:
    """Allocate thresholds per value, estimating candidate counts from histograms of short sections of each part."""

    def __init__(
        self,
        parts: list[tuple[int, ...]],
        freqs: dict[tuple, np.ndarray],
        count: int,
        max_distance: int,
    ):
        self.parts = parts
        self._count = count
        self._max_distance = max_distance
        self._by_distance = {
            bits: _by_distance(freq, len(bits), max_distance)
            for bits, freq in freqs.items()
        }

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, with one row per part and one column per value.

        A threshold t uses t + 1 units of a total budget of `max_distance` + 1.
        """
        budget = self._max_distance + 1
        min_costs = np.full((budget + 1, len(values)), np.inf)
        min_costs[0] = 0
        choices = []
        for part in self.parts:
            costs = self.costs(values, part)
            options = [
                min_costs[used::-1] + costs[: used + 1] for used in range(budget + 1)
            ]
            choices.append(np.stack([option.argmin(axis=0) for option in options]))
            min_costs = np.stack([option.min(axis=0) for option in options])
        remaining_budget = np.full(len(values), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.insert(0, choice[remaining_budget, np.arange(len(values))])
            remaining_budget -= allocations[0]
        return np.stack(allocations) - 1

    def probes(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches of all probe keys within the threshold for each value and part."""
        for part, thresholds in zip(self.parts, self.thresholds(values)):
            for distance in range(thresholds.max(initial=-1) + 1):
                queries = values[thresholds >= distance]
                mask = np.full(len(queries), _build_bitmask(part), np.int64)
                for flipped in combinations(part, distance):
                    yield pa.record_batch(
                        {
                            "mask": mask,
                            "key": (queries ^ _build_bitmask(flipped)) & mask,
                            "value": queries,
                        }
                    )

    def costs(self, values: np.ndarray, part: tuple[int, ...]) -> np.ndarray:
        """Estimate the combined verification and probe cost for each threshold (starting at -1) and value."""
        distances = range(self._max_distance + 1)

        def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    (left[: distance + 1] * right[distance::-1]).sum(axis=0)
                    for distance in distances
                ]
            )

        selectivity = reduce(
            convolve,
            (
                self._by_distance[bits][:, _extract_bits(values, bits)]
                for bits in _split_into_sections(part)
            ),
        )
        num_keys = np.array(
            [[math.comb(len(part), distance)] for distance in distances]
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                np.cumsum(self._count * selectivity + PROBE_COST * num_keys, axis=0),
            ]
        )


def _by_distance(frequencies: np.ndarray, width: int, max_distance: int) -> np.ndarray:
    """Return the fraction of values at each exact Hamming distance from each `width`-bit key."""
    distribution = np.zeros((max_distance + 1, len(frequencies)))
    distribution[0] = frequencies
    for bit in range(width):
        distribution[1:] += distribution[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return distribution


def _sum_batch_statistics(
    values: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `statistic` to each batch of values and sum the resulting count arrays."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (statistic(batch["value"].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "count": total[total != 0]}
        )

    cells = (
        values.mapInArrow(sum_partition, "cell bigint, count double")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    return np.bincount(
        cells[0].to_numpy(), cells[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _split_into_sections(part: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        part[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(part), _HISTOGRAM_BITS)
    ]


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = (values[:, None] >> np.arange(BITS) & 1).astype(float)
    return bits.T @ bits


def _extract_bits(values: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    """Pack the selected bits of each value into an integer."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
