"""Row numbers, running totals and ranks that avoid moving a whole table or key into a single task.

A standard window sorts each window partition in one task. These operators first range-partition rows by the sort
order, process each partition independently, and combine the results using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from zonelens.errors import require_positive
from zonelens.functions.documents import json_literal
from zonelens.lineage import checkpoint
from zonelens.operators.keyed import broadcast_if_small, join_lookup


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as `output_col`, beginning at `start`. `order` must have no ties.

    The result is sorted by `order`, so files written from it are also sorted.
    """
    return add_row_numbers_presorted(
        df.repartitionByRange(*order).sortWithinPartitions(*order), output_col, start
    )


def add_row_numbers_presorted(
    sorted_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Like `add_row_numbers`, but skip the shuffle for input that is already range-partitioned and sorted."""
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(sorted_df.withColumns(id_cols))
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    # The lower 33 bits of a monotonically increasing ID hold the row index within its partition.
    local_index = col("_id").bitwiseAND((1 << 33) - 1)
    row_number = (
        get(json_literal(list(offsets), "array<bigint>"), col("_slice")) + local_index
    )
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_id")


def assign_batches(
    df: DataFrame, order: Sequence[Column | str], batch_size: int, first: int = 1
) -> DataFrame:
    """Add `batch_no`, starting at `first`. Every batch except the last has exactly `batch_size` rows."""
    require_positive(batch_size=batch_size)
    numbered = add_row_numbers(df, order, "_index", start=0)
    return numbered.withColumn(
        "batch_no", expr(f"_index div {batch_size:d}") + first
    ).drop("_index")


def position_in_batch(*order: Column | str) -> Column:
    """Return the 1-based row number within each `batch_no`. A standard window is safe as batch size is bounded."""
    return (
        F.row_number()
        .over(Window.partitionBy("batch_no").orderBy(*order))
        .cast("bigint")
    )


@dataclass(frozen=True)
class KeyedSequences:
    """Range-partitioned rows that support running aggregates over an arbitrarily long sequence per key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedSequences:
        """Range-partition `df`. Empty `keys` gives a single sequence. `order` must have no ties within a key."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(checkpoint(partitioned), keys, order)

    def rows(self) -> DataFrame:
        """Return the rows, including any columns added so far."""
        return self.sliced.drop("_slice")

    def with_count_before(self, output_col: str, condition: Column) -> KeyedSequences:
        """Add a running count of the preceding rows in the sequence that match `condition`."""
        return self.with_sum_before(output_col, condition.cast("bigint"))

    def with_sum_before(self, output_col: str, value: Column) -> KeyedSequences:
        """Add a running sum of `value` over the preceding rows in the sequence."""
        df = self._fold_before(output_col, F.sum, value)
        total = coalesce(output_col, lit(0)) + coalesce("_carried", lit(0))
        return replace(self, sliced=df.withColumn(output_col, total).drop("_carried"))

    def with_previous(self, output_col: str, value: Column) -> KeyedSequences:
        """Add the last non-null `value` from the preceding rows in the sequence."""
        df = self._fold_before(
            output_col,
            F.max,
            when(value.isNotNull(), struct(*self.order, value.alias("_value"))),
        )
        return replace(
            self,
            sliced=df.withColumn(
                output_col, coalesce(output_col, "_carried")["_value"]
            ).drop("_carried"),
        )

    def _fold_before(
        self, output_col: str, agg_func: Callable[[Column | str], Column], value: Column
    ) -> DataFrame:
        """Aggregate `value` over each key's preceding rows, in two parts.

        `output_col` covers the current partition, and `_carried` covers all preceding partitions.
        """
        frame = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy(*self.order)
            .rowsBetween(*frame)
        )
        preceding_partitions = (
            Window.partitionBy(*self.keys).orderBy("_slice").rowsBetween(*frame)
        )
        prefix_aggs = (
            self.sliced.groupBy(*self.keys, "_slice")
            .agg(agg_func(value).alias("_carried"))
            .withColumn("_carried", agg_func("_carried").over(preceding_partitions))
            .filter(col("_carried").isNotNull())
        )
        # Only one key can span each partition boundary, so `prefix_aggs` has at most one row per partition.
        local_aggs = self.sliced.withColumn(
            output_col, agg_func(value).over(preceding_rows)
        )
        return join_lookup(
            local_aggs, broadcast(prefix_aggs), [*self.keys, "_slice"], "left"
        )


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add `rank` by descending `count_col` within each key, and `total`, the key's sum of `count_col`.

    Ties share a rank and leave gaps, as in SQL RANK. The window runs over distinct counts, which bounds its size:
    counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    df = checkpoint(df)
    rank_window = Window.partitionBy(*keys).orderBy(desc(count_col))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("_ties"))
        .select(
            *keys,
            count_col,
            (F.sum("_ties").over(rank_window) - col("_ties") + 1)
            .cast("int")
            .alias("rank"),
            F.sum(col("_ties") * col(count_col)).over(total_window).alias("total"),
        )
    )
    return join_lookup(df, broadcast_if_small(ranks), [*keys, count_col])
