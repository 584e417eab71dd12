"""Hilbert curve sharding over multiple metadata columns, enabling file skipping for filters on any of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct, xxhash64

from zonelens.errors import InputError, require_positive
from zonelens.functions.documents import json_literal
from zonelens.llm.hilbert import curve_index
from zonelens.operators.ordering import KeyedSequences, add_row_numbers
from zonelens.sources.tables import require_columns

GRID_BITS = 10
MAX_GRID_BITS = 16


def assign_shards(
    df: DataFrame, dimensions: Sequence[str], shard_count: int, bits: int = GRID_BITS
) -> DataFrame:
    """Add or replace `curve_index`, `shard` and `slot` (0-based position in the shard). Other columns pass through.

    Each dimension is quantised into 2 ** `bits` bins by global rank, so skew doesn't distort the grid. Nulls sort
    first. Rows are sorted along the Hilbert curve and split into shards whose row counts differ by at most one, even
    if one grid cell holds most rows. Ties within a cell are broken by a hash of the whole row, so duplicate rows get
    consecutive positions. If there are fewer rows than shards, some shards are empty.
    """
    require_positive(shard_count=shard_count, bits=bits, dimensions=len(dimensions))
    require_columns(df, dimensions, "The table to shard")
    if bits > min(MAX_GRID_BITS, 63 // len(dimensions)):
        raise InputError(f"{bits} bits are too many for {len(dimensions)} dimensions")
    row_count = df.count()
    quantile_bins = [
        _compute_quantile_bins(
            df.select(_quoted_column(name).alias("value")), row_count, bits
        )
        for name in dimensions
    ]

    def compute_hilbert_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            curve_index(
                np.stack(
                    [
                        _assign_bins(values, *bins)
                        for values, bins in zip(columns, quantile_bins)
                    ]
                ),
                bits,
            )
        )

    hilbert_index = arrow_udf(compute_hilbert_index, "bigint")(
        *(_quoted_column(name) for name in dimensions)
    )
    indexed = df.select(struct("*").alias("row"), hilbert_index.alias("curve_index"))
    ordered = add_row_numbers(
        indexed,
        ["curve_index", xxhash64(col("row").cast("string"))],
        "position",
        start=0,
    )
    shard = expr(f"cast(position * {shard_count:d} div {max(1, row_count):d} as int)")
    shard_offsets = json_literal(
        [-(-shard_id * row_count // shard_count) for shard_id in range(shard_count)],
        "array<bigint>",
    )
    new_columns = {
        "curve_index": col("curve_index"),
        "shard": shard,
        "slot": col("position") - shard_offsets[shard],
    }
    output_row = reduce(
        lambda row, field: row.withField(*field), new_columns.items(), col("row")
    )
    return ordered.select(output_row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, dimensions: Sequence[str], shard_count: int, path: str
) -> DataFrame:
    """Write the rows to `data/shard=<n>` under the new directory `path`, then write and return the `manifest`.

    The manifest records each shard's `n_rows` and its min (`lowest`) and max (`highest`) in every dimension.
    """
    spark = df.sparkSession
    sharded = assign_shards(df, dimensions, shard_count)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/data"
    )
    min_values, max_values = (
        struct(*(agg_func(_quoted_column(name)).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    shard_stats = [
        count("*").alias("n_rows"),
        min_values.alias("lowest"),
        max_values.alias("highest"),
    ]
    sharded.limit(0).write.parquet(f"{path}/schema")
    sharded.groupBy("shard").agg(*shard_stats).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows whose dimensions fall within the inclusive `ranges`, using the manifest to prune shards."""
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/data"
    )
    for name, (low, high) in ranges.items():
        df = df.filter(_quoted_column(name).between(low, high))
    return df.filter(col("shard").isin(find_matching_shards(spark, path, ranges)))


def find_matching_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of the shards whose min/max bounds overlap all `ranges`."""
    shards = spark.read.parquet(f"{path}/manifest")
    for name, (low, high) in ranges.items():
        shards = shards.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
    return sorted(row.shard for row in shards.select("shard").collect())


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col(f"`{name.replace('`', '``')}`")


def _compute_quantile_bins(
    values: DataFrame, row_count: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bounds and ids of the non-empty bins. Each value is binned by its midrank."""
    counts = values.groupBy("value").count()
    ranked = (
        KeyedSequences.of(counts, [], ["value"])
        .with_sum_before("before", col("count"))
        .rows()
    )
    bin_id = expr(f"(before + count div 2) * {1 << bits:d} div {max(1, row_count):d}")
    bins = (
        ranked.filter("value is not null")
        .groupBy(bin_id.alias("cell"))
        .agg(F.min("value").alias("lowest"))
    )
    bins = bins.toArrow().sort_by("cell")
    return bins["lowest"].to_numpy(), bins["cell"].to_numpy()


def _assign_bins(
    values: pa.Array, lower_bounds: np.ndarray, bin_ids: np.ndarray
) -> np.ndarray:
    assigned_bins = np.zeros(len(values), np.int64)
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    assigned_bins[values.is_valid().to_numpy(zero_copy_only=False)] = bin_ids[
        np.searchsorted(lower_bounds, non_null, "right") - 1
    ]
    return assigned_bins
