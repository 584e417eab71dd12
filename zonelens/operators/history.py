"""Slowly changing dimension (SCD Type 2) histories from repeated observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from zonelens.lineage import checkpoint
from zonelens.operators.ordering import KeyedSequences


def build_scd2_history(
    observations: DataFrame,
    key: str,
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's distinct observations into one version per run of unchanged `tracked_cols`.

    `order_cols` must start with the observation time. Versions start at 1, and reverting to earlier values creates a
    new one. `valid_to` is the next version's `valid_from`, null for the latest; `observations` is the run's row count.
    """
    state = struct(*tracked_cols)
    has_changed = ~state.eqNullSafe(col("previous_state"))
    versioned = (
        KeyedSequences.of(observations, [key], order_cols)
        .with_previous("previous_state", state)
        .with_count_before("earlier_changes", has_changed)
        .rows()
        .withColumn(
            "version", (col("earlier_changes") + has_changed.cast("int")).cast("int")
        )
    )
    versions = checkpoint(
        versioned.groupBy(key, "version", *tracked_cols).agg(
            F.min(order_cols[0]).alias("valid_from"), count("*").alias("observations")
        )
    )
    end_times = versions.filter(col("version") > 1).select(
        key, (col("version") - 1).alias("version"), col("valid_from").alias("valid_to")
    )
    return versions.join(end_times, [key, "version"], "left").select(
        key, "version", *tracked_cols, "valid_from", "valid_to", "observations"
    )
