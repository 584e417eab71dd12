"""Lineage truncation using shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from zonelens import files
from zonelens.errors import InputError

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
CHECKPOINT_DIR_ENV_VAR = "ZONELENS_CHECKPOINT_DIR"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the environment."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if (
        checkpoint_dir is None
        and spark.sparkContext.master.partition("[")[0] == "local"
    ):
        checkpoint_dir = os.environ.get(CHECKPOINT_DIR_ENV_VAR)
    if checkpoint_dir is None:
        raise InputError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return files.qualify_path(spark, checkpoint_dir)


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/zonelens/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so all downstream consumers see the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as Parquet to a new checkpoint path and read them back. The path is deleted on application exit.

    Unlike a checkpoint, this gives the planner accurate size statistics, which iterative jobs need for join selection.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark, "step")
    with _eager_shuffle_cleanup(spark):
        rows.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_with_observation(
    write: Callable[[DataFrame], Result], rows: DataFrame, metric: Column
) -> tuple[Result, Any]:
    """Return the result of `write(rows)` and the aggregate `metric`, observed during the write to avoid a second job."""
    observation = Observation()
    result = write(rows.observe(observation, metric.alias("value")))
    return result, observation.get["value"]
