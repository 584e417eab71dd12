"""Spark session configuration and function serialization for executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Streaming state grows with the number of keys, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs build large expressions and many stages, so disable call site capture and enlarge the codegen cache.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("zonelens").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def pickle_by_value(func: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
