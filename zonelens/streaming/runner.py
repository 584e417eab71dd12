"""Helpers for running streaming queries that write to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from zonelens.operators.keyed import latest_per_key
from zonelens.sources.stored import OutputStore, to_struct_type

BYTES_PER_BATCH = 64 << 30
BATCHES_PER_COMPACTION = 50


class UpsertTable:
    """A keyed merge-on-read table that micro-batches can upsert into without rewriting the whole table.

    Each batch appends its changed rows with its batch ID, and readers take the latest row per key. A replayed batch
    appends the same rows again, so upserts are idempotent for readers. The changelog is compacted periodically. If
    `removed` names a tombstone column, reads and compaction drop the keys that it marks as deleted.
    """

    def __init__(
        self,
        outputs: OutputStore,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = BATCHES_PER_COMPACTION,
        removed: str | None = None,
    ):
        schema = to_struct_type(schema)
        self._log = outputs.table(
            name, StructType([*schema, StructField("batch_id", LongType())])
        )
        self._columns = [name for name in schema.names if name != removed]
        self._is_present = ~col(removed) if removed else lit(True)
        self._keys = keys
        self._compact_every = compact_every

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes. Rows with the same key within a batch must be identical."""
        if batch_id and batch_id % self._compact_every == 0:
            self._log.replace(self._newest(before=batch_id))
        self._log.append(changes.withColumn("batch_id", lit(batch_id).cast("bigint")))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to batch `before`, which is stable if that batch is replayed."""
        return self._newest(before).select(*self._columns)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows written by the latest batch, `batch_id`, including duplicates from replays."""
        return (
            self._log.read().filter(col("batch_id") == batch_id).select(*self._columns)
        )

    def _newest(self, before: int | None) -> DataFrame:
        changelog = self._log.read()
        visible_changes = (
            changelog if before is None else changelog.filter(col("batch_id") < before)
        )
        return latest_per_key(visible_changes, self._keys, ["batch_id"]).filter(
            self._is_present
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. For use with `foreach_batch_sink`.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregate combines them before the
    shuffle. In a stream, `current_timestamp` returns the batch timestamp, which stays the same on replay.
    """
    timestamped = df.withColumn("batch_time", current_timestamp())
    flagged = timestamped.groupBy(*df.columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged.filter("is_new").drop("is_new")


def foreach_batch_sink(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode sink that calls `process_batch(batch_df, batch_id)`. A restart may replay the last batch."""
    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_available_now(outputs: OutputStore, **sinks: DataStreamWriter) -> None:
    """Run the named sinks concurrently, each from its own checkpoint, until all available files are processed."""
    queries = []
    try:
        for name, sink in sinks.items():
            writer = sink.option(
                "checkpointLocation", outputs.path(f"checkpoints/{name}")
            )
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def materialize_aggregate(
    outputs: OutputStore, name: str, aggregate: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming `aggregate` by `keys` into table `name`, and return it after processing available input."""
    table = UpsertTable(outputs, name, aggregate.schema, keys)
    run_available_now(outputs, **{name: foreach_batch_sink(aggregate, table.upsert)})
    return table.read()
