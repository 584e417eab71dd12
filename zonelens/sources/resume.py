"""Incremental writes of per-domain results, so interrupted or rerun jobs skip completed work."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from zonelens import files
from zonelens.errors import require_positive
from zonelens.functions.text import parse_count
from zonelens.lineage import checkpoint
from zonelens.operators.keyed import broadcast_if_small, join_lookup
from zonelens.sources.formats import LENIENT_TEXT, FileFormat
from zonelens.sources.stored import BASE, OutputStore, StoredTable, list_current_parts
from zonelens.sources.tables import scan_table

log = logging.getLogger(__name__)

# One Spark job per batch would underutilize the cluster. Commits contain 1, 2, 4, ... batches, up to this limit.
BATCHES_PER_COMMIT = 256
# A commit costs several jobs regardless of size, so commits of small batches keep doubling up to this many rows.
ROWS_PER_COMMIT = 12_800_000
# Sentinel for `batches_per_commit` that lets `max_batches_per_commit` choose the limit.
AUTO_BATCHES_PER_COMMIT = -1

# The fingerprint is a hash of the batch's domains, so changing them invalidates the ledger entry.
LEDGER_SCHEMA = "batch_no bigint, fingerprint bigint, domains bigint, saved bigint, input_stamp string"

_PARQUET_BY_COMMIT = FileFormat("parquet", {"partitionBy": "commit_no"})


def input_stamp(
    spark: SparkSession, data_dir: str, table_names: Sequence[str], *settings: object
) -> str:
    """Return a digest of `settings` and the tables' file paths, sizes and mtimes. No data columns are read."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hashes_df = reduce(
        DataFrame.union,
        (scan_table(spark, data_dir, name).select(file_hash) for name in table_names),
    )
    digest = hashes_df.distinct().agg(bit_xor("file")).first()[0]
    return hashlib.sha256(repr((digest, settings)).encode()).hexdigest()[:16]


def is_complete(table: StoredTable, input_digest: str) -> bool:
    """Return whether a run on this input completed and `table` has not been written to since."""
    parts = list_current_parts(table.spark, table.path)
    return bool(parts) and files.exists(
        table.spark, f"{parts[-1]}/_complete-{input_digest}"
    )


def mark_complete(table: StoredTable, input_digest: str) -> None:
    """Write a completion marker for this input. Any later write to `table` invalidates the marker."""
    for part in list_current_parts(table.spark, table.path)[-1:]:
        files.create_empty_file(table.spark, f"{part}/_complete-{input_digest}")


def filter_unsaved_observations(
    observations_df: DataFrame, table: StoredTable, domain: Column | None = None
) -> DataFrame:
    """Keep observations whose `domain` is null or not in `table`. Only the key is used, so this can precede parsing."""
    if not table.exists():
        return observations_df
    keyed_df = observations_df.withColumn(
        "_subject", col("domain") if domain is None else domain
    )
    unsaved_keys_df = (
        keyed_df.select("_subject")
        .distinct()
        .join(table.read().selectExpr("domain AS _subject"), "_subject", "anti")
    )
    return join_lookup(
        keyed_df, broadcast_if_small(unsaved_keys_df), ["_subject"], "left_semi"
    ).drop("_subject")


def max_batches_per_commit(
    batch_size: int, batches_per_commit: int = AUTO_BATCHES_PER_COMMIT
) -> int:
    """Return the batch limit per commit: the requested value, or enough to amortize the fixed commit overhead."""
    if batches_per_commit != AUTO_BATCHES_PER_COMMIT:
        return batches_per_commit
    require_positive(batch_size=batch_size)
    return max(BATCHES_PER_COMMIT, ROWS_PER_COMMIT // batch_size)


def commit_number(batch_index: Column, batches_per_commit: int) -> Column:
    """Map a 1-based `batch_index` to its commit number. Commits start at one batch and double up to the limit."""
    require_positive(batches_per_commit=batches_per_commit)
    return length(F.bin(least(batch_index, lit(batches_per_commit)))) + floor(
        batch_index / batches_per_commit
    )


def stage_commits(
    outputs: OutputStore, name: str, build_rows: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Stage `build_rows()` as `name`, partitioned by `commit_no`, and yield each partition in order.

    Rows already staged by an interrupted run are reused.
    """
    spark, path = outputs.spark, outputs.path(name)
    if not list_current_parts(spark, path):
        staged_df = build_rows().hint("rebalance", "commit_no")
        outputs.table(name, staged_df.schema, _PARQUET_BY_COMMIT).replace(staged_df)
    [part] = list_current_parts(spark, path)
    for commit_no in sorted(
        int(folder.partition("=")[2])
        for folder in files.list_child_names(spark, part, "commit_no=*")
    ):
        yield spark.read.parquet(f"{part}/commit_no={commit_no}")


def save_in_batches(
    outputs: OutputStore,
    table: StoredTable,
    input_digest: str,
    build_batches: Callable[[], DataFrame],
    build_results: Callable[[], DataFrame],
    batches_per_commit: int = BATCHES_PER_COMMIT,
    reset: bool = False,
) -> DataFrame:
    """Append `build_results()` for the distinct domains in `build_batches()` to `table`, and return the full table.

    `build_batches()` assigns each `domain` a `batch_no`. After each commit, one entry per completed batch is appended
    to the ledger `<name>_batches`. These batches are skipped until `input_digest` changes, and then only their unsaved
    domains are reprocessed. Results are staged under `<name>_staged`, so a restart on the same input avoids
    recomputation. `reset` clears the table and the ledger first.
    """
    table_name = table.path.rpartition("/")[2]
    ledger = outputs.table(f"{table_name}_batches", LEDGER_SCHEMA)
    if reset:
        ledger.replace(ledger.read().limit(0))
        table.clear()
    elif is_complete(table, input_digest):
        return table.read()
    elif ledger.exists() and table.read().isEmpty():
        log.warning("%s is missing or empty; its batches are due again", table.path)
        ledger.clear()

    def build_staged_rows() -> DataFrame:
        pending_df = _exclude_saved_batches(build_batches(), ledger).select(
            "domain", "batch_no"
        )
        commits_df = pending_df.withColumn(
            "commit_no", commit_number(col("batch_no"), batches_per_commit)
        )
        return _join_results(commits_df, build_results(), table.read())

    # Staged rows omit previously saved results, so they are only valid until the ledger is cleared.
    ledger_generation = len(
        files.list_child_names(outputs.spark, ledger.path, f"*-{BASE}")
    )
    staging_name = f"{table_name}_staged/{ledger_generation}-{input_digest}"
    is_resuming = bool(list_current_parts(outputs.spark, outputs.path(staging_name)))
    last_committed = (
        ledger.read()
        .filter(col("input_stamp") == input_digest)
        .agg(F.max("batch_no"))
        .first()[0]
        if is_resuming
        else 0
    )
    for commit_df in stage_commits(outputs, staging_name, build_staged_rows):
        if last_committed and commit_df.first().batch_no <= last_committed:
            continue
        results_df = commit_df.filter(col("result").isNotNull()).select(
            "domain", "result.*"
        )
        # Avoid duplicates on resume: a run may have stopped before its ledger write, or other jobs may have added rows.
        table.append(table.unsaved(results_df, "domain") if is_resuming else results_df)
        ledger.append(
            _summarize_batch_progress(commit_df).withColumn(
                "input_stamp", lit(input_digest)
            )
        )
    mark_complete(table, input_digest)
    return table.read()


def _fingerprint() -> Column:
    return bit_xor(xxhash64("domain")).alias("fingerprint")


def _exclude_saved_batches(domains_df: DataFrame, ledger: StoredTable) -> DataFrame:
    if not ledger.exists():
        return domains_df
    batches_df = domains_df.groupBy("batch_no").agg(_fingerprint())
    saved_batches_df = batches_df.join(
        ledger.read().filter("saved = domains"),
        ["batch_no", "fingerprint"],
        "left_semi",
    )
    return checkpoint(domains_df.join(saved_batches_df, "batch_no", "left_anti"))


def _join_results(
    domains_df: DataFrame, results_df: DataFrame, saved_df: DataFrame
) -> DataFrame:
    """Flag the domains that are already `saved`, and attach a `result` struct to the rest where available."""
    nested_df = results_df.select(
        "domain", struct(*results_df.drop("domain").columns).alias("result")
    )
    flagged_df = domains_df.join(
        saved_df.select("domain", lit(True).alias("saved")), "domain", "left"
    )
    return flagged_df.join(nested_df, "domain", "left").withColumn(
        "result", when(isnull("saved"), col("result"))
    )


def _summarize_batch_progress(commit_df: DataFrame) -> DataFrame:
    saved_count = count_if(col("saved").isNotNull() | col("result").isNotNull())
    return commit_df.groupBy("batch_no").agg(
        _fingerprint(), count("*").alias("domains"), saved_count.alias("saved")
    )


class HighWaterMark:
    """Persists the number of the last batch that a restart can skip."""

    def __init__(self, outputs: OutputStore, name: str = "high_water_mark") -> None:
        self._table = outputs.table(name, "batch_no string", LENIENT_TEXT)

    def read(self) -> int:
        """Return the stored batch number, or 0 (skip nothing) if the mark is missing or unreadable."""
        rows = self._table.read().select(parse_count("batch_no")).take(2)
        return max(rows[0][0] or 0, 0) if len(rows) == 1 else 0

    def move_to(self, batches_df: DataFrame, agg_expr: Column) -> None:
        """Set the mark to the result of aggregating `batches_df` with `agg_expr`."""
        self._table.replace(batches_df.agg(agg_expr.cast("string").alias("batch_no")))
