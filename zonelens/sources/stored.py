"""Output tables on shared storage.

A stored table is a directory of numbered parts such as `000001-base` and `000002-added`, each written by one Spark
job. A part is committed once it has a `_SUCCESS` marker, and the table is the latest base plus the parts appended
since. An interrupted write therefore leaves the table consistent, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from zonelens import files
from zonelens.errors import InputError
from zonelens.lineage import write_with_observation, new_checkpoint_path
from zonelens.sources.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

BASE = "base"
ADDED = "added"


class StoredTable:
    """A table with a declared schema that supports replace and append. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has any committed parts."""
        return bool(list_current_parts(self.spark, self.path))

    def read(self) -> DataFrame:
        """Return a snapshot unaffected by later writes, or an empty DataFrame if the table doesn't exist."""
        parts = list_current_parts(self.spark, self.path)
        return (
            self.file_format.read(self.spark, parts, self.schema)
            if parts
            else self._no_rows()
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which may be derived from the table itself."""
        self.file_format.write(
            self._by_name(df), next_part_path(self.spark, self.path, BASE)
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` without rewriting existing rows."""
        self.file_format.write(
            self._by_name(df), next_part_path(self.spark, self.path, ADDED)
        )

    def unsaved(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the table."""
        return (
            df.join(self.read().select(*keys), list(keys), "left_anti")
            if self.exists()
            else df
        )

    def append_new(self, df: DataFrame, *keys: str) -> None:
        """Append the rows whose keys are not yet in the table. Idempotent, so it is safe to retry or resume."""
        self.append(self.unsaved(df, *keys))

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.replace(self._no_rows())

    def _no_rows(self) -> DataFrame:
        return self._by_name(self.spark.range(1).select().limit(0))

    def _by_name(self, df: DataFrame) -> DataFrame:
        """Align columns to the schema, filling missing ones with null and rejecting unknown ones to avoid data loss."""
        input_columns = df.columns
        if input_columns == self.schema.names:
            return df
        unknown = [name for name in input_columns if name not in self.schema.names]
        if unknown:
            raise InputError(f"{self.path} has no columns {', '.join(unknown)}")
        missing = {
            field.name: lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in input_columns
        }
        return df.withColumns(missing).select(*self.schema.names)


class OutputStore:
    """A job's output directory, containing its named tables."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.folder = (
            str(out_dir).rstrip("/")
            if out_dir
            else new_checkpoint_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: StructType | str, file_format: FileFormat = PARQUET
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, self.path(name), schema, file_format)

    def store(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Replace the named table with `df` and read it back."""
        table = self.table(name, df.schema, file_format)
        table.replace(df)
        return table.read()

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Replace the named table with rejected input records, and log a warning if there are any."""
        _, count = write_with_observation(
            self.table(name, rejected_df.schema).replace, rejected_df, F.count("*")
        )
        if count:
            log.warning("%d rejects in %s", count, self.path(name))


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def list_current_parts(spark: SparkSession, path: str) -> list[str]:
    """List the committed part directories in the current snapshot of the table at `path`, oldest first."""
    part_paths = []
    for number, kind in sorted(_list_parts(spark, path), reverse=True):
        part_path = _part_path(path, number, kind)
        if files.exists(spark, f"{part_path}/_SUCCESS"):
            part_paths.append(part_path)
            if kind == BASE:
                break
    return part_paths[::-1]


def require_parts(spark: SparkSession, path: str) -> list[str]:
    """Like `list_current_parts`, but raise `InputError` if there are no committed parts."""
    part_paths = list_current_parts(spark, path)
    if not part_paths:
        raise InputError(f"No finished output at {path}")
    return part_paths


def next_part_path(spark: SparkSession, path: str, kind: str) -> str:
    """Return the path for a new part, numbered after all committed and uncommitted parts."""
    return _part_path(
        path,
        max((number for number, _ in _list_parts(spark, path)), default=0) + 1,
        kind,
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the stored Parquet table at `path`."""
    return spark.read.parquet(*require_parts(spark, path))


def _list_parts(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    names = files.list_child_names(spark, path, f"[0-9]*-{{{BASE},{ADDED}}}")
    matches = (re.fullmatch(r"([0-9]{6,})-([a-z]+)", name) for name in names)
    return [(int(match[1]), match[2]) for match in matches if match]


def _part_path(path: str, number: int, kind: str) -> str:
    return f"{path}/{number:06d}-{kind}"
