"""Extract domain lists from zip archives.

Archives are divided into splits like any other file. Each task decompresses the members that start in its split
exactly once and streams them as blocks of complete lines. Spark repartitions the blocks and explodes them into lines.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, length, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelens.lineage import checkpoint
from zonelens.operators.keyed import broadcast_if_small
from zonelens.session import pickle_by_value
from zonelens.sources.folders import (
    FileOpener,
    repartition_ranges,
    to_record_batches,
    split_bytes,
    split_files,
)

BLOCK_CHARACTERS = 1 << 20
# An archive stored in a binary column is copied in full to each of its splits, so cap the number of splits.
SPLITS_PER_CELL = 8

_BLOCK_SCHEMA = (
    "member_no int, member string, first_line_no bigint, content string, reason string"
)


def unpack_archives(
    archives: DataFrame,
    key: str = "file_name",
    block_characters: int = BLOCK_CHARACTERS,
) -> tuple[DataFrame, DataFrame]:
    """Read the archives whose `file_name` ends in '.zip', from `list_files` output or rows with inline `content`.

    Returns the lines as (key, member_no, member, line_no, line), sorted in that order, and the unreadable archives as
    (key, reason). A partially readable archive yields no lines. Members are decoded as UTF-8, dropping invalid bytes.
    """
    schema = StructType([archives.schema[key], *StructType.fromDDL(_BLOCK_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    opener_factory = pickle_by_value(FileOpener)

    def read_split(split: dict, opener: FileOpener) -> Iterator[dict]:
        with (
            io.BytesIO(split["content"]) if "content" in split else opener.open(split)
        ) as stream:
            for block in _read_split_blocks(
                stream, split["start"], split["stop"], split["size"], block_characters
            ):
                yield {key: split[key], **block}

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        opener = opener_factory()
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_record_batches(
            (block for row in rows for block in read_split(row, opener)), arrow_schema
        )

    zip_files = archives.where(col("file_name").endswith(".zip"))
    split_size = lit(split_bytes(archives.sparkSession))
    if "content" in archives.columns:
        zip_files = zip_files.withColumn("size", length("content"))
        split_size = greatest(split_size, ceil(col("size") / SPLITS_PER_CELL))
    blocks = checkpoint(
        repartition_ranges(split_files(zip_files, split_size)).mapInArrow(
            pickle_by_value(decompress_partition), schema
        )
    )

    unreadable = (
        blocks.where(col("reason").isNotNull())
        .groupBy(key)
        .agg(F.min("reason").alias("reason"))
    )
    sort_cols = (key, "member_no", "first_line_no")
    valid_blocks = blocks.join(
        broadcast_if_small(unreadable.select(key)), key, "left_anti"
    )
    lines = valid_blocks.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    lines = lines.select(
        "*", posexplode(F.split("content", "\n")).alias("offset", "line")
    )
    line_no = (col("first_line_no") + col("offset")).alias("line_no")
    return lines.select(key, "member_no", "member", line_no, "line"), unreadable


class _StorageError(Exception):
    """A file system failure, as opposed to a corrupt archive. Fails the task so that Spark retries it."""


class _GuardedStream:
    """A stream wrapper that distinguishes storage read failures from codec errors."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.tell = stream.tell
        self.seekable = stream.seekable

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Seek, raising `OSError` on a negative position, as `zipfile` expects when probing for optional records."""
        try:
            return self._stream.seek(offset, whence)
        except ValueError as error:
            raise OSError(error) from error

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise _StorageError(error) from error


def _read_split_blocks(
    stream: BinaryIO, start: int, stop: int, size: int, block_characters: int
) -> Iterator[dict]:
    """Yield a split's blocks, ending with a `reason` on corruption. Catches broadly because errors vary by codec."""
    try:
        with zipfile.ZipFile(_GuardedStream(stream)) as archive:
            member_no = 0
            for member in archive.infolist():
                member_no += not member.is_dir()
                if start <= min(max(member.header_offset, 0), size - 1) < stop:
                    for first_line_no, text in _read_text_blocks(
                        archive.open(member), block_characters
                    ):
                        if not member.is_dir():
                            metadata = {
                                "member_no": member_no,
                                "member": member.filename,
                                "first_line_no": first_line_no,
                            }
                            yield {**metadata, "content": text}
    except (MemoryError, _StorageError):
        raise
    except Exception as error:
        yield {"reason": f"{type(error).__name__}: {error}"}


def _read_text_blocks(
    member: BinaryIO, block_characters: int
) -> Iterator[tuple[int, str]]:
    line_no = 1
    with io.TextIOWrapper(member, encoding="utf-8", errors="ignore") as reader:
        while block := reader.read(block_characters) + reader.readline():
            text = block.removesuffix("\n")
            yield line_no, text
            line_no += text.count("\n") + 1
