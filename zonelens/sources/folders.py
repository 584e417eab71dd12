"""Readers for folders of raw files, such as downloads and the output of other tools.

Spark's built-in file sources skip names that start with `_` or `.`, and load a binary file as a single value of at
most 2 GiB. Here, executors list and open files through PyArrow, and Spark distributes byte ranges across tasks. Each
file is a row of `file_name`, `folder`, `size` and `modified_at` (UTC); a split or range adds the byte offsets `start`
and `stop`.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sequence,
)

from zonelens import files
from zonelens.lineage import checkpoint
from zonelens.session import pickle_by_value
from zonelens.sources.stored import list_current_parts

MAX_SPLIT_BYTES = 8 << 20
BATCH_BYTES = 4 << 20

# Commit markers and checksum files that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(?:started|committed|complete)[-_][0-9a-f]+|\..*\.crc", re.DOTALL
)
_FILE_LISTING_SCHEMA = (
    "file_name string, folder string, size bigint, modified_at timestamp_ntz"
)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """List the files in `folder` whose names end with `suffix`. The folder may also be a stored text or CSV table."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _list_folder(uri)
            for batch in batches
            for uri in batch["folder"].to_pylist()
        )

    uris = [
        files.qualify_path(spark, path)
        for path in list_current_parts(spark, folder)
        or [files.require_path(spark, folder)]
    ]
    folders_df = spark.range(len(uris), numPartitions=len(uris)).select(
        lit(uris)[col("id")].alias("folder")
    )
    files_df = folders_df.mapInArrow(
        pickle_by_value(list_folders), _FILE_LISTING_SCHEMA
    )
    return checkpoint(files_df.filter(col("file_name").endswith(suffix)))


def split_bytes(spark: SparkSession) -> int:
    """Return the split size: Spark's `maxPartitionBytes`, capped so a split fits in a single column value."""
    return min(
        MAX_SPLIT_BYTES,
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )


def split_files(files_df: DataFrame, split_size: Column | None = None) -> DataFrame:
    """Split each file into ranges of `split_size` bytes (default: `split_bytes`). An empty file has one split."""
    split_size = lit(
        split_bytes(files_df.sparkSession) if split_size is None else split_size
    ).cast("bigint")
    start_offsets = sequence(
        lit(0).cast("bigint"),
        greatest(col("size") - 1, lit(0)).cast("bigint"),
        split_size,
    )
    return files_df.withColumn("start", explode(start_offsets)).withColumn(
        "stop", least(col("start") + split_size, "size")
    )


def repartition_ranges(ranges_df: DataFrame) -> DataFrame:
    """Repartition ranges to a fixed partition count. AQE would otherwise coalesce the tiny rows into one task."""
    spark = ranges_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return ranges_df.repartition(num_partitions, "file_name", "start")


def read_ranges(ranges_df: DataFrame, line_end: str | None = None) -> DataFrame:
    """Read each byte range, returning its `file_name`, `start` and binary `content`.

    If `line_end` is given, both offsets are first aligned forward to a line boundary. '' matches LF, CRLF or CR.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        rows = (
            _read_range(opener, row, line_end)
            for batch in batches
            for row in batch.to_pylist()
        )
        return to_record_batches(
            rows,
            pa.schema(
                {"file_name": pa.string(), "start": pa.int64(), "content": pa.binary()}
            ),
        )

    repartitioned_df = repartition_ranges(
        ranges_df.select("file_name", "folder", "start", "stop")
    )
    return repartitioned_df.mapInArrow(
        pickle_by_value(read_partition),
        "file_name string, start bigint, content binary",
    )


def read_whole_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read single-document files, returning the `file_name`, `modified_at` and binary `content` of each."""
    files_df = list_files(spark, folder, suffix)
    contents_df = read_ranges(split_files(files_df, col("size") + 1))
    return files_df.join(contents_df, "file_name").select(
        "file_name", "modified_at", "content"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all text files in parallel, even within a single file. Lines end with LF, CRLF or CR.

    Sort by `file_name`, `start` and `line_id` to restore the original order.
    """
    blocks_df = read_ranges(split_files(list_files(spark, folder)), line_end="")
    lines = regexp_extract_all(
        decode_utf8("content"), lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1
    )
    return blocks_df.select(
        "file_name", "start", posexplode(lines).alias("line_id", "line")
    )


def decode_utf8(column_name: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid sequences with U+FFFD. A byte order mark is preserved."""
    return make_valid_utf8(col(column_name).cast("string"))


class FileOpener:
    """Opens listed files inside a task, caching one filesystem connection per folder."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[fs.FileSystem, str]] = {}

    @contextmanager
    def open(self, file_info: dict) -> Iterator[pa.NativeFile]:
        """Open a seekable stream for the file identified by `folder` and `file_name`."""
        if file_info["folder"] not in self._folders:
            self._folders[file_info["folder"]] = _resolve_filesystem(
                file_info["folder"]
            )
        file_system, path = self._folders[file_info["folder"]]
        with file_system.open_input_file(f"{path}/{file_info['file_name']}") as stream:
            yield stream


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches, flushing when the estimated size reaches `BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content", "")) + 100
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _list_folder(uri: str) -> pa.RecordBatch:
    file_system, path = _resolve_filesystem(uri)
    entries = [file_system.get_file_info(path)]
    if entries[0].is_file:
        uri = uri.rpartition("/")[0]
    else:
        entries = file_system.get_file_info(fs.FileSelector(path))
    data_files = [
        entry
        for entry in entries
        if entry.is_file and not _METADATA_FILE_PATTERN.fullmatch(entry.base_name)
    ]
    columns = {
        "file_name": pa.array([entry.base_name for entry in data_files], pa.string()),
        "folder": pa.repeat(uri, len(data_files)),
        "size": pa.array([entry.size for entry in data_files], pa.int64()),
        "modified_at": pa.array(
            [entry.mtime for entry in data_files], pa.timestamp("us")
        ),
    }
    return pa.record_batch(columns)


def _read_range(opener: FileOpener, row: dict, line_end: str | None) -> dict:
    with opener.open(row) as stream:
        start, stop = (
            _find_line_start(stream, row[bound], line_end)
            for bound in ("start", "stop")
        )
        return {
            "file_name": row["file_name"],
            "start": start,
            "content": stream.read_at(stop - start, start),
        }


def _find_line_start(stream: pa.NativeFile, offset: int, line_end: str | None) -> int:
    """Return the first position at or after `offset` where a line starts or the file ends."""
    if line_end is None or not 0 < offset < stream.size():
        return offset
    stream.seek(offset - 1)
    reader = io.TextIOWrapper(stream, "latin-1", newline=line_end)
    bytes_to_next_line = len(reader.readline())
    reader.detach()
    return offset - 1 + bytes_to_next_line
