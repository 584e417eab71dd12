"""Load CSV files whose headers differ in column order, spelling and count.

Spark's CSV reader matches columns by position, applies one schema to all files, and reads each file in a single task
in multiline mode. These operators split files at record boundaries and map each record to its own file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    decode,
    desc,
    expr,
    get,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from zonelens.errors import InputError
from zonelens.functions import delimited
from zonelens.functions.columns import (
    with_optimizer_barrier,
    null_as_false,
    length_or_zero,
)
from zonelens.functions.documents import json_literal
from zonelens.functions.text import null_if_empty, empty_if_null
from zonelens.lineage import checkpoint
from zonelens.operators.keyed import earliest_per_key, join_lookup
from zonelens.sources import folders

MAX_COLUMNS = 10_000


def audit_headers(files: DataFrame, key: str = "domain") -> DataFrame:
    """Return the normalised column names and header validation result for each (`file_id`, `content`) row."""
    headers = files.select(
        "file_id", delimited.first_record("content").alias("header")
    ).select("file_id", delimited.column_names("header").alias("names"))
    return headers.select(
        "file_id",
        empty_if_null(array_join("names", ",")).alias("column_names"),
        length_or_zero("names").cast("int").alias("column_count"),
        delimited.validate_header("names", key).alias("verdict"),
    )


def split_record_ranges(files: DataFrame) -> DataFrame:
    """Split the files from `list_files` into byte ranges aligned to record boundaries.

    Whether a split starts inside a quoted field depends on all preceding splits. Each split therefore computes its end
    state for both start states, and window functions over this metadata resolve the boundaries. No text is shuffled.
    """
    splits = folders.split_files(files)
    is_whole_file = col("stop") - col("start") == col("size")
    if splits.filter(~is_whole_file).isEmpty():
        return splits
    blocks = folders.read_ranges(splits.filter(~is_whole_file), line_end="\n").filter(
        length("content") > 0
    )
    # ISO-8859-1 decodes one character per byte, so string lengths equal byte offsets.
    transition = with_optimizer_barrier(
        delimited.quote_state_transition(decode("content", "ISO-8859-1"))
    ).alias("effect")
    split_transitions = blocks.select("file_name", "start", transition).select(
        "file_name", "start", "effect.*"
    )

    asc_window, desc_window = (
        Window.partitionBy("file_name").orderBy(order)
        for order in ("start", desc("start"))
    )
    # A split either resets the quote state to a fixed value, preserves it or flips it. Flips are counted separately.
    flip_count = F.sum(expr("int(open_from_outside and not open_from_inside)")).over(
        asc_window
    )
    reset_state = expr(
        "if(open_from_outside = open_from_inside, int(open_from_inside) + flips, null)"
    )
    ends_in_quotes = (
        coalesce(last(reset_state, ignorenulls=True).over(asc_window), lit(0))
        + col("flips")
    ) % 2 == 1
    has_closing_quote = last(
        expr("if(stays_inside, null, closing_length > 0)"), ignorenulls=True
    ).over(desc_window)
    states = split_transitions.withColumn("flips", flip_count).withColumn(
        "ends_open", ends_in_quotes
    )
    states = states.withColumn(
        "continues",
        null_as_false(lag("ends_open").over(asc_window) & has_closing_quote),
    )

    aligned_start = expr("start + if(continues, closing_length, 0)").alias("start")
    range_starts = (
        states.filter("not (continues and stays_inside)")
        .select("file_name", aligned_start)
        .join(files, "file_name")
    )
    ranges = range_starts.withColumn(
        "stop", coalesce(lead("start").over(asc_window), "size")
    )
    return checkpoint(
        splits.filter(is_whole_file).unionByName(ranges.filter("start < stop"))
    )


def read_headers(ranges: DataFrame, key: str) -> DataFrame:
    """Return each file's column `names`, validation `verdict` and `header_start` (offset of the header's range)."""
    header = with_optimizer_barrier(
        delimited.first_record(folders.decode_utf8("content"))
    ).alias("header")
    first_records = folders.read_ranges(ranges).select("file_name", "start", header)
    headers = earliest_per_key(
        first_records, ["file_name"], [isnull("header"), "start"]
    ).select(
        "file_name",
        col("start").alias("header_start"),
        delimited.column_names("header").alias("names"),
    )
    return headers.withColumn("verdict", delimited.validate_header("names", key))


def collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct non-empty column names from valid headers, in order of first occurrence."""
    header_columns = headers.filter("verdict = 'ok'").select(
        "file_name", posexplode("names").alias("position", "name")
    )
    first_occurrences = (
        header_columns.filter("name <> ''")
        .groupBy("name")
        .agg(F.min(struct("file_name", "position")).alias("first"))
    )
    names = [
        row.name for row in first_occurrences.orderBy("first").take(MAX_COLUMNS + 1)
    ]
    if len(names) > MAX_COLUMNS:
        raise InputError(f"The headers name more than {MAX_COLUMNS} columns")
    return names


def read_records(
    ranges: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Read files with valid headers as (file_name, place, cells, rejected), parsing each record once.

    `place` is the record's position in its file. `cells` holds a string for each of `columns`, or null if the field is
    empty or the file lacks that column. `rejected` holds the raw record if its field count differs from the header's.
    """
    blocks = join_lookup(
        folders.read_ranges(ranges), headers.filter("verdict = 'ok'"), ["file_name"]
    )
    target_cols = json_literal(list(columns), "array<string>")
    records = blocks.select(
        "file_name",
        "start",
        (col("start") == col("header_start")).alias("has_header"),
        array_size("names").alias("width"),
        transform(
            target_cols, lambda name: array_position("names", name).cast("int") - 1
        ).alias("sources"),
        folders.decode_utf8("content").alias("text"),
    ).select("*", posexplode(delimited.records("text")).alias("record_no", "record"))
    data_records = records.filter("record_no > 0 or not has_header").withColumn(
        "fields", delimited.fields("record")
    )
    return data_records.select(
        "file_name",
        struct("start", "record_no").alias("place"),
        transform(
            "sources", lambda field_index: null_if_empty(get("fields", field_index))
        ).alias("cells"),
        when(array_size("fields") != col("width"), col("record")).alias("rejected"),
    )


def get_rejected_records(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the files and records that failed validation, as (file_name, record, reason)."""
    bad_files = headers.filter("verdict <> 'ok'").select(
        "file_name", col("verdict").alias("reason")
    )
    bad_records = records.filter("rejected is not null").select(
        "file_name", col("rejected").alias("record")
    )
    return bad_records.withColumn("reason", lit("field_count")).unionByName(
        bad_files, allowMissingColumns=True
    )
