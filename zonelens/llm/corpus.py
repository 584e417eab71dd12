"""Corpus table readers and conventions shared by all document operators.

A document is a row with an integer `doc_id` and a `text`. Ids may be duplicated or null: null ids sort last,
and rows that share an id are distinguished by their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

from zonelens import files
from zonelens.functions.columns import ColumnOrName, as_column
from zonelens.operators.keyed import broadcast_if_small, join_lookup
from zonelens.sources.tables import repartition_for_parallelism, require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
_MAX_DOC_ID = (1 << 63) - 1


def scan_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet` without repartitioning, and check that the required ones exist."""
    df = spark.read.parquet(files.require_path(spark, f"{data_dir}/{name}.parquet"))
    require_columns(df, REQUIRED_COLUMNS[name], name)
    return df


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, partitioned so that text processing can use all cores."""
    return repartition_for_parallelism(
        scan_corpus(spark, data_dir, name), [f"{data_dir}/{name}.parquet"]
    )


def whole_text(text: ColumnOrName = "text") -> Column:
    """Cast `text` to a string, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def document_key() -> Column:
    """Build a non-null struct key that identifies a document and sorts by `doc_id`. Duplicate rows share a key."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("id"), xxhash64(whole_text()).alias("variant"))


def keep_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row per retained document. `keep_flags` has a `doc_key` and `kept` for every row of `docs`.

    Only documents with rows to drop are joined back. A hash of all columns breaks ties between duplicate rows.
    """
    doc_flags = keep_flags.groupBy("doc_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = broadcast_if_small(
        doc_flags.filter("rows > 1 or not kept").drop("rows")
    )
    keyed = docs.select(document_key().alias("doc_key"), struct("*").alias("row"))
    retained = join_lookup(keyed, affected_keys, ["doc_key"], "left_anti")
    if not affected_keys.filter("kept").isEmpty():
        duplicates = join_lookup(
            keyed, affected_keys.filter("kept"), ["doc_key"], "left_semi"
        )
        canonical_row = min_by("row", xxhash64(col("row").cast("string")))
        retained = retained.union(duplicates.groupBy("doc_key").agg(canonical_row))
    return retained.select("row.*")
