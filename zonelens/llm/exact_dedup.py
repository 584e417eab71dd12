"""Exact duplicates by a 128-bit content hash and a comparison of bytes, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from zonelens.lineage import materialize
from zonelens.llm.corpus import document_key, keep_documents, whole_text
from zonelens.operators.keyed import broadcast_if_small, join_lookup

ROWS_PER_SALT = 256

# Runs of ASCII white space, except the lone spaces that need no change.
_UNNORMALIZED_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"


def find_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5
) -> DataFrame:
    """Group the rows whose texts are equal once each run of ASCII white space is one space. Null is ''.

    Per row: `doc_id`, `keep_id` (the group's smallest id, null only if it has no other), `group_size`, `kept`,
    `text_sha256` of the normalised text, and `doc_key`. Repeated rows all count, and exactly one row of a group is
    kept even if ids tie. No other column is read.

    Only hashes are grouped at first. Texts are compared where a hash occurs twice, so a collision merges nothing.
    """
    texts = docs.select(
        "doc_id",
        document_key().alias("doc_key"),
        regexp_replace(whole_text(), _UNNORMALIZED_WHITESPACE, " ").alias("text"),
    ).withColumn("hash", content_hash(col("text")))
    digests = materialize(
        texts.withColumn("text_sha256", sha2("text", 256)).drop("text")
    )
    salts = ceil(col("count") / ROWS_PER_SALT).alias("salts")
    shared = broadcast_if_small(
        digests.groupBy("hash").count().filter("count > 1").select("hash", salts)
    )

    alone = join_lookup(digests, shared, ["hash"], "left_anti").withColumns(
        {
            "keep_id": col("doc_id"),
            "group_size": lit(1).cast("bigint"),
            "kept": lit(True),
        }
    )
    # Stored, so that the numbers that tell repeated rows apart are the same for all readers.
    suspects = materialize(
        join_lookup(texts, shared, ["hash"]).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "doc_key"]
    return alone.select(columns).unionByName(_compare_bytes(suspects).select(columns))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows that `find_duplicates` keeps, with all their columns and their original text."""
    return keep_documents(docs, find_duplicates(docs))


def _compare_bytes(suspects: DataFrame) -> DataFrame:
    """Each task sends one row per distinct text. A group's verdict goes back to its rows under several salts."""
    first = F.min(struct("doc_key", "row_no", "doc_id")).alias("first")
    groups = suspects.groupBy("hash", "salts", "text").agg(
        first, count("*").alias("group_size")
    )
    verdicts = groups.withColumn("text_sha256", sha2("text", 256))
    verdicts = verdicts.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    salted = suspects.withColumn("salt", pmod(xxhash64("row_no"), "salts"))
    judged = salted.join(verdicts, ["hash", "salt", "text"])
    return judged.withColumns(
        {"keep_id": col("first.doc_id"), "kept": col("row_no") == col("first.row_no")}
    )
