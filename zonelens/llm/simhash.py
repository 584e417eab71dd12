"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from zonelens.errors import require_positive
from zonelens.lineage import materialize
from zonelens.llm.corpus import document_key, keep_documents
from zonelens.llm.hamming import find_close_pairs
from zonelens.llm.tasks import map_each_text
from zonelens.operators.graph.components import connected_components
from zonelens.operators.keyed import join_lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns, for each input row, `doc_id`, `fingerprint` (signed bigint), `component_id` (the group's smallest id, null
    only if all its ids are null), `kept` and `doc_key`. One document per group is kept; duplicate rows of it count as
    the same document. Null and blank texts have fingerprint 0 and are matched normally. No other column is read.

    Fingerprints are deduplicated before the pair search, so a group of exact duplicates is compared only once.
    """
    require_positive(shingle_words=shingle_words)
    fingerprint_col = map_each_text(
        lambda text: fingerprint(text, shingle_words), "bigint", "text"
    ).alias("fingerprint")
    fingerprinted = materialize(
        docs.select("doc_id", document_key().alias("doc_key"), fingerprint_col)
    )
    first_doc = F.min(struct("doc_key", "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_doc, count("*").alias("copies"))
    )

    components = connected_components(
        find_close_pairs(
            distinct_fingerprints.select(col("fingerprint").alias("value")),
            max_distance,
        )
    )
    with_components = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = with_components.filter("copies > 1 or component is not null")
    duplicates = duplicates.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    canonical_docs = duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = join_lookup(duplicates, canonical_docs, ["component"]).select(
        "fingerprint", "leader"
    )

    canonical_doc = coalesce("leader", struct("doc_key", "doc_id"))
    return join_lookup(fingerprinted, canonical_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        canonical_doc.doc_id.alias("component_id"),
        (canonical_doc.doc_key == col("doc_key")).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by `find_near_duplicates`."""
    return keep_documents(docs, find_near_duplicates(docs, shingle_words, max_distance))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words is one shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )
