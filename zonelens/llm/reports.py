"""Reports that apply each operator to a full table in a data directory, replacing long texts with hashes.

Use these reports to audit a corpus or compare runs. Call the operators directly to get the full texts, ids and
spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from zonelens.lineage import materialize
from zonelens.llm import chat, chat_template, language, pieces, simhash
from zonelens.llm.corpus import read_corpus, scan_corpus, whole_text
from zonelens.llm.decontamination import find_contamination
from zonelens.llm.exact_dedup import find_duplicates
from zonelens.llm.page_text import extract_main_text
from zonelens.llm.repeats import remove_repeats
from zonelens.llm.sharding import assign_shards
from zonelens.llm.stages import is_held_out
from zonelens.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096
SHARD_COUNT = 40


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then parse and hash each conversation's turns and loss targets."""
    all_turns = chat_template.parse_turns(col("text"))
    parsed_window = struct(
        "first_turn",
        F.filter(all_turns, lambda _, index: index >= col("n_repeated")).alias("turns"),
        chat_template.extract_targets(col("text"), col("loss_spans")).alias("targets"),
    )
    conversations = (
        chat.format_windows(turns)
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(parsed_window)).alias("windows"),
            F.sum(length("text")).alias("formatted_chars"),
        )
    )
    new_turns = flatten("windows.turns")
    targets = array_join(flatten("windows.targets"), "")
    lines = transform(
        new_turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return conversations.select(
        "conv_id",
        _count(new_turns).alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length(targets).cast("bigint").alias("loss_chars"),
        _sha256(targets).alias("loss_sha256"),
        "formatted_chars",
        _count(col("windows")).alias("n_windows"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 4096-token context window."""
    return count_tokens(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(whole_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of at least 100 bytes that duplicate earlier text, and hash the remainder."""
    return remove_repeats(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _count(col("spans")).alias("n_spans"),
        _sha256(col("kept")).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the 25% holdout set."""
    model = language.fit(
        scan_corpus(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = language.identify(read_corpus(spark, data_dir, "documents"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retained document and the size of each document's exact-duplicate group."""
    return find_duplicates(read_corpus(spark, data_dir, "documents")).drop("doc_key")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    overlap = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        scan_corpus(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, along a Hilbert curve over language, source and size."""
    size = octet_length(whole_text()).cast("bigint") + 16
    metadata = scan_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        size.alias("size"),
        crc32(whole_text()).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), ["lang", "source", "size"], SHARD_COUNT
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece, and hash both the token ids and the decoded text."""
    return pieces.round_trip(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        _count(col("ids")).alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def _count(items: Column) -> Column:
    return array_size(items).cast("bigint")


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
