"""Jobs that write training datasets rather than reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelens.llm import chat, repeats, sharding
from zonelens.llm.corpus import read_corpus, scan_corpus
from zonelens.sources.stored import OutputStore


def chat_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokens: int = chat.WindowBudget.tokens,
    history_turns: int = chat.WindowBudget.history_turns,
    history_tokens: int = chat.WindowBudget.history_tokens,
) -> DataFrame:
    """Format all conversations as training windows with loss masks and write them to `chat_windows`."""
    budget = chat.WindowBudget(tokens, history_turns, history_tokens)
    windows = chat.format_windows(scan_corpus(spark, data_dir, "conversations"), budget)
    return OutputStore(spark, out_dir).store("chat_windows", windows)


def texts_without_repeats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = repeats.WINDOW_BYTES,
) -> DataFrame:
    """Remove repeats of earlier passages and write the remaining bytes and removed spans to `texts_without_repeats`."""
    deduplicated = repeats.remove_repeats(
        read_corpus(spark, data_dir, "documents"), window
    )
    return OutputStore(spark, out_dir).store("texts_without_repeats", deduplicated)


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: str = "lang,source,n_chars",
    shard_count: int = 40,
) -> DataFrame:
    """Write the documents to a new `shards` directory, ordered by the comma-separated `dimensions`, with a manifest."""
    docs = scan_corpus(spark, data_dir, "documents")
    return sharding.write_shards(
        docs,
        dimensions.split(","),
        shard_count,
        OutputStore(spark, out_dir).path("shards"),
    )
