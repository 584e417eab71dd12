"""Pipeline stages that turn raw documents into token ids. Each stage consumes the previous stage's output.

Filter stages return rows of `docs` unchanged, regardless of extra columns or null values. Empty input produces
empty output. `data_dir` contains any additional tables that a stage needs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from zonelens.lineage import materialize
from zonelens.llm import decontamination, exact_dedup, language, pieces, simhash
from zonelens.llm.corpus import scan_corpus
from zonelens.sources.stored import OutputStore, list_current_parts, read_stored

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def is_held_out() -> Column:
    """Return true for the 25% of ids that are held out to evaluate the language identification models.

    The result is null for a null id, which excludes the row from both training and evaluation.
    """
    return crc32(col("doc_id").cast("string")) % 4 == 2


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the `lang` labels, then drop texts that are null, have no letters, or have no clear language.

    If no row has a usable label, language identification is skipped and all texts containing a letter are kept.
    Duplicate rows are kept or dropped together.
    """
    model = language.fit(docs.filter(~is_held_out()))
    if not model.languages:
        log.warning(
            "No document has a usable lang, so only texts without a letter are dropped"
        )
        return docs.filter(language.has_letter())
    return language.filter_by_language(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id. Null text equals ''."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that share a word 10-gram, or an entire shorter item, with `benchmark`. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, scan_corpus(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row's full text with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and `lossless`.

    `lossless` is true if decoding the ids reproduces the text. Null text is treated as '' and yields no ids.
    Duplicate rows are encoded separately, and no other column is read.
    """
    n_tokens = array_size("ids").cast("bigint").alias("n_tokens")
    return pieces.round_trip(docs).select("doc_id", "ids", n_tokens, "lossless")


def run_stages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    out_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order, writing each result as Parquet and reading it back.

    With `out_dir`, results are saved under their stage names and a rerun resumes from the first missing one, so use
    a new directory for new input. Otherwise, results are stored in the shared directory until the application ends.
    """
    outputs = OutputStore(spark, out_dir)
    resuming = out_dir is not None
    for name, stage in stages:
        resuming = resuming and bool(list_current_parts(spark, outputs.path(name)))
        if resuming:
            log.info("Skipping %s, which is finished", name)
            docs = read_stored(spark, outputs.path(name))
        else:
            result = stage(spark, docs, data_dir)
            docs = (
                materialize(result) if out_dir is None else outputs.store(name, result)
            )
    return docs
