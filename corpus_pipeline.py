"""Convert raw documents to token IDs: language filtering, exact and near deduplication, decontamination, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonelens.llm import stages
from zonelens.llm.corpus import read_corpus

STAGES = [
    ("language_id", stages.filter_language),
    ("exact_dedup", stages.drop_exact_copies),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("sentencepiece_encoding", stages.tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token IDs of the remaining documents.

    If `out_dir` is set, each stage's output is saved there, and an interrupted run resumes after its last
    completed stage.
    """
    return stages.run_stages(
        spark, read_corpus(spark, sf_dir, "documents"), sf_dir, STAGES, out_dir
    )
