"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th the ing ou ea sh wh ly ed st".split(),
    "de": "sch ung keit ein ü ö pf ge tz ß".split(),
    "fr": "eau é è oi aux elle que ç ier ment".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row key doc_key hash count first found id variant start stop anchor value mask fingerprint kept
    position section offset tokens turns content host path block score ids n_tokens spans salt _slice""".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build document rows with nulls in every column, blank and long texts, and duplicate texts, IDs and rows."""
    article = generate_text(1, 900)
    passage = generate_text(2, 60)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "one",
        "One  TWO",
        "one\ntwo",
        "one two",
        " one two",
        "one\xa0two",
        "1234 !?",
        "▁a ▁▁ <s>x</s> <0x41> \x00 � 😀𝔘 漢字かな İÉ " + " " * 41,
        article,
        article,
        article.replace(" ", "\t ", 5),
        article.upper(),
        f"{article} postscript",
        f"{generate_text(3, 40)} {passage} {generate_text(4, 40)}",
        f"{passage}é{generate_text(5, 30, 'fr')}è{passage}è",
        "a" * 350,
        "ab " * 200,
        generate_text(6, 30_000, "de"),
    ]
    rows = [
        (10 + i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)
    ]
    rows += [
        (None, article, None, None, None),
        (None, generate_text(7, 50), "en", None, 3),
        (None, None, None, None, None),
    ]
    rows += [(-5, generate_text(8, 50), "en", "web", 1)] * 3
    return [
        *rows,
        (3, generate_text(9, 50, "de"), "de", "web", 1),
        (3, generate_text(10, 50, "fr"), "fr", "books", 1),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("mapping"))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def min_non_null_id(ids: list[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
