"""Language identification using unigram models over a fixed, shared vocabulary.

Each language model assigns a probability to every piece of a public tokenizer. The forward algorithm sums a text's
likelihood over all segmentations, and the probabilities are fitted by expectation maximisation (Kudo, "Subword
regularization", 2018). Models operate only on words, defined as lowercased runs of letters. No piece spans two words,
so a text's likelihood is the product of its word likelihoods, and each distinct word is scored once per batch. Runs
of thousands of letters are split into consecutive words to bound memory usage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    struct,
    xxhash64,
)

from zonelens.errors import InputError, require_positive
from zonelens.lineage import materialize
from zonelens.llm.corpus import whole_text
from zonelens.llm.lattice import PieceFinder
from zonelens.llm.tasks import WorkerBroadcast, map_text_batches, iter_slices
from zonelens.llm.vocabulary import Vocabulary, pre_tokenize, read_model

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_WORD_BYTES = 2048

_LETTER = r"\p{L}"
_IN_WORD = r"\p{L}\p{M}"
_SMOOTHING = 0.01
_LATTICE_CELLS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    `vocabulary` is the serialized tokenizer model. `log_probabilities` has a row per piece and a column per language.
    """

    vocabulary: bytes
    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit(
    labelled: DataFrame,
    model_path: str | None = None,
    texts_per_language: int = 2000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, hash-sampling at most `texts_per_language` distinct texts per language.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no languages.
    """
    require_positive(texts_per_language=texts_per_language, iterations=iterations)
    vocabulary = read_model(model_path)
    examples = labelled.filter(F.col("lang").isNotNull() & has_letter())
    examples = examples.select(F.col("lang").cast("string"), whole_text().alias("text"))
    text_counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    text_counts = dict(sorted(text_counts))
    piece_counts = np.zeros((len(Vocabulary(vocabulary).pieces), len(text_counts)))
    if text_counts:
        words = materialize(
            _count_sampled_words(examples, text_counts, texts_per_language)
        )
        finder = WorkerBroadcast(labelled.sparkSession, PieceFinder, vocabulary)
        for _ in range(iterations):
            piece_counts = _compute_expected_counts(
                words, finder, _estimate_log_probabilities(piece_counts)
            )
    return LanguageModel(
        vocabulary, tuple(text_counts), _estimate_log_probabilities(piece_counts)
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its full `text` (`lang_pred`) and probability (`score`).

    Uses a uniform prior and breaks ties by language name. Returns 'und' with a score of 0 if the text is null or has
    no letters, or if the model has no languages. Duplicate rows are preserved, and no other columns are read.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that `identify` assigns to one of `languages` with a score of at least `min_score`.

    Rows are returned unchanged. `languages` defaults to all languages in the model.
    """
    predictions = docs.select(
        struct("*").alias("row"),
        _predict_language(docs.sparkSession, model).alias("found"),
    )
    is_target_language = F.col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_target_language & (F.col("found.score") >= min_score)
    ).select("row.*")


def has_letter() -> Column:
    """Return whether `text` contains at least one letter. False for null."""
    return whole_text().rlike(_LETTER)


def _count_sampled_words(
    examples: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` texts per language and count occurrences by `language` index and `word`."""
    language = array_position(lit(list(text_counts)), F.col("lang")).cast("int") - 1
    # Downsample first so each window partition has only slightly more than `limit` rows, regardless of language size.
    sample_fractions = lit([1.25 * limit / count for count in text_counts.values()])
    hashed = examples.select(
        language.alias("language"),
        "text",
        (xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    downsampled = hashed.filter(
        F.col("draw") <= get(sample_fractions, "language")
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("language").orderBy("draw"))
    sample = downsampled.withColumn("place", row_number).filter(F.col("place") <= limit)
    words = explode(
        regexp_extract_all(lower("text"), lit(f"[{_IN_WORD}]{{1,{MAX_WORD_BYTES}}}"), 0)
    )
    word_counts = (
        sample.select("language", words.alias("word"))
        .groupBy("language", "word")
        .count()
    )
    return word_counts.withColumn("word", concat(lit(" "), "word"))


def _compute_expected_counts(
    words: DataFrame,
    finder: WorkerBroadcast[PieceFinder],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts (E-step), collecting at most one row per piece and language to the driver."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(log_probabilities.shape)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["word"], _LATTICE_CELLS)
        ):
            for language in chunk["language"].unique().to_pylist():
                language_rows = chunk.filter(pc.equal(chunk["language"], language))
                lattice = finder.get().lattice(language_rows["word"])
                word_counts = language_rows["count"].to_numpy()[:, None]
                piece_counts[:, [language]] += lattice.expected_uses(
                    log_probabilities[:, [language]], word_counts
                )
        piece, language = np.nonzero(piece_counts)
        yield pa.record_batch(
            {
                "piece": piece,
                "language": language,
                "uses": piece_counts[piece, language],
            }
        )

    partial_counts = words.mapInArrow(
        compute_partial_counts, "piece bigint, language bigint, uses double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    piece_counts = np.zeros(log_probabilities.shape)
    piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    return piece_counts


def _estimate_log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    """Estimate log probabilities (M-step), smoothing uniformly so a piece unseen in every language favours none."""
    frequencies = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
    return np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(piece_counts)
    ).astype(np.float32)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    scorer = WorkerBroadcast(
        spark, _Scorer, model.vocabulary, model.languages, model.log_probabilities
    )
    return map_text_batches(
        lambda texts: scorer.get().predict(texts),
        "lang_pred string, score double",
        "text",
    )


class _Scorer:
    def __init__(
        self,
        vocabulary: bytes,
        languages: tuple[str, ...],
        log_probabilities: np.ndarray,
    ) -> None:
        self._finder = PieceFinder(vocabulary)
        self._languages = pa.array(languages)
        self._log_probabilities = log_probabilities.astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.Array:
        log_likelihoods = self._log_likelihoods(texts)
        predictions = self._languages.take(log_likelihoods.argmax(axis=1))
        score = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        contains_letter = pc.match_substring_regex(texts, _LETTER)
        fields = [
            pc.if_else(contains_letter, predictions, UNDETERMINED),
            pc.if_else(contains_letter, score, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        tokens, text_offsets = pre_tokenize(texts)
        tokens = tokens.dictionary_encode()
        normalized_tokens = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), f"[^{_IN_WORD}]+", " "
        )
        words, token_offsets = pre_tokenize(
            pc.utf8_trim(normalized_tokens, " "), MAX_WORD_BYTES
        )
        words = words.dictionary_encode()
        word_scores = np.zeros((len(words.dictionary), len(self._languages)))
        for rows in iter_slices(
            words.dictionary, _LATTICE_CELLS // len(self._languages)
        ):
            word_scores[rows] = self._finder.lattice(
                words.dictionary[rows]
            ).log_likelihoods(self._log_probabilities)
        return _segment_sums(
            _segment_sums(word_scores, words, token_offsets), tokens, text_offsets
        )


def _segment_sums(
    scores: np.ndarray, items: pa.DictionaryArray, offsets: np.ndarray
) -> np.ndarray:
    """Sum scores over each segment of `items` delimited by `offsets`. `scores` has one row per dictionary entry."""
    segment_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = items.indices.to_numpy()
    return np.column_stack(
        [
            np.bincount(segment_ids, col.take(codes), len(offsets) - 1)
            for col in scores.T.copy()
        ]
    )
