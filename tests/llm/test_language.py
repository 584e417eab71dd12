import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SYLLABLES, documents, generate_text
from tests.support import to_multiset, read_table_rows
from zonelens.llm import language, reports
from zonelens.llm.lattice import PieceFinder
from zonelens.llm.vocabulary import Vocabulary

WORDS = [" there", "a", "", " 𝔘né"]


def enumerate_segmentations(word, vocabulary):
    if not word:
        return [[]]
    prefixes = [
        (n, vocabulary.ids[word[:n]])
        for n in range(1, len(word) + 1)
        if word[:n] in vocabulary.ids
    ]
    return [
        [piece, *rest]
        for n, piece in prefixes or [(1, 0)]
        for rest in enumerate_segmentations(word[n:], vocabulary)
    ]


@pytest.fixture(scope="module")
def learned(spark):
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return language.fit(
        documents(
            spark, [*rows, (1, "unlabelled", None), (2, "123", "xx"), (3, None, "yy")]
        )
    )


def test_lattice_sums_over_all_segmentations(model):
    vocabulary = Vocabulary(model)
    lattice = PieceFinder(model).lattice(pa.array(WORDS))
    weights = -np.random.default_rng(0).random((len(vocabulary.pieces), 1)) * 5
    counts = np.array([[1], [2], [3], [4]])
    likelihoods = []
    expected_counts = np.zeros(weights.shape)
    for word, count in zip(WORDS, counts):
        paths = [
            (path, math.exp(weights[path].sum()))
            for path in enumerate_segmentations(word, vocabulary)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / likelihoods[-1])
    assert np.allclose(lattice.log_likelihoods(weights)[:, 0], np.log(likelihoods))
    assert np.allclose(lattice.expected_uses(weights, counts), expected_counts)


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = reports.language_predictions(spark, sample_dir).filter("held_out").collect()
    assert len(rows) > 200
    assert sum(row.lang_pred == labels[row.doc_id] for row in rows) / len(rows) > 0.97


def test_prediction_uses_full_text(spark, learned):
    mostly_french = f"{generate_text(99, 3000, 'en')} {generate_text(98, 9000, 'fr')}"
    one_word = generate_text(97, 100_000, "de").replace(" ", "")
    docs = [
        (1, mostly_french, "en"),
        (2, one_word, None),
        (3, generate_text(96, 20).upper()),
        (4, "12 !"),
        (5, None),
    ]
    predictions_df = language.identify(documents(spark, docs), learned).withColumn(
        "score", F.round("score", 3)
    )
    assert learned.languages == ("de", "en", "fr")
    assert to_multiset(predictions_df) == to_multiset(
        [
            (1, "fr", 1.0),
            (2, "de", 1.0),
            (3, "en", 1.0),
            (4, "und", 0.0),
            (5, "und", 0.0),
        ]
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, learned):
    docs_df = documents(
        spark,
        [
            (1, "совсем другой язык"),
            (2, generate_text(50, 20, "de")),
            (3, generate_text(51, 20, "fr")),
            (4, ""),
        ],
    )
    assert {
        row.doc_id for row in language.filter_by_language(docs_df, learned).collect()
    } == {2, 3}
    assert {
        row.doc_id
        for row in language.filter_by_language(
            docs_df, learned, languages=["fr"]
        ).collect()
    } == {3}


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [
        (doc_id, letter, "en")
        for doc_id, letter in enumerate("abcdefghijklmnopqrst" + "a" * 200)
    ]
    probabilities = np.exp(
        language.fit(documents(spark, rows), texts_per_language=8).log_probabilities
    )
    assert 2 <= (probabilities > 0.05).sum() <= 8
    assert np.ptp(probabilities[probabilities > 0.05]) < 0.01
