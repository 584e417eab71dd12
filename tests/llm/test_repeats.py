import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text, sha256
from tests.support import to_multiset
from zonelens.llm import anchors
from zonelens.llm.bwt import END_MARK, collection_index
from zonelens.llm.repeats import remove_repeats
from zonelens.llm.tasks import get_bytes_and_offsets

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=14).map(bytes),
    min_size=1,
    max_size=7,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(STRINGS, st.sampled_from([1, 3, 255, 300]), st.sampled_from([1, 5, 1000]))
def test_index_matches_sorted_suffixes(strings, max_lcp, chunk_rows):
    suffixes = sorted(
        (s[pos:], -len(s), string_idx, pos)
        for string_idx, s in enumerate(strings)
        for pos in range(len(s) + 1)
    )
    lcp_lengths = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    with collection_index(
        *get_bytes_and_offsets(pa.array(strings)), max_lcp, chunk_rows
    ) as index:
        rows = np.concatenate([chunk for _, chunk in index.chunks()])
        assert list(zip(*index.locate(np.arange(len(rows))))) == [
            suffix[2:] for suffix in suffixes
        ]
    assert rows["symbol"].tolist() == [
        strings[string_idx][pos - 1] if pos else END_MARK
        for *_, string_idx, pos in suffixes
    ]
    assert rows["prefix"].tolist() == [
        0,
        *(min(length, max_lcp) for length in lcp_lengths),
    ]


@HYPOTHESIS_SETTINGS
@given(STRINGS, st.integers(1, 9))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window_size
):
    segments = anchors.segments(*get_bytes_and_offsets(pa.array(texts)), window_size)
    positions, anchor_by_window = [], {}
    for text_idx, start, stop, anchor, may_repeat in zip(*segments.values()):
        windows = [
            texts[text_idx][pos : pos + window_size]
            for pos in range(start, stop - window_size + 1)
        ]
        positions += [(text_idx, pos) for pos in range(start, stop - window_size + 1)]
        assert stop - start < 2 * window_size
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window_size + 1)
    ]


def assert_matches_brute_force(spark, docs, window_size, **options):
    rows = remove_repeats(documents(spark, docs), window_size, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_bytes - len(row.kept),
            len(row.spans),
            sha256(row.kept),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.repeated_passages(docs, window_size)
    )


@pytest.mark.parametrize("segments_per_anchor", [2, 20_000])
def test_random_texts_with_frequent_repeats(
    spark, many_partitions, segments_per_anchor
):
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 300)
    docs = [
        (doc_id, "".join(rng.choices("aé", k=rng.randint(0, 400)))) for doc_id in ids
    ]
    assert_matches_brute_force(spark, docs, 27, segments_per_anchor=segments_per_anchor)


def test_skew_from_frequently_repeated_passage(spark, many_partitions):
    passage = generate_text(0, 30)
    docs = [
        (
            n,
            f"{generate_text(n, 20)} {passage * (n % 3 == 0)} {generate_text(-n - 1000, 20)}",
        )
        for n in range(1, 600)
    ]
    assert_matches_brute_force(spark, docs, 100, segments_per_anchor=50)


def test_anchor_segments_split_across_arrow_batches(spark):
    passage = generate_text(0, 25)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 8)} {passage[doc_id % 7 :]} {generate_text(doc_id + 100, 8)}",
        )
        for doc_id in range(1, 40)
    ]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_brute_force(spark, docs, 100)


def test_long_periodic_texts(spark):
    assert_matches_brute_force(
        spark, [(1, "a" * 1_000_000), (2, "word " * 100_000), (3, "a" * 101)], 100
    )


def test_respects_length_threshold_and_document_boundaries(spark):
    text = generate_text(1, 100)[:200]
    docs = [
        (1, text),
        (2, f"<{text[:99]}>"),
        (3, f"[{text[50:150]}]"),
        (4, text[:60]),
        (5, text[60:120]),
    ]
    rows_by_id = {
        row.doc_id: row for row in remove_repeats(documents(spark, docs, 1)).collect()
    }
    assert {doc_id: row.spans for doc_id, row in rows_by_id.items() if row.spans} == {
        3: [(1, 101)]
    }
    assert rows_by_id[3].kept == b"[]"
