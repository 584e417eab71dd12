import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, generate_text
from tests.support import to_multiset, get_final_plan, create_df
from zonelens.errors import InputError
from zonelens.llm import pieces, token_counts
from zonelens.llm.tasks import BoundedCache, iter_slices
from zonelens.llm.vocabulary import Vocabulary, read_model

MODEL = read_model()
CODEC = pieces.PieceCodec(MODEL)
PIECES = list(Vocabulary(MODEL).ids)
FRAGMENTS = st.one_of(
    st.sampled_from(PIECES), st.text(" \n\r▁=-.aeo"), st.text(max_size=3)
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_encode_matches_reference(library, texts):
    assert CODEC.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_handles_all_pieces_and_merge_ties(library):
    texts = [
        *PIECES,
        *(
            char * count + suffix
            for char in " =a."
            for count in range(70)
            for suffix in ("", "the")
        ),
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.one_of(
                st.integers(0, 2),
                st.integers(3, 300),
                st.integers(0, 31999),
                st.just(28705),
            )
        )
    )
)
def test_decode_matches_reference(library, batch):
    assert CODEC.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in batch
    ]


def test_encode_handles_very_long_word(library):
    text = generate_text(0, 30_000).replace(" ", "")
    assert CODEC.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encode_decode_round_trip(spark):
    df = pieces.decode(
        pieces.encode(
            documents(
                spark, [(1, " a\n😀 b "), (2, None), (3, generate_text(0, 500, "fr"))]
            )
        )
    )
    assert all(row.decoded == (row.text or "") for row in df.collect())


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = pieces.decode(
        create_df(spark, [(None,), ([None],), ([-1],), ([32000],)], "ids array<int>")
    )
    assert [row.decoded for row in df.collect()] == ["", " ⁇ ", " ⁇ ", " ⁇ "]


def test_encode_replaces_invalid_utf8(spark, library):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert pieces.encode(corrupt_df).first().ids == library.encode("a�b")


def test_read_model_rejects_invalid_file(tmp_path):
    (tmp_path / "words.model").write_text("not a model")
    with pytest.raises(InputError, match="not a readable"):
        read_model(str(tmp_path / "words.model"))


@settings(HYPOTHESIS_SETTINGS, max_examples=80)
@given(TEXTS)
def test_token_counts_match_reference_for_any_lookup_table(library, texts):
    pre_tokens = [
        f" {word}" for text in texts[::2] for word in text.replace("▁", " ").split(" ")
    ]
    counter = token_counts.TokenCounter(
        MODEL, token_counts.build_token_count_table(MODEL, pre_tokens)
    )
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_only_lookup_table_misses_are_cached():
    counter = token_counts.TokenCounter(
        MODEL, token_counts.build_token_count_table(MODEL, [" fourteen_bytes"])
    )
    counter.count(
        pa.array(["fourteen_bytes fourteen_bytes! fourteen_byte fourteen_byte\0"])
    )
    assert set(counter.cache) == {
        " fourteen_bytes!",
        " fourteen_byte",
        " fourteen_byte\0",
    }


def test_frequent_pre_tokens_are_aggregated_across_partitions(spark):
    docs_df = documents(
        spark,
        [(doc_id, f"the the the of of rare{doc_id}") for doc_id in range(60)],
        partitions=20,
    )
    assert token_counts.find_frequent_pre_tokens(docs_df, 2) == [" the", " of"]


def test_count_tokens_does_not_shuffle(spark):
    counts_df = token_counts.count_tokens(
        create_df(spark, [("a b",), (None,)], "text string")
    )
    assert to_multiset(counts_df) == to_multiset([("a b", 2), (None, 0)])
    assert "Exchange" not in get_final_plan(counts_df)


def test_caches_and_slices_are_bounded():
    cache = BoundedCache(str.upper, capacity=10)
    assert [cache[f"w{i}"] for i in range(100)] == [f"W{i}" for i in range(100)]
    assert len(cache) <= 6
    assert list(iter_slices(pa.array(["ab", "cd", "efghij", "", "k"]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
