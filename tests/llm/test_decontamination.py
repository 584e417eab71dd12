from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import to_multiset, create_df
from zonelens.llm.decontamination import drop_contaminated, find_contamination


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic benchmark item.
    items_df = create_df(
        spark,
        [("q7", "Wie heißt der Fluß?", "Der Rhein")],
        "item_id string, question string, answer string",
    )
    text = "😀 Quiz: WIE  heißt... der\nFluß -- der rheinische? Nein: (der RHEIN)."
    docs_df = documents(spark, [(1, text), (2, "wie heißt der"), (3, "oder rhein")])
    results = {
        row.doc_id: row
        for row in find_contamination(
            docs_df, items_df, ["question", "answer"]
        ).collect()
    }
    assert [text[start:stop] for start, stop in results[1].spans] == [
        "WIE  heißt... der\nFluß",
        "der RHEIN",
    ]
    assert (results[1].n_words, results[1].n_hit, results[1].item_ids) == (
        11,
        6,
        ["q7"],
    )
    assert results[2].n_hit == results[3].n_hit == 0


def test_nine_word_overlap_with_long_item_is_not_contamination(spark):
    words = [f"w{i}" for i in range(30)]
    items_df = create_df(spark, [(1, " ".join(words))], "item_id bigint, text string")
    docs_df = documents(
        spark, [(9, " ".join(words[5:14])), (10, " ".join(words[5:15]))]
    )
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [9]


def test_sharding_benchmark_does_not_change_result(spark):
    words = generate_text(1, 900).split()
    rows = [
        (start, " ".join(words[start : start + 12])) for start in (0, 5, 17, 100, 400)
    ]
    items_df = create_df(
        spark,
        [*rows, (None, "one"), (7, None), (8, generate_text(2, 60))],
        "item_id bigint, text string",
    )
    docs_df = documents(spark, make_edge_case_documents())
    unsharded, sharded = (
        find_contamination(docs_df, items_df, automaton_text_bytes=size).collect()
        for size in (1 << 20, 150)
    )
    assert any(row.n_hit == 53 and len(row.spans) == 3 for row in unsharded)
    assert to_multiset([repr(row)] for row in sharded) == to_multiset(
        [repr(row)] for row in unsharded
    )
