import pytest

import corpus_pipeline
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from zonelens.lineage import materialize
from zonelens.llm.stages import filter_language, run_stages, tokenize
from zonelens.sources.stored import read_stored

QUESTION = generate_text(500, 15)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    create_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, folder, library):
    clean_rows = [
        (n, generate_text(n, 400, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    dropped_by_stage = [
        [(100, "12 34", "en"), (101, None, "en")],
        [(102, clean_rows[0][1].replace(" ", "\n "), "en"), clean_rows[1]],
        [(103, clean_rows[3][1].upper(), "en"), (104, f" {clean_rows[6][1]}", "en")],
        [
            (
                105,
                f"{generate_text(105, 200)} {QUESTION.title()}? {generate_text(106, 200)}",
                "en",
            )
        ],
    ]
    docs_df = documents(spark, clean_rows + sum(dropped_by_stage, []))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert to_multiset(row[:3] for row in docs_df.collect()) == to_multiset(
            clean_rows + sum(dropped_by_stage[i + 1 :], [])
        )
    encoded_df = run_stages(spark, docs_df, folder, corpus_pipeline.STAGES[-1:])
    assert {row.doc_id: row.ids for row in encoded_df.collect()} == {
        n: library.encode(text) for n, text, _ in clean_rows
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_does_not_modify_edge_case_rows(spark, folder, name, stage):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    filtered_df = materialize(stage(spark, docs_df, folder))
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset([repr(row)] for row in rows) <= to_multiset(
        [repr(row)] for row in docs_df.collect()
    )
    assert sum(row.doc_id == -5 for row in rows) == (1 if "dedup" in name else 3)
    assert sum(row.doc_id == 3 for row in rows) == 2


def test_tokenize_handles_edge_case_rows(spark, folder):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert run_stages(
        spark, docs_df, folder, corpus_pipeline.STAGES[-1:]
    ).count() == len(make_edge_case_documents())


def test_tokenize_flags_lossy_round_trips(spark, folder):
    docs_df = documents(spark, [(1, " two  spaces\n𝔘"), (2, "a▁b"), (3, None), (4, "")])
    flags_df = tokenize(spark, docs_df, folder).select("doc_id", "lossless")
    assert dict(flags_df.collect()) == {1: True, 2: False, 3: True, 4: True}


def test_language_filter_drops_only_texts_without_letters_from_unlabeled_corpus(
    spark, folder
):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 20), None),
            (2, "12 34", "en"),
            (3, None, None),
            (None, "word", "en"),
        ],
    )
    assert {
        row.doc_id for row in filter_language(spark, docs_df, folder).collect()
    } == {1, None}


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, library
):
    def interrupt(spark, docs_df, data_dir):
        raise InterruptedError

    texts = {1: generate_text(1, 30), 2: generate_text(1, 30), 3: QUESTION}
    docs_df = documents(spark, list(texts.items()))
    _, exact_dedup, _, decontamination, tokenization = corpus_pipeline.STAGES
    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            docs_df,
            folder,
            [exact_dedup, (decontamination[0], interrupt), tokenization],
            tmp_path,
        )
    resumed_df = run_stages(
        spark,
        docs_df,
        folder,
        [(exact_dedup[0], interrupt), decontamination, tokenization],
        tmp_path,
    )

    assert [(row.doc_id, row.ids) for row in resumed_df.collect()] == [
        (1, library.encode(texts[1]))
    ]
    assert [
        read_stored(spark, str(tmp_path / name)).count()
        for name, _ in (exact_dedup, decontamination, tokenization)
    ] == [2, 1, 1]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
