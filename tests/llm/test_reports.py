"""Compare each document report with a brute-force reference on sample, edge-case and empty tables."""

import re
import zlib
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    get_final_plan,
    create_df,
    losing_executor_data,
    run_sql,
    read_table_rows,
)
from zonelens import cli
from zonelens.jobs import discover_jobs
from zonelens.llm import datasets, report_sql, reports

EDGE_CASE_BENCHMARK_ITEMS = [
    (1, None),
    (2, "?!"),
    (10, "ONE, two"),
    (9, generate_text(2, 30)),
    (9, generate_text(2, 30)),
    (11, generate_text(2, 12)),
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def corpus_dir(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    data_dir = tmp_path_factory.mktemp("corpus")
    use_edge_cases = request.param == "odd"
    benchmark_df = create_df(
        spark,
        [*EDGE_CASE_BENCHMARK_ITEMS, (None, "1234")] * use_edge_cases,
        "item_id bigint, text string",
    )
    with_conflicting_columns(
        documents(spark, make_edge_case_documents() * use_edge_cases)
    ).write.parquet(f"{data_dir}/documents.parquet")
    with_conflicting_columns(benchmark_df).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture
def docs(corpus_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "exact_duplicate_groups"]
)
def test_deduplication(spark, corpus_dir, docs, name, many_partitions):
    assert to_multiset(getattr(reports, name)(spark, corpus_dir)) == to_multiset(
        getattr(brute_force, name)(docs)
    )


@pytest.mark.parametrize("name", ["token_counts", "piece_round_trips"])
def test_tokenization(spark, corpus_dir, docs, library, name):
    assert to_multiset(getattr(reports, name)(spark, corpus_dir)) == to_multiset(
        getattr(brute_force, name)(docs, library)
    )


def test_benchmark_overlap(spark, corpus_dir, docs):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(corpus_dir, "benchmark")
    ]
    result_df = reports.benchmark_overlap(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(
        brute_force.benchmark_overlap(docs, items)
    )
    assert get_final_plan(result_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "benchmark_overlap"])
def test_report_matches_reference_sql(spark, corpus_dir, name):
    columns, rows = run_sql(corpus_dir, getattr(report_sql, name.upper()))
    result_df = getattr(reports, name)(spark, corpus_dir)
    assert (result_df.columns, to_multiset(result_df)) == (columns, to_multiset(rows))


@pytest.mark.parametrize("job", discover_jobs(datasets))
def test_cli_writes_training_data(spark, tiny_dir, tmp_path, monkeypatch, job):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert (
        cli.main(
            [job, tiny_dir, "--out-dir", str(tmp_path)],
            discover_jobs(datasets, reports),
        )
        == 0
    )
    assert list(tmp_path.rglob("part-*.parquet"))


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "repeated_passages", "exact_duplicate_groups"]
)
def test_deduplication_recovers_from_lost_shuffle_output(
    spark, tiny_dir, many_partitions, name
):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    with losing_executor_data(spark):
        assert to_multiset(getattr(reports, name)(spark, tiny_dir)) == to_multiset(
            getattr(brute_force, name)(docs)
        )


def test_language_predictions(spark, corpus_dir, docs):
    rows = reports.language_predictions(spark, corpus_dir).collect()
    expected = [
        (
            i,
            None if i is None else zlib.crc32(str(i).encode()) % 4 == 2,
            not re.search(r"[^\W\d_]", text or ""),
        )
        for i, text in docs
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_shard_layout(spark, corpus_dir, docs, many_partitions):
    rows = reports.shard_layout(spark, corpus_dir).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (i, len(data) + 16, zlib.crc32(data)) for i, data in contents
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(40)} <= {
        len(docs) // 40,
        -(-len(docs) // 40),
    }
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        (s, slot) for s in range(40) for slot in range(shard_sizes[s])
    )
