import datetime
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df
from zonelens.llm.hilbert import curve_index
from zonelens.llm.sharding import (
    assign_shards,
    find_matching_shards,
    read_shards,
    write_shards,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = curve_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_skewed_dimension_prunes_most_shards(
    spark, many_partitions, tmp_path
):
    days = [datetime.date(2025, 1, 1) + datetime.timedelta(i**2) for i in range(32)]
    rows = [(day, 2**power, f"text {power}") for day in days for power in range(32)]
    write_shards(
        create_df(spark, rows, "day date, size bigint, text string"),
        ["day", "size"],
        16,
        f"{tmp_path}/shards",
    )

    for ranges, expected_count in [
        ({"day": (days[0], days[7])}, 4),
        ({"size": (2**8, 2**15)}, 4),
        ({"size": (-2, -1)}, 0),
    ]:
        assert (
            len(find_matching_shards(spark, f"{tmp_path}/shards", ranges))
            == expected_count
        )
    result_df = read_shards(
        spark, f"{tmp_path}/shards", {"day": (days[6], days[9]), "size": (3, 600)}
    )
    expected = [
        row for row in rows if days[6] <= row[0] <= days[9] and 3 <= row[1] <= 600
    ]
    assert to_multiset(result_df.select("day", "size", "text")) == to_multiset(expected)


def test_skewed_cell_is_split_evenly_and_independently_of_partitioning(
    spark, many_partitions
):
    rows = [
        (doc_id, "", "en", "web" if doc_id % 10 else None) for doc_id in range(1003)
    ]
    single_partition_rows, multi_partition_rows = (
        assign_shards(
            documents(spark, rows, partitions), ["lang", "source"], 8
        ).collect()
        for partitions in (1, 5)
    )
    assert to_multiset(single_partition_rows) == to_multiset(multi_partition_rows)
    assert (
        sorted(Counter(row.shard for row in single_partition_rows).values())
        == [125] * 5 + [126] * 3
    )


def test_resharding_replaces_layout_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).drop("mapping")
    resharded_df = assign_shards(
        assign_shards(docs_df, ["n_chars", "odd.name"], 7), ["shard", "lang"], 2
    )
    assert resharded_df.columns == [*docs_df.columns, "curve_index", "shard", "slot"]
    assert to_multiset(row[:-3] for row in resharded_df.collect()) == to_multiset(
        docs_df
    )


def test_empty_table_can_be_written_and_read(spark, tmp_path):
    assert write_shards(
        documents(spark, []), ["lang"], 4, f"{tmp_path}/shards"
    ).isEmpty()
    assert read_shards(spark, f"{tmp_path}/shards", {"lang": ("a", "z")}).isEmpty()
