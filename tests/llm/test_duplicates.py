import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import to_multiset, get_final_plan, create_df
from zonelens.errors import InputError
from zonelens.llm import exact_dedup, hamming


def signed(value):
    return value - (value >> 63 << 64)


def generate_clustered_values(count):
    """Generate distinct signed 64-bit values, most within a small Hamming distance of one cluster centre."""
    rng = random.Random(0)
    centre = rng.getrandbits(64) | 1 << 63
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(count)
    }
    return sorted(
        map(signed, cluster | {rng.getrandbits(64) for _ in range(count // 3)} | {0, 1})
    )


def create_values_df(spark, values):
    return create_df(spark, [(value,) for value in values], "value bigint")


def test_hash_collisions_do_not_merge_distinct_documents(spark, many_partitions):
    rows = make_edge_case_documents()
    result_df = exact_dedup.find_duplicates(
        documents(spark, rows), content_hash=lambda text: length(text) % 2
    )
    assert to_multiset(result_df.drop("doc_key")) == to_multiset(
        brute_force.exact_duplicate_groups([row[:2] for row in rows])
    )


def test_detects_large_duplicate_group_without_python_udfs(spark, many_partitions):
    docs = [
        (doc_id, "same text" if doc_id % 3 else generate_text(doc_id, 5))
        for doc_id in range(3000)
    ]
    result_df = exact_dedup.find_duplicates(documents(spark, docs)).drop("doc_key")
    assert to_multiset(result_df) == to_multiset(
        brute_force.exact_duplicate_groups(docs)
    )
    assert "Python" not in get_final_plan(result_df)


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(0, 256), (1, 20), (2, 256), (2, 25), (3, 100)]
)
def test_close_pairs_match_brute_force(
    spark, many_partitions, max_distance, bucket_limit
):
    values = generate_clustered_values(900)
    expected = {
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= max_distance
    }
    pairs_df = hamming.find_close_pairs(
        create_values_df(spark, values), max_distance, bucket_limit
    )
    assert set(map(tuple, pairs_df.collect())) == expected


def test_correlated_bits_are_grouped_together():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (2000, 2))[:, np.arange(64) % 2] ^ (
        rng.random((2000, 64)) < 0.2
    )
    bit_groups = hamming.group_bits(bits.T @ bits / 2000, 2)
    assert sorted(map(sorted, bit_groups)) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_thresholds_minimize_cost_and_skip_skewed_bit_group(spark):
    rng = random.Random(1)
    values = [
        signed(rng.getrandbits(43) << 21 | rng.choice([0, (1 << 21) - 1]))
        for _ in range(2000)
    ]
    values += [value ^ 1 << 30 ^ 1 << 55 for value in values[:50]]
    allocation = hamming.plan_thresholds(create_values_df(spark, values), 2)
    thresholds = allocation.thresholds(np.array(values))

    assert sorted(allocation.parts[0]) == list(range(21))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()
    costs = np.stack(
        [allocation.costs(np.array(values), part) for part in allocation.parts]
    )
    feasible_costs = [
        costs[range(3), units].sum(axis=0)
        for units in product(range(4), repeat=3)
        if sum(units) == 3
    ]
    assert np.allclose(
        np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=0),
        np.min(feasible_costs, axis=0),
    )
    assert (
        hamming.find_close_pairs(create_values_df(spark, values), 2).distinct().count()
        == 50
    )


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(InputError, match="max_distance"):
        hamming.find_close_pairs(create_values_df(spark, [1]), 20)
