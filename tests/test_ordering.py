import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc

from tests.support import to_multiset, create_df
from zonelens.errors import InputError
from zonelens.operators.ordering import (
    KeyedSequences,
    assign_batches,
    add_row_numbers,
    rank_by_count,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def events():
    """Return shuffled (key, time, value) rows, skewed towards the key 'hot' and with mostly null values."""
    rng = random.Random(1)
    times = rng.sample(range(-5000, 5000), 800)
    keys = ["hot"] * 9 + ["a", "z", None]
    return [
        (rng.choice(keys), time, time if time % 97 == 0 else None) for time in times
    ]


def create_events_df(spark, events):
    return create_df(spark, events, "key string, time bigint, value bigint")


def test_row_numbers_are_consecutive_and_ordered(spark, events):
    numbered_rows = add_row_numbers(
        create_events_df(spark, events), [desc("time")], "position"
    ).collect()
    assert [(row.position, row.time) for row in numbered_rows] == list(
        enumerate(sorted(e[1] for e in events)[::-1], 1)
    )


def test_only_last_batch_is_partial(spark, events):
    batched_rows = (
        assign_batches(create_events_df(spark, events), ["time"], 300, first=0)
        .orderBy("time")
        .collect()
    )
    assert [row.batch_no for row in batched_rows] == [0] * 300 + [1] * 300 + [2] * 200


def test_assign_batches_rejects_zero_batch_size(spark, events):
    with pytest.raises(InputError, match="batch_size"):
        assign_batches(create_events_df(spark, events), ["time"], 0)


def test_running_aggregates_span_partitions(spark, events):
    expected = []
    counts = Counter()
    previous_values = {}
    for key, time, value in sorted(events, key=lambda event: event[1]):
        expected.append((key, time, value, counts[key], previous_values.get(key)))
        counts[key] += time % 2 == 0
        if value is not None:
            previous_values[key] = value

    sequences = KeyedSequences.of(create_events_df(spark, events), ["key"], ["time"])
    result = sequences.with_count_before("even", col("time") % 2 == 0).with_previous(
        "previous", col("value")
    )

    assert (
        sequences.sliced.filter("key = 'hot'").select("_slice").distinct().count() >= 3
    )
    assert to_multiset(result.rows()) == to_multiset(expected)


def test_ties_share_a_rank(spark):
    counts_df = create_df(
        spark,
        [("a", 5), ("a", 5), ("a", 2), ("a", 0), (None, 1)],
        "key string, n bigint",
    )
    assert to_multiset(rank_by_count(counts_df, ["key"], "n")) == to_multiset(
        [
            ("a", 5, 1, 12),
            ("a", 5, 1, 12),
            ("a", 2, 3, 12),
            ("a", 0, 4, 12),
            (None, 1, 1, 1),
        ]
    )
