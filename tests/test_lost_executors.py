"""Tests that job results are unchanged when executor shuffle files are repeatedly lost."""

import pytest

from tests.support import assert_matches_sql, losing_executor_data
from zonelens.jobs import discover_all_jobs


@pytest.mark.parametrize(
    "job", ["rdap_enrich", "rdap_work_queue", "rdap_change_history"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, many_partitions, job
):
    with losing_executor_data(spark):
        assert_matches_sql(discover_all_jobs()[job](spark, sample_dir), job, sample_dir)
