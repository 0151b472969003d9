"""Tests that results stay exact under repeated shuffle output loss, simulating lost executors."""

import pytest

from martwright.catalog import JOBS
from tests.support.expected import expected_rows
from tests.support.losses import run_with_injected_failures
from tests.support.spark import assert_same_rows


@pytest.mark.parametrize(
    "name", ["staging_load_log", "orders_load", "surrogate_key_assignment"]
)
def test_job_result_is_correct_after_recomputation(spark, odd_export, name):
    expected = expected_rows(name, odd_export)
    for rows in run_with_injected_failures(
        spark, lambda: JOBS[name](spark, odd_export)
    ):
        assert_same_rows(rows, expected)
