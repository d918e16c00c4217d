"""Test that every query succeeds on empty inputs."""

import pytest

from tests.rows import write_inputs
from tillflow.plans.catalog import QUERIES

FIXED_ROW_COUNTS = {
    "join_wait_sweep": 5,
    "coupon_rule_sweep": 9,
    "hourly_actives_forecast": 168,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_inputs(spark, empty_data, together, name):
    def assert_row_count(query: str) -> None:
        assert len(QUERIES[query](spark, empty_data).collect()) == FIXED_ROW_COUNTS.get(
            query, 0
        )

    together(assert_row_count)
