"""Test that every query with a reference SQL implementation matches it exactly."""

import pytest

from tests.comparison import assert_rows_equal, run_reference_query
from tillflow.plans.catalog import QUERIES
from tillflow.plans.statements import list_sql_queries


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_on_sample_data(spark, sample_data, together, name):
    data_dir = str(sample_data / "sf0.001")

    def assert_matches_reference(query: str) -> None:
        assert_rows_equal(
            QUERIES[query](spark, data_dir), run_reference_query(query, data_dir)
        )

    together(assert_matches_reference)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_on_edge_cases_in_non_utc_time_zone(
    spark, awkward_data, configure, together, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})

    def assert_matches_reference(query: str) -> None:
        expected = run_reference_query(query, awkward_data)
        assert expected.num_rows > 0
        assert_rows_equal(QUERIES[query](spark, awkward_data), expected)

    together(assert_matches_reference)
