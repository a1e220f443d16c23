"""Tests that each query with a reference SQL statement matches its results and has a scalable plan."""

import pytest

from tests.compare import assert_matches_sql
from tests.plans import assert_plan_scales
from tripstrata.catalog import all_queries, all_statements

QUERIES = all_queries()
STATEMENTS = all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, written, name):
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, STATEMENTS[name], data_dir)
    assert_plan_scales(result, written)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty, name):
    result = QUERIES[name](spark, empty)
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty)
    else:
        assert result.collect() == (
            [("all", None, None, 0, 0)] if name == "approx_distinct_rides" else []
        )
