"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

import pytest

from tests.compare import assert_matches_sql
from tests.queries.statements import SQL_BY_QUERY


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(result, query, data_dir):
    assert_matches_sql(result.columns, result.rows, SQL_BY_QUERY[query], data_dir)
