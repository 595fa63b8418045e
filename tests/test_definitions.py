"""Check that every query with a SQL definition returns the same result as that SQL."""

import pytest

from starmart.cli import QUERIES
from starmart.definitions import SQL_DEFINITION_PATHS, read_sql_definition
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    "query", [name for name in QUERIES if name in SQL_DEFINITION_PATHS]
)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_query_matches_sql_definition(request, query, tables, query_result):
    expected = run_sql(request.getfixturevalue(tables), read_sql_definition(query))
    assert expected.num_rows > 0
    assert_same_table(query_result, expected)
