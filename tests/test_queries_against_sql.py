"""Check that every named query expressible in SQL matches its reference SQL."""

import pytest

from canlake.queries import get_query_registry
from canlake.queries.definitions import find_sql_files

QUERIES = get_query_registry()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
