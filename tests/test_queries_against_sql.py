"""Check that every query with a SQL equivalent returns the same rows as that SQL does in DuckDB."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from wetlane.catalog import all_queries
from wetlane.plain_sql import has_statement, load_sql


@pytest.mark.parametrize("name", list(filter(has_statement, all_queries())))
def test_query_matches_reference_sql(spark, awkward_dir, name):
    assert_same_rows(
        all_queries()[name](spark, awkward_dir), run_sql(awkward_dir, load_sql(name))
    )
