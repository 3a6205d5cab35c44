"""Compare each query with its reference SQL statement, where one exists, on full datasets."""

import pytest

from kerbline.catalog import QUERIES
from kerbline.statements import has_statement, build_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, build_statement(name))
