"""Every query with reference SQL equals DuckDB over the same tables, on
the regular tables and on the small tables with nulls and repeated keys."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_frame
from tests.registry import WITH_SQL


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_query_matches_reference_sql(spark, name, table_set):
    base = os.path.join(data_root(), table_set)
    fn, sql = WITH_SQL[name]
    actual = fn(spark, base).toPandas()
    expected = duckdb_frame(sql, base)
    assert_same_rows(actual, expected, rtol=1e-7, atol=1e-7)
