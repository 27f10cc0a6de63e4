"""Each query with a SQL statement of its result returns the same rows as DuckDB does."""

import pytest

from tests.compare import duckdb_rows, first_difference, spark_rows
from tillhouse import jobs
from tillhouse.sql import statements

TABLES = [
    "txn_docs", "landing_files", "file_ledger", "code_lookups", "wh_stores", "wh_customers",
    "wh_products", "wh_transactions", "wh_transaction_items",
]


@pytest.mark.parametrize("name", sorted(statements()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, base)
    cols, expected = duckdb_rows(statements()[name], base, TABLES)
    assert df.columns == cols
    diff = first_difference(spark_rows(df), expected)
    assert diff is None, diff
