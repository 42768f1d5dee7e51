"""Test that every query with a reference SQL statement exactly matches the DuckDB result."""

from datetime import UTC, datetime
from importlib import import_module

import pytest

from eventlens.cli import queries
from tests.awkward import EdgeCaseTables
from tests.comparison import assert_same_rows, run_duckdb_query

QUERIES = queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    for module in [import_module(query.__module__.replace(".queries", ".sql"))]
    if (statement := getattr(module, name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(side_by_side, data_root, tmp_path_factory):
    # Center the edge-case data on the Unix epoch so that half of the timestamps are negative.
    edge_case_tables = EdgeCaseTables(datetime(1970, 1, 1, tzinfo=UTC))
    data_dirs = {
        "sample": data_root / "sf0.001",
        "awkward": edge_case_tables.write(tmp_path_factory.mktemp("awkward")),
    }

    def assert_matches_sql(spark, tables, name):
        data_dir = data_dirs[tables]
        assert_same_rows(
            QUERIES[name](spark, str(data_dir)),
            run_duckdb_query(data_dir, SQL_STATEMENTS[name]),
        )

    return side_by_side(test_query_matches_its_sql, assert_matches_sql)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_its_sql(comparisons, tables, name):
    comparisons[tables, name].result()
