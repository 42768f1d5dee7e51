"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
        )
    return connection


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, comparing floats to nine significant digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    scalar_cols = [
        field.name for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    assert (
        actual.select(scalar_cols).schema.types
        == expected.select(scalar_cols).schema.types
    )
    assert actual.num_rows == expected.num_rows
    float_cols = [
        name for name in scalar_cols if pa.types.is_floating(expected[name].type)
    ]
    sort_keys = [
        (name, "ascending") for name in sorted(scalar_cols, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (left, right) in enumerate(pairs):
            is_close = (
                name in float_cols
                and None not in (left, right)
                and math.isclose(left, right)
            )
            assert (
                left == right or is_close
            ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
