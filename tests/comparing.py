"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallytide.sources.dataset import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB over views of the standard tables found in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        conn.execute("SET TimeZone = 'UTC'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match: floats within 1e-9, other values exactly."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"
            )


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            (
                pa.timestamp("us", "UTC")
                if getattr(field.type, "tz", None)
                else field.type
            ),
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
