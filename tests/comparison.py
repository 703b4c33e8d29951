"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "aircraft_states",
    "state_snapshots",
    "weather_feed",
    "weather_snapshots",
    "weather_observations",
    "airports",
    "stations",
    "runways",
)


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Lowercase column names, drop time zones and sort by all columns, floating-point ones last."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    fields = list(zip(map(str.lower, table.column_names), dtypes))
    table = table.rename_columns([name for name, _ in fields]).cast(pa.schema(fields))
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.sort_by([(name, "ascending") for name, _ in sort_fields])


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    result, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (result, expected)
    )
    actual, expected = _normalize_table(result), _normalize_table(expected)
    assert result.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-8, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{a} is not {b}" for a, b in pairs if a[name] != b[name])
            )
