"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.cast(_make_nullable(actual.schema))
    )
    for name in actual.column_names:
        if pa.types.is_floating(actual.schema.field(name).type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-11,
                1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in schema])


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error does not determine row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in fields])
    )
