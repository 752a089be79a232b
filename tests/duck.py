"""Compare a Spark result with the rows that DuckDB computes from the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, allow_empty: bool = False
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual = _normalize_schema(result.toArrow())
    expected = _normalize_schema(run_sql(statement, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    assert actual.num_rows > 0 or allow_empty
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    if not actual.equals(expected):
        for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
            assert all(
                map(_is_close, row.values(), expected_row.values())
            ), f"{row} != {expected_row}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Strip schema details that differ between the engines: nullability and the UTC time zone."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
