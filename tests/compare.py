"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from orderfeed.sources.extracts import SCHEMAS, extract_path


def rows_of(df) -> list[dict]:
    """Collect a DataFrame as dicts, with UTC timestamps regardless of the system time zone."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(extract_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match in any order. Floats use a tolerance, as summation order affects rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[k], expected_row[k]) for k in actual_row
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(",")[0]) for field in table.schema]


def _row_sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    normalized = (
        v.astimezone(UTC).isoformat() if isinstance(v, datetime) else v for v in values
    )
    rounded_floats = (f"{v + 0.0:.9e}" for v in values if isinstance(v, float))
    return (*(repr(v) for v in normalized if not isinstance(v, float)), *rounded_floats)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
