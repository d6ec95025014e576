"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame, Row

from viewmart.queries.shared_sql import EVENTS


def run_sql(data_dir: str, query: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pyarrow.table(connection.sql(query))


def sql_rows(data_dir: str, query: str) -> list[Row]:
    return [Row(**row) for row in run_sql(data_dir, query).to_pylist()]


def known_fact(data_dir: str) -> list[Row]:
    """Return fact rows with non-null keys, with channel and week columns appended."""
    return sql_rows(data_dir, f"WITH {EVENTS} FROM known_fact")


def _strip_timezones(table: pyarrow.Table) -> pyarrow.Table:
    types = [
        pyarrow.timestamp("us") if pyarrow.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pyarrow.schema(zip(table.column_names, types, strict=True)))


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result`` matches the query's column names, column order, types and rows, including duplicates."""
    actual = _strip_timezones(result.toArrow())
    expected = _strip_timezones(run_sql(data_dir, query))
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(map(_values_equal, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
