"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run `statement` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float columns last in the sort key, so rounding does not misalign rows."""
    column_types = table.schema.types
    column_order = sorted(
        range(len(column_types)),
        key=lambda index: pa.types.is_floating(column_types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> tuple:
    return (0,) if value is None else (2,) if value != value else (1, value)


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(
            found, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return type(found) is type(wanted) and found == wanted
