"""Helpers for comparing results in any row order, within a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        round(value, 7)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]


def _close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_close, found, expected))
    return found == expected


def assert_same_rows(found: Iterable[tuple], expected: Iterable[tuple]) -> None:
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert _close(
            found_row, expected_row
        ), f"{found_row} != {expected_row} ({len(found)}, {len(expected)} rows)"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def assert_same_table(found: pa.Table, expected: pa.Table) -> None:
    assert found.column_names == expected.column_names
    for field, expected_field in zip(found.schema, expected.schema):
        if pa.types.is_integer(field.type) or pa.types.is_floating(field.type):
            assert (
                field.type == expected_field.type
            ), f"{field.name} is {field.type}, not {expected_field.type}"
    assert_same_rows(
        iter_rows(found),
        iter_rows(
            expected.cast(pa.schema(zip(found.column_names, found.schema.types)))
        ),
    )
