"""Helpers for comparing a DataFrame with the result of an equivalent DuckDB query."""

import math
from pathlib import Path
from types import ModuleType

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def pair_plans_with_sql(*module_pairs: tuple[ModuleType, ModuleType]) -> list:
    """Return pytest parameters that pair each plan with the SQL statement of the same name, if there is one."""
    return [
        pytest.param(getattr(plan_module, name.lower()), sql, id=name.lower())
        for plan_module, sql_module in module_pairs
        for name, sql in vars(sql_module).items()
        if name.isupper() and hasattr(plan_module, name.lower())
    ]


def run_query(data_dir: str | Path, sql: str) -> pd.DataFrame:
    with open_database(data_dir) as connection:
        return connection.sql(sql).df()


def open_database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order. Only doubles use a tolerance."""
    actual = result.toArrow()
    with open_database(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    inexact = [pa.types.is_float64(field.type) for field in actual.schema]
    actual_rows = _sorted_rows(actual, inexact)
    expected_rows = _sorted_rows(expected, inexact)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row, inexact)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _sorted_rows(table: pa.Table, inexact: list[bool]) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    exact_first = sorted(range(len(inexact)), key=inexact.__getitem__)
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [_sort_key(row[i]) for i in exact_first],
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(found: object, wanted: object, inexact: bool) -> bool:
    if _sort_key(found) == _sort_key(wanted):
        return True
    return (
        inexact
        and None not in (found, wanted)
        and math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-6)
    )
