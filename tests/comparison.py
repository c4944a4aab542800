"""Helpers for comparing results with expected rows or reference SQL, ignoring row order."""

import io
import math
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwright.sources.dataset import TABLES, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table
    return _sort_rows(
        zip(*(column.to_pylist() for column in selected.columns), strict=True)
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has exactly the expected rows, within floating-point tolerance."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert _values_match(got, want), f"{got} is not {want}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a reference query, which must return rows."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_shuffle_columns(df: DataFrame) -> list[list[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
    return [re.findall(r"(\w+)#", columns) for columns in inputs]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = ["" if isinstance(value, float) else str(value) for value in row]
        doubles = [value for value in row if isinstance(value, float)]
        return exact_values, [float(f"{value:.6e}") for value in doubles], doubles

    return sorted(rows, key=sort_key)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(want, tuple | list):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
