"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import importlib
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.plans.jobs import JOBS
from ordermill.sources.schemas import SCHEMAS

_DUCKDB_TYPE_NAMES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def get_reference_sql(job: str) -> str:
    """Return a job's reference query from its sibling ``_sql`` module."""
    return getattr(importlib.import_module(f"{JOBS[job].__module__}_sql"), job.upper())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def fetch_sql_rows(source_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, with a 1e-9 tolerance for floats."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"found {actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``sql`` in DuckDB."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        types = [str(sql_type).lower() for sql_type in expected.types]
        columns = list(
            zip(expected.columns, (_DUCKDB_TYPE_NAMES.get(t, t) for t in types))
        )
        assert result.dtypes == columns, f"found {result.dtypes}, expected {columns}"
        assert_rows_equal(result, expected.fetchall())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(wanted, float) and found is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def nulls_first_key(row: tuple) -> list[tuple]:
        return [(0,) if value is None else (1, value) for value in row]

    return sorted(map(tuple, rows), key=nulls_first_key)
