"""Comparing results as bags of rows, and running the DuckDB statements."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with every table of a data folder as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Exact values decide the order before floating-point ones, which may differ in their last digits."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [f"{value:.6e}" if isinstance(value, float) else "" for value in row]


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """The rows as plain tuples, in a fixed order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Both hold the same rows equally often, in any order."""
    found = collect_sorted_rows(actual)
    wanted = collect_sorted_rows(expected)
    for left, right in zip(found, wanted):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(found) == len(wanted), f"{len(found)} rows, not {len(wanted)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """A result has the statement's column names, types and rows. The engines give sums different precisions."""

    def columns(table: pa.Table) -> list[tuple]:
        return [
            (
                f.name,
                f"{f.type.scale} places" if pa.types.is_decimal(f.type) else f.type,
            )
            for f in table.schema
        ]

    found = actual.toArrow()
    wanted = run_sql(statement, data_dir)
    assert columns(found) == columns(
        wanted
    ), f"{columns(found)} is not {columns(wanted)}"
    assert_same_rows(found, wanted)
