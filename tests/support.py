"""Test helpers for comparing Spark results with expected rows and reference SQL queries."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from careerrank.queries.statements import definitions, resolve_dependencies
from careerrank.sources.schemas import Table
from tests.leagues import to_arrow_table

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


class SqlTables:
    """DuckDB views over an input folder. Each shared SQL definition is materialized once, on first use."""

    def __init__(self, folder: str):
        self.connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def query(self, sql: str) -> duckdb.DuckDBPyRelation:
        for name in resolve_dependencies(sql):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS {definitions()[name]}"
            )
        return self.connection.sql(sql)

    def rows(self, sql: str) -> list[tuple]:
        return self.query(sql).fetchall()

    def assert_matches(self, actual: DataFrame, sql: str) -> None:
        expected = self.query(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, types)
        ), f"{actual.dtypes} != {expected.columns} {types}"
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        is_equal = len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert (
            is_equal
        ), f"{row} != {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    table = Table("rows", schema)
    return spark.createDataFrame(
        to_arrow_table(table, [dict(zip(table.columns, row)) for row in rows])
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, to detect which files a job rewrote."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = (
        tuple(round(v.timestamp() * 1e6) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(normalized, key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
