"""Helpers for inspecting job results and query plans and comparing results with reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return conn.sql(query).to_arrow_table()


def run_sql_as_tuples(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def assert_table_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        values = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, pair in enumerate(values):
            assert _values_match(*pair), (
                actual.slice(i, 1).to_pylist(),
                expected.slice(i, 1).to_pylist(),
            )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().finalPhysicalPlan().toString()
