"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from courtside.sources.schemas import SOURCE_COLUMNS
from courtside.sql_text import read_sql_text

TABLES = (*SOURCE_COLUMNS, "matchups", "drop_lines")

_SQL_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def query_league(data_dir: str, query: str) -> list[tuple]:
    """Run a SELECT against the reference CTEs that define the loaded league tables."""
    return run_sql(
        data_dir, f"WITH {read_sql_text('courtside', 'league')} {query}"
    ).fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """Sort rows by non-float columns, then by float columns, with nulls first."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that two multisets of rows match, allowing a relative ``tolerance`` on floating-point values."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_result(
    dtypes: Sequence[tuple[str, str]],
    rows: Iterable[Sequence],
    expected: duckdb.DuckDBPyRelation,
) -> None:
    """Assert that a Spark result and a DuckDB result have the same column names, types and rows."""
    columns = [(name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in dtypes]
    expected_columns = list(zip(expected.columns, map(str, expected.types)))
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert_same_rows(rows, expected.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the result of a SQL query over the same sources."""
    assert_same_result(df.dtypes, df.collect(), run_sql(data_dir, sql))


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component using union-find."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a single-stage DataFrame and return the file scan's output row count, excluding subqueries."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan().plan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute a DataFrame and count the rows written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(node: Any) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return count + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
