"""Helpers for comparing Spark results with DuckDB queries or expected rows."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as LocalDataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(warehouse_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in the warehouse directory."""
    connection = duckdb.connect()
    for table_path in Path(warehouse_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(df: DataFrame, sql: str, warehouse_dir: str) -> int:
    """Assert that `df` matches the DuckDB query's schema and rows, and return the row count."""
    expected = connect_duckdb(warehouse_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, types)
    ), f"{df.dtypes} against {expected.columns}, {types}"
    rows = expected.fetchall()
    assert_rows_equal(df, rows)
    return len(rows)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def recording_plans() -> (
    Iterator[Callable[[Callable[[], DataFrame]], tuple[DataFrame, list[str]]]]
):
    """Yield a function that returns a query's result with the plans of its writes, checkpoints and final output."""
    thread_state = threading.local()
    write = LocalDataFrame.write.fget
    checkpoint = LocalDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        getattr(thread_state, "plans", []).append(get_query_plan(df))
        return df

    def build_with_plans(query: Callable[[], DataFrame]) -> tuple[DataFrame, list[str]]:
        thread_state.plans = []
        return record_plan(query()), thread_state.plans

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LocalDataFrame, "write", property(lambda df: write(record_plan(df)))
        )
        patch.setattr(
            LocalDataFrame, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        yield build_with_plans
