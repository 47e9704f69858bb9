"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from caretally.sources.tables import SCHEMAS


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(directory: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write dict records as Parquet input tables and return the directory. Omitted columns are null."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(records), schema), directory / f"{name}.parquet"
        )
    return str(directory)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result, ignoring row order.

    Doubles are compared with a tolerance because summation order can differ.
    """
    expected_table = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key)
        for table in (df.toArrow(), expected_table)
    )
    for actual, expected in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(actual[name], expected[name]) for name in expected
        ), f"\n{actual}\nshould be\n{expected}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in ascending order, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort tuples in ascending order, with None values first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each data file under ``directory`` to its modification time, so tests can detect rewrites."""
    return {str(path): path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or single-partition window."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), plan


@contextmanager
def stopping_at(monkeypatch: pytest.MonkeyPatch, path_part: str) -> Iterator[None]:
    """Inject a failure before any Parquet write whose path contains ``path_part`` and expect the job to raise it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(
        writer: DataFrameWriter, path: str, *args: Any, **kwargs: Any
    ) -> None:
        if path_part in path:
            raise RuntimeError("stopped by the test")
        original_write(writer, path, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def _sort_key(row: Mapping[str, Any]) -> tuple[str, list[float]]:
    doubles = [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row.values()
        if isinstance(value, float)
    ]
    return repr([isinstance(value, float) or value for value in row.values()]), doubles


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
