"""Shared test helpers for running SQL over a directory of Parquet tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from rollcall.definitions import build_sql_definition
from rollcall.frames import create_local_dataframe
from rollcall.sources.store import Store
from rollcall.tables import ALL_TABLES, Table

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

# Disable automatic broadcast joins and AQE partition coalescing so that small tables are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in [*(table.name for table in ALL_TABLES), "documents"]:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: Path | str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    return run_sql(data_dir, build_sql_definition(name))


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all tables to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def evaluate(spark: SparkSession, column: Column, schema: str, rows: Iterable) -> list:
    """Evaluate a column expression over rows given as tuples, or as scalars for a single-column schema."""
    df = create_local_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in df.select(column).collect()]


@contextmanager
def stop_before_publishing() -> Iterator[None]:
    """Inject an error into `Store.publish` and expect the job to fail after writing its files."""
    with patch.object(Store, "publish", side_effect=OSError("stopped")), pytest.raises(
        Exception, match="stopped"
    ):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def records(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, list):
        return result
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, comparing floats within `tolerance` to allow for summation order."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns differ: {set(actual[0]) ^ set(expected[0])}"
    approx_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, (float, list))
    }
    columns = sorted(actual[0], key=lambda name: (name in approx_columns, name))

    def sort_key(row: dict) -> list[tuple]:
        return [(row[name] is None, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            mismatches = {
                name: (actual_row[name], expected_row[name])
                for name in columns
                if not _is_close(actual_row[name], expected_row[name], tolerance)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
