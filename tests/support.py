"""Helpers for building test tables and comparing results against Python values or DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hoopframe.plans.registry import all_queries
from hoopframe.session import BROADCAST_BYTES, GROUP_ROWS
from hoopframe.sources.schemas import TABLES

# Low thresholds force small tables onto the large-scale code paths, in a non-UTC session time zone.
LARGE_SCALE_CONF = {
    GROUP_ROWS.key: 12,
    BROADCAST_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def _find_reference_sql(query: Callable) -> str | None:
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _find_reference_sql(query))
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp at the given offset in seconds from the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. A leading ID column defaults to the 1-based row number."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
    )
    first_col = schema.names[0]
    records = [
        {first_col: i, **row} if first_col.endswith("_id") else row
        for i, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are written empty."""
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(directory: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as a sorted list of tuples."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_records(rows.selectExpr(*columns or "*"))
        ),
        key=_sort_key,
    )


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the SQL query run in DuckDB."""
    expected = run_sql(sql, input_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(collect_records(result_df), expected.to_pylist())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _close(got[key], wanted[key]) for key in got
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def submit_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit a check per selected test in the class. Small queries are latency-bound, so they parallelise well."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)
