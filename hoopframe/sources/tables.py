"""Read input tables, and write job outputs as Parquet tables and JSON reports.

Any ``data_dir`` argument also accepts ``catalog:<namespace>`` to read catalog tables instead of a folder.

Each output is a plain folder of files, ``<output>/<name>``, that any reader can open. It is staged under
``_unfinished`` and renamed into place once complete. The previous version is archived under ``_replaced``, so a
failed run preserves the previous result, and no run deletes data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hoopframe.sources.schemas import TABLES, ddl
from hoopframe.sources.workspace import (
    exists,
    move,
    list_folder,
    join_path,
    generate_timestamped_name,
)

T = TypeVar("T")

CATALOG_PREFIX = "catalog:"
# When set, every Parquet output is also registered as a view of the same name in this namespace.
OUTPUT_NAMESPACE_SETTING = "spark.hoopframe.outputNamespace"

# Preserve null fields and microsecond timestamp precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class ValidationResult(NamedTuple):
    """Input split into accepted and rejected rows."""

    accepted: DataFrame
    rejected: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    if table := _resolve_catalog_table(data_dir, name):
        return _cast_to_schema(spark.table(table), name)
    return spark.read.schema(ddl(TABLES[name])).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file once, even files with an old modification time."""
    reader = spark.readStream.option("maxFileAge", f"{100 * 365}d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read an input table as a file stream. A backlog is split into separately checkpointed batches."""
    if table := _resolve_catalog_table(data_dir, name):
        return _cast_to_schema(
            create_file_stream_reader(spark, files_per_batch).table(table), name
        )
    reader = create_file_stream_reader(spark, files_per_batch).schema(ddl(TABLES[name]))
    # A literal path must be a folder, whereas a glob pattern also matches a single file.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))


def _resolve_catalog_table(data_dir: str, name: str) -> str | None:
    source = str(data_dir)
    return (
        f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
        if source.startswith(CATALOG_PREFIX)
        else None
    )


def _cast_to_schema(rows: DataFrame, name: str) -> DataFrame:
    return rows.selectExpr(
        *(
            f"cast({column} AS {data_type}) AS {column}"
            for column, data_type in TABLES[name].items()
        )
    )


def write_table(
    rows: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to the Parquet table ``<output>/<name>`` and read it back. ``rows`` may derive from that table."""
    spark = rows.sparkSession
    path = write_atomically(
        spark, rows.write.format("parquet").partitionBy(*partition_by), output, name
    )
    if namespace := spark.conf.get(OUTPUT_NAMESPACE_SETTING, None):
        _register_parquet_view(spark, namespace, name, path)
    return (
        spark.read.schema(rows.schema).parquet(path).select(*map(quoted, rows.columns))
    )


def write_json(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``rows`` to ``<output>/<name>`` as JSON Lines and read them back."""
    spark = rows.sparkSession
    path = write_atomically(
        spark, rows.write.format("json").options(**JSON_OPTIONS), output, name
    )
    return (
        spark.read.schema(rows.schema)
        .options(**JSON_OPTIONS)
        .json(path, mode="FAILFAST")
    )


def write_atomically(
    spark: SparkSession, writer: DataFrameWriter, output: str, name: str
) -> str:
    """Stage a write, rename it to ``<output>/<name>`` and return that path. Partial output is never visible there."""
    version = generate_timestamped_name()
    path = join_path(output, name)
    staging_path = join_path(output, f"_unfinished/{version}")
    writer.save(staging_path)
    if exists(spark, path):
        move(spark, path, join_path(output, f"_replaced/{name}/{version}"))
    move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)
    return path


def _register_parquet_view(
    spark: SparkSession, namespace: str, name: str, path: str
) -> None:
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", args={"name": namespace}
    )
    view = ".".join(map(quoted, [*namespace.split("."), name]))
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS SELECT * FROM parquet.{quoted(path)}")


def quoted(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def find_output(spark: SparkSession, output: str, name: str) -> str | None:
    """Return an output's path, if any. Fall back to the latest archived version if a run failed between renames."""
    path = join_path(output, name)
    archive_path = join_path(output, f"_replaced/{name}")
    if exists(spark, path):
        return path
    return next(
        (
            join_path(archive_path, version)
            for version in reversed(list_folder(spark, archive_path))
        ),
        None,
    )


def read_output(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the table written by the latest successful ``write_table`` call."""
    if path := find_output(spark, output, name):
        return spark.read.parquet(path)
    raise FileNotFoundError(f"{output} holds no table {name}.")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent writes concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
