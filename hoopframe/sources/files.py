"""Read CSV and JSON input files into DataFrames of raw, unparsed text.

A file named ``<number>.csv`` or ``<number>.json`` uses that number as its id; any other file uses a hash of
its name. In both cases the id is stable across runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hoopframe.operators.ranking import number_rows
from hoopframe.sources.schemas import TABLES, ddl
from hoopframe.sources.tables import (
    CATALOG_PREFIX,
    create_file_stream_reader,
    read_table,
)
from hoopframe.sources.workspace import exists, join_path

FILE_ID = r"""coalesce(try_cast(regexp_extract(file_name, r'^(0|[1-9]\d*)\.(csv|json)$') AS bigint),
                       xxhash64(file_name))"""
FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
LINE_WITH_METADATA = (
    "value AS line",
    FILE_NAME,
    "_metadata.file_block_start AS split_start",
)


def read_csv_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read a folder's CSV files as one row per line, using the ``csv_lines`` schema."""
    return number_lines(spark.read.text(folder).selectExpr(*LINE_WITH_METADATA), source)


def stream_csv_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from CSV files as they arrive in a folder. Pass each batch through ``number_lines``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(folder)
        .selectExpr(*LINE_WITH_METADATA)
    )


def number_lines(raw_lines: DataFrame, source: str) -> DataFrame:
    """Number lines from 0 within each file, even across input splits. The input must still be in scan order."""
    scanned = raw_lines.selectExpr(
        f"{FILE_ID} AS file_id",
        "split_start",
        "monotonically_increasing_id() AS seen",
        "line",
    )
    numbered = number_rows(scanned, ["file_id"], ["split_start", "seen"], "place")
    return numbered.select(
        "file_id", expr("place - 1 AS line_no"), lit(source).alias("source"), "line"
    )


def read_delivery(
    spark: SparkSession, folder: str, sources: Iterable[str]
) -> DataFrame:
    """Read a delivery's lines from its ``csv_lines`` table, falling back to the files in ``<source>/``."""
    if str(folder).startswith(CATALOG_PREFIX) or exists(
        spark, join_path(folder, "csv_lines.parquet")
    ):
        return read_table(spark, folder, "csv_lines")
    source_dfs = [
        read_csv_lines(spark, join_path(folder, source), source) for source in sources
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def read_case_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``suite_id`` and ``content`` from a JSON file, a folder of them, or a ``.parquet`` table of raw JSON."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(ddl(TABLES["case_files"])).parquet(location)
    raw_text = spark.read.text(location, wholetext=True)
    # The scan skips empty files, but they must still be reported. They appear only in Spark's file index
    # for the scan.
    file_names = pa.array(
        (unquote(path.rsplit("/", 1)[1]) for path in raw_text.inputFiles()), pa.string()
    )
    file_listing = spark.createDataFrame(pa.table({"file_name": file_names}))
    files = file_listing.join(
        raw_text.selectExpr("value", FILE_NAME), "file_name", "left"
    )
    return files.selectExpr(f"{FILE_ID} AS suite_id", "coalesce(value, '') AS content")
