"""Table profiling: sample rows for the assistant's context, and column completeness."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, lit, map_from_arrays, to_json

from hoopframe.operators.ranking import top_n_overall
from hoopframe.sources.schemas import ddl
from hoopframe.sources.tables import JSON_OPTIONS

SAMPLES_PER_TABLE = 5


def sample_tables(
    tables: Mapping[str, DataFrame], sample_size: int = SAMPLES_PER_TABLE
) -> DataFrame:
    """Return each table's schema with sample rows as JSON. Sampling is by hash, so row order does not matter."""
    samples = []
    for name, table in tables.items():
        hashed = table.selectExpr("xxhash64(*) AS hash", "struct(*) AS row")
        samples.append(
            top_n_overall(hashed, ["hash", "row"], sample_size, "sample_no").select(
                lit(name).alias("table_name"),
                "sample_no",
                lit(ddl(dict(table.dtypes))).alias("table_schema"),
                to_json("row", JSON_OPTIONS).alias("row_json"),
            )
        )
    return reduce(DataFrame.unionByName, samples)


def count_non_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and non-null count for each table and column, in one scan per table."""
    counts = []
    for name, table in tables.items():
        non_null_counts = map_from_arrays(
            lit(table.columns), array(*map(count, table.columns))
        )
        totals = table.agg(
            expr("count(*) AS row_count"), non_null_counts.alias("counts")
        )
        by_column = totals.selectExpr(
            "row_count", "explode(counts) AS (column_name, filled)"
        )
        counts.append(
            by_column.select(
                lit(name).alias("table_name"), "column_name", "row_count", "filled"
            )
        )
    return reduce(DataFrame.unionByName, counts)
