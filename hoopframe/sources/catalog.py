"""Read and write tables in a catalog namespace."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopframe.sources.workspace import join_path, generate_timestamped_name


@dataclass(frozen=True)
class Namespace:
    """A ``schema`` or ``catalog.schema``. Tables are stored under ``location``, or the namespace's default location."""

    spark: SparkSession
    name: str
    location: str | None = None

    def create(self) -> Namespace:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", args={"name": self.name}
        )
        return self

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write ``df`` to a new location, then point the external table at it and return the table.

        The switch is atomic unless the schema or storage layout differs, which requires recreating the table.
        """
        catalog = self.spark.catalog
        qualified_name = f"{self.name}.{table}"
        table_exists = catalog.tableExists(qualified_name)
        if table_exists and catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table, so replacing it would delete its data."
            )
        path = join_path(
            self.location or catalog.getDatabase(self.name).locationUri,
            f"{table}/{generate_timestamped_name()}",
        )
        df.write.parquet(path)
        if table_exists and self._holds_parquet_of(qualified_name, df):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                args={"name": qualified_name, "path": path},
            )
            catalog.refreshTable(qualified_name)
        else:
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": qualified_name}
            )
            catalog.createTable(qualified_name, path, "parquet", df.schema.toNullable())
        return self.read(table)

    def _holds_parquet_of(self, qualified_name: str, df: DataFrame) -> bool:
        description = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": qualified_name}
        )
        metadata = json.loads(description.first()[0])
        is_plain_parquet = metadata.get("provider") == "parquet" and not {
            "partition_columns",
            "num_buckets",
        } & set(metadata)
        return is_plain_parquet and self.spark.table(qualified_name).dtypes == df.dtypes
