"""Run streaming queries that write each batch exactly once, to its own partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.ranking import top_n_per_group
from hoopframe.sources.tables import write_atomically
from hoopframe.sources.workspace import exists, list_folder, join_path


@dataclass(frozen=True)
class StreamingTable:
    """A streaming query and a function to ``read`` its output table at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A plain Parquet table partitioned by ``batch``, the id of the batch that wrote each row."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def like(cls, df: DataFrame, folder: str) -> BatchPartitionedTable:
        return cls(df.sparkSession, folder, df.schema)

    def write(self, df: DataFrame, batch: int) -> None:
        """Write a batch idempotently, leaving its partition unchanged if it already exists."""
        if self.has(batch):
            # Spark commits the streaming state of a replayed batch only if the batch is evaluated.
            df.write.save(format="noop", mode="append")
        else:
            write_atomically(
                self.spark,
                df.select(self.schema.names).write.format("parquet"),
                self.folder,
                f"{batch=}",
            )

    def has(self, batch: int) -> bool:
        return exists(self.spark, join_path(self.folder, f"{batch=}"))

    def read(self) -> DataFrame:
        """Read all batches, without the ``batch`` partition column."""
        return self.history().drop("batch")

    def history(self) -> DataFrame:
        """Read all batches, including the ``batch`` partition column."""
        paths = [self.folder] if exists(self.spark, self.folder) else []
        return self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        ).parquet(*paths)

    def before(self, limit: float = math.inf) -> Iterator[DataFrame]:
        """Yield a DataFrame for each batch whose id is below ``limit``, newest first."""
        partition_specs = (
            name.partition("=") for name in list_folder(self.spark, self.folder)
        )
        for batch in sorted(
            (int(value) for column, _, value in partition_specs if column == "batch"),
            reverse=True,
        ):
            if batch < limit:
                yield self.spark.read.schema(self.schema).parquet(
                    join_path(self.folder, f"{batch=}")
                )


def get_max_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row with the highest ``order_column`` value for each key."""
    return top_n_per_group(df, key_columns, [f"{order_column} DESC"], 1, "_place").drop(
        "_place"
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with a stream's schema, for deriving an output schema."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def filter_by_batch_keys(
    batch_df: DataFrame, stored_df: DataFrame, join_key: str
) -> DataFrame:
    """Semi-join the stored rows to a batch's keys, so that a small batch does not shuffle a large table."""
    return join_skewed(
        stored_df,
        broadcast_if_small(batch_df.select(join_key).distinct()),
        join_key,
        "left_semi",
    )


def start(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each batch and its id, which is stable across replays.

    The checkpoint is stored in ``<folder>/_progress``, which readers of the table ignore.
    """
    empty_df = create_empty_batch(stream)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch belongs to a cloned session with adaptive query execution, and therefore skew handling,
        # disabled. The union rebinds it to the caller's session.
        write_fn(empty_df.union(batch_df), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", join_path(folder, "_progress")).start()


def upsert_changes(
    changes: DataFrame, folder: str, key_columns: Sequence[str], interval: str | None
) -> StreamingTable:
    """Append only the groups that each batch of a streaming aggregation updated. Reads keep the latest row per key."""
    sink = BatchPartitionedTable.like(changes, folder)
    query = start(changes, sink.write, folder, interval)
    return StreamingTable(
        query,
        lambda: get_max_row_per_key(sink.history(), key_columns, "batch").drop("batch"),
    )
