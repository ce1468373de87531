"""SparkSession setup and the thresholds that select a job's execution strategy."""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet data is several times larger once decompressed, so scale the size estimates used for auto-broadcast.
    "spark.sql.sources.fileCompressionFactor": "3",
    # Streaming state holds every id and player seen so far, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One job can overflow the default codegen cache, and streams reuse their generated classes in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("hoopframe").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass(frozen=True)
class Setting:
    """A size threshold that the session config can override. It affects the query plan, never the result."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of one group processed by a single task; larger groups are split.
GROUP_ROWS = Setting("spark.hoopframe.groupRows", 100_000)
# Maximum measured table size for a broadcast join; larger tables use a shuffle join.
BROADCAST_BYTES = Setting("spark.hoopframe.broadcastBytes", 32 * 1024 * 1024)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
