"""File system and checkpoint helpers for working storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Matches local-mode master URLs, where all tasks run in the driver process.
LOCAL_MASTER_PATTERN = r"local(\[.*\])?"


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to a local folder path or a URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder ``source`` to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


def generate_timestamped_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-process session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(LOCAL_MASTER_PATTERN, sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hoopframe-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output location."""
    return join_path(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation.

    With ``free_shuffles``, remove the upstream shuffle files now instead of waiting for Spark's next cleanup.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    # A checkpoint keeps its source's column expression IDs, which makes a join between the two ambiguous.
    aliased = df.toDF(*df.columns)
    checkpointed = aliased.checkpoint()
    if free_shuffles:
        aliased._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(
            False
        )
    plan = checkpointed._jdf.queryExecution().analyzed()
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed
    # A checkpoint also inherits its source's size estimate. Each join multiplies the estimates, so after iterative
    # joins the planner would spend minutes on numbers with millions of digits. Drop the oversized estimate.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )
