"""Tests for query plan properties that affect scalability and fault tolerance on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from hoopframe import Analyst
from hoopframe.operators.joins import broadcast_if_small, join_skewed, prefilter_by_keys
from hoopframe.session import BROADCAST_BYTES
from hoopframe.sources.workspace import materialize, get_checkpoint_dir
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    assert_matches_sql,
    data_dir,
    executed_plan,
    settings,
    table,
    tuples,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def test_join_skewed_splits_hot_key_when_plain_join_does_not(spark):
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    totals = spark.range(60_000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    with settings(spark, NO_AUTOMATIC_BROADCAST | SMALL_PARTITIONS):
        assert "skew=true" not in executed_plan(facts.join(totals, "key", "left"))
        assert "skew=true" in executed_plan(join_skewed(facts, totals, "key", "left"))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side"):
        join_skewed(spark.range(1), spark.range(1).selectExpr("int(id)"), "id")


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000_000, "BroadcastHashJoin"), (10_000, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(spark, limit, join):
    texts = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        assert join in executed_plan(
            join_skewed(spark.range(100), broadcast_if_small(texts), "id")
        )


@pytest.mark.parametrize(("limit", "kept"), [(1_000, 10), (10, 100)])
def test_prefilters_only_when_keys_fit_broadcast_limit(spark, limit, kept):
    with settings(spark, {BROADCAST_BYTES.key: limit}):
        assert prefilter_by_keys(spark.range(100), spark.range(10)).count() == kept


def test_career_scan_uses_predicate_pushdown_and_column_pruning(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(
            Analyst.from_folder(spark, data_dir("sf0.001")).career("Name Withheld")
        )
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "EqualTo(player,Name Withheld)" in scan and "vorp" not in scan


@pytest.mark.parametrize("name", ["top_scorers", "season_leaderboards"])
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    plan = executed_plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_size_estimates_stay_bounded_across_checkpoints(spark):
    df = spark.range(2)
    for _ in range(6):
        df = materialize(df.join(df.toDF("other"), expr("id = other")).select("id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert tuples(df) == [(0,), (1,)]


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_path = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_path


@pytest.mark.parametrize(
    "name", ["season_progression", "similar_players", "eval_peak_concurrency"]
)
def test_results_survive_executor_loss(spark, odd_folder, as_if_large, name):
    result = QUERIES[name](spark, odd_folder)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result, REFERENCE_SQL[name], odd_folder)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)
