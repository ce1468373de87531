"""Tests that outputs remain readable as plain directories after a rerun, failure or replay."""

from __future__ import annotations

import pytest

from hoopframe.sources import tables
from hoopframe.sources.tables import read_output, write_table
from hoopframe.streaming.runner import BatchPartitionedTable, get_max_row_per_key
from tests.support import QUERIES, at, tuples, write_tables


@pytest.fixture
def batches(spark, tmp_path):
    def make_df(*pairs):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))} AS pairs(key, value)")

    sink = BatchPartitionedTable.like(make_df((0, 0)), str(tmp_path / "pairs"))
    assert sink.read().isEmpty()
    sink.write(make_df((1, 10), (2, 20)), 0)
    return sink, make_df


def test_report_rerun_replaces_previous_output(spark, tmp_path):
    cases = [{"suite_id": 1, "name": "a", "success_criteria": ["ann"]}]
    for run_ids in ([1, 2], [3]):
        responses = [
            {"run_id": run_id, "suite_id": 1, "name": "a", "response": "Ann"}
            for run_id in run_ids
        ]
        base_dir = write_tables(tmp_path, test_cases=cases, agent_responses=responses)
        QUERIES["write_report_json"](spark, base_dir, f"{base_dir}/out")
        for name in ("case_results", "run_summaries"):
            assert tuples(spark.read.json(f"{base_dir}/out/{name}"), "run_id") == [
                (run_id,) for run_id in run_ids
            ]
    (backup_dir,) = tmp_path.glob("out/_replaced/case_results/*")
    assert tuples(spark.read.json(str(backup_dir)), "run_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("query", "name"),
    [("season_stats_upsert", "corrected_stats"), ("career_table_refresh", "careers")],
)
def test_merged_table_is_plain_parquet(spark, tmp_path, query, name):
    stats = [{"player": "Ann", "pts": 1.0}, {"player": "Bo", "pts": 2.0}]
    updates = [{"issued_at": at(0), "stat_id": 2, "player": "Cy", "pts": 9.0}]
    base_dir = write_tables(tmp_path, season_stats=stats, stat_updates=updates)
    QUERIES[query](spark, base_dir, f"{base_dir}/out")
    assert tuples(spark.read.parquet(f"{base_dir}/out/{name}"), "player", "pts") == [
        ("Ann", 1.0),
        ("Cy", 9.0),
    ]


def test_failure_between_renames_preserves_previous_table(spark, tmp_path, monkeypatch):
    def fail_before_commit(spark, source, target, move=tables.move):
        if "_unfinished" in source:
            raise RuntimeError("stopped")
        move(spark, source, target)

    for start in (0, 1):
        write_table(spark.range(start, start + 1), tmp_path, "numbers")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(tables, "move", fail_before_commit)
        write_table(spark.range(7, 9), tmp_path, "numbers")
    previous_df = read_output(spark, tmp_path, "numbers")
    assert tuples(previous_df) == [(1,)]
    assert tuples(
        write_table(previous_df.selectExpr("id + 1 AS id"), tmp_path, "numbers")
    ) == [(2,)]


def test_failed_batch_leaves_no_partial_output(spark, batches):
    sink, make_df = batches
    with pytest.raises(Exception, match="stopped"):
        sink.write(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id = 8, raise_error('stopped'), 0) AS value"
            ),
            1,
        )
    assert not sink.has(1) and tuples(spark.read.parquet(sink.folder)) == [
        (1, 10, 0),
        (2, 20, 0),
    ]


def test_batch_write_is_idempotent(batches):
    sink, make_df = batches
    sink.write(make_df((1, 11)), 1)
    sink.write(make_df((1, 99)), 1)
    assert tuples(sink.read()) == [(1, 10), (1, 11), (2, 20)]


def test_batches_are_ordered_numerically_and_append_only(batches):
    sink, make_df = batches
    initial_files = set(sink.read().inputFiles())
    for batch_id in (9, 10):
        sink.write(make_df((1, 100 - batch_id)), batch_id)
    assert initial_files < set(sink.read().inputFiles())
    assert tuples(get_max_row_per_key(sink.history(), ["key"], "batch")) == [
        (1, 90, 10),
        (2, 20, 0),
    ]
    assert tuples(get_max_row_per_key(sink.read(), ["key"], "value")) == [
        (1, 91),
        (2, 20),
    ]
    assert list(map(tuples, sink.before(10))) == [[(1, 91)], [(1, 10), (2, 20)]]
    assert tuples(next(sink.before())) == [(1, 90)]
