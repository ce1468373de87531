"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from hoopframe.sources.tables import read_table, stream_table
from hoopframe.streaming.assistant_logs import keep_conversation_buffers
from hoopframe.streaming.statistics import (
    IncrementalLoad,
    apply_corrections,
    ingest_file_stream,
    ingest_line_stream,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    QUERIES,
    REFERENCE_SQL,
    arrow_table,
    assert_matches_sql,
    at,
    tuples,
    write_files,
    write_tables,
)

STREAMED_TABLES = {
    "stream_csv_load": "csv_lines",
    "stream_career_stats": "season_stats",
    "stream_top_scorers": "season_stats",
    "stream_stat_upserts": "stat_updates",
    "stream_profile_answers": "tool_calls",
    "stream_eval_scores": "agent_responses",
    "stream_conversation_buffer": "chat_messages",
    "stream_error_alerts": "agent_responses",
}


def drop_last_commit(output):
    """Simulate a failure after the last micro-batch was written but before it was committed to the checkpoint."""
    (commits_dir,) = output.glob("*/_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_matches_batch_with_out_of_order_input_restarts_and_replay(
    spark, tmp_path, name, streamed
):
    tables = EdgeCaseTableGenerator(seed=2).build()
    rng, batches = random.Random(0), defaultdict(list)
    for row in tables.pop(streamed):
        batches[
            row["file_id"] % 3 if streamed == "csv_lines" else rng.randrange(3)
        ].append(row)
    for static_table, rows in tables.items():
        pq.write_table(
            arrow_table(static_table, rows), tmp_path / f"{static_table}.parquet"
        )
    input_dir = tmp_path / f"{streamed}.parquet"
    output = tmp_path / "out"
    input_dir.mkdir()

    for batch_id in range(3):
        if batch_id == 2:
            drop_last_commit(output)
        pq.write_table(
            arrow_table(streamed, batches[batch_id]),
            input_dir / f"part-{batch_id}.parquet",
        )
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path), str(output)),
            REFERENCE_SQL[name],
            str(tmp_path),
        )
    (checkpoint_dir,) = output.glob("*/_progress")
    assert (
        spark.read.parquet(str(checkpoint_dir.parent))
        .select("batch")
        .distinct()
        .count()
        == 3
    )


@pytest.mark.parametrize("streamed", ["stat_updates", "chat_messages"])
def test_micro_batch_does_not_read_previous_output(spark, tmp_path, streamed):
    input_dir = tmp_path / "in" / f"{streamed}.parquet"
    output = tmp_path / "out"
    stats = read_table(
        spark, write_tables(tmp_path, season_stats=[{"pts": 1.0}]), "season_stats"
    )
    jobs = {
        "stat_updates": partial(apply_corrections, stats),
        "chat_messages": keep_conversation_buffers,
    }
    input_dir.mkdir(parents=True)
    stream = jobs[streamed](
        stream_table(spark, str(input_dir.parent), streamed),
        str(output),
        interval="0 seconds",
    )
    for batch_id in range(2):
        row = {
            "stat_id": 1,
            "conv_id": 1,
            "issued_at": at(batch_id),
            "sent_at": at(batch_id),
        }
        pq.write_table(arrow_table(streamed, [row]), tmp_path / "arriving")
        (tmp_path / "arriving").rename(input_dir / f"part-{batch_id}.parquet")
        stream.query.processAllAvailable()
        # Deliberately corrupt the output files so that any later batch that reads them fails.
        for output_file in output.rglob("*.parquet"):
            output_file.write_bytes(b"unreadable")
    stream.query.stop()
    assert len(list(output.glob("*/batch=*"))) == 2


def test_streaming_upsert_can_follow_batch_upsert(spark, tmp_path):
    output = str(tmp_path / "out")
    stats = [{"pts": 1.0}, {"pts": 2.0}]
    for stat_id, name in ((1, "season_stats_upsert"), (2, "stream_stat_upserts")):
        update = {
            "update_id": stat_id,
            "issued_at": at(0),
            "stat_id": stat_id,
            "pts": 9.0,
        }
        corrected = QUERIES[name](
            spark,
            write_tables(tmp_path, season_stats=stats, stat_updates=[update]),
            output,
        )
    assert tuples(corrected, "stat_id", "pts") == [(1, 9.0), (2, 9.0)]


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    # The second data row is deliberately missing a field so that it is rejected.
    text = "Player,PTS\nAnn,1\nBo\n"
    input_dir = write_files(
        tmp_path / "in", {"1.csv": text, "2.csv": "PTS,Player\n2,Cy\n"}
    )
    output = tmp_path / "out"
    ingest_file_stream(spark, input_dir, str(output), files_per_batch=1).finish()
    drop_last_commit(output)
    write_files(tmp_path / "in", {"3.csv": text})

    stream = ingest_file_stream(spark, input_dir, str(output), interval="1 second")
    stream.query.processAllAvailable()
    stream.query.stop()
    ingested = stream.finish()
    assert tuples(ingested, "file_id", "player", "pts") == [
        (1, "Ann", 1.0),
        (2, "Cy", 2.0),
        (3, "Ann", 1.0),
    ]
    assert ingested.select("stat_id").distinct().count() == 3
    assert tuples(
        IncrementalLoad(spark, str(output)).rejected.read(), "file_id", "line_no"
    ) == [(1, 2), (3, 2)]


def test_failure_during_backlog_preserves_committed_files(spark, tmp_path, monkeypatch):
    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "source": "seasons_stats",
            "line": line,
        }
        for file_id in (1, 2, 3)
        for line_no, line in enumerate(["Player", "Ann"])
    ]
    input_dir = write_tables(tmp_path, csv_lines=lines)
    output = str(tmp_path / "out")
    append = IncrementalLoad.append

    def run_ingestion():
        return ingest_line_stream(
            stream_table(spark, input_dir, "csv_lines"), output, lines_per_commit=4
        ).finish()

    def fail_after_first_batch(self, files, batch_id):
        if batch_id:
            raise RuntimeError("stopped")
        append(self, files, batch_id)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(IncrementalLoad, "append", fail_after_first_batch)
        run_ingestion()
    assert tuples(IncrementalLoad(spark, output).accepted.read(), "file_id") == [
        (1,),
        (2,),
    ]
    assert [
        file_id for _, file_id in tuples(run_ingestion(), "stat_id", "file_id")
    ] == [1, 2, 3]
