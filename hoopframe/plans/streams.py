"""Streaming jobs that process all available input and then stop.

When rerun with the same ``output``, each job reads only the files added to its input table since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, transform

from hoopframe.sources.schemas import STAT_FIELDS
from hoopframe.sources.tables import read_table, stream_table
from hoopframe.sources.workspace import make_temp_path
from hoopframe.streaming import assistant_logs, statistics


def stream_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest statistics files incrementally and return the stored row, player and point totals per file."""
    # The lines of one source CSV may span several of the table's files, which must be read in the same batch.
    lines = stream_table(spark, data_dir, "csv_lines", files_per_batch=None)
    ingested = statistics.ingest_line_stream(
        lines, output or make_temp_path(spark, "stream")
    ).finish()
    return ingested.groupBy("file_id").agg(
        expr("count(*) AS stored_rows"),
        expr("count(DISTINCT player) AS players"),
        expr("sum(pts) AS pts"),
    )


def stream_career_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update career averages incrementally as statistics rows are loaded."""
    stats = stream_table(spark, data_dir, "season_stats")
    return statistics.maintain_career_stats(
        stats, output or make_temp_path(spark, "stream")
    ).finish()


def stream_top_scorers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each season's top five scorers incrementally as statistics rows are loaded."""
    stats = stream_table(spark, data_dir, "season_stats")
    bios = read_table(spark, data_dir, "player_bios")
    leaderboards = statistics.maintain_top_scorers(
        stats, bios, output or make_temp_path(spark, "stream")
    ).finish()
    return leaderboards.select("season", "rank", "stat_id", "player", "pts")


def stream_stat_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into the stored statistics as they arrive."""
    stats = read_table(spark, data_dir, "season_stats")
    updates = stream_table(spark, data_dir, "stat_updates")
    corrected = statistics.apply_corrections(
        stats, updates, output or make_temp_path(spark, "stream")
    ).finish()
    return corrected.selectExpr("stat_id", "update_id", *STAT_FIELDS)


def stream_profile_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each incoming profile request exactly once."""
    calls = stream_table(spark, data_dir, "tool_calls")
    bios = read_table(spark, data_dir, "player_bios")
    answers = assistant_logs.answer_profile_calls(
        calls, bios, output or make_temp_path(spark, "stream")
    ).finish()
    return answers.drop("found")


def stream_eval_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score test responses as they are recorded; a retry replaces the earlier score."""
    cases = read_table(spark, data_dir, "test_cases")
    responses = stream_table(spark, data_dir, "agent_responses")
    return assistant_logs.maintain_case_scores(
        cases, responses, output or make_temp_path(spark, "stream")
    ).finish()


def stream_conversation_buffer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a buffer of the latest ten messages per conversation as messages arrive."""
    messages = stream_table(spark, data_dir, "chat_messages")
    buffers = assistant_logs.keep_conversation_buffers(
        messages, output or make_temp_path(spark, "stream")
    ).finish()
    return buffers.withColumn(
        "messages", transform("messages", lambda message: message.dropFields("sent_at"))
    )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count errors and timeouts per hour as responses are recorded, and flag hours with at least one."""
    responses = stream_table(spark, data_dir, "agent_responses")
    return assistant_logs.maintain_error_alerts(
        responses, output or make_temp_path(spark, "stream")
    ).finish()
