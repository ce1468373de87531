"""Streaming jobs over the assistant's tool calls, chat messages and test responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.operators.bios import answer_profile_requests
from hoopframe.operators.evaluation import get_latest_responses, score
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.memory import MESSAGE_BUFFER_SIZE, get_latest_messages
from hoopframe.operators.requests import get_logged_calls
from hoopframe.operators.serving import count_hourly_errors
from hoopframe.sources.workspace import materialize, join_path
from hoopframe.streaming.runner import (
    BatchPartitionedTable,
    StreamingTable,
    get_max_row_per_key,
    create_empty_batch,
    start,
    filter_by_batch_keys,
    upsert_changes,
)


def answer_profile_calls(
    calls: DataFrame, bios: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Append one row to ``profile_answers`` per profile request, dropping duplicates however late they arrive."""
    requests = get_logged_calls(calls, "player_profile", "called_at", "player")
    sink = BatchPartitionedTable.like(
        answer_profile_requests(create_empty_batch(requests), bios),
        join_path(output, "profile_answers"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read more than once, but the streaming state should be updated only once.
        new_requests = materialize(batch_df)
        sink.write(
            answer_profile_requests(
                new_requests, filter_by_batch_keys(new_requests, bios, "player")
            ),
            batch_id,
        )

    return StreamingTable(
        start(requests, write_batch, sink.folder, interval), sink.read
    )


def maintain_case_scores(
    cases: DataFrame, responses: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Append scores to ``case_scores``. Reads keep the highest ``response_id`` per run and case, in any arrival order."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scored = score(
            join_skewed(get_latest_responses(batch_df), cases, ["suite_id", "name"])
        )
        return scored.select(
            "run_id", "case_id", "response_id", "success_rate", "response_time"
        )

    sink = BatchPartitionedTable.like(
        score_batch(create_empty_batch(responses)), join_path(output, "case_scores")
    )
    query = start(
        responses,
        lambda batch_df, batch_id: sink.write(score_batch(batch_df), batch_id),
        sink.folder,
        interval,
    )
    return StreamingTable(
        query,
        lambda: get_max_row_per_key(sink.read(), ["run_id", "case_id"], "response_id"),
    )


def keep_conversation_buffers(
    messages: DataFrame,
    output: str,
    size: int = MESSAGE_BUFFER_SIZE,
    interval: str | None = None,
) -> StreamingTable:
    """Append each batch's latest messages per conversation to ``conversation_buffers``. Reads keep the latest overall.

    Batches never read stored data. Each is trimmed before the shuffle, which is not possible with per-key state,
    so a high-volume conversation does not overload a single task.
    """
    sink = BatchPartitionedTable.like(
        messages, join_path(output, "conversation_buffers")
    )

    def read_buffers() -> DataFrame:
        return (
            get_latest_messages(sink.read(), size)
            .groupBy("conv_id")
            .agg(
                expr(
                    "sort_array(collect_list(struct(sent_at, message_id, role, content))) AS messages"
                ),
                expr("max(sent_at) AS last_sent_at"),
            )
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(get_latest_messages(batch_df, size), batch_id)

    return StreamingTable(
        start(messages, write_batch, sink.folder, interval), read_buffers
    )


def maintain_error_alerts(
    responses: DataFrame, output: str, interval: str | None = None
) -> StreamingTable:
    """Maintain hourly response, timeout and error counts in ``error_alerts``."""
    return upsert_changes(
        count_hourly_errors(responses),
        join_path(output, "error_alerts"),
        ["hour_start"],
        interval,
    )
