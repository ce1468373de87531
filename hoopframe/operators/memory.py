"""Short-term conversation memory for the assistant: the latest messages, currently and as of each call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopframe.operators.ranking import collect_preceding_items
from hoopframe.sources.workspace import materialize

MESSAGE_BUFFER_SIZE = 10


def get_latest_messages(
    messages: DataFrame, buffer_size: int = MESSAGE_BUFFER_SIZE
) -> DataFrame:
    """Return the latest distinct messages per conversation, with ``slot`` numbered from 1, oldest first."""
    columns = ("message_id", "sent_at", "role", "content")
    # Duplicates share a rank, so the log can be trimmed before the shuffle and deduplicated after it.
    rank_sql = "dense_rank() OVER (PARTITION BY conv_id ORDER BY sent_at DESC, message_id DESC) AS rank"
    latest = (
        messages.selectExpr("conv_id", *columns, rank_sql)
        .filter(f"rank <= {int(buffer_size)}")
        .distinct()
    )
    return latest.selectExpr(
        "conv_id", "max(rank) OVER (PARTITION BY conv_id) - rank + 1 AS slot", *columns
    )


def get_history_as_of_calls(
    calls: DataFrame, messages: DataFrame, buffer_size: int = MESSAGE_BUFFER_SIZE
) -> DataFrame:
    """Return the IDs and total length of the latest messages sent at or before each call (an as-of join)."""
    message_events = messages.selectExpr(
        "conv_id",
        "sent_at AS at",
        "false AS is_call",
        "message_id AS id",
        "coalesce(length(content), 0) AS chars",
    )
    message_events = (
        message_events.distinct()
        .selectExpr("*", "struct(id, chars) AS message")
        .drop("chars")
    )
    call_events = calls.selectExpr(
        "conv_id", "called_at AS at", "true AS is_call", "call_id AS id"
    ).distinct()
    timeline = materialize(
        message_events.unionByName(call_events, allowMissingColumns=True)
    )
    return collect_preceding_items(
        timeline, ["conv_id"], ["at", "is_call", "id"], "message", buffer_size, "seen"
    ).selectExpr(
        "id AS call_id",
        "conv_id",
        "seen.id AS history",
        "aggregate(seen.chars, 0L, (total, chars) -> total + chars) AS history_chars",
    )
