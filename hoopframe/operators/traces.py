"""Traces that link each user question to its tool calls, reply and reply latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import number_rows
from hoopframe.sources.schemas import TABLES
from hoopframe.sources.tables import ValidationResult
from hoopframe.sources.workspace import materialize

CALL_ORDER = ("called_at", "call_id")
CALL_DETAIL_COLUMNS = [
    name
    for name in TABLES["tool_calls"]
    if name not in (*CALL_ORDER, "conv_id", "message_id")
]


def trace_questions(messages: DataFrame, calls: DataFrame) -> ValidationResult:
    """Return one trace per distinct user message, and the distinct calls that match no user message.

    The reply is the next user or assistant message in the conversation, provided it is from the assistant. The
    ``calls`` column lists the question's tool calls in order, with their arguments.
    """
    chat_messages = materialize(
        messages.filter("role IN ('user', 'assistant')").distinct()
    )
    numbered = number_rows(
        chat_messages.drop("content"), ["conv_id"], ["sent_at", "message_id"], "place"
    )
    # Shift each reply's row number back by one so it groups with the preceding question, if there is one.
    exchanges = numbered.groupBy(
        "conv_id", expr("place - int(role = 'assistant')")
    ).agg(
        expr("max(message_id) FILTER (WHERE role = 'user') AS message_id"),
        expr("max(message_id) FILTER (WHERE role = 'assistant') AS reply_id"),
    )
    questions = chat_messages.filter("role = 'user'").selectExpr(
        "message_id", "sent_at AS asked_at", "content AS question"
    )
    replies = chat_messages.filter("role = 'assistant'").selectExpr(
        "message_id AS reply_id", "sent_at", "content AS reply"
    )
    sorted_calls = sort_array(
        collect_list(struct(*CALL_ORDER, *CALL_DETAIL_COLUMNS))
    ).alias("calls")
    calls_by_message = calls.distinct().groupBy("message_id").agg(sorted_calls)
    questions_with_calls = questions.join(exchanges, "message_id").join(
        calls_by_message, "message_id", "left"
    )
    traces = join_skewed(questions_with_calls, replies, "reply_id", "left").selectExpr(
        *(
            "message_id",
            "conv_id",
            "asked_at",
            "question",
            "coalesce(calls, array()) AS calls",
            "reply_id",
            "reply",
        ),
        "(unix_micros(sent_at) - unix_micros(asked_at)) / 1e6 AS reply_seconds",
    )
    return ValidationResult(
        traces,
        join_skewed(calls, questions, "message_id", "left_anti")
        .select(*calls.columns)
        .distinct(),
    )
