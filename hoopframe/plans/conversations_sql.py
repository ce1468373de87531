"""DuckDB reference queries for ``conversations``."""

from hoopframe.plans.shared_sql import CALLS, MESSAGES

CONVERSATION_LAST_K = f"""
    SELECT conv_id, row_number() OVER (PARTITION BY conv_id ORDER BY sent_at, message_id)::INT AS slot,
           message_id, sent_at, role, content
    FROM (SELECT * FROM {MESSAGES}
          QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY sent_at DESC, message_id DESC) <= 10)"""

CALL_CHAT_HISTORY = f"""
    SELECT call_id, conv_id,
           coalesce(list(message_id ORDER BY sent_at, message_id) FILTER (WHERE message_id IS NOT NULL), []) AS history,
           coalesce(sum(length(content)), 0)::BIGINT AS history_chars
    FROM (SELECT call_id, c.conv_id, m.message_id, sent_at, content
          FROM {CALLS} c LEFT JOIN {MESSAGES} m ON m.conv_id = c.conv_id AND sent_at <= called_at
          QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY sent_at DESC, m.message_id DESC) <= 10)
    GROUP BY call_id, conv_id"""

QUESTION_TRACES = f"""
    WITH followed AS (
        SELECT *, lead(struct_pack(message_id, sent_at, role, content))
                      OVER (PARTITION BY conv_id ORDER BY sent_at, message_id) AS following
        FROM {MESSAGES} WHERE role IN ('user', 'assistant')),
    listed AS (
        SELECT message_id, list(struct_pack(call_id, tool) ORDER BY called_at, call_id) AS calls
        FROM {CALLS} GROUP BY message_id)
    SELECT message_id, conv_id, sent_at AS asked_at, content AS question, coalesce(calls, []) AS calls,
           answer.message_id AS reply_id, answer.content AS reply,
           (epoch_us(answer.sent_at) - epoch_us(sent_at)) / 1e6 AS reply_seconds
    FROM (SELECT *, if(following.role = 'assistant', following, NULL) AS answer FROM followed WHERE role = 'user')
    LEFT JOIN listed USING (message_id)"""
