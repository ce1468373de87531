"""DuckDB SQL queries that reproduce the final results of the ``streams`` jobs."""

from hoopframe.plans.conversations_sql import CONVERSATION_LAST_K
from hoopframe.plans.evaluation_sql import scored_cases_sql
from hoopframe.plans.loading_sql import LOAD_SEASON_STATS
from hoopframe.plans.lookups_sql import TOP_SCORERS
from hoopframe.plans.players_sql import CAREER_STATS, PLAYER_PROFILE_CALLS
from hoopframe.plans.shared_sql import CALLS, CAREERS, CORRECTED_STATS, RESPONSES

STREAM_CSV_LOAD = f"""
    SELECT file_id, count(*) AS stored_rows, count(DISTINCT player) AS players, sum(pts) AS pts
    FROM ({LOAD_SEASON_STATS}) GROUP BY file_id"""

STREAM_CAREER_STATS = f"""
    SELECT player, stat_rows, shown.* EXCLUDE (player) FROM ({CAREER_STATS}) shown JOIN {CAREERS} USING (player)"""

STREAM_TOP_SCORERS = f"SELECT season, rank, stat_id, player, pts FROM ({TOP_SCORERS})"

STREAM_STAT_UPSERTS = f"SELECT * FROM {CORRECTED_STATS}"

STREAM_PROFILE_ANSWERS = f"""
    SELECT call_id, called_at, a.player, answer FROM ({PLAYER_PROFILE_CALLS}) a JOIN {CALLS} USING (call_id)"""

STREAM_EVAL_SCORES = f"""
    SELECT run_id, case_id, response_id, success_rate, response_time FROM {scored_cases_sql()} WHERE response_id IS NOT NULL"""

STREAM_CONVERSATION_BUFFER = f"""
    SELECT conv_id, list(struct_pack(message_id, role, content) ORDER BY slot) AS messages, max(sent_at) AS last_sent_at
    FROM ({CONVERSATION_LAST_K}) GROUP BY conv_id"""

STREAM_ERROR_ALERTS = f"""
    SELECT to_timestamp(floor(start_time / 3600) * 3600) AS hour_start, count(*) AS responses,
           count(*) FILTER (WHERE end_time - start_time >= 300) AS timeouts,
           count(*) FILTER (WHERE end_time - start_time >= 300 OR response IS NULL OR end_time IS NULL) AS errors,
           errors > 0 AS alert
    FROM {RESPONSES} WHERE start_time IS NOT NULL GROUP BY 1"""
