"""DuckDB SQL equivalents of the queries in ``lookups``."""

from hoopframe.plans.shared_sql import (
    CALLS,
    CAREERS,
    METRICS,
    SEASON_ROWS,
    expand_template,
)

_STATS_BIO_JOIN = "(SELECT * FROM season_stats JOIN player_bios USING (player))"
_VALID_SORT_CONDITION = f"""lower(sort_by) IN ({expand_template("'@'", METRICS)})"""
_MENTIONS = f"(SELECT * FROM (SELECT call_id, unnest([player, player2]) AS name FROM {CALLS}) WHERE name IS NOT NULL)"

SEARCHABLE_CAREERS = f"""
    SELECT DISTINCT player, position, height, weight, college, pts AS avg_points, trb AS avg_rebounds,
           ast AS avg_assists, stl AS avg_steals, blk AS avg_blocks, ts_pct AS avg_ts_pct, seasons AS seasons_played
    FROM player_bios JOIN {CAREERS} USING (player)"""

CAREER_SEARCH = f"""
    SELECT * FROM (SELECT DISTINCT fragment FROM tool_calls WHERE tool = 'career_search')
    JOIN ({SEARCHABLE_CAREERS}) ON player LIKE '%' || fragment || '%'"""

SEASON_SEARCH = f"""
    SELECT fragment,
           row_number() OVER (PARTITION BY fragment ORDER BY season, player, team, bio_id, stat_id)::INT AS step,
           bio_id, stat_id, player, season, team, games, pts, trb, ast, stl, blk, fg_pct, fg3_pct, ft_pct, per, ws, vorp
    FROM (SELECT DISTINCT fragment FROM tool_calls WHERE tool = 'season_search')
    JOIN {_STATS_BIO_JOIN} ON player LIKE '%' || fragment || '%'"""

_LEADERBOARDS = f"""(
    SELECT call_id, tool, p.*, row_number() OVER (
               PARTITION BY call_id
               ORDER BY CASE lower(sort_by) {expand_template("WHEN '@' THEN @", METRICS, " ")} END DESC NULLS LAST,
                        p.player, team, bio_id, stat_id)::INT AS rank
    FROM {CALLS} c JOIN {_STATS_BIO_JOIN} p ON p.season = c.season AND p.position LIKE '%' || c.position || '%'
    WHERE {_VALID_SORT_CONDITION} AND (tool = 'position_leaders' OR tool = 'efficiency_leaders' AND games >= min_games)
    QUALIFY rank <= row_limit)"""

POSITION_LEADERS = f"""
    SELECT call_id, rank, stat_id, player, season, pts, trb, ast, ws FROM {_LEADERBOARDS} WHERE tool = 'position_leaders'"""

EFFICIENCY_LEADERS = f"""
    SELECT call_id, rank, stat_id, player, position, season, pts, ts_pct, per, ws, ws / 48 AS ws_div_48, ws_48,
           obpm, dbpm, bpm, vorp
    FROM {_LEADERBOARDS} WHERE tool = 'efficiency_leaders'"""

NAMED_QUERY = f"""
    WITH results AS (
        SELECT call_id FROM {CALLS} JOIN ({CAREER_SEARCH}) USING (fragment) WHERE tool = 'career_search'
        UNION ALL SELECT call_id FROM {CALLS} JOIN ({SEASON_SEARCH}) USING (fragment) WHERE tool = 'season_search'
        UNION ALL SELECT call_id FROM {_LEADERBOARDS}),
    checked AS (
        SELECT call_id, tool, if(tool LIKE '%search', fragment IS NOT NULL,
                                 position IS NOT NULL AND season IS NOT NULL AND row_limit >= 0 AND {_VALID_SORT_CONDITION}
                                 AND (tool = 'position_leaders' OR min_games IS NOT NULL)) AS accepted
        FROM {CALLS} WHERE tool IN ('career_search', 'season_search', 'position_leaders', 'efficiency_leaders'))
    SELECT call_id, tool, if(accepted, 'ok', 'refused') AS status, if(accepted, coalesce(n, 0), NULL) AS result_rows
    FROM checked LEFT JOIN (SELECT call_id, count(*) AS n FROM results GROUP BY call_id) USING (call_id)"""


def season_leaders(metric: str, limit: int) -> str:
    return f"""
        SELECT season, row_number() OVER (
                   PARTITION BY season ORDER BY {metric} DESC NULLS LAST, player, team, bio_id, stat_id)::INT AS rank,
               stat_id, player, pts, trb, ast, ws
        FROM {_STATS_BIO_JOIN} WHERE season IS NOT NULL AND position IS NOT NULL QUALIFY rank <= {limit}"""


TOP_SCORERS = season_leaders("pts", 5)

_LEADERBOARD_VALUES = expand_template(
    "SELECT player, season, '@' AS metric, @ AS value FROM seasons",
    "pts trb ast stl blk ws vorp",
    " UNION ALL ",
)

SEASON_LEADERBOARDS = f"""
    WITH seasons AS {SEASON_ROWS},
    roles AS (
        SELECT DISTINCT player, basic AS position
        FROM player_bios JOIN (VALUES ('G'), ('F'), ('C')) codes(basic) ON contains(player_bios.position, basic))
    SELECT season, position, metric,
           row_number() OVER (PARTITION BY season, position, metric ORDER BY value DESC, player)::INT AS rank,
           player, value
    FROM ({_LEADERBOARD_VALUES}) JOIN roles USING (player) WHERE value IS NOT NULL QUALIFY rank <= 10"""

TOOL_USAGE_DAILY = f"""
    WITH known AS (
        SELECT * FROM (SELECT player FROM season_stats UNION SELECT player FROM player_bios) WHERE player IS NOT NULL)
    SELECT make_timestamp(epoch_us(called_at))::DATE AS day, coalesce(tool, '(none)') AS tool, count(*) AS calls,
           count(DISTINCT conv_id) AS conversations, list_unique(list(player) || list(player2))::BIGINT AS names_asked,
           count(*) FILTER (WHERE player IS NOT NULL AND player NOT IN (FROM known)
                               OR player2 IS NOT NULL AND player2 NOT IN (FROM known)) AS unknown_calls,
           unknown_calls / calls AS unknown_rate
    FROM {CALLS} GROUP BY 1, 2"""

APPROX_MOST_ASKED_PLAYERS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, name)::INT AS rank, name AS player, count(*) AS mentions
    FROM {_MENTIONS} GROUP BY name QUALIFY rank <= 20"""
