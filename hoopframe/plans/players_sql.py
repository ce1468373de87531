"""DuckDB SQL equivalents of the queries in ``players``."""

from hoopframe.plans.shared_sql import (
    BASELINES,
    CALLS,
    CAREERS,
    FIRST_BIOS,
    BASELINE_GAPS,
    LAST_BIOS,
    PROFILE_EXPR,
    SEASON_ROWS,
    expand_template,
    to_string_sql,
    round_sql,
)

_PERCENTAGE_COLUMNS = expand_template(
    f"{round_sql('@ * 100')} AS @", "fg_pct fg3_pct ft_pct"
)
_MAIN_STAT_COLUMNS = (
    f"{round_sql('pts')} AS ppg, {round_sql('trb')} AS rpg, {round_sql('ast')} AS apg"
)

PLAYER_PROFILE = f"""
    SELECT player, year_start, year_end, height, weight, college, {PROFILE_EXPR} AS profile FROM {FIRST_BIOS}"""

PLAYER_PROFILE_CALLS = f"""
    SELECT call_id, player, profile IS NOT NULL AS found,
           coalesce(profile, 'No profile found for ' || {to_string_sql("player")} || '.') AS answer
    FROM {CALLS} LEFT JOIN ({PLAYER_PROFILE}) USING (player) WHERE tool = 'player_profile'"""

CAREER_STATS = f"""
    SELECT player, seasons, {_MAIN_STAT_COLUMNS}, {_PERCENTAGE_COLUMNS}, {round_sql("ws")} AS win_shares FROM {CAREERS}"""

CAREER_STATS_CALLS = f"""
    SELECT call_id, c.player, s.* EXCLUDE (player),
           CASE WHEN s.player IS NULL THEN 'No stats found for ' || {to_string_sql("c.player")} || '.' END AS error
    FROM {CALLS} c LEFT JOIN ({CAREER_STATS}) s ON s.player = c.player WHERE tool = 'career_stats'"""

SEASON_PROGRESSION = f"""
    SELECT stat_id, player, row_number() OVER (PARTITION BY player ORDER BY season, team, stat_id)::INT AS step,
           season, team, games, {_MAIN_STAT_COLUMNS}, {round_sql("stl")} AS spg, {round_sql("blk")} AS bpg,
           {_PERCENTAGE_COLUMNS}, {round_sql("per")} AS per, {round_sql("ws")} AS win_shares
    FROM season_stats WHERE player IS NOT NULL"""

SEASON_PROGRESSION_CALLS = f"""
    SELECT call_id, coalesce(step, 0) AS step, c.player, s.* EXCLUDE (stat_id, player, step),
           CASE WHEN s.player IS NULL THEN 'No season stats found for ' || {to_string_sql("c.player")} || '.' END AS error
    FROM {CALLS} c LEFT JOIN ({SEASON_PROGRESSION}) s ON s.player = c.player WHERE tool = 'season_progression'"""

POSITION_BASELINES = f"SELECT * FROM {BASELINES}"


def _skill_labels_sql(condition: str) -> str:
    return f"""list_filter([
        if(pts_gap {condition}, 'scoring', NULL), if(trb_gap {condition}, 'rebounding', NULL),
        if(ast_gap {condition}, 'playmaking', NULL), if((stl_gap + blk_gap) / 2 {condition}, 'defense', NULL),
        if(ts_pct_gap {condition}, 'efficiency', NULL), if(per_gap {condition}, 'overall impact', NULL)
    ], lambda category: category IS NOT NULL)"""


_POSITION_COMPARISON_COLUMNS = ", ".join(
    f"""{round_sql(column)} AS {alias}, {round_sql(f"{column}_baseline")} AS {alias}_position_avg,
        {round_sql(f"{column}_gap")} AS {alias}_pct_difference"""
    for alias, column in {
        "ppg": "pts",
        "rpg": "trb",
        "apg": "ast",
        "per": "per",
    }.items()
)

PLAYER_STRENGTHS = f"""
    SELECT player, position, {_skill_labels_sql("> 15")} AS strengths, {_skill_labels_sql("< -15")} AS weaknesses, {_POSITION_COMPARISON_COLUMNS}
    FROM {BASELINE_GAPS}"""

PLAYER_STRENGTHS_CALLS = f"""
    SELECT call_id, c.player, s.position, strengths, weaknesses,
           CASE WHEN b.player IS NULL THEN 'No position data found for ' || {to_string_sql("c.player")} || '.'
                WHEN s.player IS NULL THEN 'No stats found for ' || c.player || '.' END AS error
    FROM {CALLS} c
    LEFT JOIN {FIRST_BIOS} b ON b.player = c.player
    LEFT JOIN ({PLAYER_STRENGTHS}) s ON s.player = c.player
    WHERE tool = 'player_strengths'"""


def _comparison_columns_sql(alias: str, column: str, scale: int = 1) -> str:
    return f"""{round_sql(f"a.{column} * {scale}")} AS {alias}_1, {round_sql(f"b.{column} * {scale}")} AS {alias}_2,
               {round_sql(f"(a.{column} - b.{column}) * {scale}")} AS {alias}_diff"""


COMPARE_PLAYERS = f"""
    WITH careers AS (
        SELECT c.*, if(bio_id IS NULL, 'Unknown', position) AS position
        FROM {CAREERS} c LEFT JOIN {LAST_BIOS} USING (player)),
    pairs AS (SELECT call_id, player AS player1, player2 FROM {CALLS} WHERE tool = 'compare_players'),
    compared AS (
        SELECT call_id, a.position AS position1, b.position AS position2,
               {_comparison_columns_sql("ppg", "pts")}, {_comparison_columns_sql("rpg", "trb")}, {_comparison_columns_sql("apg", "ast")},
               {_comparison_columns_sql("spg", "stl")}, {_comparison_columns_sql("bpg", "blk")}, {_comparison_columns_sql("ts_pct", "ts_pct", 100)},
               {_comparison_columns_sql("per", "per")}, {_comparison_columns_sql("win_shares", "ws")},
               a.seasons AS seasons_played_1, b.seasons AS seasons_played_2,
               a.seasons - b.seasons AS seasons_played_diff
        FROM pairs JOIN careers a ON a.player = player1 JOIN careers b ON b.player = player2)
    SELECT *, CASE WHEN seasons_played_1 IS NULL THEN
        'Could not find stats for both ' || {to_string_sql("player1")} || ' and ' || {to_string_sql("player2")} || '.' END AS error
    FROM pairs LEFT JOIN compared USING (call_id)"""

COMPARE_COMMON_SEASONS = f"""
    SELECT c.player AS player1, player2, a.season, {expand_template("a.@ - b.@ AS @_diff", "pts trb ast per ws")}
    FROM (SELECT DISTINCT player, player2 FROM tool_calls WHERE tool = 'compare_players') c
    JOIN {SEASON_ROWS} a ON a.player = c.player
    JOIN {SEASON_ROWS} b ON b.player = c.player2 AND b.season = a.season"""
