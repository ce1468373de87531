"""DuckDB SQL equivalents of the ``steps`` jobs, using their default arguments."""

from hoopframe.plans import loading_sql, lookups_sql, players_sql, similarity_sql
from hoopframe.plans.shared_sql import (
    CALLS,
    CAREERS,
    FEATURES,
    FIRST_BIOS,
    BASELINE_GAPS,
    LAST_BIOS,
    PROFILE_EXPR,
    RANKED_CANDIDATES,
    VECTORS,
    expand_template,
    round_sql,
    score,
)

_COMPARISON_JOIN = f"""{CALLS} c JOIN {CAREERS} a ON a.player = c.player JOIN {CAREERS} b ON b.player = c.player2
    WHERE tool = 'compare_players'"""

SCAN_TABLE = "SELECT * FROM season_stats"

PROJECT_ALIAS = """
    SELECT stat_id, player, season, pts AS ppg, trb AS rpg, ast AS apg, stl AS spg, blk AS bpg,
           fg_pct, fg3_pct, ft_pct, per, ws AS win_shares
    FROM season_stats"""

FILTER_EQUALS = "SELECT * FROM season_stats WHERE team = 'TOT'"

FILTER_NOT_EQUALS = "SELECT * FROM season_stats WHERE team <> 'TOT'"

FILTER_LIKE = """
    SELECT DISTINCT fragment, b.player FROM tool_calls JOIN player_bios b ON b.player LIKE '%' || fragment || '%'"""

FILTER_IN = "SELECT * FROM season_stats WHERE player IN (SELECT unnest([player, player2]) FROM tool_calls)"

FILTER_QUALIFIED = f"""
    SELECT c.season, c.position, min_games, count(stat_id) AS qualified
    FROM (SELECT DISTINCT season, position, min_games FROM tool_calls WHERE tool = 'efficiency_leaders') c
    LEFT JOIN ({loading_sql.STATS_WITH_BIO}) p
           ON p.season = c.season AND p.position LIKE '%' || c.position || '%' AND games >= min_games
    WHERE c.season IS NOT NULL AND c.position IS NOT NULL AND min_games IS NOT NULL GROUP BY ALL"""

FILTER_OPTIONAL = f"""
    SELECT player, if(bio_id IS NULL, '*', '=' || position) AS pool, {expand_template("@", FEATURES)}
    FROM {VECTORS} LEFT JOIN {FIRST_BIOS} USING (player) WHERE pool IS NOT NULL"""

JOIN_STATS_BIO = loading_sql.STATS_WITH_BIO

JOIN_COHORT = f"""
    SELECT player, position, count(*) AS stat_rows, {expand_template("sum(@) AS @_sum, count(@) AS @_count", FEATURES)}
    FROM season_stats JOIN (SELECT DISTINCT player, position FROM player_bios WHERE position IS NOT NULL) USING (player)
    GROUP BY ALL"""

JOIN_TARGET_CANDIDATES = f"""
    SELECT t.player AS target, count(rank) AS candidates
    FROM ({FILTER_OPTIONAL}) t LEFT JOIN {RANKED_CANDIDATES} c ON c.target = t.player GROUP BY t.player"""

JOIN_PLAYER_PAIRS = f"""
    SELECT call_id, c.player AS player1, player2, struct_pack({expand_template("@ := a.@", FEATURES)}) AS career1,
           struct_pack({expand_template("@ := b.@", FEATURES)}) AS career2
    FROM {_COMPARISON_JOIN}"""

JOIN_LOOKUP_DEFAULT = f"""
    SELECT player, if(bio_id IS NULL, 'Unknown', position) AS position
    FROM {CAREERS} LEFT JOIN {LAST_BIOS} USING (player)"""

AGG_CAREER_MEANS = f"SELECT * EXCLUDE (stat_rows, seasons) FROM {CAREERS}"

AGG_MULTI_KEY = lookups_sql.SEARCHABLE_CAREERS

AGG_DISTINCT_SEASONS = f"SELECT player, stat_rows, seasons FROM {CAREERS}"

AGG_MIN_SEASONS = f"SELECT player, stat_rows, seasons, {expand_template('@', FEATURES)} FROM {CAREERS} WHERE seasons >= 3"

AGG_DISTINCT_PAIRS = """
    SELECT DISTINCT player, position FROM player_bios WHERE player IS NOT NULL AND position IS NOT NULL"""

AGG_POSITION_BASELINE = f"SELECT player, position, {expand_template('@_baseline', FEATURES)} FROM {BASELINE_GAPS}"

SORT_BY_SEASON = f"SELECT stat_id, player, season, team, step FROM ({players_sql.SEASON_PROGRESSION})"

FIRST_ROW_PER_NAME = f"SELECT player, * EXCLUDE (player) FROM {FIRST_BIOS}"

TOPK_NEAREST = (
    f"SELECT target, rank, player, score FROM {RANKED_CANDIDATES} WHERE rank <= 3"
)

TOPK_BY_COLUMN = lookups_sql.season_leaders("ws", 10)

WEIGHTED_DISTANCE = f"SELECT call_id, c.player AS player1, player2, {score('a', 'b')} AS score FROM {_COMPARISON_JOIN}"

PCT_VS_BASELINE = (
    f"SELECT player, {expand_template('@_gap', FEATURES)} FROM {BASELINE_GAPS}"
)

DEFENSE_COMPOSITE = f"SELECT player, stl_gap, blk_gap, (stl_gap + blk_gap) / 2 AS defense_gap FROM {BASELINE_GAPS}"

THRESHOLD_LABELS = (
    f"SELECT player, strengths, weaknesses FROM ({players_sql.PLAYER_STRENGTHS})"
)

METRIC_DIFFERENCE = f"SELECT call_id, {expand_template('a.@ - b.@ AS @_diff', FEATURES)} FROM {_COMPARISON_JOIN}"

ROUND_METRIC = f"""
    SELECT stat_id, {round_sql("per")} AS per, {round_sql("ws")} AS win_shares, {round_sql("bpm")} AS bpm,
           {round_sql("vorp")} AS vorp
    FROM season_stats"""

SCALE_METRIC = f"""
    SELECT stat_id, {expand_template(round_sql("@ * 100") + " AS @", "fg_pct fg3_pct ft_pct ts_pct")}, ws / 48 AS ws_div_48
    FROM season_stats"""

FORMAT_PROFILE = f"SELECT bio_id, {PROFILE_EXPR} AS profile FROM player_bios"

_NESTED_STAT_TEMPLATE = "@ := struct_pack(player := @, position_avg := @_position_avg, pct_difference := @_pct_difference)"

NEST_RESULT = f"""
    SELECT player, position, strengths, weaknesses, struct_pack({expand_template(_NESTED_STAT_TEMPLATE, "ppg rpg apg per")}) AS stats_vs_position
    FROM ({players_sql.PLAYER_STRENGTHS})"""

MISSING_KEY_ERRORS = f"""
    SELECT call_id, tool, player, error
    FROM {CALLS} JOIN (
        SELECT call_id, answer AS error FROM ({players_sql.PLAYER_PROFILE_CALLS}) WHERE NOT found
        UNION ALL SELECT call_id, error FROM ({players_sql.CAREER_STATS_CALLS})
        UNION ALL SELECT call_id, error FROM ({similarity_sql.SIMILAR_PLAYERS_CALLS})
        UNION ALL SELECT call_id, error FROM ({players_sql.SEASON_PROGRESSION_CALLS})
        UNION ALL SELECT call_id, error FROM ({players_sql.PLAYER_STRENGTHS_CALLS})) USING (call_id)
    WHERE error IS NOT NULL"""
