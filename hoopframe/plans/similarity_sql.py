"""Brute-force DuckDB SQL equivalents of the queries in ``similarity``."""

from hoopframe.plans.shared_sql import (
    CALLS,
    CAREERS,
    FEATURES,
    FIRST_BIOS,
    RANKED_CANDIDATES,
    VECTORS,
    expand_template,
    to_string_sql,
    round_sql,
)

_NEAREST_NEIGHBOURS = f"(SELECT * FROM {RANKED_CANDIDATES} WHERE rank <= 5)"

CAREER_VECTORS = f"""
    SELECT player, stat_rows, seasons, {expand_template("@", FEATURES)}, position, coalesce(positions, []) AS positions,
           bio_id IS NOT NULL AND seasons >= 3 AND {expand_template("@ IS NOT NULL", FEATURES, " AND ")} AS eligible
    FROM {CAREERS}
    LEFT JOIN {FIRST_BIOS} USING (player)
    LEFT JOIN (SELECT player, list(DISTINCT position ORDER BY position) AS positions
               FROM player_bios WHERE position IS NOT NULL GROUP BY player) USING (player)"""

SIMILAR_PLAYERS = f"""
    SELECT target, rank, player, {round_sql("score", 2)} AS similarity_score,
           {round_sql("pts")} AS ppg, {round_sql("trb")} AS rpg, {round_sql("ast")} AS apg
    FROM {_NEAREST_NEIGHBOURS}"""

SIMILAR_PLAYERS_CALLS = f"""
    WITH calls AS (SELECT * FROM {CALLS} WHERE tool = 'similar_players')
    SELECT call_id, rank, target, n.player, {round_sql("score", 2)} AS similarity_score, NULL AS error
    FROM calls JOIN {RANKED_CANDIDATES} n ON target = calls.player AND rank <= coalesce(row_limit, 5)
    UNION ALL
    SELECT call_id, 0, player, NULL, NULL, 'No stats found for ' || {to_string_sql("player")} || '.'
    FROM calls ANTI JOIN season_stats USING (player)"""

SIMILAR_PLAYER_GROUPS = f"""
    WITH RECURSIVE closest AS MATERIALIZED {_NEAREST_NEIGHBOURS},
    links AS MATERIALIZED (
        SELECT a.target, a.player FROM closest a JOIN closest b ON a.target = b.player AND a.player = b.target),
    reached(player, origin) AS (
        SELECT player, player FROM {VECTORS}
        UNION
        SELECT links.player, origin FROM reached JOIN links ON target = reached.player WHERE origin < links.player)
    SELECT player, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY player"""

SIMILAR_PLAYER_SHORTLISTS = f"""
    WITH RECURSIVE closest AS MATERIALIZED {_NEAREST_NEIGHBOURS},
    reached(origin, player, hops) AS (
        SELECT player, player, 0 FROM tool_calls WHERE tool = 'similar_players'
        UNION
        SELECT origin, closest.player, hops + 1 FROM reached JOIN closest ON target = reached.player WHERE hops < 3)
    SELECT origin, player, min(hops) AS hops FROM reached WHERE origin <> player GROUP BY ALL"""

SCOUTING_REPORT = f"""
    SELECT player, position, college, struct_pack(seasons, pts, trb, ast) AS career,
           coalesce(progression, []) AS progression, coalesce(n.names, []) AS "nearest"
    FROM {CAREERS}
    LEFT JOIN {FIRST_BIOS} USING (player)
    LEFT JOIN (SELECT player, list(struct_pack(season, pts) ORDER BY season) AS progression
               FROM (SELECT player, season, avg(pts) AS pts FROM season_stats WHERE season IS NOT NULL GROUP BY ALL)
               GROUP BY player) USING (player)
    LEFT JOIN (SELECT target, list(player ORDER BY rank) AS names FROM {_NEAREST_NEIGHBOURS} GROUP BY target) n
           ON target = player"""
