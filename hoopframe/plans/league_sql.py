"""DuckDB reference queries for ``league``."""

from hoopframe.plans.shared_sql import (
    CAREERS,
    FIRST_BIOS,
    METRICS,
    SEASON_ROWS,
    expand_template,
)

_METRIC_VALUES = f"""(
    SELECT stat_id, season, team, unnest([{expand_template("'@'", METRICS)}]) AS metric,
           unnest(range({len(METRICS.split())})) AS place, unnest([{expand_template("@::DOUBLE", METRICS)}]) AS value
    FROM season_stats)"""

_ROSTERS = f"""(
    SELECT season, team, player, {expand_template("sum(@) AS @", "pts trb ast ws")}
    FROM season_stats WHERE player IS NOT NULL AND season IS NOT NULL AND team <> 'TOT' GROUP BY ALL)"""

LEAGUE_SEASON_AVERAGES = f"""
    SELECT season, metric, count(*) AS stat_rows, count(value) AS filled, avg(value) AS mean,
           stddev_pop(value) AS stddev, min(value) AS lowest, max(value) AS highest
    FROM {_METRIC_VALUES} WHERE season IS NOT NULL AND team IS DISTINCT FROM 'TOT' GROUP BY ALL"""

_PERCENTILE_TEMPLATE = """CASE WHEN @ IS NOT NULL THEN 100 * count(@) OVER (PARTITION BY season, position ORDER BY @)
                                             / count(@) OVER (PARTITION BY season, position) END AS @_percentile"""

SEASON_POSITION_PERCENTILES = f"""
    SELECT player, season, position, count(*) OVER (PARTITION BY season, position) AS peers,
           {expand_template(_PERCENTILE_TEMPLATE, "pts trb ast per")}
    FROM {SEASON_ROWS} JOIN {FIRST_BIOS} USING (player) WHERE position IS NOT NULL"""

METRIC_CORRELATIONS = f"""
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(a.value + b.value) AS stat_rows,
           CASE WHEN count(DISTINCT a.value) FILTER (WHERE b.value IS NOT NULL) > 1
                 AND count(DISTINCT b.value) FILTER (WHERE a.value IS NOT NULL) > 1
                THEN corr(a.value, b.value) END AS correlation
    FROM {_METRIC_VALUES} a JOIN {_METRIC_VALUES} b ON a.stat_id = b.stat_id AND a.place < b.place GROUP BY ALL"""

BIRTHPLACE_SUMMARY = f"""
    WITH born AS (
        SELECT DISTINCT birth_state, player FROM player_origins WHERE birth_state IS NOT NULL AND player IS NOT NULL)
    SELECT birth_state, count(*) AS players, count(stat_rows) AS with_stats,
           (SELECT count(DISTINCT college) FROM born other JOIN player_bios USING (player)
            WHERE other.birth_state = born.birth_state) AS colleges,
           avg(pts) AS mean_pts, first(player ORDER BY pts DESC, player) FILTER (WHERE pts IS NOT NULL) AS top_scorer
    FROM born LEFT JOIN {CAREERS} USING (player) GROUP BY birth_state"""

TEAM_SEASON_SUMMARY = f"""
    SELECT *, CASE WHEN ws IS NOT NULL THEN rank() OVER (PARTITION BY season ORDER BY ws DESC NULLS LAST)::INT
              END AS ws_rank
    FROM (SELECT season, team, count(*) AS players, {expand_template("sum(r.@) AS @", "pts trb ast ws")},
                 first(player ORDER BY r.pts DESC, player) FILTER (WHERE r.pts IS NOT NULL) AS top_scorer,
                 max(r.pts) / nullif(sum(r.pts), 0) AS top_scorer_share
          FROM {_ROSTERS} r GROUP BY season, team)"""

PLAYER_TEAM_CONTEXT = f"""
    SELECT player, season, team, {expand_template("CASE WHEN t.@ > 0 THEN r.@ / t.@ END AS @_share", "pts trb ast ws")},
           ws_rank AS team_ws_rank
    FROM {_ROSTERS} r JOIN ({TEAM_SEASON_SUMMARY}) t USING (season, team)"""

TEAM_LINEUPS = f"""
    SELECT season, team, position[1] AS role,
           row_number() OVER (PARTITION BY season, team, role ORDER BY ws DESC, player)::INT AS slot, player, ws
    FROM {_ROSTERS} JOIN {FIRST_BIOS} USING (player) WHERE ws IS NOT NULL AND role IN ('G', 'F', 'C')
    QUALIFY slot <= if(role = 'C', 1, 2)"""
