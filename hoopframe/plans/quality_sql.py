"""DuckDB SQL equivalents of the queries in ``quality``."""

from hoopframe.plans.shared_sql import CAREERS, FEATURES, STAT_COLUMNS, expand_template

DATA_AVAILABILITY = f"""
    SELECT n.player, coalesce(stat_rows, 0) AS stat_rows,
           (SELECT count(*) FROM player_bios WHERE player = n.player) AS bio_rows,
           (SELECT count(*) FROM player_origins WHERE player = n.player) AS origin_rows,
           (SELECT min(season) FROM season_stats WHERE player = n.player) AS first_season,
           (SELECT max(season) FROM season_stats WHERE player = n.player) AS last_season,
           (SELECT count(DISTINCT position) FROM player_bios WHERE player = n.player) AS positions,
           list_filter([{expand_template("if(@ IS NULL, '@', NULL)", FEATURES)}],
                       lambda name: name IS NOT NULL) AS missing_features
    FROM ({expand_template("SELECT player FROM @", "season_stats player_bios player_origins", " UNION ")}) n
    LEFT JOIN {CAREERS} c ON c.player = n.player WHERE n.player IS NOT NULL"""

STAT_ROW_VALIDATION = f"""
    SELECT stat_id, 'missing_key' AS problem FROM season_stats WHERE player IS NULL OR season IS NULL OR team IS NULL
    UNION ALL SELECT stat_id, 'bad_games' FROM season_stats WHERE games < 1
    UNION ALL SELECT stat_id, 'negative_count' FROM season_stats WHERE least(pts, trb, ast, stl, blk) < 0
    UNION ALL SELECT stat_id, 'bad_fraction' FROM season_stats
              WHERE least(fg_pct, fg3_pct, ft_pct) < 0 OR greatest(fg_pct, fg3_pct, ft_pct) > 1
    UNION ALL SELECT stat_id, 'repeat' FROM season_stats
              QUALIFY row_number() OVER (PARTITION BY {expand_template("@", STAT_COLUMNS)} ORDER BY stat_id) > 1"""

COMBINED_ROW_CHECK = """
    WITH latest AS (
        SELECT * FROM season_stats WHERE player IS NOT NULL AND season IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY player, season, team ORDER BY stat_id DESC) = 1),
    parts AS (
        SELECT player, season, count(*) AS n, sum(games)::BIGINT AS team_games, sum(pts) AS team_pts
        FROM latest WHERE team <> 'TOT' GROUP BY ALL)
    SELECT player, season, coalesce(n, 0) AS teams, team_games, team_pts, games AS total_games, pts AS total_pts,
           CASE WHEN stat_id IS NULL THEN 'no_total' WHEN n IS NULL THEN 'no_teams'
                WHEN team_games + team_pts + games + pts IS NULL THEN 'unknown'
                WHEN team_games = games AND team_pts = pts THEN 'ok' ELSE 'mismatch' END AS status
    FROM parts FULL JOIN (SELECT * FROM latest WHERE team = 'TOT') USING (player, season)
    WHERE stat_id IS NOT NULL OR n >= 2"""

NAMESAKE_CAREERS = """
    SELECT bio_id, player, count(stat_id) AS stat_rows, count(DISTINCT season) AS seasons,
           count(stat_id) FILTER (WHERE claims > 1) AS shared_rows, avg(pts) AS pts, avg(trb) AS trb, avg(ast) AS ast
    FROM (SELECT bio_id, b.player, s.* EXCLUDE (player), count(*) OVER (PARTITION BY stat_id) AS claims
          FROM (SELECT * FROM player_bios WHERE player IS NOT NULL QUALIFY count(*) OVER (PARTITION BY player) > 1) b
          LEFT JOIN season_stats s ON s.player = b.player AND season BETWEEN year_start AND year_end)
    GROUP BY bio_id, player"""
