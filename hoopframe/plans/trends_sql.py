"""DuckDB SQL equivalents of the ``trends`` jobs."""

from hoopframe.plans.players_sql import CAREER_STATS
from hoopframe.plans.shared_sql import CAREERS, FIRST_BIOS, SEASON_ROWS, expand_template

_PER_GAME_TEMPLATE = """sum(@) FILTER (WHERE games > 0) / sum(games) FILTER (WHERE games > 0 AND @ IS NOT NULL) AS @_per_game"""

CAREER_TOTALS = f"""
    SELECT player, count(*) AS seasons, sum(games)::BIGINT AS games, {expand_template("sum(@) AS @", "pts trb ast ws")},
           {expand_template(_PER_GAME_TEMPLATE, "pts trb ast")}
    FROM {SEASON_ROWS} GROUP BY player"""

SEASON_CHANGES = f"""
    WITH rates AS (SELECT *, CASE WHEN games > 0 THEN pts / games END AS rate FROM {SEASON_ROWS})
    SELECT a.player, a.season, b.season AS previous_season, a.rate AS pts_per_game,
           a.rate - b.rate AS pts_per_game_change, a.per, a.per - b.per AS per_change
    FROM rates a ASOF LEFT JOIN rates b ON a.player = b.player AND a.season > b.season"""

CAREER_TRENDS = f"""
    WITH rated AS (SELECT * FROM {SEASON_ROWS} WHERE per IS NOT NULL),
    stretches AS (
        SELECT a.player, a.season AS stretch_start, (a.per + b.per + c.per) / 3 AS stretch_per
        FROM rated a
        JOIN rated b ON b.player = a.player AND b.season = a.season + 1
        JOIN rated c ON c.player = a.player AND c.season = a.season + 2
        QUALIFY row_number() OVER (PARTITION BY a.player ORDER BY stretch_per DESC, a.season) = 1),
    trends AS (
        SELECT player, count(*) AS seasons,
               if(abs(regr_slope(per, season)) < 1e-9, 0, regr_slope(per, season)) AS slope,
               first(season ORDER BY per DESC, season) AS peak_season, max(per) AS peak_per
        FROM rated GROUP BY player HAVING count(*) >= 3)
    SELECT * FROM trends LEFT JOIN stretches USING (player)"""

DEVELOPMENT_CURVE = f"""
    WITH years AS (SELECT *, season - min(season) OVER (PARTITION BY player) + 1 AS career_year FROM {SEASON_ROWS})
    SELECT coalesce(position, 'Unknown') AS position, a.career_year, count(*) AS players, avg(a.per) AS mean_per,
           count(a.per - b.per) AS pairs, avg(a.per - b.per) AS mean_change
    FROM years a
    LEFT JOIN years b ON b.player = a.player AND b.season = a.season - 1
    LEFT JOIN {FIRST_BIOS} bio ON bio.player = a.player
    GROUP BY 1, 2"""

_ERA_MEASURES = "pts trb ast ts_pct per"

ERA_ADJUSTED_CAREERS = f"""
    SELECT player, count(*) AS seasons,
           {expand_template("avg(100 * @ / league_@) FILTER (WHERE league_@ > 0) AS @_index", _ERA_MEASURES)}
    FROM (SELECT *, {expand_template("avg(@) OVER (PARTITION BY season) AS league_@", _ERA_MEASURES)} FROM {SEASON_ROWS})
    GROUP BY player"""

CHART_CAREER_SERIES = f"""
    SELECT *, (value - min(value) OVER scale) / nullif(max(value) OVER scale - min(value) OVER scale, 0) AS scaled
    FROM (SELECT player, unnest(['ppg', 'rpg', 'apg', 'fg_pct', 'fg3_pct', 'ft_pct', 'win_shares']) AS metric,
                 unnest([1, 2, 3, 4, 5, 6, 7]) AS axis,
                 unnest([pts, trb, ast, fg_pct * 100, fg3_pct * 100, ft_pct * 100, ws]) AS value
          FROM {CAREERS})
    WINDOW scale AS (PARTITION BY metric)"""

_LINE_METRICS = "pts trb ast stl blk per ws"

CHART_LINE_SERIES = f"""
    SELECT player, season, unnest([{expand_template("'@'", _LINE_METRICS)}]) AS metric,
           unnest([{expand_template("@", _LINE_METRICS)}]) AS value
    FROM {SEASON_ROWS}"""

CHART_SCATTER_POINTS = f"""
    SELECT *, CASE WHEN count(DISTINCT x) OVER peers > 1
                   THEN regr_intercept(y, x) OVER peers + regr_slope(y, x) OVER peers * x END AS fitted
    FROM (SELECT player, coalesce(position, 'Unknown') AS position, pts AS x, ts_pct AS y
          FROM {CAREERS} LEFT JOIN {FIRST_BIOS} USING (player) WHERE x IS NOT NULL AND y IS NOT NULL)
    WINDOW peers AS (PARTITION BY position)"""

_AVERAGES = "ppg rpg apg fg_pct fg3_pct ft_pct win_shares"

CHART_SERIES = f"""
    SELECT player AS entity, seasons AS x, unnest([{expand_template("'@'", _AVERAGES)}]) AS metric,
           unnest([{expand_template("@", _AVERAGES)}]) AS value
    FROM ({CAREER_STATS})"""
