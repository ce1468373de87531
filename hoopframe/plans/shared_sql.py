"""Shared DuckDB SQL fragments, written for readability rather than performance."""

from __future__ import annotations

FEATURES = "pts trb ast stl blk ts_pct per"
MEASURES = (
    "pts trb ast stl blk fg_pct fg3_pct ft_pct ts_pct per ws ws_48 obpm dbpm bpm vorp"
)
METRICS = f"games {MEASURES}"
STAT_COLUMNS = f"player season team {METRICS}"


def expand_template(template: str, names: str, separator: str = ", ") -> str:
    """Substitute each space-separated name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names.split())


def round_sql(expr: str, decimals: int = 1) -> str:
    return f"printf('%.{decimals}f', {expr})::DOUBLE"


def to_string_sql(expr: str) -> str:
    return f"coalesce({expr}::VARCHAR, 'None')"


def score(left_alias: str, right_alias: str) -> str:
    def squared_diff(column: str, scale: int = 1) -> str:
        diff = f"(({left_alias}.{column} - {right_alias}.{column}) * {scale})"
        return f"{diff} * {diff}"

    return f"""({squared_diff("pts")} + {squared_diff("trb")} * 1.5 + {squared_diff("ast")} * 1.5 + {squared_diff("stl")} * 2
               + {squared_diff("blk")} * 2 + {squared_diff("ts_pct", 100)} * 0.5 + {squared_diff("per")} * 3)"""


CALLS = "(SELECT DISTINCT * FROM tool_calls)"
MESSAGES = "(SELECT DISTINCT * FROM chat_messages)"
RESPONSES = "(SELECT DISTINCT * FROM agent_responses)"

FIRST_BIOS = """(
    SELECT * FROM player_bios WHERE player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY bio_id) = 1)"""

LAST_BIOS = """(
    SELECT * FROM player_bios WHERE player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY bio_id DESC) = 1)"""

CAREERS = f"""(
    SELECT player, count(*) AS stat_rows, count(DISTINCT season) AS seasons, {expand_template("avg(@) AS @", MEASURES)}
    FROM season_stats WHERE player IS NOT NULL GROUP BY player)"""

SEASON_ROWS = """(
    SELECT * FROM season_stats WHERE player IS NOT NULL AND season IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player, season ORDER BY coalesce(team = 'TOT', false) DESC, stat_id DESC) = 1)"""

VECTORS = f"(SELECT * FROM {CAREERS} WHERE {expand_template('@ IS NOT NULL', FEATURES, ' AND ')})"

RANKED_CANDIDATES = f"""(
    SELECT t.player AS target, c.player, c.pts, c.trb, c.ast, {score("c", "t")} AS score,
           row_number() OVER (PARTITION BY t.player ORDER BY score, c.player)::INT AS rank
    FROM (SELECT v.*, b.position, b.bio_id FROM {VECTORS} v LEFT JOIN {FIRST_BIOS} b USING (player)) t
    JOIN (SELECT v.*, string_agg(b.position, chr(10)) AS positions
          FROM {VECTORS} v JOIN player_bios b USING (player) WHERE seasons >= 3 GROUP BY ALL) c
      ON c.player <> t.player AND (t.bio_id IS NULL OR contains(c.positions, t.position)))"""

BASELINES = f"""(
    SELECT wanted.position, count(DISTINCT (s.player, listed.position)) FILTER (WHERE s.player IS NOT NULL) AS members,
           count(s.stat_id) AS stat_rows, {expand_template("avg(s.@) AS @", FEATURES)}
    FROM (SELECT DISTINCT position FROM player_bios WHERE position IS NOT NULL) wanted
    JOIN (SELECT DISTINCT player, position FROM player_bios) listed ON contains(listed.position, wanted.position)
    LEFT JOIN season_stats s ON s.player = listed.player
    GROUP BY wanted.position)"""

BASELINE_GAPS = f"""(
    SELECT c.player, b.position,
           {expand_template("c.@, p.@ AS @_baseline, (c.@ / nullif(p.@, 0) - 1) * 100 AS @_gap", FEATURES)}
    FROM {CAREERS} c JOIN {FIRST_BIOS} b USING (player) LEFT JOIN {BASELINES} p ON p.position = b.position)"""

PROFILE_EXPR = f"""{to_string_sql("player")} || ' played from ' || {to_string_sql("year_start")} || ' to ' || {to_string_sql("year_end")}
    || ', stood ' || {to_string_sql("height")} || ', weighed ' || {to_string_sql("weight")}
    || ' lbs, and went to ' || {to_string_sql("college")} || '.'"""

LATEST_UPDATES = """(
    SELECT * FROM stat_updates
    QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY issued_at DESC, update_id DESC) = 1)"""

CORRECTED_STATS = f"""(
    SELECT stat_id, update_id, {expand_template("@", STAT_COLUMNS)} FROM {LATEST_UPDATES}
    UNION ALL
    SELECT stat_id, NULL, {expand_template("@", STAT_COLUMNS)} FROM season_stats ANTI JOIN stat_updates USING (stat_id))"""
