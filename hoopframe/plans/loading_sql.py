"""DuckDB reference queries for ``loading``."""

from hoopframe.plans.shared_sql import (
    CORRECTED_STATS,
    FEATURES,
    STAT_COLUMNS,
    LATEST_UPDATES,
    expand_template,
    round_sql,
)

_BIO_DETAIL_COLUMNS = "year_start year_end position height weight college"
_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^,"]*)"""

_VALIDATED_LINES = f"""(
    WITH split AS (
        SELECT *, if(line_no = 0, regexp_replace(line, '^' || chr(65279), ''), line) || ',' AS text,
               CASE WHEN regexp_full_match(text, '({_CSV_FIELD_PATTERN},)+')
                    THEN list_transform(regexp_extract_all(text, '{_CSV_FIELD_PATTERN},', 1),
                                        lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
        FROM csv_lines)
    SELECT l.*, h.fields AS names,
           l.line_no <> 0 AND l.line <> '' AND coalesce(len(l.fields) = len(h.fields), false) AS accepted
    FROM split l LEFT JOIN (SELECT * FROM split WHERE line_no = 0) h USING (file_id, source))"""


def _string_field_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, {header})], '')"


def _double_field_sql(header: str) -> str:
    return rf"try_cast(regexp_extract({_string_field_sql(header)}, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)"


def _int_field_sql(header: str) -> str:
    return f"CASE WHEN {_double_field_sql(header)} % 1 = 0 THEN try_cast({_double_field_sql(header)} AS INT) END"


def _column_counts_sql(table: str, source: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, unnest([{expand_template("'@'", columns)}]) AS column_name, count(*) AS row_count,
               unnest([{expand_template("count(@)", columns)}]) AS filled
        FROM {source}"""


_UPPERCASE_FIELD_TEMPLATE = _double_field_sql("upper('@')") + " AS @"

_RANKED_FILES = """(
    SELECT file_id, source, rank() OVER (PARTITION BY source ORDER BY file_id) AS file_rank
    FROM csv_lines WHERE line_no = 0)"""

LOAD_SEASON_STATS = f"""
    SELECT file_id, line_no, file_rank * 4294967296 + line_no AS stat_id,
           {_string_field_sql("'Player'")} AS player, {_int_field_sql("'Year'")} AS season, {_string_field_sql("'Tm'")} AS team,
           {_int_field_sql("'G'")} AS games, {expand_template(_UPPERCASE_FIELD_TEMPLATE, "pts trb ast stl blk")},
           {_double_field_sql("'FG%'")} AS fg_pct, {_double_field_sql("'3P%'")} AS fg3_pct, {_double_field_sql("'FT%'")} AS ft_pct,
           {_double_field_sql("'TS%'")} AS ts_pct, {expand_template(_UPPERCASE_FIELD_TEMPLATE, "per ws")}, {_double_field_sql("'WS/48'")} AS ws_48,
           {expand_template(_UPPERCASE_FIELD_TEMPLATE, "obpm dbpm bpm vorp")}
    FROM {_VALIDATED_LINES} JOIN {_RANKED_FILES} USING (file_id, source) WHERE accepted AND source = 'seasons_stats'"""

LOAD_PLAYER_BIOS = f"""
    SELECT file_id, line_no, file_rank * 4294967296 + line_no AS bio_id, {_string_field_sql("'name'")} AS player,
           {_int_field_sql("'year_start'")} AS year_start, {_int_field_sql("'year_end'")} AS year_end,
           {_string_field_sql("'position'")} AS position, {_string_field_sql("'height'")} AS height, {_int_field_sql("'weight'")} AS weight,
           {_string_field_sql("'college'")} AS college
    FROM {_VALIDATED_LINES} JOIN {_RANKED_FILES} USING (file_id, source) WHERE accepted AND source = 'player_data'"""

LOAD_PLAYER_ORIGINS = f"""
    SELECT file_id, line_no, {_string_field_sql("'Player'")} AS player, {_string_field_sql("'birth_city'")} AS birth_city,
           {_string_field_sql("'birth_state'")} AS birth_state
    FROM {_VALIDATED_LINES} WHERE accepted AND source = 'players'"""

INGEST_CSV = f"""
    {_column_counts_sql("season_stats", f"({LOAD_SEASON_STATS})", STAT_COLUMNS)} UNION ALL
    {_column_counts_sql("player_bios", f"({LOAD_PLAYER_BIOS})", f"player {_BIO_DETAIL_COLUMNS}")} UNION ALL
    {_column_counts_sql("player_origins", f"({LOAD_PLAYER_ORIGINS})", "player birth_city birth_state")}"""

CSV_LOAD_AUDIT = f"""
    SELECT file_id, source, max(len(names))::INT AS header_fields, count(*) FILTER (WHERE line_no <> 0) AS data_lines,
           count(*) FILTER (WHERE line_no <> 0 AND line = '') AS empty_lines,
           count(*) FILTER (WHERE line_no <> 0 AND line <> '' AND NOT accepted) AS rejected,
           count(*) FILTER (WHERE accepted) AS accepted,
           nullif(min(file_id) OVER (PARTITION BY source, list(line ORDER BY line_no)), file_id) AS copy_of
    FROM {_VALIDATED_LINES} GROUP BY file_id, source"""

CSV_CAREER_REPORT = f"""
    SELECT player, if(bio_id IS NULL, 'Unknown', position) AS position, count(DISTINCT season) AS seasons,
           {round_sql("avg(pts)")} AS ppg, {round_sql("avg(trb)")} AS rpg, {round_sql("avg(ast)")} AS apg
    FROM ({LOAD_SEASON_STATS})
    LEFT JOIN (SELECT * FROM ({LOAD_PLAYER_BIOS})
               QUALIFY row_number() OVER (PARTITION BY player ORDER BY file_id, line_no) = 1) USING (player)
    WHERE player IS NOT NULL GROUP BY 1, 2"""

READABLE_CASE_FILES = """(
    SELECT suite_id, elements
    FROM (SELECT suite_id, if(json_valid(content), content, '{}')::JSON AS document, document -> '$[*]' AS elements
          FROM case_files)
    WHERE json_type(document) = 'ARRAY'
      AND len(list_filter(elements, lambda element: json_type(element) = 'OBJECT')) = len(elements))"""

READ_CASES_JSON = f"""
    SELECT suite_id, case_no::INT AS case_no, element ->> 'name' AS name, element ->> 'query' AS query,
           if(json_type(element, 'success_criteria') = 'ARRAY', element ->> '$.success_criteria[*]', NULL)
               AS success_criteria
    FROM (SELECT suite_id, unnest(range(len(elements))) AS case_no, unnest(elements) AS element
          FROM {READABLE_CASE_FILES})"""

LOAD_TEST_CASES = f"""
    SELECT *, false AS rejected FROM ({READ_CASES_JSON})
    UNION ALL
    SELECT suite_id, -1, NULL, NULL, NULL, true FROM case_files ANTI JOIN {READABLE_CASE_FILES} USING (suite_id)"""

CATALOG_PUBLISH = f"""
    {_column_counts_sql("season_stats", "season_stats", f"stat_id {STAT_COLUMNS} loaded_at")} UNION ALL
    {_column_counts_sql("player_bios", "player_bios", f"bio_id player {_BIO_DETAIL_COLUMNS}")} UNION ALL
    {_column_counts_sql("player_origins", "player_origins", "player birth_city birth_state")}"""

STATS_WITH_BIO = f"""
    SELECT stat_id, bio_id, {expand_template("@", STAT_COLUMNS)}, {expand_template("@", _BIO_DETAIL_COLUMNS)}
    FROM season_stats JOIN player_bios USING (player)"""

SEASON_STATS_UPSERT = f"""
    SELECT * EXCLUDE (update_id),
           CASE WHEN update_id IS NULL THEN 'kept'
                WHEN stat_id IN (SELECT stat_id FROM season_stats) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM {CORRECTED_STATS}"""

CAREER_TABLE_REFRESH = f"""
    WITH names AS (
        SELECT player FROM {LATEST_UPDATES}
        UNION SELECT player FROM season_stats SEMI JOIN stat_updates USING (stat_id))
    SELECT player, count(*) AS stat_rows, count(DISTINCT season) AS seasons, {expand_template("avg(@) AS @", f"{FEATURES} ws")},
           coalesce(player IN (FROM names), false) AS touched
    FROM {CORRECTED_STATS} WHERE player IS NOT NULL GROUP BY player"""

_NORMALISED_NAME = """
    nullif(trim(regexp_replace(lower(replace(strip_accents(player), '*', '')), ' +', ' ', 'g'), ' '), '') AS name"""

LINK_PLAYER_SOURCES = f"""
    WITH places AS (
        SELECT * FROM (SELECT DISTINCT {_NORMALISED_NAME}, birth_city, birth_state FROM player_origins
                       WHERE birth_city IS NOT NULL OR birth_state IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY name) = 1)
    SELECT stat_id, s.player, season, count(bio_id) OVER (PARTITION BY stat_id) AS candidates, bio_id,
           b.player AS bio_name, position,
           if(bio_id IS NULL, NULL, coalesce(season BETWEEN year_start AND year_end, false)) AS in_career,
           birth_city, birth_state
    FROM (SELECT *, {_NORMALISED_NAME} FROM season_stats) s
    LEFT JOIN (SELECT *, {_NORMALISED_NAME} FROM player_bios) b USING (name) LEFT JOIN places USING (name)
    QUALIFY row_number() OVER (PARTITION BY stat_id ORDER BY in_career DESC, b.player = s.player DESC, bio_id) = 1"""
