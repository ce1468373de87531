"""Input table schemas, as ``column name -> Spark SQL type`` mappings in stored column order."""

from __future__ import annotations

from collections.abc import Mapping

COUNTS = ("pts", "trb", "ast", "stl", "blk")
SHOOTING = ("fg_pct", "fg3_pct", "ft_pct")
ADVANCED = ("ts_pct", "per", "ws", "ws_48", "obpm", "dbpm", "bpm", "vorp")
MEASURES = (*COUNTS, *SHOOTING, *ADVANCED)
# All columns available for ranking or aggregating season statistics.
METRICS = ("games", *MEASURES)

# Team code of the row holding a traded player's season totals across teams.
COMBINED_TEAM = "TOT"
BASIC_POSITIONS = ("G", "F", "C")

STAT_FIELDS = {
    "player": "string",
    "season": "int",
    "team": "string",
    "games": "int",
    **dict.fromkeys(MEASURES, "double"),
}
BIO_FIELDS = {
    "player": "string",
    "year_start": "int",
    "year_end": "int",
    "position": "string",
    "height": "string",
    "weight": "int",
    "college": "string",
}
ORIGIN_FIELDS = {"player": "string", "birth_city": "string", "birth_state": "string"}

TABLES = {
    "season_stats": {"stat_id": "bigint", **STAT_FIELDS, "loaded_at": "timestamp"},
    "player_bios": {"bio_id": "bigint", **BIO_FIELDS},
    "player_origins": ORIGIN_FIELDS,
    "stat_updates": {
        "update_id": "bigint",
        "issued_at": "timestamp",
        "stat_id": "bigint",
        **STAT_FIELDS,
    },
    "csv_lines": {
        "file_id": "bigint",
        "line_no": "int",
        "source": "string",
        "line": "string",
    },
    "test_cases": {
        "case_id": "bigint",
        "suite_id": "bigint",
        "name": "string",
        "query": "string",
        "success_criteria": "array<string>",
    },
    "case_files": {"suite_id": "bigint", "content": "string"},
    "agent_responses": {
        "response_id": "bigint",
        "run_id": "bigint",
        "suite_id": "bigint",
        "name": "string",
        "response": "string",
        "start_time": "double",
        "end_time": "double",
    },
    "tool_calls": {
        "call_id": "bigint",
        "conv_id": "bigint",
        "message_id": "bigint",
        "called_at": "timestamp",
        "tool": "string",
        "player": "string",
        "player2": "string",
        "fragment": "string",
        "position": "string",
        "season": "int",
        "sort_by": "string",
        "min_games": "int",
        "row_limit": "int",
    },
    "chat_messages": {
        "message_id": "bigint",
        "conv_id": "bigint",
        "sent_at": "timestamp",
        "role": "string",
        "content": "string",
    },
    "message_embeddings": {"message_id": "bigint", "embedding": "array<float>"},
}
PLAYER_TABLES = ("season_stats", "player_bios", "player_origins")


def ddl(fields: Mapping[str, str]) -> str:
    """The fields as a schema string, such as ``player string, season int``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
