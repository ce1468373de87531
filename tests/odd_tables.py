"""Generate small input tables that cover edge cases: skewed keys, ties, nulls, duplicates and unusual strings.

All names, chat messages and malformed files in this module are synthetic test data.
"""

from __future__ import annotations

import json
import random

from hoopframe.sources.schemas import ADVANCED, COUNTS, SHOOTING
from tests.support import at

HOT_NAME = "Name Withheld"
NAMES = [
    *(
        f"{first} {last}"
        for first in "Ann Bo Cy Di Ed Flo".split()
        for last in "Ash Birch Cole Dunn".split()
    ),
    *(
        "Ed O'Hara",
        "ANN ASH",
        " Ann Ash",
        "Ann  Ash*",
        "José Peña",
        "José Peña",
        "Иван Ильин",
    ),
    *(
        "100% Max_",
        "Back\\slash",
        "Hoop 🏀 Star",
        "Hoop ～ Star",
        "None",
        "",
        "x" * 200,
        "Line\nBreak",
        "A.J. (Jr.)",
    ),
]
POSITIONS = [
    *("G", "G", "G", "F", "F", "C", "G-F", "F-G", "F-C", "C-F"),
    *("g", "", None, "G-F-C", "G-F/x", "not a code " * 900 + "G-F-C"),
]
TOOLS = [
    *(
        "player_profile",
        "career_stats",
        "similar_players",
        "season_progression",
        "player_strengths",
    ),
    *(
        "compare_players",
        "career_search",
        "season_search",
        "position_leaders",
        "efficiency_leaders",
    ),
    *("Career_Stats", "(none)", None),
]
FRAGMENTS = [
    "Ann",
    "ann",
    "",
    "%",
    "_",
    "___",
    "A%h",
    "%%n_A%",
    "\\",
    "'",
    "🏀",
    "p _ S",
    "é",
    "0%M",
    "e_B",
    ".*",
    "(J",
]
CRITERIA = [
    "points",
    "POINTS",
    "Größe",
    "DÉFENSE",
    "",
    None,
    "3P%",
    ".*",
    "a_b",
    "[x]",
    "2015",
    "absent",
]
RESPONSES = [
    "20 Points in 2015",
    "größe, défense\n3p% [x]",
    "aXb",
    "",
    None,
    "points " * 500 + "a_b",
]
CASE_NAMES = ["one", "two", "Two", "three", "", None]
NUMBERS = [
    "12",
    "1998.0",
    "12.5",
    ".523",
    "-3",
    " 7 ",
    "",
    "",
    "n/a",
    "NaN",
    "inf",
    '"1,204"',
    '"8"',
    "1d",
    "3000000000",
]
TEXTS = ["Ann Ash", '"Ash, Ann"', '"Bo ""B"" Birch"', " Cy ", "", '""', "Иван", "G-F"]
HEADERS = {
    "seasons_stats": "Year Player Tm G GS PTS TRB AST STL BLK FG% 3P% FT% TS% PER WS WS/48 OBPM DBPM BPM VORP",
    "player_data": "name year_start year_end position height weight college",
    "players": "Player birth_city birth_state",
}
TEXT_HEADERS = {
    "Player",
    "Tm",
    "name",
    "position",
    "height",
    "college",
    "birth_city",
    "birth_state",
}


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self) -> dict[str, list[dict]]:
        return {
            "season_stats": self.stats(),
            "player_bios": self.bios(),
            "player_origins": self.repeated([self.origin() for _ in range(60)]),
            "stat_updates": self.repeated([self.update(index) for index in range(70)]),
            "csv_lines": self.csv_lines(),
            "test_cases": [
                {"suite_id": self.pick([1, 1, 2, 3]), **self.case()} for _ in range(30)
            ],
            "case_files": self.case_files(),
            "agent_responses": self.repeated(
                [self.response(index) for index in range(260)]
            ),
            "tool_calls": self.repeated([self.call(index) for index in range(900)]),
            "chat_messages": self.repeated(
                [self.message(index) for index in range(150)]
            ),
        }

    def sometimes_null(self, row: dict, null_rate: float = 0.07) -> dict:
        return {
            column: None if self.random.random() < null_rate else value
            for column, value in row.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8) + [rows[0]] * 12
        return self.random.sample(rows, len(rows))

    def name(self) -> str:
        return HOT_NAME if self.random.random() < 1 / 3 else self.pick(NAMES)

    def stat_line(self) -> dict:
        row = {
            "player": self.name(),
            "season": self.pick([1983, 1984, 1985, 1986, 1988, 2015, 2015, 2050]),
        }
        row |= {
            "team": self.pick(["AAA", "AAA", "BBB", "bbb", "TOT"]),
            "games": self.pick([0, 10, 20, 41, 82]),
        }
        row |= {
            name: float(self.pick([-1, 0, 0, 10, 10, 20, 35, 400])) for name in COUNTS
        }
        row |= {
            name: self.pick([0.0, 0.25, 0.4375, 0.5, 1.0, 75.0]) for name in SHOOTING
        }
        return self.sometimes_null(
            row | {name: self.random.randint(-8, 40) / 8 for name in ADVANCED}
        )

    def stats(self) -> list[dict]:
        base_row = dict.fromkeys((*COUNTS, *SHOOTING, *ADVANCED), 0.5) | {
            "team": "AAA",
            "games": 41,
        }
        tied_rows = [
            base_row | {"player": f"Twin {n}", "season": season}
            for n in range(14)
            for season in (1983, 1984, 1985)
        ]
        rows = self.repeated(
            [self.stat_line() for _ in range(380)]
            + tied_rows
            + [{}, {}, {"player": "Blank Career"}]
        )
        return [
            {"stat_id": 2**40 - 7 * index, "loaded_at": at(index), **row}
            for index, row in enumerate(rows)
        ]

    def bios(self) -> list[dict]:
        names = (
            [self.name() for _ in range(70)]
            + [f"Twin {n}" for n in range(13)]
            + ["Never Played", "Blank Career"]
        )
        career_spans = [
            {
                "year_start": self.pick([1983, 1985]),
                "year_end": self.pick([1984, 1988, 2020]),
            }
            for _ in names
        ]
        measurements = {"height": "6-7", "weight": 200}
        return [
            self.sometimes_null(
                {
                    "player": name,
                    "position": self.pick(POSITIONS),
                    "college": self.pick("ABCD"),
                    **span,
                    **measurements,
                }
            )
            for name, span in zip(names, career_spans)
        ]

    def origin(self) -> dict:
        return self.sometimes_null(
            {
                "player": self.name(),
                "birth_city": "Town",
                "birth_state": self.pick("NNSEWn"),
            }
        )

    def update(self, index: int) -> dict:
        stat_id = 2**40 - 7 * self.pick([0, self.random.randint(-9, 60)])
        metadata = {
            "update_id": index * 37 % 71,
            "issued_at": at(self.pick([0, 1, 2])),
            "stat_id": stat_id,
        }
        return metadata | self.stat_line()

    def csv_file(self, source: str, num_rows: int) -> list[str]:
        columns = HEADERS[source].split()
        header = self.pick([[], [""]]) + self.random.sample(
            columns, len(columns) - self.pick([0, 0, 1])
        )
        lines = [
            ",".join(
                self.pick(TEXTS if name in TEXT_HEADERS else NUMBERS) for name in header
            )
            for _ in range(num_rows)
        ]
        edge_case_lines = [
            "",
            "," * (len(header) - 1),
            lines[0],
            lines[0] + ",extra",
            "short",
            lines[0] + ',"open',
            " ",
        ]
        return [
            self.pick(["", "\N{BOM}"]) + ",".join(header),
            *self.random.sample(lines + edge_case_lines, num_rows + 7),
        ]

    def csv_lines(self) -> list[dict]:
        files = [
            (source, self.csv_file(source, num_rows), 0)
            for source in HEADERS
            for num_rows in (40, 3, 5)
        ]
        source, lines, _ = files[1]
        files += [
            files[0],
            files[4],
            files[4],
            (source, lines[:1], 0),
            (source, lines[1:], 1),
        ]
        files += [(source, [lines[0], *reversed(lines[1:])], 0), ("players", lines, 0)]
        return [
            {
                "file_id": 2**35 - file_id,
                "line_no": line_no,
                "source": source,
                "line": line,
            }
            for file_id, (source, lines, first_line_no) in enumerate(files)
            for line_no, line in enumerate(lines, start=first_line_no)
        ]

    def case(self) -> dict:
        criteria = self.random.choices(CRITERIA, k=self.pick([0, 1, 2, 4, 8]))
        return self.sometimes_null(
            {
                "name": self.pick(CASE_NAMES),
                "query": "Who?",
                "success_criteria": criteria,
            }
        )

    def case_files(self) -> list[dict]:
        valid_json = [
            json.dumps([self.case() for _ in range(5)], indent=indent)
            for indent in (None, 2)
        ]
        schema_mismatch_json = '[{"name": "one", "meta": {"a": [1]}, "success_criteria": [2015, 1.5]}, {}, {"query": "\\u00e9\\n"}] '
        invalid_contents = [
            "",
            "[]",
            valid_json[0][:-3],
            valid_json[0] + "]",
            valid_json[0] + " x",
            '{"name": "one"}',
            "[1]",
            "[null]",
            "null",
        ]
        return [
            {"suite_id": 10 + n, "content": text}
            for n, text in enumerate(
                [*valid_json, schema_mismatch_json, *invalid_contents, "[{'a': 1}]"]
            )
        ]

    def response(self, response_id: int) -> dict:
        suite_id = self.pick([1, 1, 1, 1, 2, 3, 4, 10, 11, 12, 13, 14, 15])
        start = at(86400).timestamp() + self.pick(
            [-400, -2, -1, -0.5, 0, 0, 1, 3600, 90000]
        )
        timing = {
            "start_time": start,
            "end_time": start + self.pick([-1, 0, 0.5, 1, 2, 299.5, 300, 100000]),
        }
        payload = self.sometimes_null(
            {"name": self.pick(CASE_NAMES), "response": self.pick(RESPONSES), **timing}
        )
        return {
            "response_id": response_id,
            "run_id": 100 * suite_id + self.pick(range(14)),
            "suite_id": suite_id,
            **payload,
        }

    def call(self, call_id: int) -> dict:
        arguments = {
            "player": self.pick(
                [
                    self.name(),
                    self.name(),
                    self.pick(["Nobody", "Never Played", "Twin 3", "Twin 13"]),
                ]
            ),
            "player2": self.pick([self.name(), self.name(), "Blank Career", "Nobody"]),
            "fragment": self.pick([*FRAGMENTS, self.pick(NAMES)]),
            "position": self.pick(
                ["", "", "G", "F", "G-F", "_-_", "%", "g", "\\", "center"]
            ),
            "season": self.pick([1983, 1984, 2015, 2015, 1900]),
            "sort_by": self.pick(
                [
                    "pts",
                    "PTS",
                    "Blk",
                    "games",
                    "ws_48",
                    "ft_pct",
                    "vorp",
                    "season",
                    "pts; --",
                ]
            ),
            "min_games": self.pick([-5, 0, 20, 41, 83]),
            "row_limit": self.pick([-1, 0, 1, 3, 5, 5, 20, 2**31 - 1]),
        }
        metadata = {
            "conv_id": self.pick([1, 1, 2, 3, 9]),
            "message_id": call_id // 2,
            "tool": self.pick(TOOLS),
        }
        return {
            "call_id": call_id,
            "called_at": self.moment(),
            **metadata,
            **self.sometimes_null(arguments),
        }

    def moment(self):
        return at(86400 + self.random.randint(-20, 20))

    def message(self, message_id: int) -> dict:
        payload = {
            "role": self.pick(["user", "assistant"]),
            "content": self.pick(["", "👍🏀", f"Who is {self.name()}?"]),
        }
        conv_id = self.pick([1, 1, 1, 1, 2, 2, 3, 4 + message_id % 4])
        return {
            "message_id": message_id,
            "conv_id": conv_id,
            "sent_at": self.moment(),
            **self.sometimes_null(payload),
        }
