from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import pytest

from hoopframe.operators.spelling import find_fuzzy_matches, suggest_names
from tests.odd_tables import NAMES
from tests.support import table, tuples


def edit_distance(source, target):
    if abs(len(source) - len(target)) > 2:
        return 3
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def normalize_name(name):
    stripped = "".join(
        c
        for c in unicodedata.normalize("NFD", name)
        if c != "*" and unicodedata.category(c)[0] != "M"
    )
    return re.sub(" +", " ", stripped.lower()).strip(" ")


def add_typos(text, rng, alphabet):
    for _ in range(rng.randint(0, 3)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "crowd", [0, 400], ids=["varied names", "many names that differ only at the end"]
)
def test_finds_all_pairs_within_edit_distance_two(spark, crowd):
    rng = random.Random(crowd)
    known_names = {
        "".join(rng.choices("abc🏀", k=rng.randint(0, 14))) for _ in range(250)
    }
    known_names = sorted(known_names | {f"name withheld {i:03}" for i in range(crowd)})
    queries = {add_typos(text, rng, "ab1") for text in rng.choices(known_names, k=250)}
    expected = {
        (query, name, distance)
        for query in queries
        for name in known_names
        if (distance := edit_distance(query, name)) < 3
    }
    pairs = find_fuzzy_matches(
        spark.createDataFrame([(text,) for text in queries], "folded string"),
        spark.createDataFrame([(text,) for text in known_names], "stored string"),
    )
    assert set(tuples(pairs)) == expected


def test_suggestions_match_brute_force(spark):
    rng = random.Random(0)
    name_counts = Counter(rng.choices(NAMES, k=150))
    queries = [add_typos(name, rng, "aÉ *") for name in rng.choices(NAMES, k=120)] + [
        "Nobody Close",
        None,
    ]
    calls = [
        {"call_id": n, "player": name, "player2": rng.choice([name, *queries[:3]])}
        for n, name in enumerate(queries)
    ]

    expected = []
    for name in set(queries) - set(name_counts) - {None}:
        distance, _, best_match = min(
            (
                edit_distance(normalize_name(name), normalize_name(candidate)),
                -freq,
                candidate,
            )
            for candidate, freq in name_counts.items()
        )
        call_count = sum(name in (call["player"], call["player2"]) for call in calls)
        expected.append(
            (name, call_count, best_match, distance)
            if distance <= 2
            else (name, call_count, None, None)
        )

    stats = table(
        spark,
        "season_stats",
        [{"player": name} for name in [*name_counts.elements(), None]],
    )
    assert tuples(
        suggest_names(table(spark, "tool_calls", calls + calls[:9]), stats)
    ) == sorted(expected)
