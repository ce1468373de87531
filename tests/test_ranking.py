"""Tests that the large-group operators match plain window functions, however the groups are partitioned."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from hoopframe.operators.ranking import (
    top_n_overall,
    collect_preceding_items,
    number_rows,
    with_running_total,
    top_n_per_group,
    compute_cumulative_counts,
)
from hoopframe.session import GROUP_ROWS
from tests.support import settings, tuples

RNG = random.Random(0)
ROWS = [
    (
        row_id,
        RNG.choice(["hot", "hot", None, f"cold {row_id % 20}"]),
        RNG.choice([None, -2, 0, 1, 1, 5]),
    )
    for row_id in range(400)
]
ORDER = ["value DESC", "id"]
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[2] is None, -(row[2] or 0), row[0]))


@pytest.fixture(params=[9, 100_000], ids=["in blocks", "in one window"])
def rows(request, spark):
    with settings(spark, {GROUP_ROWS.key: request.param}):
        yield spark.createDataFrame(ROWS, "id int, key string, value int")


def brute_force_totals(amount_fn, group_by_key=True):
    totals, result = defaultdict(int), []
    for row_id, key, _ in SORTED_ROWS:
        totals[key if group_by_key else None] += amount_fn(row_id)
        result.append((row_id, totals[key if group_by_key else None]))
    return sorted(result)


def test_assigns_row_numbers_per_group(rows):
    assert tuples(
        number_rows(rows, ["key"], ORDER, "n"), "id", "n"
    ) == brute_force_totals(lambda _: 1)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals(rows, keys):
    totals_df = with_running_total(rows, keys, ORDER, "id % 7 - 3", "total")
    assert tuples(totals_df, "id", "total") == brute_force_totals(
        lambda row_id: row_id % 7 - 3, bool(keys)
    )


@pytest.mark.parametrize("depth", [0, 3, 5000])
def test_top_n_per_group(rows, depth):
    expected = [row for row in brute_force_totals(lambda _: 1) if row[1] <= depth]
    assert (
        tuples(top_n_per_group(rows, ["key"], ORDER, depth), "id", "rank") == expected
    )


def test_top_n_overall(rows):
    expected = [(rank, row[0]) for rank, row in enumerate(SORTED_ROWS[:4], start=1)]
    assert tuples(top_n_overall(rows, ORDER, 4), "rank", "id") == expected


def test_cumulative_counts_include_ties(rows):
    values = [value for _, key, value in ROWS if key == "hot" and value is not None]
    expected = [
        (value, sum(other <= value for other in values), len(values))
        for value in sorted(set(values))
    ]
    counts_df = compute_cumulative_counts(rows, ["key"], "value").filter("key = 'hot'")
    assert tuples(counts_df, "value", "at_most", "filled") == expected


@pytest.mark.parametrize("depth", [1, 4])
def test_collect_preceding_items_returns_most_recent(rows, depth):
    seen, expected = defaultdict(list), []
    for row_id, key, value in (row for row in ROWS if row[1] is not None):
        if value is None:
            expected.append((row_id, seen[key][-depth:]))
        else:
            seen[key].append(value)
    result_df = collect_preceding_items(
        rows.filter("key IS NOT NULL"), ["key"], ["id"], "value", depth, "recent"
    )
    assert tuples(result_df, "id", "recent") == expected
