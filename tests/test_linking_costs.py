"""Tests for shuffle volume, skew and edge cases in record linkage across the three sources."""

from __future__ import annotations

from collections import Counter
from contextlib import nullcontext

import pytest

from hoopframe.operators import linking
from hoopframe.session import GROUP_ROWS
from hoopframe.sources.workspace import materialize
from tests.costs import NO_AUTOMATIC_BROADCAST, shuffled_rows
from tests.support import LARGE_SCALE_CONF, settings, table, tuples


def linked(spark, stats, bios, origins):
    tables = {"season_stats": stats, "player_bios": bios, "player_origins": origins}
    return linking.link_sources(
        *(table(spark, name, rows) for name, rows in tables.items())
    )


def test_rows_with_one_candidate_are_shuffled_once(spark):
    names = [f"Ash {i}" for i in range(100)]
    stats = [
        {"player": name, "season": season}
        for name in names
        for season in range(1980, 2020)
    ]
    bios = [
        {"player": name.upper(), "year_start": 1980, "year_end": 1999} for name in names
    ]
    origins = [{"player": name, "birth_city": "Elm"} for name in names]
    with settings(spark, NO_AUTOMATIC_BROADCAST), shuffled_rows(
        spark
    ) as shuffle_counts:
        actual = tuples(
            linked(spark, stats, bios, origins), "candidates", "in_career", "birth_city"
        )
    assert Counter(actual) == {(1, True, "Elm"): 2000, (1, False, "Elm"): 2000}
    assert sum(shuffle_counts) < 1.5 * len(stats)


@pytest.mark.parametrize("frequent", ["Ann Ash", "*", None])
def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, frequent):
    stats = [{"player": frequent, "season": 2001}] * 4000
    partition_sizes = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "stat_id" in materialized_df.columns:
            partition_sizes.extend(
                Counter(tuples(materialized_df, "spark_partition_id()")).values()
            )
        return materialized_df

    monkeypatch.setattr(linking, "materialize", materialize_spy)
    no_coalesce_conf = {
        GROUP_ROWS.key: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_AUTOMATIC_BROADCAST | no_coalesce_conf):
        actual = tuples(linked(spark, stats, [{"player": "Ann Ash"}], []), "candidates")
    assert actual == [(int(frequent == "Ann Ash"),)] * len(stats)
    assert max(partition_sizes, default=0) < len(stats) / 3


@pytest.mark.parametrize("large", [False, True])
def test_handles_nulls_empty_names_and_duplicates(spark, large):
    keys = [
        ("Bo Birch", 2001),
        ("Bo Birch", 2011),
        ("Bo Birch", None),
        ("bo  birch*", 1990),
        ("Cy", None),
    ]
    keys += [
        ("Di", 2001),
        ("Ed", 2001),
        (" * ", 2001),
        ("", 2001),
        (None, 2001),
        (None, None),
    ]
    stats = [
        {"stat_id": stat_id, "player": name, "season": season}
        for stat_id, (name, season) in enumerate(keys)
    ]
    bios = [
        {
            "bio_id": 1,
            "player": "Bó Birch",
            "year_start": 2000,
            "year_end": 2012,
            "position": "G",
        },
        {"bio_id": 2, "player": "Bo Birch", "year_start": 2010, "year_end": 2015},
        {
            "bio_id": 2,
            "player": "Bo Birch",
            "year_start": 2010,
            "year_end": 2015,
            "position": "F",
        },
        {"bio_id": 3, "player": "Cy", "year_start": 2000, "position": "C"},
        *({"bio_id": 4, "player": name} for name in ("*", "", None)),
    ]
    birthplaces = [
        ("Bo Birch", "Elm"),
        ("BO BIRCH", "Elm"),
        ("Bo Birch", None),
        ("Cy", "Elm"),
        ("Cy", "Oak"),
    ]
    origins = [
        {"player": name, "birth_city": city}
        for name, city in [*birthplaces, ("Di", "Oak"), ("", "Oak")]
    ]
    expected = [
        (3, 1, "Bó Birch", "G", True, "Elm"),
        (3, 2, "Bo Birch", None, True, "Elm"),
        (3, 2, "Bo Birch", None, False, "Elm"),
        (3, 1, "Bó Birch", "G", False, "Elm"),
        (1, 3, "Cy", "C", False, None),
        (0, None, None, None, None, "Oak"),
        *[(0, None, None, None, None, None)] * 5,
    ]
    with settings(spark, LARGE_SCALE_CONF) if large else nullcontext():
        actual = tuples(linked(spark, stats * 15, bios, origins).drop("birth_state"))
    assert actual == [
        (stat_id, *keys[stat_id], *link)
        for stat_id, link in enumerate(expected)
        for _ in range(15)
    ]
