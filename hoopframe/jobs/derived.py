"""Derived tables and documents that are computed once and read many times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopframe.models.archetypes import find_archetypes
from hoopframe.operators.bios import join_with_bios
from hoopframe.operators.similarity import career_vectors, scouting_reports
from hoopframe.sources.tables import write_json, write_table


def write_stats_with_bio(stats: DataFrame, bios: DataFrame, output: str) -> DataFrame:
    """Write ``stats_with_bio`` partitioned by season to enable partition pruning."""
    # Rebalance so that a small season produces one file and a large one is split across tasks.
    stats_with_bio = join_with_bios(stats, bios).hint("rebalance", "season")
    return write_table(
        stats_with_bio, output, "stats_with_bio", partition_by=["season"]
    )


def write_career_vectors(stats: DataFrame, bios: DataFrame, output: str) -> DataFrame:
    """Write ``career_vectors``, which a ``CareerSpace`` can search without scanning the statistics."""
    return write_table(career_vectors(stats, bios), output, "career_vectors")


def write_scouting_reports(stats: DataFrame, bios: DataFrame, output: str) -> DataFrame:
    """Write ``scouting_reports``, one JSON document per player."""
    return write_json(scouting_reports(stats, bios), output, "scouting_reports")


def write_archetypes(stats: DataFrame, output: str) -> DataFrame:
    """Write ``archetype_centres`` and return each established player's archetype."""
    assignments, centres = find_archetypes(stats)
    write_table(centres, output, "archetype_centres")
    return assignments
