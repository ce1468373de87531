"""Record linkage from statistics to biographies and birthplaces, handling spelling variants and shared names."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, nullif

from hoopframe.operators.joins import broadcast_if_small, join_skewed, spread
from hoopframe.session import GROUP_ROWS, register_pickle_by_value
from hoopframe.sources.workspace import materialize

register_pickle_by_value(__name__)

COVERS = "(season BETWEEN bio.year_start AND bio.year_end) IS TRUE"


def fold_names(names: pa.Array) -> pa.Array:
    """Lowercase names and strip accents, asterisks and extra spaces, in Arrow as Spark lacks Unicode decomposition."""
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(pc.utf8_normalize(names, "NFD"), r"[\pM*]", "")
    )
    return pc.utf8_trim(pc.replace_substring_regex(normalised, " +", " "), " ")


def link_sources(stats: DataFrame, bios: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each statistics row once, linked to the best of the ``candidates`` that share its normalised name.

    Biographies are ranked by whether their years cover the season (``in_career``), then by exact name match, then
    by lowest id. A birthplace is set only if the name has exactly one. A single lookup by name resolves most rows;
    only those with multiple candidates are shuffled again for disambiguation.
    """
    bios = _with_normalised_name(
        bios.select("player", "bio_id", "position", "year_start", "year_end")
    )
    bios = bios.selectExpr(
        "name",
        "struct(bio_id, position, player AS bio_name, year_start, year_end) AS bio",
    )
    linked = materialize(
        _look_up(
            stats.select("stat_id", "player", "season"),
            _summarise_by_name(bios, origins),
        )
    )
    unambiguous = linked.filter("(listed > 1) IS NOT TRUE")
    ambiguous = materialize(linked.filter("listed > 1"))
    return unambiguous.unionByName(_with_best_bio(ambiguous, bios)).selectExpr(
        "stat_id",
        "player",
        "season",
        "coalesce(listed, 0) AS candidates",
        "bio.bio_id",
        "bio.bio_name",
        "bio.position",
        f"if(listed > 0, {COVERS}, NULL) AS in_career",
        "place.*",
    )


def _summarise_by_name(bios: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each normalised name's biography count (``listed``), first ``bio`` and, if unique, birth ``place``."""
    birthplaces = _with_normalised_name(
        origins.dropna(how="all", subset=["birth_city", "birth_state"])
    )
    birthplaces = birthplaces.selectExpr(
        "name", "struct(birth_city, birth_state) AS place"
    )
    return (
        bios.unionByName(birthplaces, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            expr("count(bio) AS listed"),
            expr("min(bio) AS bio"),
            expr("if(min(place) = max(place), min(place), NULL) AS place"),
        )
    )


def _look_up(stats: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left-join each row to the summary for its name. Each distinct spelling is normalised once.

    Hot keys are salted: rows with a very frequent spelling are split into shards, with the summary replicated to each.
    """
    shard_count = expr(
        f"ceil(count(*) / {GROUP_ROWS.value(stats.sparkSession)}) AS shards"
    )
    spellings = _with_normalised_name(stats.groupBy("player").agg(shard_count))
    hot_keys = broadcast_if_small(spellings.filter("shards > 1").drop("name"))
    # Rows with a null name never match, so they can go to any shard.
    salt_expr = "if(player IS NULL, stat_id, pmod(xxhash64(stat_id), coalesce(shards, 1))) AS shard"
    salted = join_skewed(stats, hot_keys, "player", "left").selectExpr(
        *stats.columns, salt_expr
    )
    replicated = spellings.join(summaries, "name").withColumn(
        "shard", expr("explode(sequence(0L, shards - 1))")
    )
    return salted.join(replicated, ["player", "shard"], "left").drop(
        "name", "shard", "shards"
    )


def _with_best_bio(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Replace each row's ``bio`` with the best match for its spelling and season.

    Each (player, season) pair is resolved once, against biographies deduplicated by spelling and career span,
    so common names do not cause join fan-out.
    """
    player_seasons = _with_normalised_name(stats.select("player", "season").distinct())
    candidates = join_skewed(
        bios, player_seasons.select("name").distinct(), "name", "left_semi"
    )
    careers = candidates.groupBy(
        "name", "bio.bio_name", "bio.year_start", "bio.year_end"
    ).agg(expr("min(bio) AS bio"))
    best_bio_expr = expr(
        f"min(struct(NOT {COVERS} AS outside, bio.bio_name <> player AS respelt, bio)).bio AS bio"
    )
    best_matches = (
        spread(player_seasons, "name")
        .join(careers, "name")
        .groupBy("name", "player", "season")
        .agg(best_bio_expr)
    )
    join_key = "struct(player, season) AS key"
    return join_skewed(
        stats.drop("bio").selectExpr("*", join_key),
        best_matches.selectExpr(join_key, "bio"),
        "key",
    ).drop("key")


def _with_normalised_name(df: DataFrame) -> DataFrame:
    """Add the normalised player ``name``. Empty results become null, so that they never match in a join."""
    return materialize(
        df.withColumn(
            "name", nullif(arrow_udf(fold_names, "string")("player"), lit(""))
        )
    )
