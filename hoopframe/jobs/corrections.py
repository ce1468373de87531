"""Jobs that apply corrections to the stored statistics and the derived career table.

Each job stages the updated table next to the existing one and then renames it into place, so an interrupted job
leaves either the old or the new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hoopframe.functions.distance import FEATURES
from hoopframe.operators.careers import summarise_careers
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.ranking import top_n_per_group
from hoopframe.sources.schemas import STAT_FIELDS
from hoopframe.sources.tables import find_output, read_output, write_table
from hoopframe.sources.workspace import materialize

CORRECTED_STATS = "corrected_stats"
CAREERS = "careers"
# When a row has multiple updates, the one that sorts highest by these columns takes precedence.
UPDATE_ORDER = ("issued_at", "update_id")
CAREER_TABLE_MEASURES = (*FEATURES, "ws")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ``stat_id``."""
    return top_n_per_group(
        updates, ["stat_id"], [f"{column} DESC" for column in UPDATE_ORDER], 1
    ).drop("rank")


def open_stats_table(stats: DataFrame, output: str) -> DataFrame:
    """Read ``<output>/corrected_stats``, initialising it from ``stats`` only if it does not exist.

    Each row records its last applied update, so an older update that arrives late is ignored.
    """
    _create_table_if_missing(_init_update_metadata(stats), output, CORRECTED_STATS)
    return read_output(stats.sparkSession, output, CORRECTED_STATS)


def store_corrected_stats(
    stats: DataFrame, updates: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``<output>/corrected_stats`` with the result of upserting ``updates`` into ``stats``."""
    target = _create_table_if_missing(
        _init_update_metadata(stats), output, CORRECTED_STATS
    )
    return write_table(apply_updates(target, updates), output, CORRECTED_STATS)


def merge_updates(output: str, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the existing ``<output>/corrected_stats``. This operation is idempotent."""
    target = read_output(updates.sparkSession, output, CORRECTED_STATS)
    return write_table(apply_updates(target, updates), output, CORRECTED_STATS)


def apply_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full rows into ``target``, setting their ``outcome`` to ``updated`` or ``inserted``.

    Unaffected rows are not shuffled as long as the set of updated ids is small enough to broadcast.
    """
    latest_updates = materialize(get_latest_updates(updates))
    updated_ids = broadcast_if_small(latest_updates.select("stat_id"))
    matched, unmatched = (
        target.join(updated_ids, "stat_id", how) for how in ("left_semi", "left_anti")
    )
    outcomes = matched.selectExpr(
        "stat_id", "if(outcome = 'kept', 'updated', outcome) AS outcome"
    )
    upserts = latest_updates.join(outcomes, "stat_id", "left").fillna(
        {"outcome": "inserted"}
    )
    return unmatched.unionByName(get_latest_updates(matched.unionByName(upserts)))


def store_careers(
    stats: DataFrame, output: str, updates: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``<output>/careers`` with career averages computed from ``stats`` and any ``updates``."""
    careers = summarise_careers(stats, CAREER_TABLE_MEASURES).selectExpr(
        "*", "false AS touched"
    )
    if updates is not None:
        careers = _recompute_affected_careers(
            _create_table_if_missing(careers, output, CAREERS), stats, updates
        )
    return write_table(careers, output, CAREERS)


def refresh_careers(output: str, stats: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute ``<output>/careers`` only for players affected by corrections, dropping those with no rows left.

    ``updates`` must contain every correction not yet applied to ``stats``, which makes the refresh idempotent.
    """
    return write_table(
        _recompute_affected_careers(
            read_output(stats.sparkSession, output, CAREERS), stats, updates
        ),
        output,
        CAREERS,
    )


def _init_update_metadata(stats: DataFrame) -> DataFrame:
    default_metadata = (
        "timestamp(NULL) AS issued_at",
        "bigint(NULL) AS update_id",
        "'kept' AS outcome",
    )
    return stats.selectExpr("stat_id", *STAT_FIELDS, *default_metadata)


def _create_table_if_missing(df: DataFrame, output: str, name: str) -> DataFrame:
    """Initialise a missing table from ``df``. An existing table is preserved so readers never lose a correction."""
    return (
        df
        if find_output(df.sparkSession, output, name)
        else write_table(df, output, name)
    )


def _recompute_affected_careers(
    careers: DataFrame, stats: DataFrame, updates: DataFrame
) -> DataFrame:
    latest_updates = materialize(
        get_latest_updates(updates).select(
            "stat_id", "player", "season", *CAREER_TABLE_MEASURES
        )
    )
    updated_ids = broadcast_if_small(latest_updates.select("stat_id"))
    affected_players = (
        stats.join(updated_ids, "stat_id", "left_semi")
        .select("player")
        .union(latest_updates.select("player"))
    )
    # Include players affected by an earlier refresh, since a newer correction may have superseded theirs.
    players = affected_players.selectExpr("player", "true AS touched").union(
        careers.filter("touched").selectExpr("player", "false AS touched")
    )
    players = broadcast_if_small(
        materialize(
            players.dropna().groupBy("player").agg(expr("max(touched) AS touched"))
        )
    )

    corrected_stats = (
        stats.join(updated_ids, "stat_id", "left_anti")
        .select(latest_updates.columns)
        .union(latest_updates)
    )
    recomputed = summarise_careers(
        join_skewed(corrected_stats, players, "player", "left_semi"),
        CAREER_TABLE_MEASURES,
    )
    return careers.join(players, "player", "left_anti").unionByName(
        recomputed.join(players, "player")
    )
