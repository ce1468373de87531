"""Data for bar, radar, line and scatter charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from hoopframe.operators.bios import with_position
from hoopframe.operators.careers import (
    CAREER_MEASURES,
    FRACTION_MEASURES,
    compute_career_means,
    get_display_name,
)
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.seasons import season_rows
from hoopframe.sources.schemas import COUNTS
from hoopframe.sources.workspace import materialize

LINE_METRICS = (*COUNTS, "per", "ws")


def to_chart_series(
    df: DataFrame, entity_col: str, x_col: str, measures: Sequence[str]
) -> DataFrame:
    """Unpivot to the long format that plotting libraries expect: ``entity``, ``x``, ``metric``, ``value``."""
    return df.unpivot(
        [col(entity_col).alias("entity"), col(x_col).alias("x")],
        list(measures),
        "metric",
        "value",
    )


def build_career_series(stats: DataFrame) -> DataFrame:
    """Return career averages for bar and radar charts; ``scaled`` is min-max scaled per axis over all players."""
    axis_structs = ", ".join(
        f"struct('{get_display_name(name)}' AS metric, {axis} AS axis, {name} * {100 if name in FRACTION_MEASURES else 1} AS value)"
        for axis, name in enumerate(CAREER_MEASURES, start=1)
    )
    values = compute_career_means(stats, CAREER_MEASURES).selectExpr(
        "player", f"inline(array({axis_structs}))"
    )
    # Safe to broadcast: one row per axis, regardless of table size.
    ranges = broadcast(
        values.groupBy("axis").agg(
            expr("min(value) AS low"), expr("max(value) AS high")
        )
    )
    scaled_expr = "try_divide(value - low, high - low) AS scaled"
    return values.join(ranges, "axis").selectExpr(
        "player", "metric", "axis", "value", scaled_expr
    )


def build_line_series(stats: DataFrame) -> DataFrame:
    """Return one point per player, season and metric. Nulls are kept so that they plot as gaps."""
    series = to_chart_series(
        season_rows(stats, *LINE_METRICS), "player", "season", LINE_METRICS
    )
    return series.withColumnsRenamed({"entity": "player", "x": "season"})


def build_scatter_points(
    stats: DataFrame, bios: DataFrame, x_col: str = "pts", y_col: str = "ts_pct"
) -> DataFrame:
    """Return two career means per player, with the ``fitted`` value from a per-position linear regression."""
    means = (
        compute_career_means(stats, [x_col, y_col])
        .selectExpr("player", f"{x_col} AS x", f"{y_col} AS y")
        .dropna()
    )
    points = materialize(with_position(means, bios))
    fits = points.groupBy("position").agg(
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
    )
    fitted_expr = "mean_y + slope * (x - mean_x) AS fitted"
    return join_skewed(points, broadcast_if_small(fits), "position").selectExpr(
        "player", "position", "x", "y", fitted_expr
    )
