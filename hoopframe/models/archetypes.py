"""K-means clustering of established players into archetypes, using the similarity search's distance metric."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_min, arrays_zip, expr, get, lit, sequence

from hoopframe.functions.distance import CAREER_DISTANCE, FEATURES
from hoopframe.operators.similarity import (
    get_established_careers,
    has_required_features_sql,
)
from hoopframe.sources.workspace import materialize

ARCHETYPES = 8
FITTING_ITERATIONS = 20
# Refinement stops once at most this fraction of players would be reassigned to a closer centre.
CONVERGENCE_TOLERANCE = 0.015
MAX_REFINEMENTS = 100

Centres = list[tuple[float, ...]]


class Archetypes(NamedTuple):
    """Each player's ``archetype`` and ``distance`` to its centre, and the centres in unscaled feature units."""

    members: DataFrame
    centres: DataFrame


def find_archetypes(
    stats: DataFrame, n_clusters: int = ARCHETYPES, seed: int = 0
) -> Archetypes:
    """Cluster established players into ``n_clusters`` archetypes, numbered from 0."""
    careers = get_established_careers(stats).filter(has_required_features_sql())
    careers = materialize(
        careers.selectExpr(
            "player", "seasons", f"struct({', '.join(FEATURES)}) AS point"
        )
    )
    centres = (
        [(0.0,) * len(FEATURES)]
        if careers.isEmpty()
        else _fit_centres(careers, n_clusters, seed)
    )
    centres, clusters = _refine_centres(careers, centres, n_clusters)

    distances = _distances_to_centres(
        [tuple(cluster.centre) for cluster in clusters] or centres
    )
    members = careers.withColumn("archetype", _nearest_centre(centres)).withColumn(
        "distance", get(distances, "archetype")
    )
    means = [expr(f"avg(point.{name}) AS {name}") for name in FEATURES]
    return Archetypes(
        members.drop("point"),
        members.groupBy("archetype").agg(expr("count(*) AS players"), *means),
    )


def _fit_centres(careers: DataFrame, n_clusters: int, seed: int) -> Centres:
    scale_factors = CAREER_DISTANCE.stretch
    scaled_features_sql = ", ".join(
        f"point.{name} * {factor}D" for name, factor in zip(FEATURES, scale_factors)
    )
    points = careers.select(
        array_to_vector(expr(f"array({scaled_features_sql})")).alias("features")
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=FITTING_ITERATIONS).fit(points)
    return sorted(
        tuple((centre / scale_factors).tolist()) for centre in model.clusterCenters()
    )


def _refine_centres(
    careers: DataFrame, centres: Centres, n_clusters: int
) -> tuple[Centres, list[Row]]:
    """Iterate until no cluster is empty and nearly every player is closest to the mean of their own cluster.

    Returns the centres used to assign players, and a summary of each resulting cluster.
    """
    clusters = _summarise_clusters(careers, centres, centres)
    for _ in range(MAX_REFINEMENTS):
        if not clusters:
            return centres, clusters
        next_centres = [tuple(cluster.centre) for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.is_mixed]
        if len(clusters) < n_clusters and splittable:
            largest = max(splittable, key=lambda cluster: cluster.players)
            members = careers.filter(_nearest_centre(centres) == largest.archetype)
            next_centres.remove(tuple(largest.centre))
            next_centres += map(
                tuple, members.selectExpr("min(point)", "max(point)").first()
            )
        next_clusters = _summarise_clusters(careers, next_centres, centres)
        reassigned_fraction = sum(cluster.moved for cluster in next_clusters) / sum(
            cluster.players for cluster in next_clusters
        )
        if (
            len(centres) == len(clusters) == len(next_centres)
            and reassigned_fraction <= CONVERGENCE_TOLERANCE
        ):
            return centres, clusters
        centres, clusters = next_centres, next_clusters
    raise RuntimeError(
        f"The archetypes have not settled after {MAX_REFINEMENTS} refinements."
    )


def _summarise_clusters(
    careers: DataFrame, centres: Centres, previous_centres: Centres
) -> list[Row]:
    """Return one row per non-empty cluster. ``moved`` counts players reassigned to it since ``previous_centres``."""
    assignments = careers.select(
        "point",
        _nearest_centre(centres).alias("archetype"),
        _nearest_centre(previous_centres).alias("before"),
    )
    summary = assignments.groupBy("archetype").agg(
        expr("count(*) AS players"),
        expr("count_if(archetype <> before) AS moved"),
        expr(
            f"array({', '.join(f'avg(point.{name})' for name in FEATURES)}) AS centre"
        ),
        expr("min(xxhash64(point)) < max(xxhash64(point)) AS is_mixed"),
    )
    return sorted(summary.collect())


def _distances_to_centres(centres: Centres) -> Column:
    return array(*(CAREER_DISTANCE.between("point", centre) for centre in centres))


def _nearest_centre(centres: Centres) -> Column:
    cluster_ids = sequence(lit(0), lit(len(centres) - 1)).alias("number")
    return array_min(arrays_zip(_distances_to_centres(centres), cluster_ids))["number"]
