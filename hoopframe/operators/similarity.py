"""Player similarity search, and analyses of the resulting nearest-neighbour graph.

Each player is represented by seven career means and is excluded if any is null. A target's candidates
are the other established players with a biography whose position contains the target's. A target
without a biography matches any candidate, and one with a null position matches none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from hoopframe.functions.distance import CAREER_DISTANCE, Distance
from hoopframe.functions.numbers import rounded
from hoopframe.functions.text import leading_ngram, format_template, short_ngrams
from hoopframe.operators.bios import get_bio_positions, get_first_bios
from hoopframe.operators.careers import summarise_careers, displayed
from hoopframe.operators.components import connected_components
from hoopframe.operators.joins import broadcast_if_small, join_skewed
from hoopframe.operators.neighbours import NeighbourIndex
from hoopframe.operators.ranking import top_n_per_group
from hoopframe.operators.requests import (
    NO_STATS_MESSAGE,
    PlayerSelection,
    select_players,
)
from hoopframe.sources.workspace import materialize

# The default neighbour count, and the minimum number of seasons for a player to count as established.
DEFAULT_NUM_NEIGHBOURS = 5
MIN_SEASONS = 3

DISPLAY_MEASURES = ("pts", "trb", "ast")
SHORTLIST_HOPS = 3
LONG_LIST_THRESHOLD = 200
DEFAULT_NUM_PROBES = 3


def has_required_features_sql(distance: Distance = CAREER_DISTANCE) -> str:
    """Return a SQL predicate that checks every feature used by ``distance`` is non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in distance.columns)


def get_established_careers(
    stats: DataFrame, min_seasons: int = MIN_SEASONS
) -> DataFrame:
    """Return the career means of players with at least ``min_seasons`` distinct seasons."""
    return summarise_careers(stats, CAREER_DISTANCE.columns).filter(
        f"seasons >= {int(min_seasons)}"
    )


def career_vectors(
    stats: DataFrame,
    bios: DataFrame,
    distance: Distance = CAREER_DISTANCE,
    min_seasons: int = MIN_SEASONS,
) -> DataFrame:
    """Return each player's career means and positions, and whether they are ``eligible`` as a neighbour."""
    careers = summarise_careers(
        stats, list(dict.fromkeys([*distance.columns, *DISPLAY_MEASURES]))
    )
    return careers.join(get_bio_positions(bios), "player", "left").selectExpr(
        *careers.columns,
        "position",
        "coalesce(positions, array()) AS positions",
        "positions IS NOT NULL AS has_bio",
        f"positions IS NOT NULL AND seasons >= {int(min_seasons)} AND {has_required_features_sql(distance)} AS eligible",
    )


@dataclass(frozen=True)
class CareerSpace:
    """Nearest-neighbour search over ``career_vectors`` that have been checkpointed or read from a table."""

    vectors: DataFrame
    distance: Distance = CAREER_DISTANCE

    @classmethod
    def build(
        cls,
        stats: DataFrame,
        bios: DataFrame,
        distance: Distance = CAREER_DISTANCE,
        min_seasons: int = MIN_SEASONS,
    ) -> CareerSpace:
        return cls(
            materialize(career_vectors(stats, bios, distance, min_seasons)), distance
        )

    def targets(self, players: PlayerSelection = None) -> DataFrame:
        """Return the valid search targets with their candidate ``pool``: ``*`` for any position, or ``=<position>``."""
        pool_sql = "if(has_bio, concat('=', position), '*') AS pool"
        complete_vectors = select_players(self.vectors, players).filter(
            has_required_features_sql(self.distance)
        )
        return complete_vectors.selectExpr(
            "player", pool_sql, *self.distance.columns
        ).filter("pool IS NOT NULL")

    def candidates(
        self, targets: DataFrame, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the eligible players, with one row for each pool in ``targets`` that they belong to."""
        pools = (
            targets.select("pool")
            .distinct()
            .withColumn("piece", leading_ngram("substr(pool, 2)"))
        )
        candidate_ngrams = self.vectors.filter("eligible").withColumn(
            "piece", explode(short_ngrams("positions"))
        )
        in_pool_sql = "pool = '*' OR exists(positions, listed -> contains(listed, substr(pool, 2)))"
        members = join_skewed(
            candidate_ngrams, broadcast_if_small(pools), "piece"
        ).filter(in_pool_sql)
        return members.selectExpr(
            "player", "pool", *dict.fromkeys([*self.distance.columns, *extra_cols])
        )

    def index(
        self, max_neighbours: int, players: PlayerSelection = None
    ) -> NeighbourIndex:
        """Index the selected players' candidates for searches of up to ``max_neighbours`` neighbours."""
        return NeighbourIndex.build(
            self.candidates(self.targets(players)), self.distance, max_neighbours
        )

    def wanting(self, limit: int, players: PlayerSelection = None) -> DataFrame:
        return self.targets(players).selectExpr("*", f"{int(limit)} AS wanted")

    def nearest(
        self,
        players: PlayerSelection = None,
        limit: int = DEFAULT_NUM_NEIGHBOURS,
        extra_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return each target's neighbours as ``target``, ``rank``, ``player``, unrounded ``score`` and ``extra_cols``."""
        if isinstance(players, str) or limit < 1:
            return self._nearest_by_scan(self.targets(players), limit, extra_cols)
        targets = self.wanting(limit, players)
        if isinstance(players, DataFrame):
            # Selecting players by DataFrame requires a join, and the search reads its targets several times.
            targets = materialize(targets)
        return NeighbourIndex.build(
            self.candidates(targets, extra_cols), self.distance, limit, shown=extra_cols
        ).nearest(targets)

    def report(
        self, players: PlayerSelection = None, limit: int = DEFAULT_NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return the results of ``nearest`` with rounded scores and each neighbour's main averages."""
        return self.nearest(players, limit, DISPLAY_MEASURES).select(
            "target",
            "rank",
            "player",
            rounded("score", 2).alias("similarity_score"),
            *map(displayed, DISPLAY_MEASURES),
        )

    def nearest_up_to(self, limits: DataFrame) -> DataFrame:
        """Like ``nearest``, but ``limits`` gives a separate limit (``wanted``) for each distinct ``player``."""
        targets = self.targets().join(limits.filter("wanted > 0"), "player")
        max_neighbours = limits.selectExpr("greatest(max(wanted), 1)").first()[0]
        if max_neighbours <= LONG_LIST_THRESHOLD:
            return self.index(max_neighbours).nearest(targets)
        # One very large limit would prevent pruning for all the other targets, so search those separately.
        small_limit_results = self.index(LONG_LIST_THRESHOLD).nearest(
            targets.filter(f"wanted <= {LONG_LIST_THRESHOLD}")
        )
        return small_limit_results.union(
            self.index(max_neighbours).nearest(
                targets.filter(f"wanted > {LONG_LIST_THRESHOLD}")
            )
        )

    def _nearest_by_scan(
        self, target: DataFrame, limit: int, extra_cols: Sequence[str]
    ) -> DataFrame:
        """Find neighbours with one brute-force scan of the candidates, since a single target needs no index."""
        features_sql = f"struct({', '.join(self.distance.columns)})"
        target_vector = broadcast_if_small(
            target.selectExpr("player AS target", "pool", f"{features_sql} AS origin")
        )
        pairs = (
            self.candidates(target, extra_cols)
            .selectExpr("*", f"{features_sql} AS point")
            .join(target_vector, "pool")
        )
        scored = pairs.filter("player <> target").withColumn(
            "score", self.distance.between("point", "origin")
        )
        ranked = top_n_per_group(scored, ["target"], ["score", "player"], limit)
        return ranked.select("target", "rank", "player", "score", *extra_cols)


def similar_players(
    stats: DataFrame,
    bios: DataFrame,
    players: PlayerSelection = None,
    limit: int = DEFAULT_NUM_NEIGHBOURS,
    distance: Distance = CAREER_DISTANCE,
    min_seasons: int = MIN_SEASONS,
) -> DataFrame:
    """Return each selected player's nearest neighbours with scores and main averages. Lower scores are more similar."""
    return CareerSpace.build(stats, bios, distance, min_seasons).report(players, limit)


def answer_similar_players(
    requests: DataFrame, stats: DataFrame, bios: DataFrame
) -> DataFrame:
    """Return the neighbours for each request (``call_id``, ``player``, ``row_limit``; a null limit defaults to five).

    Each name is searched once, with its largest requested limit. An unknown name yields rank 0 and an ``error``.
    """
    space = CareerSpace.build(stats, bios)
    requests = requests.fillna({"row_limit": DEFAULT_NUM_NEIGHBOURS})
    limits = materialize(requests.select("player", "row_limit").distinct())
    neighbours = space.nearest_up_to(
        limits.groupBy("player").agg(expr("max(row_limit) AS wanted"))
    )
    neighbours_by_limit = join_skewed(
        limits.withColumnRenamed("player", "target"), neighbours, "target"
    ).filter("rank <= row_limit")
    answers = join_skewed(
        requests.withColumnRenamed("player", "target"),
        neighbours_by_limit,
        ["target", "row_limit"],
    ).select(
        "call_id",
        "rank",
        "target",
        "player",
        rounded("score", 2).alias("similarity_score"),
    )
    unmatched = join_skewed(
        requests, space.vectors.select("player"), "player", "left_anti"
    ).select(
        "call_id",
        expr("0 AS rank"),
        expr("player AS target"),
        format_template(NO_STATS_MESSAGE).alias("error"),
    )
    return answers.unionByName(unmatched, allowMissingColumns=True)


def approximate_similar_players(
    stats: DataFrame,
    bios: DataFrame,
    limit: int = DEFAULT_NUM_NEIGHBOURS,
    probes: int = DEFAULT_NUM_PROBES,
) -> DataFrame:
    """Return approximate nearest neighbours with exact scores, in one pass instead of two.

    Only the ``probes`` cells closest to each player are searched. More probes improve recall but cost more.
    """
    space = CareerSpace.build(stats, bios)
    return space.index(limit).nearly_nearest(space.wanting(limit), probes)


def find_substitute_groups(
    stats: DataFrame, bios: DataFrame, limit: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find the connected components of the mutual nearest-neighbour graph, each named after the member that sorts first."""
    space = CareerSpace.build(stats, bios)
    edges = space.nearest(limit=limit).selectExpr(
        "least(target, player) AS a", "greatest(target, player) AS b"
    )
    mutual_edges = edges.groupBy("a", "b").count().filter("count = 2").drop("count")
    components = connected_components(mutual_edges).withColumnRenamed("node", "player")
    all_players = (
        space.vectors.filter(has_required_features_sql())
        .select("player")
        .join(components, "player", "left")
    )
    members = materialize(
        all_players.selectExpr("player", "coalesce(component, player) AS component")
    )
    groups = members.groupBy("component").agg(
        expr("min(player) AS group_name"), expr("count(*) AS group_size")
    )
    return join_skewed(members, groups, "component").drop("component")


def build_shortlists(
    seed_players: DataFrame,
    stats: DataFrame,
    bios: DataFrame,
    max_hops: int = SHORTLIST_HOPS,
) -> DataFrame:
    """Return the players within ``max_hops`` of each distinct ``player`` in ``seed_players``, with the minimum hop count.

    The breadth-first search computes neighbours only for the players it reaches, and only once per player.
    """
    space = CareerSpace.build(stats, bios)
    index = space.index(DEFAULT_NUM_NEIGHBOURS)
    edges = seed_players.selectExpr("player", "player AS next").limit(0)
    reached = frontier = select_players(seed_players).selectExpr(
        "player AS origin", "player", "0 AS hops"
    )
    for hop in range(1, max_hops + 1):
        frontier = materialize(frontier.distinct())
        new_targets = materialize(
            space.wanting(DEFAULT_NUM_NEIGHBOURS, frontier).join(
                edges, "player", "left_anti"
            )
        )
        edges = materialize(
            edges.union(index.nearest(new_targets).select("target", "player"))
        )
        frontier = join_skewed(frontier, edges, "player").selectExpr(
            "origin", "next AS player", f"{hop} AS hops"
        )
        reached = reached.unionByName(frontier)
    return (
        reached.groupBy("origin", "player")
        .agg(expr("min(hops) AS hops"))
        .filter("hops > 0")
    )


def scouting_reports(stats: DataFrame, bios: DataFrame) -> DataFrame:
    """Return one nested row per player: position, college, career averages, scoring by season and nearest neighbours."""
    space = CareerSpace.build(stats, bios)
    neighbours = space.nearest().groupBy(expr("target AS name"))
    neighbours = neighbours.agg(
        expr("sort_array(collect_list(struct(rank, player))).player AS nearest")
    )
    by_season = (
        stats.dropna(subset=["player", "season"])
        .groupBy("player", "season")
        .agg(expr("avg(pts) AS pts"))
    )
    progression = by_season.groupBy("player").agg(
        expr("sort_array(collect_list(struct(season, pts))) AS years")
    )
    return (
        space.vectors.join(get_first_bios(bios, "college"), "player", "left")
        .join(progression, "player", "left")
        .join(neighbours.withColumnRenamed("name", "player"), "player", "left")
        .selectExpr(
            "player",
            "position",
            "college",
            f"struct(seasons, {', '.join(DISPLAY_MEASURES)}) AS career",
            "coalesce(years, array()) AS progression",
            "coalesce(nearest, array()) AS nearest",
        )
    )
