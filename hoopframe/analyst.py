"""Interactive API for analysing one or a few players by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopframe.assistant.replies import answer_questions
from hoopframe.jobs.analyses import answer_calls
from hoopframe.jobs.templates import run_template
from hoopframe.operators import careers, comparison, similarity, strengths
from hoopframe.operators.bios import answer_profile_requests
from hoopframe.operators.csv_parsing import (
    BIOS_LAYOUT,
    STATS_LAYOUT,
    normalise_external_table,
)
from hoopframe.operators.requests import NO_STATS_MESSAGE, join_answers, select_players
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.tables import read_tables


@dataclass(frozen=True)
class Analyst:
    """Wraps the statistics and biography tables, with one method per analysis.

    Player names are applied as scan filters. An unknown name returns a row with an error message rather than
    an empty result. To process all players or a table of names, use ``hoopframe.operators``.
    """

    stats: DataFrame
    bios: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Analyst:
        return cls(*read_tables(spark, data_dir, "season_stats", "player_bios"))

    @classmethod
    def from_namespace(cls, spark: SparkSession, name: str) -> Analyst:
        namespace = Namespace(spark, name)
        return cls(namespace.read("season_stats"), namespace.read("player_bios"))

    @classmethod
    def from_raw_tables(cls, stats: DataFrame, bios: DataFrame) -> Analyst:
        """Create an ``Analyst`` from tables with raw CSV column names, such as ``Player``, ``Year`` and ``FG%``."""
        return cls(
            normalise_external_table(stats, STATS_LAYOUT),
            normalise_external_table(bios, BIOS_LAYOUT),
        )

    def profile(self, *names: str) -> DataFrame:
        """Summarise each player's years active, height, weight and college in one sentence."""
        return answer_profile_requests(
            self._listed(names), select_players(self.bios, names)
        )

    def career(self, *names: str) -> DataFrame:
        """Return each player's season count and career averages."""
        return careers.answer_career_stats(
            self._listed(names), select_players(self.stats, names)
        )

    def progression(self, *names: str) -> DataFrame:
        """Return each player's statistics by season."""
        seasons = careers.answer_season_progression(
            self._listed(names), select_players(self.stats, names)
        )
        return seasons.orderBy("player", "step")

    def similar(
        self, *names: str, limit: int = similarity.DEFAULT_NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return the most statistically similar players at the same position."""
        neighbours = self._space.report(names[0] if len(names) == 1 else names, limit)
        known_players = select_players(self.stats, names).select("player").distinct()
        unknown_players = join_answers(
            self._listed(names), known_players, NO_STATS_MESSAGE
        ).filter("error IS NOT NULL")
        errors = unknown_players.selectExpr("player AS target", "0 AS rank", "error")
        return neighbours.unionByName(errors, allowMissingColumns=True).orderBy(
            "target", "rank"
        )

    def strengths(self, *names: str) -> DataFrame:
        """Return strengths and weaknesses, with the supporting metrics nested under ``stats_vs_position``."""
        return strengths.nest_strengths(
            strengths.answer_strengths(
                self._listed(names), self.stats, self.bios, names
            )
        )

    def compare(self, player1: str, player2: str) -> DataFrame:
        """Compare two careers, nesting the result under ``players`` and ``career_stats``."""
        return comparison.nest_comparison(
            comparison.compare_players((player1, player2), self.stats, self.bios)
        )

    def template(self, name: str, **arguments: object) -> DataFrame:
        """Run ``career_search``, ``season_search``, ``position_leaders`` or ``efficiency_leaders``."""
        return run_template(name, self.stats, self.bios, **arguments)

    def call(self, name: str, **arguments: object) -> DataFrame:
        """Run one of the six analyses as an assistant tool call and return its rows as JSON."""
        return answer_calls(name, self.stats, self.bios, **arguments)

    def ask(self, *questions: str, output: str | None = None) -> DataFrame:
        """Answer plain-English questions with text replies, writing the supporting rows to ``output``."""
        messages = self._listed(questions, "question").selectExpr(
            "xxhash64(question) AS message_id", "question"
        )
        return answer_questions(messages, self.stats, self.bios, output).select(
            "message_id", "question", "tool", "reply"
        )

    @cached_property
    def _space(self) -> similarity.CareerSpace:
        """Career averages for all players, computed on the first similarity search and then cached."""
        return similarity.CareerSpace.build(self.stats, self.bios)

    def _listed(self, values: Sequence[str], column: str = "player") -> DataFrame:
        distinct_values = lit(list(dict.fromkeys(values))).cast("array<string>")
        return self.stats.sparkSession.tvf.explode(distinct_values).toDF(column)
