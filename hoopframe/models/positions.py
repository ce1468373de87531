"""Classification of players as guards, forwards or centers based on their statistics."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from hoopframe.operators.bios import get_first_bios
from hoopframe.operators.requests import select_players
from hoopframe.sources.schemas import BASIC_POSITIONS, COUNTS, SHOOTING
from hoopframe.sources.workspace import materialize

# Totals mostly reflect playing time, whereas their ratios reflect a player's role.
RATIOS = (("trb", "ast"), ("trb", "pts"), ("blk", "stl"), ("blk", "trb"))
FEATURE_EXPRESSIONS = (
    *(
        f"log1p({numerator}) - log1p({denominator})"
        for numerator, denominator in RATIOS
    ),
    *SHOOTING,
)
FIRST_HELD_OUT_DEBUT = 2015


def classify_positions(
    stats: DataFrame, bios: DataFrame, first_held_out_debut: int = FIRST_HELD_OUT_DEBUT
) -> DataFrame:
    """Return each player's listed basic position (``label``), if any, and ``predicted`` position.

    Labelled players with a recent debut are ``held_out`` of training so that accuracy can be evaluated on them.
    """
    careers = (
        select_players(stats)
        .groupBy("player")
        .agg(
            F.expr("min(season) AS debut"),
            *(F.expr(f"avg({name}) AS {name}") for name in (*COUNTS, *SHOOTING)),
        )
    )
    label_sql = f"if(left(position, 1) IN {BASIC_POSITIONS}, left(position, 1), NULL)"
    features_sql = ", ".join(
        f"coalesce({expr}, 0D), double({expr} IS NULL)" for expr in FEATURE_EXPRESSIONS
    )
    players = careers.join(
        get_first_bios(bios, "position"), "player", "left"
    ).selectExpr(
        "player",
        f"{label_sql} AS label",
        f"({label_sql} IS NOT NULL AND debut >= {int(first_held_out_debut)}) IS TRUE AS held_out",
        f"array({features_sql}) AS features",
    )
    players = materialize(players).withColumn("features", array_to_vector("features"))

    training = players.filter("label IS NOT NULL AND NOT held_out")
    classes = training.selectExpr("sort_array(collect_set(label))").first()[0]
    if len(classes) < 2:
        return players.select(
            "player",
            "label",
            "held_out",
            lit([*classes, *BASIC_POSITIONS][0]).alias("predicted"),
        )
    label_encoded = training.withColumn(
        "class", array_position(lit(classes), col("label")) - 1
    )
    model = LogisticRegression(
        labelCol="class", family="multinomial", regParam=1e-3, maxIter=25
    ).fit(label_encoded)
    predicted = get(lit(classes), F.expr("int(prediction)"))
    return model.transform(players).select(
        "player", "label", "held_out", predicted.alias("predicted")
    )
