"""Tests for model accuracy on held-out rows, data leakage and handling of insufficient data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, when

from hoopframe.functions.distance import CAREER_DISTANCE, FEATURES
from hoopframe.jobs.derived import write_archetypes
from hoopframe.models.archetypes import find_archetypes
from hoopframe.models.defense import backtest_similarity, estimate_defense
from hoopframe.models.outlook import predict_next_season
from hoopframe.models.positions import classify_positions
from hoopframe.models.ratings import compute_era_adjusted_ratings
from hoopframe.operators.similarity import CareerSpace, has_required_features_sql
from hoopframe.plans.shared_sql import SEASON_ROWS, VECTORS
from hoopframe.plans.similarity import similar_players_all_eras
from hoopframe.sources.tables import read_output, read_table, read_tables
from hoopframe.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    collect_records,
    run_sql,
    table,
    tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def stats(spark):
    return read_table(spark, data_dir("sf0.01"), "season_stats")


def accuracy_gain_over_majority_class(rows):
    held_out = [row for row in rows if row["held_out"]]
    assert len(held_out) >= 200
    ((_, majority_count),) = Counter(row["label"] for row in held_out).most_common(1)
    return (
        sum(row["predicted"] == row["label"] for row in held_out) - majority_count
    ) / len(held_out)


@pytest.mark.parametrize("calendar", ["ordinary", "of 1001 seasons"])
def test_ratings_match_ridge_regression_solution(spark, odd_folder, tmp_path, calendar):
    synthetic_stats = [
        {"player": f"player {n % 37}", "season": n % 1001, "per": float(n * n % 23)}
        for n in range(2500)
    ]
    input_dir = (
        odd_folder
        if calendar == "ordinary"
        else write_tables(tmp_path, season_stats=synthetic_stats)
    )
    pdf = run_sql(
        f"SELECT player, season, per FROM {SEASON_ROWS} WHERE per IS NOT NULL",
        input_dir,
    ).to_pandas()
    players = sorted(set(pdf.player))
    seasons = sorted(set(pdf.season))
    design = (
        np.column_stack(
            [
                *(pdf.player == name for name in players),
                *(pdf.season == s for s in seasons),
            ]
        )
        * 1.0
    )
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (pdf.per - pdf.per.mean()),
    )
    player_per = [pdf.per[pdf.player == name] for name in players]
    expected = [
        (name, len(per), per.mean(), pdf.per.mean() + effect)
        for name, per, effect in zip(players, player_per, effects)
    ]
    assert_same_rows(
        tuples(
            compute_era_adjusted_ratings(read_table(spark, input_dir, "season_stats"))
        ),
        expected,
    )


def converged_k_means_cost(points, k, rng):
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < k:
        min_sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())],
            ]
        )
    for _ in range(200):
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_dists.argmin(axis=1) == cluster].mean(axis=0)
                for cluster in range(k)
            ]
        )
    return sq_dists.min(axis=1).sum()


def test_archetype_clustering_is_comparable_to_reference_k_means(
    spark, stats, tmp_path
):
    members = write_archetypes(stats, str(tmp_path)).toPandas().set_index("player")
    careers = (
        run_sql(f"SELECT * FROM {VECTORS} WHERE seasons >= 3", data_dir("sf0.01"))
        .to_pandas()
        .set_index("player")
    )
    assert sorted(members.index) == sorted(careers.index)
    points = careers.loc[members.index, list(FEATURES)].to_numpy()
    labels = members.archetype.to_numpy()
    centroids = np.array(
        [points[labels == archetype].mean(axis=0) for archetype in range(8)]
    )
    distances = CAREER_DISTANCE.measure(points[:, None], centroids[None])

    assert members.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    rng = np.random.default_rng(0)
    best_cost = min(
        converged_k_means_cost(points * CAREER_DISTANCE.stretch, 8, rng)
        for _ in range(10)
    )
    assert members.distance.sum() <= 1.15 * best_cost
    centroids_df = read_output(spark, tmp_path, "archetype_centres")
    assert np.array(tuples(centroids_df, "archetype", *FEATURES))[
        :, 1:
    ] == pytest.approx(centroids)


@pytest.mark.parametrize("distinct", [1, 3, 8, 9])
def test_archetype_count_equals_distinct_careers_up_to_k(spark, distinct):
    feature_values = [0.1] * 200 + [
        0.1 + 10.0**power / 1000 for power in range(distinct - 1)
    ]
    rows = [
        {"player": f"player {i}", "season": season, **dict.fromkeys(FEATURES, value)}
        for i, value in enumerate(feature_values)
        for season in (2001, 2002, 2003)
    ]
    members, _ = find_archetypes(table(spark, "season_stats", rows))
    assert tuples(members.select("archetype").distinct()) == [
        (archetype,) for archetype in range(min(distinct, 8))
    ]


def test_archetypes_raise_on_non_convergence(stats, monkeypatch):
    monkeypatch.setattr("hoopframe.models.archetypes.MAX_REFINEMENTS", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        find_archetypes(stats)


def test_position_classifier_beats_baseline_without_label_leakage(spark, stats):
    bios = read_table(spark, data_dir("sf0.01"), "player_bios")
    rows = collect_records(classify_positions(stats, bios))
    assert accuracy_gain_over_majority_class(rows) >= 0.2
    assert {row["predicted"] for row in rows} == {"G", "F", "C"}

    is_held_out = F.col("player").isin(
        [row["player"] for row in rows if row["held_out"]]
    )
    relabelled_df = bios.withColumn(
        "position", when(is_held_out, "C").otherwise(F.col("position"))
    )
    expected = sorted((row["player"], row["predicted"]) for row in rows)
    assert (
        tuples(classify_positions(stats, relabelled_df), "player", "predicted")
        == expected
    )


def test_position_classifier_predicts_constant_for_single_class(spark):
    stats = table(
        spark, "season_stats", [{"player": "Ann", "trb": -1.0}, {"player": "Bo"}]
    )
    bios = table(
        spark,
        "player_bios",
        [{"player": "Ann", "position": "C-F"}, {"player": "Bo", "position": "g"}],
    )
    assert tuples(classify_positions(stats, bios)) == [
        ("Ann", "C", False, "C"),
        ("Bo", None, False, "C"),
    ]


def test_forecast_beats_last_season_baseline(stats):
    forecast = predict_next_season(stats).toPandas()
    assert (
        (forecast.low <= forecast.predicted) & (forecast.predicted <= forecast.high)
    ).all()
    scored = forecast.dropna()
    assert len(scored) >= 1000
    assert np.linalg.norm(scored.predicted - scored.actual) <= 0.95 * np.linalg.norm(
        scored.per - scored.actual
    )
    assert 0.7 <= scored.actual.between(scored.low, scored.high).mean() <= 0.9


def test_forecast_does_not_leak_future_data(stats):
    perturbed_df = stats.withColumn("per", expr("if(season > 2016, per * 3, per)"))
    before, after = (
        predict_next_season(df).where("season <= 2016").drop("actual")
        for df in (stats, perturbed_df)
    )
    assert_same_rows(tuples(after), tuples(before))


def test_defense_estimates_beat_mean_baseline_without_leakage(stats):
    estimates = estimate_defense(stats).toPandas()
    held_out = estimates[estimates.held_out]
    assert len(held_out) >= 500
    for col in ("stl", "blk"):
        mean = stats.where("season >= 1985").agg(avg(col)).first()[0]
        assert (estimates[f"{col}_estimate"] >= 0).all()
        mae = (held_out[f"{col}_estimate"] - held_out[col]).abs().mean()
        assert mae <= 0.6 * (held_out[col] - mean).abs().mean()

    perturbed_df = stats.withColumns(
        {col: expr(f"if(season < 1985, {col} + 99, {col})") for col in ("stl", "blk")}
    )
    columns = ("stat_id", "stl_estimate", "blk_estimate")
    assert_same_rows(
        tuples(estimate_defense(perturbed_df), *columns),
        tuples(estimate_defense(stats), *columns),
    )


def test_imputed_defense_enables_cross_era_matches(spark, tmp_path):
    def make_career(name, scale, first_season, has_defense):
        base_stats = {
            "games": 80,
            "pts": 100.0 * scale,
            "trb": 30.0 * scale,
            "ast": 20.0,
            "ts_pct": 0.5,
            "per": 15.0,
        }
        defense = {"stl": 10.0 * scale, "blk": 5.0 * scale} if has_defense else {}
        return [
            {"player": name, "season": first_season + year, **base_stats, **defense}
            for year in range(3)
        ]

    rows = [
        row
        for scale in range(1, 9)
        for row in make_career(f"Modern {scale}", scale, 2000, True)
    ]
    rows += [*make_career("Early", 4, 1965, False), {"player": "Early"}]
    bios = [
        {"player": name, "position": "G"} for name in {row["player"] for row in rows}
    ]
    similar_df = similar_players_all_eras(
        spark, write_tables(tmp_path, season_stats=rows, player_bios=bios)
    )
    exact_matches = tuples(
        similar_df.where("similarity_score = 0"), "target", "rank", "player"
    )
    assert exact_matches == [("Early", 1, "Modern 4"), ("Modern 4", 1, "Early")]


def test_backtest_estimates_beat_mean_imputation(spark):
    stats, bios = read_tables(spark, data_dir("sf0.1"), "season_stats", "player_bios")
    rows = collect_records(backtest_similarity(stats, bios))
    space = CareerSpace.build(stats, bios)
    held_out = [row["player"] for row in rows]
    is_held_out = F.col("player").isin(held_out)
    vectors = space.vectors
    for name in ("stl", "blk"):
        mean = (
            space.vectors.where(has_required_features_sql())
            .where(~is_held_out)
            .select(avg(name))
            .first()[0]
        )
        error = sum(abs(row[name] - row[f"{name}_estimate"]) for row in rows)
        assert error <= 0.6 * sum(abs(row[name] - mean) for row in rows)
        vectors = vectors.withColumn(
            name, when(is_held_out, mean).otherwise(F.col(name))
        )
    true_knn = [
        (row["player"], rank, name)
        for row in rows
        for rank, name in enumerate(row["known_nearest"], start=1)
    ]
    assert len(rows) > 1000 and sorted(true_knn) == tuples(
        space.nearest(held_out), "target", "rank", "player"
    )
    baseline_knn = set(
        tuples(CareerSpace(materialize(vectors)).nearest(held_out), "target", "player")
    )
    assert sum(row["shared"] for row in rows) >= 1.25 * len(
        baseline_knn & {row[::2] for row in true_knn}
    )


def test_backtest_does_not_leak_held_out_defense(spark):
    stats, bios = read_tables(spark, data_dir("sf0.001"), "season_stats", "player_bios")
    is_early = expr("min(season) OVER (PARTITION BY player) < 1985")
    perturbed_df = stats.withColumns(
        {name: F.col(name) + when(is_early, 50).otherwise(0) for name in ("stl", "blk")}
    )
    columns = ("player", "stl_estimate", "blk_estimate")
    assert_same_rows(
        *(
            tuples(backtest_similarity(df, bios), *columns)
            for df in (stats, perturbed_df)
        )
    )
