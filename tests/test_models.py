"""Test ratings and probabilities against brute-force references, and trained models on held-out seasons."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalmouth.models import (
    finishing,
    finishing_sql,
    match_results,
    network,
    outcomes,
    ratings,
    shot_xg,
    styles,
)
from goalmouth.models.title_odds import season_title_odds
from goalmouth.sources.commits import get_current_output
from goalmouth.sources.source import open_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    open_duckdb,
    table,
    values,
)

SEASON_SHOTS = (
    "shots JOIN league_matches USING (match_id) JOIN seasons USING (season_id)"
)


def group_query_rows(folder, sql, keys=1):
    groups = defaultdict(list)
    for row in open_duckdb(folder).sql(sql).fetchall():
        groups[row[:keys]].append(row[keys:])
    return groups.items()


def read_evaluation(spark, folder):
    return json.loads(
        Path(get_current_output(spark, folder), "evaluation.json").read_text()
    )


def reference_outcome_probabilities(shots):
    """Compute outcome probabilities and expected points by convolving the goal difference PMF with each shot."""
    pmf, draw_index = np.ones(1), 0
    for is_home, xg in shots:
        pmf = np.convolve(pmf, [1 - xg, xg] if is_home else [xg, 1 - xg])
        draw_index += not is_home
    p_home = float(pmf[draw_index + 1 :].sum())
    p_draw = float(pmf[draw_index])
    p_away = float(pmf[:draw_index].sum())
    return p_home, p_draw, p_away, 3 * p_home + p_draw, 3 * p_away + p_draw


@pytest.mark.parametrize("limit", [10_000, 100])
def test_outcome_probabilities(spark, unruly_data, limit_groups, limit):
    limit_groups(limit)
    shots_sql = """SELECT match_id, team_id = home_team_id, least(greatest(xg_value, 0), 1)::DOUBLE
        FROM shots JOIN league_matches USING (match_id)
        WHERE home_team_id <> away_team_id AND team_id IN (home_team_id, away_team_id)"""
    expected = [
        (*key, *reference_outcome_probabilities(rows))
        for key, rows in group_query_rows(unruly_data, shots_sql)
    ]
    assert_same_rows(
        values(outcomes.match_outcome_probabilities(spark, unruly_data)), expected
    )


@pytest.mark.parametrize("limit", [100_000, 1000])
def test_outcomes_for_certain_goals_and_one_sided_or_large_matches(
    spark, limit_groups, limit
):
    limit_groups(limit)
    matches = [
        [(True, 1.0), (False, 0.5)],
        [(False, 0.3)] * 200,
        [(True, 1.0)] * 150 + [(False, 0.9)] * 149,
        [
            (index % 2 == 0, (4000 + index // 2 % 2001) / 10000)
            for index in range(30_001)
        ],
        [(True, 0.0001)] * 5000 + [(True, 1.0), (False, 1.0), (False, 0.0)],
    ]
    match_rows = [
        {"match_id": match_id, "home_team_id": 1, "away_team_id": 0}
        for match_id in range(len(matches))
    ]
    shot_rows = [
        {"match_id": match_id, "team_id": int(is_home), "xg_value": Decimal(str(xg))}
        for match_id, shots in enumerate(matches)
        for is_home, xg in shots
    ]
    tables = {
        "league_matches": table(spark, "league_matches", *match_rows),
        "shots": table(spark, "shots", *shot_rows),
    }
    actual = sorted(outcomes.match_outcome_probabilities(spark, tables).collect())
    assert_same_rows(
        actual,
        [
            (match_id, *reference_outcome_probabilities(shots))
            for match_id, shots in enumerate(matches)
        ],
    )
    assert (
        actual[0].p_away
        == actual[1].p_home
        == actual[2].p_draw
        == actual[2].p_away
        == actual[4].p_away
        == 0
    )


@pytest.mark.parametrize("limit", [100_000, 1000])
def test_tail_probabilities_keep_precision_and_ignore_zero_xg_shots(
    spark, limit_groups, limit
):
    limit_groups(limit)
    cases = [(256, 0.9), (2048, 0.3), (2048, 0.2), (8000, 0.3)]
    matches = [
        [(True, home_xg), (False, 0.1)] * count + [(True, 0)] * extra
        for count, home_xg in cases
        for extra in (0, 1)
    ]
    match_rows = [
        {"match_id": match_id, "home_team_id": 1, "away_team_id": 0}
        for match_id in range(len(matches))
    ]
    shot_rows = [
        {"match_id": match_id, "team_id": int(is_home), "xg_value": Decimal(str(xg))}
        for match_id, shots in enumerate(matches)
        for is_home, xg in shots
    ]
    tables = {
        "league_matches": table(spark, "league_matches", *match_rows),
        "shots": table(spark, "shots", *shot_rows),
    }
    actual = sorted(outcomes.match_outcome_probabilities(spark, tables).collect())
    for row, shots in zip(actual, matches, strict=True):
        assert 0 < row.p_away < 1e-19 and row[1:] == pytest.approx(
            reference_outcome_probabilities(shots), rel=1e-10, abs=0
        )


def test_title_odds_approximate_exact_enumeration_regardless_of_partitioning(
    spark, limit_groups
):
    valid = [
        (1, 2, "0.5 0.3 0.2"),
        (2, 3, "0.2 0.2 0.1"),
        (3, 1, "0 1 0"),
        (4, 1, "0.4 0 0.6"),
        (3, 4, "1 1 1"),
    ]
    invalid = [(1, 1, "1 0 0"), (1, 5, "0 0 0"), (1, 5, "-0.1 1 1"), (1, 5, "0.5 0.5")]
    columns = (
        "match_id",
        "season_id",
        "home_team_id",
        "away_team_id",
        "forecast_w",
        "forecast_d",
        "forecast_l",
    )
    rows = [
        (-n, 9, home, away, *map(Decimal, odds.split()))
        for n, (home, away, odds) in enumerate(valid + invalid)
    ]
    tables = {
        "league_matches": table(
            spark, "league_matches", *(dict(zip(columns, row)) for row in rows)
        )
    }
    exact = defaultdict(lambda: np.zeros(4))
    for results in product(range(3), repeat=len(valid)):
        points, probability = Counter(), 1
        for (home, away, odds), result in zip(valid, results):
            points.update({home: (3, 1, 0)[result], away: (0, 1, 3)[result]})
            probability *= float(odds.split()[result]) / sum(map(float, odds.split()))
        for team, team_points in points.items():
            ranks = [
                rank
                for rank, total in enumerate(sorted(points.values(), reverse=True), 1)
                if total == team_points
            ]
            exact[team] += probability * np.mean(
                [(team_points, rank == 1, rank == 4, rank) for rank in ranks], axis=0
            )

    actual = values(season_title_odds(spark, tables).orderBy("team_id"))
    assert [row[:3] for row in actual] == [(9, 1, 3), (9, 2, 2), (9, 3, 3), (9, 4, 2)]
    for _, team, _, expected_points, *odds in actual:
        assert expected_points == pytest.approx(
            exact[team][0]
        ) and odds == pytest.approx(exact[team][1:], abs=0.04)
    assert np.sum([row[4:] for row in actual], axis=0) == pytest.approx([1, 1, 10])
    limit_groups(1)
    assert_same_rows(values(season_title_odds(spark, tables)), actual)


@pytest.mark.parametrize(("limit", "iterations"), [(10_000, 20), (40, 3)])
def test_strength_ratings(spark, unruly_data, limit_groups, limit, iterations):
    limit_groups(limit)
    matches_sql = """SELECT season_id, home_team_id, away_team_id, home_xg::DOUBLE, away_xg::DOUBLE FROM league_matches
        WHERE home_team_id <> away_team_id AND home_xg >= 0 AND away_xg >= 0"""
    expected = []
    for (season,), matches in group_query_rows(unruly_data, matches_sql):
        mean_xg, games_by_team = np.mean([match[2:] for match in matches]), defaultdict(
            list
        )
        for home, away, home_xg, away_xg in matches:
            games_by_team[home].append((away, home_xg, away_xg))
            games_by_team[away].append((home, away_xg, home_xg))
        attack, defence = {}, dict.fromkeys(games_by_team, 1.0)
        for _ in range(iterations):
            for rating, opposing, xg_index in (
                (attack, defence, 1),
                (defence, attack, 2),
            ):
                for team, games in games_by_team.items():
                    rating[team] = (1 + sum(g[xg_index] for g in games)) / (
                        1 + mean_xg * sum(opposing[g[0]] for g in games)
                    )
        expected += [
            (season, team, len(games), attack[team], defence[team])
            for team, games in games_by_team.items()
        ]
    assert_same_rows(
        values(ratings.team_strength_ratings(spark, unruly_data, iterations)), expected
    )


@pytest.mark.parametrize("limit", [10_000, 25])
def test_elo_ratings(spark, unruly_data, limit_groups, limit):
    limit_groups(limit)
    matches_sql = """SELECT league, home_team_id, away_team_id, (1 + sign(home_goals - away_goals)) / 2 AS score
        FROM league_matches JOIN seasons USING (season_id)
        WHERE home_team_id <> away_team_id AND score IS NOT NULL AND match_date IS NOT NULL
        ORDER BY match_date, match_id"""
    expected = []
    for (league,), matches in group_query_rows(unruly_data, matches_sql):
        history = defaultdict(lambda: [1500.0])
        for home, away, score in matches:
            delta = 20 * (
                score - 1 / (1 + 10 ** ((history[away][-1] - history[home][-1]) / 400))
            )
            history[home].append(history[home][-1] + delta)
            history[away].append(history[away][-1] - delta)
        expected += [
            (league, team, len(elos) - 1, elos[-1], max(elos))
            for team, elos in history.items()
        ]
    assert_same_rows(values(ratings.team_elo_ratings(spark, unruly_data)), expected)


@pytest.mark.parametrize(("limit", "iterations"), [(10_000, 20), (60, 3)])
def test_assist_network_rank(spark, unruly_data, limit_groups, limit, iterations):
    limit_groups(limit)
    assists_sql = f"""SELECT team_id, season_name, full_name, player_assisted
        FROM {SEASON_SHOTS} JOIN players USING (player_id)
        WHERE player_assisted NOT IN ('', full_name)"""
    expected = []
    for key, edges in group_query_rows(unruly_data, assists_sql, keys=2):
        names, weights = sorted({name for edge in edges for name in edge}), Counter(
            edges
        )
        transition_matrix = np.array(
            [[weights[shooter, passer] for passer in names] for shooter in names],
            dtype=float,
        )
        transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        scores = np.full(len(names), 1 / len(names))
        for _ in range(iterations):
            scores = 0.15 / len(names) + 0.85 * scores @ transition_matrix
        expected += [(*key, name, score) for name, score in zip(names, scores.tolist())]
    assert_same_rows(
        values(network.assist_network_rank(spark, unruly_data, iterations)), expected
    )


def test_finishing_skill(spark, any_data):
    assert_matches_sql(
        finishing.estimate_finishing_skill(spark, any_data),
        any_data,
        finishing_sql.FINISHING_SKILL_SQL,
    )


def test_recalibration_matches_isotonic_regression_max_min_formula(spark, unruly_data):
    counts_sql = "SELECT body_part, xg_value, count(*), count(*) FILTER (is_goal) FROM shots GROUP BY ALL ORDER BY xg_value"
    expected = []
    for key, rows in group_query_rows(unruly_data, counts_sql):
        cum_shots, cum_goals = (
            np.cumsum([0, *(row[column] for row in rows)]) for column in (1, 2)
        )
        for i, row in enumerate(rows):
            means = (cum_goals[i + 1 :] - cum_goals[: i + 1, None]) / (
                cum_shots[i + 1 :] - cum_shots[: i + 1, None]
            )
            expected.append((*key, *row, float(means.min(axis=1).max())))
    assert_same_rows(values(shot_xg.recalibrate_xg(spark, unruly_data)), expected)


def get_standardized_profiles(folder):
    rows = open_duckdb(folder).sql(
        """SELECT player_id, avg(xg_value), avg(x_coord), avg(abs(y_coord - 0.5)),
            count(*) FILTER (body_part = 'Head') / count(*)
        FROM shots WHERE x_coord + y_coord IS NOT NULL GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1"""
    )
    rows = np.array(rows.fetchall(), dtype=float)
    return rows[:, 0].astype(int).tolist(), (
        rows[:, 1:] - rows[:, 1:].mean(axis=0)
    ) / rows[:, 1:].std(axis=0)


def test_similar_players_are_exact_nearest_neighbours(spark, any_data):
    ids, profiles = get_standardized_profiles(any_data)
    expected = []
    for player, profile in zip(ids, profiles):
        neighbours = sorted(
            zip(np.linalg.norm(profiles - profile, axis=1).tolist(), ids)
        )[1:6]
        expected += [
            (player, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours, start=1)
        ]
    assert_same_rows(values(styles.similar_players(spark, any_data)), expected)


def test_style_clusters_are_compact_and_centroids_are_written(spark, data, tmp_path):
    ids, profiles = get_standardized_profiles(data)
    assignments = dict(
        values(
            styles.cluster_shooting_styles(spark, data, output=str(tmp_path)),
            "player_id",
            "style",
        )
    )
    labels = np.array([assignments[player] for player in ids])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    quintiles = np.array_split(profiles[profiles[:, 0].argsort()], 5)
    assert ((profiles - centroids[labels]) ** 2).sum() < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quintiles
    )
    expected = [
        (label, int((labels == label).sum()), *centroid)
        for label, centroid in enumerate(centroids.tolist())
    ]
    assert_same_rows(
        values(spark.read.parquet(get_current_output(spark, tmp_path))), expected
    )


def test_identical_profiles_have_zero_distance_and_share_one_cluster(spark):
    shot = {
        "xg_value": Decimal("0.1"),
        "x_coord": Decimal("0.9"),
        "y_coord": Decimal("0.3"),
    }
    tables = {
        "shots": table(
            spark,
            "shots",
            *({"player_id": p, **shot} for p in (1, 2, 3) for _ in range(20 + 7 * p)),
        )
    }
    assert values(styles.similar_players(spark, tables), "distance") == [0] * 6
    assert values(styles.cluster_shooting_styles(spark, tables), "style") == [0] * 3


def open_tables_with_overrides(spark, folder, name, condition, **columns):
    """Open the tables, overriding `columns` in the rows of table `name` that match `condition`."""
    tables = open_tables(spark, folder)
    overrides = {
        column: F.expr(f"IF({condition}, {value}, {column})")
        for column, value in columns.items()
    }
    updated_df = tables.with_season(name).withColumns(overrides).drop("season_name")
    return {
        other: tables[other] for other in ("seasons", "league_matches", "shots")
    } | {name: updated_df}


def test_shot_model_beats_baseline_without_outcome_or_provider_xg_leakage(
    spark, data, tmp_path
):
    ids, goals, model_xg = map(
        np.array,
        zip(*sorted(values(shot_xg.learn_shot_xg(spark, data, str(tmp_path))))),
    )
    ((goal_rate, holdout_count),) = (
        open_duckdb(data)
        .sql(
            f"""SELECT avg(is_goal::INT) FILTER (season_name < '2025/26'), count(*) FILTER (season_name = '2025/26')
        FROM {SEASON_SHOTS}"""
        )
        .fetchall()
    )
    loss, baseline = (
        -np.log(np.where(goals, p, 1 - p)).mean() for p in (model_xg, goal_rate)
    )
    assert (
        len(ids) == holdout_count
        and loss < 0.9 * baseline
        and abs(model_xg.mean() - goals.mean()) < 0.02
    )
    assert read_evaluation(spark, tmp_path)["model_log_loss"] == pytest.approx(loss)

    masks = {
        "xg_value": "0",
        "result": "NULL",
        "is_goal": "is_goal AND season_name < '2025/26'",
    }
    masked_scores_df = shot_xg.learn_shot_xg(
        spark, open_tables_with_overrides(spark, data, "shots", "true", **masks)
    )
    assert values(masked_scores_df.orderBy("shot_id"), "model_xg") == pytest.approx(
        model_xg, abs=1e-6
    )


@pytest.mark.parametrize("unseen", ["2024/25", "2025/26"])
def test_result_model_beats_class_frequency_baseline(
    spark, large_data, tmp_path, unseen
):
    tables = {
        name: open_tables(spark, large_data)[name]
        for name in ("seasons", "league_matches", "shots")
    }
    tables["seasons"] = tables["seasons"].filter(F.col("season_name") <= unseen)
    forecasts = match_results.predict_match_results(
        spark, tables, str(tmp_path)
    ).collect()
    loss = np.mean(
        [-math.log(row[f"p_{row.outcome}"]) for row in forecasts if row.outcome]
    )
    metrics = read_evaluation(spark, tmp_path)
    assert (
        loss == pytest.approx(metrics["model_log_loss"])
        and loss < 0.99 * metrics["baseline_log_loss"]
    )
    assert metrics["season_name"] == unseen


def test_forecasts_use_only_data_before_match_day(spark, data):
    cutoff = "DATE '2025-11-01'"
    matches_df = open_tables(spark, data)["league_matches"].filter(
        f"to_date(match_date) <= {cutoff}"
    )
    modified = open_tables_with_overrides(
        spark,
        data,
        "league_matches",
        f"to_date(match_date) >= {cutoff}",
        home_goals="9",
        home_xg="9",
    )
    expected, actual = (
        values(
            match_results.predict_match_results(spark, source)
            .join(matches_df, "match_id", "semi")
            .drop("outcome")
        )
        for source in (data, modified)
    )
    assert expected and np.array(sorted(expected)) == pytest.approx(
        np.array(sorted(actual)), abs=1e-6
    )


def test_predicted_probabilities_are_strictly_between_zero_and_one_on_dirty_data(
    spark, unruly_data
):
    model_xg = values(shot_xg.learn_shot_xg(spark, unruly_data), "model_xg")
    forecasts = values(
        match_results.predict_match_results(spark, unruly_data),
        "p_home",
        "p_draw",
        "p_away",
    )
    assert model_xg and all(0 < xg < 1 for xg in model_xg)
    assert forecasts and all(
        min(row) > 0 and sum(row) == pytest.approx(1) for row in forecasts
    )


@pytest.mark.parametrize(
    "job",
    [
        shot_xg.learn_shot_xg,
        shot_xg.recalibrate_xg,
        match_results.predict_match_results,
        styles.cluster_shooting_styles,
        styles.similar_players,
        finishing.estimate_finishing_skill,
        outcomes.match_outcome_probabilities,
        ratings.team_elo_ratings,
        ratings.team_strength_ratings,
        network.assist_network_rank,
        season_title_odds,
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, job):
    assert job(spark, no_data).collect() == []
