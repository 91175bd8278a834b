"""Tests for the more complex analyses and data quality checks, using small inputs and hand-calculated results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from goalmouth.analysis import careers, form, matches, players, situations, teams
from goalmouth.ingest import checks, profile
from goalmouth.models import finishing
from tests.support import LeagueBuilder, assert_same_rows, table, values

SEASON = "2023/24"


@pytest.fixture
def league(spark):
    return LeagueBuilder(spark)


def august_date(day):
    return date(2023, 8, day)


def test_league_table_ranks_by_points_then_goal_difference(league):
    league.match((3, 0)).figures(xpts=Decimal("2.5")).figures(
        xpts=Decimal("0.1")
    ).match((1, 2)).match((1, 1))
    league.match((None, 1)).match((0, 0), season=2)
    ranked_rows = [
        (1, 1, 1, 3, 1, 1, 1, 5, 3, 4, 2.5, 0.5),
        (1, 2, 2, 3, 1, 1, 1, 3, 5, 4, None, None),
    ]
    tied_rows = [(2, team, 1, 1, 0, 1, 0, 0, 0, 1, None, None) for team in (1, 2)]
    assert_same_rows(league.run(teams.league_table), ranked_rows + tied_rows)


def test_ppda_is_ratio_of_sums_over_non_null_pairs(league):
    league.match().figures(
        h_a="h",
        ppda_att=200,
        ppda_def=20,
        deep=4,
        npxg_for=Decimal(2),
        npxg_against=Decimal("0.5"),
    )
    league.figures(h_a="h", ppda_att=1, ppda_def=1)
    league.match().figures(
        h_a="a",
        ppda_att=100,
        ppda_def=30,
        deep=7,
        ppda_allowed_att=9,
        ppda_allowed_def=0,
    )
    league.match().figures(h_a="H", ppda_att=900, npxg_for=Decimal(9))
    expected = [("home", 1, 10.0, None, 4.0, 1.5), ("away", 1, 10 / 3, None, 7.0, None)]
    expected.append(("all", 3, 6.0, None, 5.5, 1.5))
    assert_same_rows(
        league.run(teams.team_pressing_by_venue),
        [(1, SEASON, *row) for row in expected],
    )


def test_goal_changes_game_state_from_next_minute(league):
    league.match().shoot("0.1", goals=1, minute=5).shoot("0.2", minute=5, team=2).shoot(
        "0.3", minute=6
    )
    league.shoot("0.4", goals=1, minute=7, team=2).shoot("0.5", minute=8).shoot(
        "0.6", goals=1
    )
    expected = [
        (1, "level", 2, 1, 0.6),
        (1, "leading", 1, 0, 0.3),
        (2, "level", 1, 0, 0.2),
        (2, "trailing", 1, 1, 0.4),
    ]
    assert_same_rows(
        league.run(teams.game_state_xg, "team_id", "state", "shots", "goals", "xg"),
        expected,
    )


def test_pitch_boundary_maps_to_last_zone(league):
    league.match()
    for x, y in [("1", "1"), ("0.9", "0.8"), ("0.8999", "0.2"), ("1.0001", "0.5")]:
        league.shoot("0.1", x_coord=Decimal(x), y_coord=Decimal(y))
    expected = [(9, 4, 2, 0.2, 0.5), (8, 1, 1, 0.1, 0.25), (None, None, 1, 0.1, 0.25)]
    assert_same_rows(
        league.run(
            teams.shot_zone_map, "cell_x", "cell_y", "shots", "xg", "shot_share"
        ),
        expected,
    )


def test_partnerships_keep_ties_for_third_place(league):
    league.match()
    for passer, xg in [
        ("A", "0.3"),
        ("A", "0.3"),
        ("B", "0.5"),
        ("C", "0.2"),
        ("a", "0.2"),
        ("D", "0.1"),
        ("", "0.9"),
    ]:
        league.shoot(xg, player_assisted=passer)
    expected = [("A", 2, 0.6, 1), ("B", 1, 0.5, 2), ("C", 1, 0.2, 3), ("a", 1, 0.2, 3)]
    assert_same_rows(
        league.run(
            players.assist_partnerships, "player_assisted", "shots", "xg", "rank"
        ),
        expected,
    )


def test_finishing_persistence_correlates_consecutive_seasons(league):
    # Goals above xG go from (0, 1, 2) to (0, 2, 1), and xG from (1, 2, 3) to (3, 2, 1).
    for season, stats in [
        (1, [(1, 1), (2, 3), (3, 5)]),
        (2, [(3, 3), (2, 4), (1, 2)]),
        (3, [(1, 1), (2, 2)]),
    ]:
        league.match(season=season)
        for player, (xg, goals) in enumerate(stats, start=1):
            league.shoot(xg, goals, shots=20, player=player)
    expected = [
        (SEASON, None, "2024/25", 3, 0.5, -1.0),
        ("2024/25", None, "2025/26", 2, None, None),
    ]
    assert_same_rows(league.run(players.finishing_persistence), expected)


def test_returning_to_club_starts_new_spell(league):
    for team in (1, 1, 2, 1):
        league.match().shoot("0.5", goals=1, shots=2, team=team)
    league.match(match_date=None).shoot("0.5", team=2)
    assert sorted(league.run(careers.player_club_spells)) == [
        (1, 1, 1, None, august_date(2), august_date(3), 2, 4, 2, 1.0),
        (1, 2, 2, 1, august_date(4), august_date(4), 1, 2, 1, 0.5),
        (1, 3, 1, 2, august_date(5), august_date(5), 1, 2, 1, 0.5),
    ]


def test_longest_goal_drought_breaks_ties_by_earliest_start(league):
    league.match().shoot("0.1").shoot("0.9", goals=1, minute=90).shoot(
        "0.7", player=2
    ).shoot("1", goals=1, player=3)
    league.match().shoot("0.2", minute=1).shoot("0.9", goals=1, minute=2).shoot(
        "0.4", shots=2, minute=3
    )
    expected = [
        (1, 2, 0.3, 0, 4, august_date(2), august_date(3), False),
        (2, 1, 0.7, 2, 2, august_date(2), august_date(2), True),
    ]
    assert sorted(league.run(careers.player_goal_droughts)) == expected


def test_forecasts_are_scored_without_normalization(league):
    league.match(
        (1, 0),
        forecast_w=Decimal("0.5"),
        forecast_d=Decimal("0.5"),
        forecast_l=Decimal(0),
    )
    league.match(
        (0, 1),
        forecast_w=Decimal("0.6"),
        forecast_d=Decimal("0.2"),
        forecast_l=Decimal(0),
    ).match((0, 0))
    brier = (0.5 + 1.4) / 2
    log_loss = (math.log(2) + math.log(10_000)) / 2
    assert_same_rows(
        league.run(matches.forecast_accuracy), [("L", SEASON, 2, brier, log_loss, 0.5)]
    )


def test_gameweek_is_max_of_home_and_away_match_numbers(league):
    league.match(match_date=datetime(2024, 1, 1)).match(away_team_id=3).match(
        match_date=None
    ).match(season=2)
    expected = [
        (1, 1, 2, 1, 2),
        (2, 1, 1, 1, 1),
        (3, 1, None, None, None),
        (4, 2, 1, 1, 1),
    ]
    assert sorted(league.run(matches.derive_gameweeks)) == expected


def test_form_peaks_volatility_and_collapse(league):
    # The full rolling windows sum to 5, 7.005, 6.005, 5.005, 5.005 and 9.005.
    for xg in ["1", "1", "1", "1", "1", "3.0045", "0", "0", "1", "5"]:
        league.match().shoot(xg, goals=1)
    peaks = league.run(
        form.form_peaks, "match_id", "rolling_5_xg", "rolling_5_goals", k=4
    )
    assert peaks == [(10, 9.01, 5), (6, 7.01, 5), (7, 6.01, 5), (8, 5.01, 5)]
    assert league.run(form.form_volatility) == [("T1", SEASON, 9.01, 5.0, 4.01)]
    assert league.run(form.form_collapse) == [(1, SEASON, 8, 7.005, 5.005, 2.0)]


def test_recent_form_covers_previous_60_days_excluding_match_day(league):
    for month_day, score in [
        ((1, 1), (1, 0)),
        ((1, 2), (0, 0)),
        ((3, 3), (5, 0)),
        ((3, 3), (None, None)),
    ]:
        league.match(
            score,
            match_date=datetime(2023, *month_day),
            home_xg=Decimal("1.5"),
            away_xg=Decimal("0.5"),
        )
    actual = sorted(row for row in league.run(form.form_last_60_days) if row[1] == 1)
    assert actual == [
        (1, 1, 0, 0, 0, 0, None),
        (2, 1, 1, 3, 1.5, 0.5, 1),
        *((n, 1, 1, 1, 1.5, 0.5, 60) for n in (3, 4)),
    ]


def test_calibration_bins_include_lower_bound(league):
    league.match().shoot("0.05", goals=1).shoot("0.09").shoot("0.04").shoot(
        "1", goals=1
    )
    expected = [
        (0, 1, 0, 0.04, 0.0, 0.0016),
        (1, 2, 1, 0.07, 0.5, (0.9025 + 0.0081) / 2),
        (19, 1, 1, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(
        league.run(situations.xg_calibration), [(None, *row) for row in expected]
    )


def test_finishing_skill_shrinkage_uses_between_player_variance(league):
    # Players 1 and 2 each have total xG 1, binomial variance 0.5 and a one-goal residual,
    # so the between-player variance is 0.5 and each weight is 0.5.
    league.match().shoot("0.5", goals=1).shoot("0.5", goals=1).shoot(
        "0.5", player=2
    ).shoot("0.5", player=2)
    league.shoot("1", goals=1, player=3)
    expected = [(1, 2, 2, 1.0, 0.5, 1.5), (2, 2, 0, 1.0, 0.5, 0.5)]
    assert_same_rows(league.run(finishing.estimate_finishing_skill), expected)


def test_reconciliation_reports_only_mismatched_sides(league):
    league.match((1, 1)).shoot("0.1", goals=1).figures(scored=1).shoot(
        "0.1", team=2
    ).figures(team_id=2, scored=1)
    league.match((0, 0)).shoot("0.1").figures(scored=0).figures(scored=5).match(
        (None, None)
    )
    expected = [
        (1, "a", 2, 1, 1, 0, 1, 1),
        (2, "h", 1, 0, 1, 0, 2, 0),
        (2, "a", 2, 0, 0, 0, 0, None),
    ]
    assert_same_rows(league.run(checks.reconcile_match_totals), expected)


def test_shot_validation_reports_each_violated_rule(league):
    valid_shot = {
        "match_id": 1,
        "player_id": 1,
        "xg": 1.0,
        "x": math.nan,
        "date": "2024-02-29 15:00:00",
        "result": "é" * 20,
    }
    violations = {
        "repeated_id": {"id": 0},
        "missing_xg": {"xg": math.nan},
        "out_of_range": {"y": -0.1},
        "missing_player": {"player_id": None},
        "unknown_player": {"player_id": 99},
        "unknown_match": {"match_id": 99},
        "bad_date": {"date": "2023-02-29 15:00:00"},
        "too_long": {"shottype": " " * 21},
    }
    overrides = [{"player_id": 50, "match_id": 50}, *violations.values()]
    league.match().raw = {"raw_players": [{"id": 50}], "raw_matches": [{"id": 50}]}
    league.raw["raw_shots"] = [
        valid_shot | {"row_no": n, "id": n} | override
        for n, override in enumerate(overrides)
    ]
    assert sorted(
        league.run(checks.validate_delivered_shots, "row_no", "rule")
    ) == list(enumerate(violations, start=1))


def test_corrections_compare_only_latest_delivered_row_with_stored_shot(league):
    league.match().shoot("0.25").shoot("0.25", minute=3)
    delivered_rows = [
        (0, 0.9, "Goal"),
        (0, 0.25004, "None"),
        (1, 0.25, None),
        (2, 0.9, "Goal"),
    ]
    columns = ("row_no", "id", "xg", "result")
    league.raw = {
        "raw_shots": [
            dict(zip(columns, (row_no, *row)))
            for row_no, row in enumerate(delivered_rows)
        ]
    }
    assert league.run(checks.delivery_corrections) == [
        (1, 1, 0.25, 0.25, None, None, 3, None)
    ]


def test_profile_maps_raw_values_to_cleaned_values(spark):
    raw_tables = {
        "raw_shots": table(
            spark,
            "raw_shots",
            *({"result": x} for x in ("Goal", "goal", "NA", None, "OwnGoal")),
        ),
        "raw_players": table(
            spark,
            "raw_players",
            *({"position": x} for x in ("\xa0d m", "D", "D", "nan", "S")),
        ),
    }
    shots = [
        ("Goal", "true", 1, 1),
        ("goal", "false", 1, 3),
        (None, "false", 2, 3),
        ("OwnGoal", "dropped", 1, 1),
    ]
    positions = [
        ("\xa0d m", "DF", 1, 3),
        ("D", "DF", 2, 3),
        (None, "Unknown", 1, 2),
        ("S", "Unknown", 1, 2),
    ]
    expected = [("shots", *row) for row in shots] + [
        ("players", *row) for row in positions
    ]
    assert_same_rows(
        values(profile.reconcile_cleaned_values(spark, raw_tables)), expected
    )
    counts_df = profile.profile_value_counts(
        spark, raw_tables, {"shots_clean": ["is_goal"]}
    )
    assert values(counts_df, "value", "row_count") == [("false", 3), ("true", 1)]
