"""Test the analyses on small datasets with hand-calculated expected results."""

from decimal import Decimal

import pytest

from goalmouth.analysis import form, matches, players, reports, situations, teams
from tests.support import LeagueBuilder, open_duckdb, values


@pytest.fixture
def league(spark):
    return LeagueBuilder(spark)


def test_xg_delta_uses_unrounded_sum(league):
    league.match().shoot("0.125", goals=1)
    assert league.run(
        teams.team_season_xg, "total_xg", "xg_delta", "conversion_ratio"
    ) == [(0.13, 0.88, 8.0)]


def test_team_with_zero_xg_ranks_first_in_conversion(league):
    league.match().shoot("0.1", goals=1).shoot("0", team=2)
    assert league.run(teams.team_best_conversion) == [("2023/24", "T2", None)]


def test_player_ranking_ties_on_rounded_delta_and_requires_min_shots(league):
    league.match()
    for player, xg in enumerate(["0.996", "0.999", "1.5"], start=1):
        league.shoot(xg, goals=2, shots=20, player=player)
    league.shoot("0", goals=9, shots=19, player=4)
    assert sorted(league.run(players.player_finishing, "player_id", "season_rank")) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    assert league.run(players.player_top_finishers, "player_id", k=1) == [1, 2]
    assert league.run(
        players.player_top_finishers, "player_id", k=5000, min_shots=19
    ) == [4, 1, 2, 3]


def test_finishing_groups_by_club_and_consistency_aggregates_across_clubs(league):
    league.match(season=1).shoot("1", goals=2, shots=12).shoot(
        "0", goals=2, shots=12, team=2
    )
    league.match(season=2).shoot("1", shots=20).match(season=3).shoot("0.001", shots=20)
    assert sorted(league.run(players.player_finishing, "season_name")) == [
        "2024/25",
        "2025/26",
    ]
    breakdown = "2023/24: 3.00 | 2024/25: -1.00 | 2025/26: 0.00"
    assert league.run(players.player_consistency) == [
        (1, "P1", 3, 2.0, 0.67, breakdown)
    ]


def test_penalty_takers_are_grouped_by_name(league):
    league.names = {1: "Namesake", 2: "Namesake"}
    league.match().shoot("1.5", goals=1, shots=2).shoot(
        "1.5", goals=2, shots=2, player=2
    )
    assert league.run(players.penalty_takers) == [("Namesake", 4, 3, 3.0, 75.0, 0.0)]


def test_match_verdicts_and_boundary_cases(league):
    cases = [
        ((1, 0), "0.5", "1.5", "home_lucky_win"),
        ((1, 0), "1.5", "0.5", "deserved_home_win"),
        ((0, 1), "1.5", "0.5", "away_lucky_win"),
        ((0, 1), "0.5", "1.5", "deserved_away_win"),
        ((1, 1), "1.5", "0.5", "draw_matched_xg"),
        ((1, 1), "0.5", "1.505", "misleading_draw"),
        ((1, 0), "1.001", "1.004", "draw_matched_xg"),
        ((None, 0), "3", "0.5", "draw_matched_xg"),
    ]
    for score, home_xg, away_xg, _ in cases:
        league.match(score).shoot(home_xg).shoot(away_xg, team=2)
    verdicts = sorted(league.run(matches.match_shadow, "match_id", "verdict"))
    assert [verdict for _, verdict in verdicts] == [verdict for *_, verdict in cases]
    assert (
        league.run(matches.match_shadow, "verdict", draw_gap=0.5).count(
            "misleading_draw"
        )
        == 2
    )


def test_provider_xg_is_compared_at_four_decimal_places(league):
    league.match((1, 0), home_xg=Decimal("1.001"), away_xg=Decimal("1.004")).shoot("1")
    assert league.run(
        matches.match_earliest_verdicts, "home_xg", "away_xg", "verdict"
    ) == [(1, 1, "home_lucky_win")]


def test_verdicts_handle_teams_and_matches_without_shots(league):
    league.match((2, 0)).shoot("1").match((1, 0))
    assert league.run(matches.match_shadow, "away_xg", "xg_winner", "verdict") == [
        (None, "draw", "draw_matched_xg")
    ]
    assert league.run(matches.match_verdict_distribution, "pct") == [50.0]
    assert league.run(matches.match_verdict_distribution, "pct", total=16) == [6.3]


def test_situations_require_min_shots(league):
    league.match(season=1).shoot("3", goals=3, shots=30).match(season=2).shoot(
        "3", goals=3, shots=29
    )
    assert league.run(situations.shot_situations, "season_name", "verdict") == [
        ("2023/24", "on_expected")
    ]


def test_rolling_window_spans_seasons_and_match_number_resets(league):
    for xg, season in enumerate([1, 1, 1, 1, 2, 2], start=1):
        league.match(season=season).shoot(xg).match(season=season)
    timeline = league.run(
        reports.form_team_timeline,
        "rolling_5_xg",
        "match_num",
        "prev_match_xg",
        team="T1",
    )
    assert timeline == [
        (1, 1, None),
        (3, 2, 1),
        (6, 3, 2),
        (10, 4, 3),
        (15, 1, 4),
        (20, 2, 5),
    ]
    assert sorted(league.run(form.rolling_form, "rolling_2_xg", frame=2)) == [
        1,
        3,
        5,
        7,
        9,
        11,
    ]


@pytest.mark.parametrize(
    "report",
    [
        reports.report_team_summary,
        reports.report_player_ranking,
        reports.report_lucky_matches,
        reports.report_rolling_form,
        reports.report_situations,
    ],
)
def test_report_argument_is_safe_from_sql_injection(spark, small_data, report):
    # Synthetic SQL injection payload.
    assert report(spark, small_data, "x' OR '1' = '1").isEmpty()


def test_approx_distinct_shooters_uses_stored_sketches_and_is_within_tolerance(
    spark, any_data, tmp_path
):
    exact_counts = open_duckdb(any_data).sql(
        """SELECT situation, season_name, count(*), count(DISTINCT player_id)
        FROM shots JOIN league_matches USING (match_id) JOIN seasons USING (season_id)
        GROUP BY situation, ROLLUP (season_name)"""
    )
    result_df = situations.approx_distinct_shooters(spark, any_data, str(tmp_path))
    assert all(str(tmp_path) in path for path in result_df.inputFiles())
    estimates = {row[:2]: row[2:] for row in values(result_df)}
    for situation, season, shots, shooters in exact_counts.fetchall():
        shot_count, estimate = estimates.pop((situation, season))
        assert shot_count == shots and estimate == pytest.approx(
            shooters, rel=0.05, abs=2
        )
    assert not estimates
