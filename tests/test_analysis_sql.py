"""Test each analysis against its reference SQL query."""

import re

import pytest

from goalmouth.analysis import (
    careers,
    careers_sql,
    form,
    form_sql,
    matches,
    matches_sql,
    players,
    players_sql,
    reports,
    reports_sql,
    situations,
    situations_sql,
    teams,
    teams_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    get_physical_plan,
    override_settings,
)

SORTED_ANALYSES = {
    teams.team_season_xg: teams_sql.TEAM_SEASON_XG,
    teams.team_overperformers: teams_sql.TEAM_OVERPERFORMERS,
    teams.team_underperformers: teams_sql.TEAM_UNDERPERFORMERS,
    teams.team_best_conversion: teams_sql.TEAM_BEST_CONVERSION,
    players.player_top_finishers: players_sql.PLAYER_TOP_FINISHERS,
    players.player_worst_finishers: players_sql.PLAYER_WORST_FINISHERS,
    players.player_consistency: players_sql.PLAYER_CONSISTENCY,
    players.penalty_takers: players_sql.PENALTY_TAKERS,
    matches.match_earliest_verdicts: matches_sql.MATCH_EARLIEST_VERDICTS,
    matches.match_lucky_wins: matches_sql.MATCH_LUCKY_WINS,
    matches.match_unlucky_losses: matches_sql.MATCH_UNLUCKY_LOSSES,
    matches.match_verdict_distribution: matches_sql.MATCH_VERDICT_DISTRIBUTION,
    situations.situation_body_part: situations_sql.SITUATION_BODY_PART,
    situations.situation_danger: situations_sql.SITUATION_DANGER,
    situations.situation_season_trend: situations_sql.SITUATION_SEASON_TREND,
    form.form_peaks: form_sql.FORM_PEAKS,
    form.form_volatility: form_sql.FORM_VOLATILITY,
    reports.form_team_timeline: reports_sql.FORM_TEAM_TIMELINE,
    reports.report_team_summary: reports_sql.REPORT_TEAM_SUMMARY,
    reports.report_player_ranking: reports_sql.REPORT_PLAYER_RANKING,
    reports.report_lucky_matches: reports_sql.REPORT_LUCKY_MATCHES,
    reports.report_rolling_form: reports_sql.REPORT_ROLLING_FORM,
    reports.report_situations: reports_sql.REPORT_SITUATIONS,
    reports.report_season_form: reports_sql.REPORT_SEASON_FORM,
    reports.report_season_podium: reports_sql.REPORT_SEASON_PODIUM,
    reports.report_verdict_counts: reports_sql.REPORT_VERDICT_COUNTS,
    reports.report_situation_quality: reports_sql.REPORT_SITUATION_QUALITY,
}

ANALYSES = {
    **SORTED_ANALYSES,
    teams.league_table: teams_sql.LEAGUE_TABLE,
    teams.team_pressing_by_venue: teams_sql.TEAM_PRESSING_BY_VENUE,
    teams.game_state_xg: teams_sql.GAME_STATE_XG,
    teams.shot_zone_map: teams_sql.SHOT_ZONE_MAP,
    players.player_finishing: players_sql.PLAYER_FINISHING,
    players.assist_partnerships: players_sql.ASSIST_PARTNERSHIPS,
    players.finishing_persistence: players_sql.FINISHING_PERSISTENCE,
    careers.player_club_spells: careers_sql.PLAYER_CLUB_SPELLS,
    careers.player_goal_droughts: careers_sql.PLAYER_GOAL_DROUGHTS,
    careers.club_transfer_groups: careers_sql.CLUB_TRANSFER_GROUPS,
    matches.match_shadow: matches_sql.MATCH_SHADOW,
    matches.forecast_accuracy: matches_sql.FORECAST_ACCURACY,
    matches.derive_gameweeks: matches_sql.DERIVE_GAMEWEEKS,
    situations.shot_situations: situations_sql.SHOT_SITUATIONS,
    situations.xg_calibration: situations_sql.XG_CALIBRATION,
    situations.approx_xg_quantiles: situations_sql.XG_QUANTILES,
    form.rolling_form: form_sql.ROLLING_FORM,
    form.form_collapse: form_sql.FORM_COLLAPSE,
    form.form_last_60_days: form_sql.FORM_LAST_60_DAYS,
}


@pytest.mark.parametrize("job", ANALYSES)
def test_analysis_matches_reference_sql(spark, any_data, job):
    result_df = job(spark, any_data)
    assert_scalable_plan(result_df)
    assert_matches_sql(
        result_df, any_data, ANALYSES[job], ordered=job in SORTED_ANALYSES
    )


@pytest.mark.parametrize(
    ("job", "limit"),
    [
        (form.rolling_form, 40),
        (form.form_collapse, 40),
        (reports.form_team_timeline, 1),
        (matches.derive_gameweeks, 6),
        (careers.player_club_spells, 130),
        (careers.player_goal_droughts, 400),
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, unruly_data, limit_groups, job, limit
):
    limit_groups(limit)
    result_df = job(spark, unruly_data)
    assert "_block" in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, unruly_data, ANALYSES[job], ordered=job in SORTED_ANALYSES
    )


def test_game_state_xg_handles_skewed_match(spark, unruly_data, limit_groups):
    limit_groups(100)
    assert_matches_sql(
        teams.game_state_xg(spark, unruly_data), unruly_data, teams_sql.GAME_STATE_XG
    )


@pytest.mark.parametrize(
    "job",
    [
        teams.team_season_xg,
        teams.shot_zone_map,
        players.player_finishing,
        reports.report_lucky_matches,
    ],
)
def test_shots_are_scanned_once_and_aggregated_before_shuffle_without_broadcast(
    spark, data, job
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, data)
        assert_matches_sql(
            result_df, data, ANALYSES[job], ordered=job in SORTED_ANALYSES
        )
    plan = get_physical_plan(result_df)
    assert "Broadcast" not in plan
    plan_above_scan, _ = re.split(r"FileScan parquet \[[^]]*xg_value", plan)
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data):
    plan = get_physical_plan(players.penalty_takers(spark, data))
    timeline_df = reports.form_team_timeline(spark, data)
    assert "EqualTo(situation,Penalty)" in plan
    assert "last_action" not in plan
    assert re.search(
        r"FileScan parquet \[match_id#\w+,team_id.*EqualTo\(team_id,",
        get_physical_plan(timeline_df),
    )
