"""Player career analyses: club spells, goal droughts and clubs connected by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.totals import aggregate_shots
from goalmouth.functions import aliased_columns
from goalmouth.operators.graphs import connected_components, count_partners
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.ordered import Windows, over_ordered_groups
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables


def _join_match_date(rows: DataFrame, tables: Tables) -> DataFrame:
    dated_matches = tables["league_matches"].filter("match_date IS NOT NULL")
    return rows.join(dated_matches.select("match_id", "match_date"), "match_id")


def player_club_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each player's club history from shot data, with finishing metrics for each spell.

    A spell is a run of consecutive appearances for one club; returning to a club starts a new one.
    """
    tables = open_tables(spark, source)
    appearances = _join_match_date(
        aggregate_shots(tables["shots"], "match_id", "player_id", "team_id"), tables
    )

    def assign_spell_numbers(rows: DataFrame, windows: Windows) -> DataFrame:
        rows = windows.previous(rows, team_before="team_id")
        return windows.running_sum(rows, spell_no="IF(team_id = team_before, 0, 1)")

    numbered_appearances = over_ordered_groups(
        appearances,
        keys=["player_id"],
        order=["match_date", "match_id", "team_id"],
        calculate=assign_spell_numbers,
        census=tables["shots"].select("player_id"),
    )
    return numbered_appearances.groupBy(
        "player_id", *aliased_columns(spell_no="CAST(spell_no AS INT)"), "team_id"
    ).agg(
        *aliased_columns(
            previous_team_id="max(nullif(team_before, team_id))",
            first_day="to_date(min(match_date))",
            last_day="to_date(max(match_date))",
            matches="count(*)",
            shots="sum(shots)",
            goals="sum(goals)",
            xg="CAST(sum(xg) AS DOUBLE)",
        )
    )


def player_goal_droughts(spark: SparkSession, source: Source) -> DataFrame:
    """Find each player's longest streak of shots without a goal, its total xG and whether it is ongoing."""
    tables = open_tables(spark, source)
    shots = tables["shots"].select(
        "player_id", "match_id", "minute", "shot_id", "xg_value", "is_goal"
    )
    numbered_shots = over_ordered_groups(
        _join_match_date(shots, tables),
        keys=["player_id"],
        order=["match_date", "match_id", "minute", "shot_id"],
        calculate=lambda rows, windows: windows.running_sum(
            rows, shot_no="1", goals_so_far="CAST(is_goal AS INT)"
        ),
        census=shots.select("player_id"),
    )
    # Gaps and islands: a goal and the misses that follow it share the same goals_so_far value.
    miss_filter = "FILTER (WHERE NOT is_goal)"
    metrics = {
        "shots": "count_if(NOT is_goal)",
        "xg": f"CAST(sum(xg_value) {miss_filter} AS DOUBLE)",
        "first_shot_id": f"min_by(shot_id, shot_no) {miss_filter}",
        "last_shot_id": "max_by(shot_id, shot_no)",
        "first_day": f"to_date(min(match_date) {miss_filter})",
        "last_day": "to_date(max(match_date))",
    }
    droughts = numbered_shots.groupBy("player_id", "goals_so_far").agg(
        *aliased_columns(**metrics)
    )
    longest_drought = f"max_by(struct({', '.join(metrics)}, goals_so_far), struct(shots, -goals_so_far))"
    return (
        droughts.groupBy("player_id")
        .agg(
            *aliased_columns(longest=longest_drought, career_goals="max(goals_so_far)")
        )
        .selectExpr(
            "player_id", "longest.*", "longest.goals_so_far = career_goals AS ongoing"
        )
        .filter("shots > 0")
        .drop("goals_so_far")
    )


def club_transfer_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clubs into connected components, where two clubs are linked if a player took shots for both."""
    shots = open_tables(spark, source)["shots"]
    player_teams = materialize(
        shots.selectExpr("player_id AS link", "team_id AS node").distinct()
    )
    components = connected_components(player_teams)
    component_sizes = components.groupBy("component").agg(
        *aliased_columns(group_size="count(*)")
    )
    return (
        join_grouped(components, component_sizes, ["component"])
        .join(count_partners(player_teams), "node")
        .selectExpr(
            "node AS team_id",
            "component AS group_id",
            "group_size",
            "partners AS linked_teams",
        )
    )
