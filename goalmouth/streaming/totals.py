"""Incremental aggregations over a stream of shots: team seasons, match scoreboards, form and weekly situations.

All state is held in the sink tables. Each batch is pre-aggregated before it is joined to any stored table, and then
reads and updates only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.form import (
    find_skewed_teams,
    with_form_metrics,
    with_rolling_totals,
    with_match_details,
)
from goalmouth.analysis.teams import compute_team_season_metrics
from goalmouth.analysis.totals import (
    ROLLUP_AGGREGATIONS,
    EXACT_XG,
    SHOT_AGGREGATIONS,
    roll_up_totals,
    aggregate_shots,
    with_team_name,
)
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import IS_GOAL, IS_OWN_GOAL
from goalmouth.functions.text import parse_timestamp, null_if_missing
from goalmouth.operators.joins import covering_filter
from goalmouth.operators.merge import first_per_key, union_by_name
from goalmouth.session import new_scratch_folder
from goalmouth.sources.source import open_tables
from goalmouth.sources.tables import Tables
from goalmouth.streaming.jobs import StreamJob, replay_table
from goalmouth.streaming.sinks import KeyedTable

_SHOT_COLUMNS = ("match_id", "team_id", "xg_value", "is_goal")
_XG_SUM = "decimal(18,4)"
_TOTALS_SCHEMA = f"shots bigint, goals bigint, xg {_XG_SUM}"


def _prune_to_batch_matches(batch: DataFrame, stored: Tables) -> Tables:
    """Prune a large match table to the id ranges present in a batch."""
    if stored.has_few_matches():
        return stored
    matches = stored["league_matches"].filter(covering_filter(batch, "match_id"))
    return Tables(lambda name: matches if name == "league_matches" else stored[name])


def team_season_xg_job(shots: DataFrame, stored: Tables, folder: str) -> StreamJob:
    """Incrementally update goals and xG per team and season as shots arrive."""
    schema = f"team_name string, season_name string, {_TOTALS_SCHEMA}"
    totals_table = KeyedTable(
        shots.sparkSession,
        f"{folder}/totals",
        schema,
        keys=["team_name", "season_name"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        per_match = (
            _prune_to_batch_matches(batch, stored)
            .unpacked()
            .join_season(aggregate_shots(batch, "match_id", "team_id"))
        )
        per_season = roll_up_totals(per_match, "team_id", "season_name")
        totals_table.accumulate(
            with_team_name(per_season, stored).drop("team_id"), batch_id
        )

    def read_result() -> DataFrame:
        return compute_team_season_metrics(totals_table.read())

    return StreamJob(shots.select(*_SHOT_COLUMNS), folder, process_batch, read_result)


def stream_team_season_xg(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored shots through `team_season_xg_job` and return the result."""
    shots = replay_table(spark, folder, "shots", _SHOT_COLUMNS)
    return team_season_xg_job(
        shots, open_tables(spark, folder), new_scratch_folder(spark, "live-team-xg")
    ).catch_up()


def match_scoreboard_job(shots: DataFrame, stored: Tables, folder: str) -> StreamJob:
    """Maintain a scoreboard of shots, goals and xG per match, flagging matches where the leading side has less xG."""
    schema = f"""match_id bigint, home_shots bigint, away_shots bigint, home_goals bigint, away_goals bigint,
        home_xg {_XG_SUM}, away_xg {_XG_SUM}, last_minute int"""
    scoreboard_table = KeyedTable(
        shots.sparkSession, f"{folder}/scoreboard", schema, keys=["match_id"]
    )
    side_conditions = {
        "home": "team_id = home_team_id",
        "away": "team_id <> home_team_id",
    }
    side_metrics = {
        f"{side}_{metric}": f"IF({condition}, {metric}, 0)"
        for metric in SHOT_AGGREGATIONS
        for side, condition in side_conditions.items()
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = (
            batch.groupBy("match_id", "team_id")
            .agg(*aliased_columns(**SHOT_AGGREGATIONS, last_minute="max(minute)"))
            .join(_prune_to_batch_matches(batch, stored)["league_matches"], "match_id")
            .filter("team_id IN (home_team_id, away_team_id)")
            .select("match_id", *aliased_columns(**side_metrics), "last_minute")
        )
        scoreboard_table.accumulate(deltas, batch_id, last_minute="max(last_minute)")

    def read_result() -> DataFrame:
        against_play_expr = (
            "(home_goals - away_goals) * sign(home_xg - away_xg) < 0 AS against_play"
        )
        xg_casts = {
            f"{side}_xg": F.expr(f"CAST({side}_xg AS DOUBLE)")
            for side in side_conditions
        }
        return (
            scoreboard_table.read()
            .selectExpr("*", against_play_expr)
            .withColumns(xg_casts)
        )

    return StreamJob(
        shots.select(*_SHOT_COLUMNS, "minute"), folder, process_batch, read_result
    )


def stream_match_scoreboard(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored shots through `match_scoreboard_job` and return the result."""
    shots = replay_table(spark, folder, "shots", [*_SHOT_COLUMNS, "minute"])
    return match_scoreboard_job(
        shots, open_tables(spark, folder), new_scratch_folder(spark, "live-scoreboard")
    ).catch_up()


def rolling_form_job(shots: DataFrame, stored: Tables, folder: str) -> StreamJob:
    """Incrementally update each team's rolling five-match form as shots arrive.

    Each batch adds its shots to the stored match totals of the affected teams and recomputes their rolling
    windows, so a late-arriving match also corrects all subsequent matches. Only changed rows are written.
    """
    match_columns = ("team_id", "match_id", "match_date", "season_name")
    comparison_expr = (
        "struct(shots, CAST(frame_xg AS DOUBLE), frame_goals, frame_shots, match_num)"
    )
    schema = f"""team_id bigint, match_id bigint, match_date timestamp_ntz, season_name string, {_TOTALS_SCHEMA},
        match_xg decimal(18,3), frame_xg decimal(18,3), frame_goals bigint, frame_shots bigint, match_num bigint"""
    form_table = KeyedTable(
        shots.sparkSession, f"{folder}/form", schema, keys=["team_id", "match_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = with_match_details(
            aggregate_shots(batch, "team_id", "match_id"),
            _prune_to_batch_matches(batch, stored),
        )
        existing = form_table.read(only=batch.select("team_id")).selectExpr(
            *match_columns, *ROLLUP_AGGREGATIONS, f"{comparison_expr} AS before"
        )
        totals = (
            union_by_name([deltas, existing])
            .groupBy(*match_columns)
            .agg(*aliased_columns(**ROLLUP_AGGREGATIONS, before="max(before)"))
        )
        rolling_totals = with_rolling_totals(totals, find_skewed_teams(totals, stored))
        form_table.write(
            rolling_totals.filter(f"before IS DISTINCT FROM {comparison_expr}"),
            batch_id,
        )

    def read_result() -> DataFrame:
        metric_columns = (
            "match_num",
            "match_xg",
            "match_goals",
            "rolling_5_xg",
            "rolling_5_goals",
        )
        return with_form_metrics(form_table.read()).select(
            "team_id", "match_id", "season_name", *metric_columns
        )

    return StreamJob(shots.select(*_SHOT_COLUMNS), folder, process_batch, read_result)


def stream_rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored shots through `rolling_form_job` and return the result."""
    shots = replay_table(spark, folder, "shots", _SHOT_COLUMNS)
    return rolling_form_job(
        shots, open_tables(spark, folder), new_scratch_folder(spark, "live-form")
    ).catch_up()


def weekly_situations_job(raw_shots: DataFrame, folder: str) -> StreamJob:
    """Deduplicate incoming raw shots and aggregate them by league, situation and event-time week.

    Each shot's lowest `row_no` is kept. If it arrives after a higher one, the earlier contribution is retracted,
    which requires a table of the rows counted so far. xG is summed as a decimal so that retractions are exact.
    """
    spark = raw_shots.sparkSession
    group_keys = ("league", "week_start", "situation")
    weekly_schema = "league string, week_start date, situation string, shots bigint, goals bigint, xg decimal(38,20)"
    weekly_table = KeyedTable(
        spark,
        f"{folder}/weekly",
        weekly_schema,
        keys=["week_start", "league", "situation"],
    )
    counted_schema = f"id bigint, row_no bigint, share struct<{weekly_schema}>, displaced struct<{weekly_schema}>"
    counted_table = KeyedTable(spark, f"{folder}/counted", counted_schema, keys=["id"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = counted_table.read(only=batch.select("id")).selectExpr(
            "id", "row_no AS counted_row", "share AS displaced"
        )
        joined = first_per_key(batch, ["id"], ["row_no"]).join(existing, "id", "left")
        counted_table.write(
            joined.filter("counted_row IS NULL OR row_no < counted_row"), batch_id
        )
        changelog = counted_table.written_by(batch_id).selectExpr(
            "stack(2, 1, share, -1, displaced) AS (direction, share)"
        )
        aggregations = {
            metric: f"sum(IF(direction > 0, {metric}, -{metric}))"
            for metric in ROLLUP_AGGREGATIONS
        }
        contributions = changelog.filter("share IS NOT NULL").select(
            "direction", "share.*"
        )
        weekly_table.accumulate(
            contributions.groupBy(*group_keys).agg(*aliased_columns(**aggregations)),
            batch_id,
        )

    def read_result() -> DataFrame:
        return (
            weekly_table.read()
            .filter("shots > 0")
            .select(*group_keys, "shots", "goals", *aliased_columns(xg=EXACT_XG))
        )

    contribution_columns = aliased_columns(
        league=null_if_missing("league"),
        week_start=f"trunc(to_date({parse_timestamp('date')}), 'week')",
        situation=null_if_missing("situation"),
        shots="1L",
        goals=f"IF({IS_GOAL}, 1L, 0L)",
        xg="xg",
    )
    valid_shots = raw_shots.filter(
        f"NOT {IS_OWN_GOAL} AND xg BETWEEN 0 AND 1 AND {parse_timestamp('date')} IS NOT NULL"
    )
    shots = valid_shots.select(
        "id", "row_no", F.struct(contribution_columns).alias("share")
    )
    return StreamJob(shots, folder, process_batch, read_result)


def stream_weekly_situations(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw shots through `weekly_situations_job` and return the result."""
    return weekly_situations_job(
        replay_table(spark, folder, "raw_shots"),
        new_scratch_folder(spark, "live-weeks"),
    ).catch_up()
