"""Season and team reports displayed by the CLI.

Season and team names are only compared as literal values; an unknown name returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis import form, matches, players, situations, teams
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import LUCKY_VERDICTS
from goalmouth.functions.numbers import percent
from goalmouth.sources.source import Source, open_tables

# Default team for the form reports.
FEATURED_CLUB = "Orvane Academy"


def report_team_summary(
    spark: SparkSession, source: Source, season: str = "2023/24"
) -> DataFrame:
    """Return one season's teams, ordered by goals minus expected goals."""
    return teams.team_season_xg(
        spark, open_tables(spark, source).of_season(season)
    ).drop("season_name")


def report_player_ranking(
    spark: SparkSession, source: Source, season: str = "2024/25", k: int = 15
) -> DataFrame:
    """Return one season's top `k` finishers, including ties."""
    return players.player_top_finishers(
        spark, open_tables(spark, source).of_season(season), k
    ).drop("season_name")


def report_lucky_matches(
    spark: SparkSession, source: Source, season: str = "2023/24"
) -> DataFrame:
    """Return one season's matches won by the team with lower xG, ordered by date."""
    return (
        matches.match_shadow(spark, open_tables(spark, source).of_season(season))
        .filter(F.col("verdict").isin(*LUCKY_VERDICTS))
        .drop("season_name", "actual_winner", "xg_winner")
        .orderBy(F.asc_nulls_last("match_date"), "match_id")
    )


def report_situations(
    spark: SparkSession, source: Source, season: str = "2024/25"
) -> DataFrame:
    """Return one season's shot quality and conversion by situation and body part."""
    return report_situation_quality(spark, open_tables(spark, source).of_season(season))


def form_team_timeline(
    spark: SparkSession, source: Source, team: str = FEATURED_CLUB
) -> DataFrame:
    """Return all of a team's matches with its five-match rolling form and the previous match's xG."""
    return form.team_timeline(spark, source, team)


def report_rolling_form(
    spark: SparkSession,
    source: Source,
    team: str = FEATURED_CLUB,
    season: str | None = None,
) -> DataFrame:
    """Return a team's five-match rolling form, starting at the fifth match of each season.

    The `season` filter is applied after the window aggregation, so it does not affect the rolling values.
    """
    full_windows_df = (
        form.team_timeline(spark, source, team)
        .filter(f"match_num >= {form.DEFAULT_WINDOW_SIZE}")
        .drop("prev_match_xg")
    )
    if season is not None:
        full_windows_df = full_windows_df.filter(F.col("season_name") == season)
    leading_columns = ["team_id", "match_id", "season_name"]
    return full_windows_df.select(
        *leading_columns,
        *(
            column
            for column in full_windows_df.columns
            if column not in leading_columns
        ),
    )


def report_season_form(
    spark: SparkSession,
    source: Source,
    team: str = FEATURED_CLUB,
    season: str = "2023/24",
) -> DataFrame:
    """Return a team's five-match rolling xG and goals minus xG over one season."""
    return report_rolling_form(spark, source, team, season).select(
        "team_id",
        "match_id",
        "match_num",
        "match_date",
        "rolling_5_xg",
        "rolling_5_xg_delta",
    )


def report_season_podium(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top `k` finishers per season, including ties."""
    return players.player_top_finishers(spark, source, k).selectExpr(
        "player_id",
        "full_name",
        "team_name",
        "season_name",
        "xg_delta",
        "rank AS season_rank",
    )


def report_verdict_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count matches per verdict, most frequent first."""
    counts_df = (
        matches.match_shadow(spark, source)
        .groupBy("verdict")
        .agg(*aliased_columns(matches="count(*)"))
    )
    return counts_df.orderBy(F.desc("matches"), "verdict")


def report_situation_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return shot quality and conversion percentage by situation, body part and season, highest average xG first."""
    situations_df = situations.shot_situations(spark, source)
    return situations_df.select(
        *situations_df.drop("verdict").columns,
        *aliased_columns(actual_conv_pct=percent("goals", "shots", 2)),
        "verdict",
    ).orderBy(
        F.desc("avg_xg_per_shot"),
        *map(F.asc_nulls_last, ("situation", "body_part", "season_name")),
    )
