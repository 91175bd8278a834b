"""Clean a raw delivery into flat, typed datasets. Records are deduplicated later, during the load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns, quote_identifier
from goalmouth.functions.dict_text import decode_dict_columns
from goalmouth.functions.football import (
    IS_GOAL,
    IS_OWN_GOAL,
    last_club,
    primary_role,
    season_name,
)
from goalmouth.functions.numbers import round_to_four_places, parse_number
from goalmouth.functions.text import parse_timestamp, null_if_missing
from goalmouth.operators.merge import first_per_key
from goalmouth.operators.sizes import repartition_if_small
from goalmouth.schema import CLEAN_DATASETS, RAW_DATASETS
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

Calendar = Mapping[str, tuple[date, date]]

# The seasons that a delivery may add, with their start and end dates.
SEASON_CALENDAR: Calendar = {
    "2023_24": (date(2023, 8, 11), date(2024, 5, 19)),
    "2024_25": (date(2024, 8, 16), date(2025, 5, 25)),
    "2025_26": (date(2025, 8, 15), date(2026, 5, 24)),
}

# Expected keys of the raw dict columns, with defaults for missing keys and malformed literals.
_CLUB_DEFAULTS = {"id": "0", "title": "", "short_title": ""}
_SIDE_DEFAULTS = {"h": "0", "a": "0"}
_FORECAST_DEFAULTS = {"w": "0", "d": "0", "l": "0"}
_PRESSING_DEFAULTS = {"att": "0", "def": "0"}

_SEASON_NAME = season_name("season_label")
_CLEANERS_BY_TYPE = {"string": null_if_missing, "double": round_to_four_places}


def _select_clean_columns(
    raw: DataFrame, dataset: str, renamed: Mapping[str, str], **derived: str
) -> DataFrame:
    """Select a clean dataset's columns, followed by any extra columns not in the raw or clean schema.

    Columns not in `derived` are read from the raw column of the same name, or the one given in `renamed`,
    with missing-value markers replaced by null and doubles rounded to four decimal places.
    """
    column_exprs = {
        column: derived.get(column)
        or _CLEANERS_BY_TYPE.get(column_type, str)(renamed.get(column, column))
        for column, column_type in CLEAN_DATASETS[f"{dataset}_clean"].items()
    }
    extra_columns = [
        column
        for column in raw.columns
        if column not in RAW_DATASETS[dataset] and column not in column_exprs
    ]
    return raw.select(
        *aliased_columns(**column_exprs), *map(quote_identifier, extra_columns)
    )


def clean_shots(spark: SparkSession, source: Source) -> DataFrame:
    """Clean raw shots: drop own goals (they are not shot attempts), flag goals, parse timestamps and round metrics."""
    attempts_df = open_tables(spark, source)["raw_shots"].filter(f"NOT {IS_OWN_GOAL}")
    column_mapping = {
        "shot_id": "id",
        "home_team_name": "h_team",
        "away_team_name": "a_team",
        "xg_value": "xg",
        "body_part": "shottype",
        "x_coord": "x",
        "y_coord": "y",
        "last_action": "lastaction",
    }
    cleaned_df = _select_clean_columns(
        attempts_df,
        "shots",
        column_mapping,
        is_goal=IS_GOAL,
        match_date=parse_timestamp("date"),
        season_name=_SEASON_NAME,
    )
    return cleaned_df.select(*CLEAN_DATASETS["shots_clean"])


def clean_players(spark: SparkSession, source: Source) -> DataFrame:
    """Clean raw player seasons: derive the primary role, keep the most recent team and round the totals."""
    return _select_clean_columns(
        open_tables(spark, source)["raw_players"],
        "players",
        renamed={"player_id": "id", "full_name": "player_name"},
        league="league",
        position=primary_role("position"),
        team_name=last_club(null_if_missing("team_title")),
        season_name=_SEASON_NAME,
    )


def _read_decoded_table(
    spark: SparkSession, source: Source, table: str, **dict_columns: Mapping[str, str]
) -> DataFrame:
    return decode_dict_columns(
        repartition_if_small(open_tables(spark, source)[table], "row_no"),
        **dict_columns,
    )


def _club_expressions(side: str) -> tuple[str, str, str]:
    return parse_number(f"{side}.id", "bigint"), f"{side}.title", f"{side}.short_title"


def clean_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Clean raw matches: parse five dict literal columns into team, score, xG and forecast columns.

    Malformed literals and missing keys default to 0 or an empty string; None, as in unplayed fixtures, becomes null.
    """
    decoded_df = _read_decoded_table(
        spark,
        source,
        "raw_matches",
        h=_CLUB_DEFAULTS,
        a=_CLUB_DEFAULTS,
        goals=_SIDE_DEFAULTS,
        xg=_SIDE_DEFAULTS,
        forecast=_FORECAST_DEFAULTS,
    )
    column_exprs = {
        f"forecast_{key}": round_to_four_places(
            parse_number(f"forecast.{key}", "double")
        )
        for key in "wdl"
    }
    for side, key in (("home", "h"), ("away", "a")):
        column_exprs.update(
            zip(
                (f"{side}_team_id", f"{side}_team_name", f"{side}_team_short"),
                _club_expressions(key),
            )
        )
        column_exprs[f"{side}_goals"] = parse_number(f"goals.{key}", "int")
        column_exprs[f"{side}_xg"] = round_to_four_places(
            parse_number(f"xg.{key}", "double")
        )
    column_exprs.update(
        league="league",
        match_date=parse_timestamp("datetime"),
        season_name=_SEASON_NAME,
    )
    return _select_clean_columns(
        decoded_df, "matches", {"match_id": "id"}, **column_exprs
    )


def clean_team_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Clean raw team match stats: decode the pressing dicts, parse timestamps and round metrics."""
    dict_columns = {"ppda": _PRESSING_DEFAULTS, "ppda_allowed": _PRESSING_DEFAULTS}
    decoded_df = _read_decoded_table(spark, source, "raw_team_stats", **dict_columns)
    pressing_exprs = {
        f"{name}_{key}": parse_number(f"{name}.{key}", "int")
        for name in dict_columns
        for key in _PRESSING_DEFAULTS
    }
    return _select_clean_columns(
        decoded_df,
        "team_stats",
        {},
        **pressing_exprs,
        match_date=parse_timestamp("date"),
        season_name=_SEASON_NAME,
    )


def build_team_master(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per team in the raw matches, from its first home match or, failing that, its first away match."""

    def build_team_struct(side: str) -> str:
        team_id, team_name, short_name = _club_expressions(side)
        return f"""struct({team_id} AS team_id, {team_name} AS team_name, {short_name} AS short_name,
            {side == "a"} AS away)"""

    decoded_df = _read_decoded_table(
        spark, source, "raw_matches", h=_CLUB_DEFAULTS, a=_CLUB_DEFAULTS
    )
    match_teams_df = decoded_df.selectExpr(
        f"inline(array({build_team_struct('h')}, {build_team_struct('a')}))",
        "country",
        "league",
        "row_no",
    )
    teams_df = first_per_key(
        match_teams_df.filter("team_id IS NOT NULL"), ["team_id"], ["away", "row_no"]
    )
    return teams_df.select(*CLEAN_DATASETS["teams_master"]).orderBy("team_id")


def build_season_records(
    league_seasons_df: DataFrame, calendar: Calendar = SEASON_CALENDAR
) -> DataFrame:
    """Build season records from `season_label`, `league` and `country`; seasons not in the calendar get null dates."""
    date_range = F.lit(None).cast("array<date>")
    for label, season_dates in calendar.items():
        date_range = F.when(
            F.col("season_label") == label, F.lit(list(season_dates))
        ).otherwise(date_range)
    return league_seasons_df.withColumn("days", date_range).selectExpr(
        f"{_SEASON_NAME} AS season_name",
        "league",
        "country",
        "get(days, 0) AS start_date",
        "get(days, 1) AS end_date",
    )


def build_season_master(
    spark: SparkSession, source: Source, calendar: Calendar = SEASON_CALENDAR
) -> DataFrame:
    """Return the raw matches' distinct league seasons that are in the calendar, each with its first row's country."""
    matches_df = open_tables(spark, source)["raw_matches"].filter(
        F.col("season_label").isin(*calendar)
    )
    league_seasons_df = matches_df.select("season_label", "league", "country", "row_no")
    return build_season_records(
        first_per_key(league_seasons_df, ["season_label", "league"], ["row_no"]),
        calendar,
    )


def clean_datasets(
    spark: SparkSession, source: Source, seasons_df: DataFrame | None = None
) -> Tables:
    """Build a delivery's six clean datasets. `seasons_df` overrides the season master derived from the calendar."""
    raw_tables = open_tables(spark, source)
    jobs = {
        "shots_clean": clean_shots,
        "players_clean": clean_players,
        "matches_clean": clean_matches,
        "team_stats_clean": clean_team_stats,
        "teams_master": build_team_master,
        "seasons_master": (
            build_season_master if seasons_df is None else lambda *_: seasons_df
        ),
    }
    return Tables(lambda name: jobs[name](spark, raw_tables))
