"""Schemas and constraints for the warehouse tables, raw and clean datasets, and feed landing tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

XG = "decimal(6,4)"
FRACTION = "decimal(5,4)"


@dataclass(frozen=True)
class Field:
    """A warehouse column. For a foreign key, `parent` names the referenced table."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table. The first field is its primary key; `unique` is an optional natural key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def _id_field(name: str, parent: str | None = None) -> Field:
    return Field(name, "bigint", required=True, parent=parent)


def _text_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required=required, max_length=max_length)


SEASONS = Table(
    "seasons",
    (
        _id_field("season_id"),
        _text_field("season_name", 10, required=True),
        _text_field("league", 50, required=True),
        _text_field("country", 50, required=True),
        Field("start_date", "date"),
        Field("end_date", "date"),
    ),
    unique=("season_name", "league"),
)

TEAMS = Table(
    "teams",
    (
        _id_field("team_id"),
        _text_field("team_name", 100, required=True),
        _text_field("short_name", 10),
        _text_field("country", 50),
        _text_field("league", 50),
    ),
)

PLAYERS = Table(
    "players",
    (
        _id_field("player_id"),
        _text_field("full_name", 100, required=True),
        _text_field("position", 10),
        _text_field("nationality", 50),
    ),
)

MATCHES = Table(
    "league_matches",
    (
        _id_field("match_id"),
        _id_field("season_id", parent="seasons"),
        _id_field("home_team_id", parent="teams"),
        _id_field("away_team_id", parent="teams"),
        Field("match_date", "timestamp_ntz"),
        Field("gw", "int"),
        Field("home_goals", "int"),
        Field("away_goals", "int"),
        Field("home_xg", XG),
        Field("away_xg", XG),
        Field("forecast_w", FRACTION),
        Field("forecast_d", FRACTION),
        Field("forecast_l", FRACTION),
    ),
)

SHOTS = Table(
    "shots",
    (
        _id_field("shot_id"),
        _id_field("match_id", parent="league_matches"),
        _id_field("player_id", parent="players"),
        _id_field("team_id", parent="teams"),
        Field("xg_value", XG, required=True),
        Field("is_goal", "boolean", required=True),
        _text_field("result", 20),
        _text_field("situation", 30),
        _text_field("body_part", 20),
        Field("minute", "int"),
        Field("x_coord", FRACTION),
        Field("y_coord", FRACTION),
        _text_field("player_assisted", 100),
        _text_field("last_action", 30),
    ),
)

TEAM_MATCH_STATS = Table(
    "team_match_stats",
    (
        _id_field("stat_id"),
        _id_field("match_id", parent="league_matches"),
        _id_field("team_id", parent="teams"),
        _text_field("h_a", 1, required=True),
        Field("xg_for", XG),
        Field("xg_against", XG),
        Field("npxg_for", XG),
        Field("npxg_against", XG),
        Field("ppda_att", "int"),
        Field("ppda_def", "int"),
        Field("ppda_allowed_att", "int"),
        Field("ppda_allowed_def", "int"),
        Field("deep", "int"),
        Field("deep_allowed", "int"),
        Field("xpts", FRACTION),
        _text_field("result", 1),
        Field("scored", "int"),
        Field("missed", "int"),
    ),
)

# In dependency order: parent tables precede the tables that reference them.
WAREHOUSE_TABLES = {
    table.name: table
    for table in (SEASONS, TEAMS, PLAYERS, MATCHES, SHOTS, TEAM_MATCH_STATS)
}


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


# `row_no` is the ingestion order: rows with lower values were delivered earlier.
RAW_DATASETS = {
    "matches": _parse_column_types(
        """row_no bigint, league string, season_label string, country string, id bigint, isresult boolean,
        datetime string, h string, a string, goals string, xg string, forecast string"""
    ),
    "shots": _parse_column_types(
        """row_no bigint, league string, season_label string, id bigint, match_id bigint, player_id bigint,
        player string, h_team string, a_team string, h_a string, xg double, x double, y double, result string,
        situation string, shottype string, minute int, h_goals int, a_goals int, date string, season int,
        player_assisted string, lastaction string"""
    ),
    "players": _parse_column_types(
        """row_no bigint, league string, season_label string, id bigint, player_name string, position string,
        team_title string, games int, goals int, xg double, xa double, npxg double, xgchain double,
        xgbuildup double"""
    ),
    "team_stats": _parse_column_types(
        """row_no bigint, league string, season_label string, team_name string, season int, h_a string,
        date string, xg double, xga double, npxg double, npxga double, npxgd double, xpts double, deep int,
        deep_allowed int, scored int, missed int, result string, ppda string, ppda_allowed string"""
    ),
}

CLEAN_DATASETS = {
    "shots_clean": _parse_column_types(
        """row_no bigint, league string, shot_id bigint, match_id bigint, player_id bigint, player string,
        home_team_name string, away_team_name string, h_a string, xg_value double, is_goal boolean,
        result string, situation string, body_part string, minute int, x_coord double, y_coord double,
        h_goals int, a_goals int, match_date timestamp_ntz, season int, season_name string,
        player_assisted string, last_action string"""
    ),
    "players_clean": _parse_column_types(
        """row_no bigint, league string, player_id bigint, full_name string, position string, team_name string,
        season_name string, games int, goals int, xg double, xa double, npxg double, xgchain double,
        xgbuildup double"""
    ),
    "matches_clean": _parse_column_types(
        """row_no bigint, league string, match_id bigint, home_team_id bigint, home_team_name string,
        home_team_short string, away_team_id bigint, away_team_name string, away_team_short string,
        home_goals int, away_goals int, home_xg double, away_xg double, forecast_w double, forecast_d double,
        forecast_l double, match_date timestamp_ntz, season_name string"""
    ),
    "team_stats_clean": _parse_column_types(
        """row_no bigint, league string, team_name string, season int, h_a string, xg double, xga double,
        npxg double, npxga double, npxgd double, xpts double, deep int, deep_allowed int, scored int,
        missed int, result string, ppda_att int, ppda_def int, ppda_allowed_att int, ppda_allowed_def int,
        match_date timestamp_ntz, season_name string"""
    ),
    "teams_master": _parse_column_types(
        "team_id bigint, team_name string, short_name string, country string, league string"
    ),
    "seasons_master": _parse_column_types(
        "season_name string, league string, country string, start_date date, end_date date"
    ),
}

FEED_TABLES = {
    "feed_leagues": _parse_column_types(
        "league string, country string, season int, dataset string, body string"
    ),
    "feed_shots": _parse_column_types("match_id string, body string"),
}

TABLE_TYPES = {
    **{name: table.types for name, table in WAREHOUSE_TABLES.items()},
    **{f"raw_{dataset}": types for dataset, types in RAW_DATASETS.items()},
    **FEED_TABLES,
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {column_type}" for name, column_type in types.items())
