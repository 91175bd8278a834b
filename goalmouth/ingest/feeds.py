"""Flatten landed feed responses into tabular datasets.

Duplicate responses are dropped. A body that is malformed JSON or does not match its declared schema
produces no rows; partially parsed results are discarded.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.functions.dict_text import encode_dict
from goalmouth.functions.football import season_label
from goalmouth.functions.json_text import parse_json, extract_valid_value
from goalmouth.functions.numbers import parse_number
from goalmouth.ingest.extra_fields import infer_extra_columns, get_last_map_value
from goalmouth.operators.numbering import with_monotonic_id
from goalmouth.schema import CLEAN_DATASETS, RAW_DATASETS
from goalmouth.session import materialize, new_scratch_folder
from goalmouth.sources.commits import atomic_overwrite
from goalmouth.sources.csv_files import csv_writer
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

log = logging.getLogger(__name__)

# Field names as they appear in the feed. The raw datasets use them, lowercased, as column names.
_MATCH_DICT_FIELDS = ("h", "a", "goals", "xG", "forecast")
_PLAYER_FIELDS = "id player_name position team_title games goals xG xA npxG xGChain xGBuildup".split()
_HISTORY_FIELDS = "h_a date result xG xGA npxG npxGA npxGD xpts deep deep_allowed scored missed".split()
_HISTORY_DICT_FIELDS = ("ppda", "ppda_allowed")
_SHOT_FIELDS = "id minute X Y xG result situation shotType lastAction player_id player player_assisted".split()


def _struct_ddl(field_types: Mapping[str, str]) -> str:
    return f"STRUCT<{', '.join(f'{field}: {field_type}' for field, field_type in field_types.items())}>"


# Parse nested objects as maps to distinguish a missing key from a null value.
_STRING_MAP_TYPE = "MAP<STRING, STRING>"
_MATCH_SCHEMA = _struct_ddl(
    {
        "id": "STRING",
        "isResult": "BOOLEAN",
        "datetime": "STRING",
        **dict.fromkeys(_MATCH_DICT_FIELDS, _STRING_MAP_TYPE),
    }
)
_HISTORY_ENTRY_SCHEMA = _struct_ddl(
    {field: RAW_DATASETS["team_stats"][field.lower()] for field in _HISTORY_FIELDS}
    | dict.fromkeys(_HISTORY_DICT_FIELDS, _STRING_MAP_TYPE)
)
_SHOT_LIST_SCHEMA = f"ARRAY<{_struct_ddl(dict.fromkeys(_SHOT_FIELDS, 'STRING'))}>"

_DECLARED_SCHEMAS = {
    "matches": f"ARRAY<{_MATCH_SCHEMA}>",
    "players": f"ARRAY<{_struct_ddl(dict.fromkeys(_PLAYER_FIELDS, 'STRING'))}>",
    "teams": f"MAP<STRING, STRUCT<history: ARRAY<{_HISTORY_ENTRY_SCHEMA}>>>",
    "shots": _struct_ddl({"h": _SHOT_LIST_SCHEMA, "a": _SHOT_LIST_SCHEMA}),
}

# Schemas for the same bodies that parse each record as a map, preserving undeclared fields.
_OPEN_SCHEMAS = {
    **dict.fromkeys(["matches", "players"], f"ARRAY<{_STRING_MAP_TYPE}>"),
    "teams": f"MAP<STRING, STRUCT<history: ARRAY<{_STRING_MAP_TYPE}>>>",
    "shots": _struct_ddl(dict.fromkeys("ha", f"ARRAY<{_STRING_MAP_TYPE}>")),
}

_SEASON_LABEL = season_label("season")


def _parse_response_bodies(responses: DataFrame, **schemas: str) -> DataFrame:
    """Replace `body` with one parsed column per schema, which is null if parsing fails."""
    parsed = responses.withColumns(
        {name: F.expr(parse_json("body", schema)) for name, schema in schemas.items()}
    )
    return parsed.withColumns(
        {name: F.expr(extract_valid_value(name)) for name in schemas}
    ).drop("body")


def _parse_league_responses(feed_leagues: DataFrame, dataset: str) -> DataFrame:
    responses = feed_leagues.filter(F.col("dataset") == dataset).dropDuplicates(
        ["league", "season"]
    )
    return _parse_response_bodies(
        responses, declared=_DECLARED_SCHEMAS[dataset], open=_OPEN_SCHEMAS[dataset]
    )


def _records(df: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per `record`, with its array index (`place`) and a map of all `fields`, parsed only if used."""
    # An inner explode would make Spark add a filter that parses the body again.
    records = df.selectExpr(
        "*", "posexplode_outer(declared) AS (place, record)"
    ).filter("place IS NOT NULL")
    return records.selectExpr(
        "league", "season", *columns, "place", "record", "open[place] AS fields"
    )


def _extract_list_records(feed_leagues: DataFrame, dataset: str) -> DataFrame:
    return _records(_parse_league_responses(feed_leagues, dataset), "country")


def _extract_history_records(feed_leagues: DataFrame) -> DataFrame:
    parsed = _parse_league_responses(feed_leagues, "teams")
    teams = parsed.selectExpr(
        "*", "posexplode_outer(declared) AS (turn, team_name, team)"
    )
    history_exprs = (
        "team.history AS declared",
        "map_values(open)[turn].history AS open",
    )
    return _records(
        teams.selectExpr("league", "season", "team_name", *history_exprs), "team_name"
    )


def _cast_fields(fields: list[str], dataset: str) -> dict[str, str]:
    """Build expressions that cast the string fields of `record` to a raw dataset's column types."""
    column_types = {
        field.lower(): RAW_DATASETS[dataset][field.lower()] for field in fields
    }
    return {
        column: (
            f"record.{column}"
            if column_type == "string"
            else parse_number(f"record.{column}", column_type)
        )
        for column, column_type in column_types.items()
    }


def flatten_match_list(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the match list responses into one typed row per match, including unplayed matches."""
    columns = {
        "id": parse_number("record.id", "bigint"),
        "isresult": "record.isResult",
        "datetime": "record.datetime",
    }
    sides = {"home": "h", "away": "a"}
    for side, key in sides.items():
        columns[f"{side}_id"] = parse_number(f"record.{key}.id", "bigint")
        columns[f"{side}_title"] = f"record.{key}.title"
        columns[f"{side}_short"] = f"record.{key}.short_title"
    columns |= {
        f"{side}_goals": parse_number(f"record.goals.{key}", "int")
        for side, key in sides.items()
    }
    columns |= {
        f"{side}_xg": parse_number(f"record.xG.{key}", "double")
        for side, key in sides.items()
    }
    columns |= {
        f"forecast_{key}": parse_number(f"record.forecast.{key}", "double")
        for key in "wdl"
    }
    matches = _extract_list_records(
        open_tables(spark, source)["feed_leagues"], "matches"
    )
    return matches.select(
        "league", *aliased_columns(season_label=_SEASON_LABEL, **columns)
    )


def flatten_player_list(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the player list responses into one typed row per player and season."""
    players = _extract_list_records(
        open_tables(spark, source)["feed_leagues"], "players"
    )
    return players.select(
        "league",
        *aliased_columns(
            season_label=_SEASON_LABEL, **_cast_fields(_PLAYER_FIELDS, "players")
        ),
    )


def flatten_team_history(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each season's team histories into one row per team and match.

    `team_name` holds the team's key in the response, which is the team ID.
    """
    stat_exprs = {field.lower(): f"record.{field}" for field in _HISTORY_FIELDS}
    ppda_exprs = {
        f"{name}_{key}": parse_number(f"record.{name}.{key}", "int")
        for name in _HISTORY_DICT_FIELDS
        for key in ("att", "def")
    }
    history = _extract_history_records(open_tables(spark, source)["feed_leagues"])
    return history.select(
        "league", "season", "team_name", *aliased_columns(**stat_exprs, **ppda_exprs)
    )


def finished_matches(feed_leagues: DataFrame) -> DataFrame:
    """Return finished matches with the attributes used to enrich their shots. `match_id` is still a string."""
    match_columns = aliased_columns(
        match_id="record.id",
        h_team="record.h.title",
        a_team="record.a.title",
        h_goals=parse_number("record.goals.h", "int"),
        a_goals=parse_number("record.goals.a", "int"),
        date="record.datetime",
    )
    return (
        _extract_list_records(feed_leagues, "matches")
        .filter("record.isResult")
        .select("league", "season", "place", *match_columns)
    )


def parse_shot_responses(feed_shots: DataFrame, all_fields: bool = False) -> DataFrame:
    """Parse each body into shot arrays in `lists`, or null on failure. With `all_fields`, each shot is a map."""
    return _parse_response_bodies(
        feed_shots, lists=(_OPEN_SCHEMAS if all_fields else _DECLARED_SCHEMAS)["shots"]
    )


def join_shot_responses(feeds: Tables, all_fields: bool = False) -> DataFrame:
    """Left join finished matches to their shot responses, setting `answered` where a response exists.

    The result is materialized so that each body is parsed only once.
    """
    responses = (
        feeds["feed_shots"]
        .dropDuplicates(["match_id"])
        .withColumn("answered", F.lit(True))
    )
    matches = finished_matches(feeds["feed_leagues"]).join(
        responses, "match_id", "left"
    )
    return materialize(parse_shot_responses(matches, all_fields))


def _explode_shot_records(responses: DataFrame, output_column: str) -> DataFrame:
    sides_expr = "inline(array(struct('h' AS h_a, lists.h AS shots), struct('a' AS h_a, lists.a AS shots)))"
    return (
        responses.selectExpr("*", sides_expr)
        .selectExpr("*", f"explode(shots) AS {output_column}")
        .drop("lists", "shots")
    )


def _shot_columns() -> dict[str, str]:
    return {
        "match_id": parse_number("match_id", "bigint"),
        **_cast_fields(_SHOT_FIELDS, "shots"),
    }


def unnest_shots(responses: DataFrame) -> DataFrame:
    """Explode each finished match's parsed `lists` into raw shot rows, home shots first."""
    derived_exprs = _shot_columns()
    column_names = [
        "league",
        "season",
        *(
            name
            for name in RAW_DATASETS["shots"]
            if name not in ("row_no", "season_label")
        ),
    ]
    return _explode_shot_records(responses, "record").select(
        *aliased_columns(
            **{name: derived_exprs.get(name, name) for name in column_names}
        )
    )


def _select_failed_responses(responses: DataFrame) -> DataFrame:
    reason_expr = "IF(answered, 'unreadable', 'no_response') AS reason"
    return responses.filter("lists IS NULL").selectExpr(
        "league", "season", "match_id", reason_expr
    )


def find_unanswered_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Return finished matches without a valid shot response, with the reason: `no_response` or `unreadable`."""
    return _select_failed_responses(join_shot_responses(open_tables(spark, source)))


def report_unanswered_matches(responses: DataFrame, report_dir: str) -> None:
    """Write a CSV of the matches from `join_shot_responses` that lack a valid response, so they can be refetched."""
    csv_writer(_select_failed_responses(responses)).save(
        f"{report_dir}/unanswered_matches"
    )
    log.info(
        "finished matches without a readable shot response are listed in %s/unanswered_matches",
        report_dir,
    )


def flatten_match_shots(
    spark: SparkSession, source: Source, report_dir: str | None = None
) -> DataFrame:
    """Flatten the home and away shots of every finished match and enrich them with match attributes.

    Matches with a missing or malformed response do not fail the job; they are reported in `report_dir`.
    """
    responses = join_shot_responses(open_tables(spark, source))
    with atomic_overwrite(
        spark, report_dir or new_scratch_folder(spark, "feed-report")
    ) as staging_dir:
        report_unanswered_matches(responses, staging_dir)
    return unnest_shots(responses)


def _raw_columns(
    records: DataFrame,
    dataset: str,
    declared_fields: Sequence[str],
    derived_exprs: Mapping[str, str],
) -> list[Column]:
    """Return a raw dataset's columns except `row_no`, followed by one column per undeclared key in `fields`."""
    columns = {
        name: derived_exprs.get(name, name)
        for name in RAW_DATASETS[dataset]
        if name != "row_no"
    }
    reserved_names = (
        RAW_DATASETS[dataset].keys() | CLEAN_DATASETS[f"{dataset}_clean"].keys()
    )
    return [
        *aliased_columns(**columns | {"season_label": _SEASON_LABEL}),
        *infer_extra_columns(records, "fields", declared_fields, reserved_names),
    ]


def _build_raw_dataset(
    records: DataFrame,
    dataset: str,
    declared_fields: Sequence[str],
    derived_exprs: Mapping[str, str],
    sort_keys: Sequence[str],
) -> DataFrame:
    """Build a raw dataset with `row_no` ordered by `sort_keys`, so deduplication does not depend on arrival order."""
    records = materialize(records)
    numbered = with_monotonic_id(
        records, [F.expr(derived_exprs.get(name, name)) for name in sort_keys], "row_no"
    )
    return numbered.select(
        "row_no", *_raw_columns(records, dataset, declared_fields, derived_exprs)
    )


def raw_matches(feed_leagues: DataFrame) -> DataFrame:
    """Build the raw matches dataset, ordered by season and ID, with nested values serialized as dict strings."""
    derived_exprs = {
        "id": parse_number("record.id", "bigint"),
        "isresult": "record.isResult",
        "datetime": "record.datetime",
    }
    derived_exprs |= {
        name.lower(): encode_dict(f"record.{name}") for name in _MATCH_DICT_FIELDS
    }
    declared_fields = ["id", "isResult", "datetime", *_MATCH_DICT_FIELDS]
    sort_keys = ["season", "id", "league", "place"]
    return _build_raw_dataset(
        _extract_list_records(feed_leagues, "matches"),
        "matches",
        declared_fields,
        derived_exprs,
        sort_keys,
    )


def raw_players(feed_leagues: DataFrame, as_text: Sequence[str] = ()) -> DataFrame:
    """Build the raw players dataset. Declared fields listed in `as_text` are also emitted as extra columns."""
    declared_fields = [name for name in _PLAYER_FIELDS if name not in as_text]
    derived_exprs = _cast_fields(_PLAYER_FIELDS, "players")
    return _build_raw_dataset(
        _extract_list_records(feed_leagues, "players"),
        "players",
        declared_fields,
        derived_exprs,
        ["season", "league", "place"],
    )


def raw_team_stats(feed_leagues: DataFrame) -> DataFrame:
    """Build the raw team stats dataset from team histories, with nested values serialized as dict strings."""
    derived_exprs = {field.lower(): f"record.{field}" for field in _HISTORY_FIELDS}
    derived_exprs |= {
        name: encode_dict(f"record.{name}") for name in _HISTORY_DICT_FIELDS
    }
    declared_fields = [*_HISTORY_FIELDS, *_HISTORY_DICT_FIELDS]
    sort_keys = ["season", "league", "team_name", "place"]
    return _build_raw_dataset(
        _extract_history_records(feed_leagues),
        "team_stats",
        declared_fields,
        derived_exprs,
        sort_keys,
    )


def raw_shots(responses: DataFrame) -> DataFrame:
    """Build the raw shots dataset, ordered by match, side and array index.

    Expects the output of `join_shot_responses` with `all_fields=True`.
    """
    sorted_responses = responses.orderBy(
        F.expr(parse_number("match_id", "bigint")), "season", "league", "place"
    )
    record = F.struct(
        [get_last_map_value("fields", name).alias(name) for name in _SHOT_FIELDS]
    )
    match_fields = [
        "match_id",
        "h_a",
        "h_team",
        "a_team",
        "h_goals",
        "a_goals",
        "date",
        "season",
    ]
    columns = _raw_columns(
        _explode_shot_records(responses, "fields"),
        "shots",
        [*_SHOT_FIELDS, *match_fields],
        _shot_columns(),
    )
    new_columns = {"row_no": F.monotonically_increasing_id(), "record": record}
    numbered = _explode_shot_records(sorted_responses, "fields").withColumns(
        new_columns
    )
    return numbered.select("row_no", *columns)
