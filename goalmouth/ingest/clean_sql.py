"""DuckDB SQL for the cleaning jobs. Dict literals are parsed with regexes, so nested values are not supported."""

_QUOTED_STRING_PATTERN = r"""(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_VALUE_PATTERN = rf"(?:{_QUOTED_STRING_PATTERN}|None|True|False|-?\d[-+.\deE]*)"
_KEY_VALUE_PATTERN = rf"\s*{_QUOTED_STRING_PATTERN}\s*:\s*{_VALUE_PATTERN}\s*"

DICT_KEY_PATTERN = rf"$$({_QUOTED_STRING_PATTERN})\s*:\s*{_VALUE_PATTERN}$$"
SEASON_NAME = "replace(season_label, '_', '/')"


def null_if_missing(column: str) -> str:
    return (
        f"CASE WHEN {column} NOT IN ('', 'None', 'NA', 'null', 'nan') THEN {column} END"
    )


def parse_timestamp(column: str) -> str:
    parsed = f"try_cast({column} AS TIMESTAMP)"
    return f"CASE WHEN length({column}) = 19 AND {parsed}::VARCHAR = {column} THEN {parsed} END"


def measure(value: str) -> str:
    return (
        f"CASE WHEN NOT isnan({value}) THEN round_even({value} * 10000, 0) / 10000 END"
    )


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')"


def number(text: str, sql_type: str) -> str:
    number_pattern = r"[\d.]+([eE][-+]?\d+)?" if sql_type == "DOUBLE" else r"\d+"
    return rf"try_cast(regexp_extract({text}, '^\s*([-+]?{number_pattern})\s*$', 1) AS {sql_type})"


def is_dict(column: str) -> str:
    return rf"regexp_full_match({column}, $$\s*\{{(?:{_KEY_VALUE_PATTERN},)*(?:{_KEY_VALUE_PATTERN})?\s*\}}\s*$$)"


def _extract_dict_value(column: str, key: str, default: str) -> str:
    token = rf"""regexp_extract({column}, $$^\s*\{{(?:{_KEY_VALUE_PATTERN},)*\s*['"]{key}['"]\s*:\s*({_VALUE_PATTERN})$$, 1)"""
    json_escaped = rf"""replace(replace(replace({token}[2:-2], '\x', '\u00'), '\''', ''''), '"', '\"')"""
    return f"""CASE WHEN {is_dict(column)} IS NOT TRUE OR {token} = '' THEN '{default}'
        WHEN {token}[1] IN ('''', '"') THEN ('"' || {json_escaped} || '"') ->> '$' ELSE nullif({token}, 'None') END"""


def _extract_integer(column: str, key: str, sql_type: str = "INT") -> str:
    return number(_extract_dict_value(column, key, "0"), sql_type)


def _extract_metric(column: str, key: str) -> str:
    return measure(number(_extract_dict_value(column, key, "0"), "DOUBLE"))


def _club_expressions(column: str, prefix: str) -> str:
    return f"""{_extract_integer(column, "id", "BIGINT")} AS {prefix}_id, {_extract_dict_value(column, "title", "")} AS {prefix}_name,
        {_extract_dict_value(column, "short_title", "")} AS {prefix}_short"""


def _apply_to_columns(transform, *columns: str) -> str:
    return ", ".join(f"{transform(column)} AS {column}" for column in columns)


CLEAN_SHOTS = f"""
SELECT row_no, {_apply_to_columns(null_if_missing, "league")}, id AS shot_id, match_id, player_id, {_apply_to_columns(null_if_missing, "player")},
       {null_if_missing("h_team")} AS home_team_name, {null_if_missing("a_team")} AS away_team_name, {_apply_to_columns(null_if_missing, "h_a")},
       {measure("xg")} AS xg_value, result IS NOT DISTINCT FROM 'Goal' AS is_goal, {_apply_to_columns(null_if_missing, "result", "situation")},
       {null_if_missing("shottype")} AS body_part, minute, {measure("x")} AS x_coord, {measure("y")} AS y_coord, h_goals, a_goals,
       {parse_timestamp("date")} AS match_date, season, {SEASON_NAME} AS season_name, {_apply_to_columns(null_if_missing, "player_assisted")},
       {null_if_missing("lastaction")} AS last_action
FROM raw_shots
WHERE result IS DISTINCT FROM 'OwnGoal'
"""

_POSITION = f"upper({trimmed('position')})"

CLEAN_PLAYERS = f"""
SELECT row_no, league, id AS player_id, {null_if_missing("player_name")} AS full_name,
       CASE WHEN {_POSITION} LIKE 'GK%' THEN 'GK' WHEN {_POSITION} LIKE 'D%' THEN 'DF'
            WHEN {_POSITION} LIKE 'M%' THEN 'MF' WHEN {_POSITION} LIKE 'F%' THEN 'FW' ELSE 'Unknown' END AS position,
       {trimmed(f"string_split({null_if_missing('team_title')}, ',')[-1]")} AS team_name, {SEASON_NAME} AS season_name,
       games, goals, {_apply_to_columns(measure, "xg", "xa", "npxg", "xgchain", "xgbuildup")}
FROM raw_players
"""

CLEAN_MATCHES = f"""
SELECT row_no, league, id AS match_id, {_club_expressions("h", "home_team")}, {_club_expressions("a", "away_team")},
       {_extract_integer("goals", "h")} AS home_goals, {_extract_integer("goals", "a")} AS away_goals,
       {_extract_metric("xg", "h")} AS home_xg, {_extract_metric("xg", "a")} AS away_xg, {_extract_metric("forecast", "w")} AS forecast_w,
       {_extract_metric("forecast", "d")} AS forecast_d, {_extract_metric("forecast", "l")} AS forecast_l,
       {parse_timestamp("datetime")} AS match_date, {SEASON_NAME} AS season_name
FROM raw_matches
"""

CLEAN_TEAM_STATS = f"""
SELECT row_no, {_apply_to_columns(null_if_missing, "league", "team_name")}, season, {_apply_to_columns(null_if_missing, "h_a")},
       {_apply_to_columns(measure, "xg", "xga", "npxg", "npxga", "npxgd", "xpts")}, deep, deep_allowed, scored, missed,
       {_apply_to_columns(null_if_missing, "result")}, {_extract_integer("ppda", "att")} AS ppda_att, {_extract_integer("ppda", "def")} AS ppda_def,
       {_extract_integer("ppda_allowed", "att")} AS ppda_allowed_att, {_extract_integer("ppda_allowed", "def")} AS ppda_allowed_def,
       {parse_timestamp("date")} AS match_date, {SEASON_NAME} AS season_name
FROM raw_team_stats
"""

TEAM_MASTER = f"""
SELECT team_id, team_name, team_short AS short_name, country, league
FROM (SELECT {_club_expressions("h", "team")}, country, league, 1 AS turn, row_no FROM raw_matches
      UNION ALL
      SELECT {_club_expressions("a", "team")}, country, league, 2, row_no FROM raw_matches)
WHERE team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY turn, row_no) = 1
ORDER BY team_id
"""

SEASON_MASTER = f"""
SELECT {SEASON_NAME} AS season_name, league, arg_min(country, row_no) AS country, start_date, end_date
FROM raw_matches JOIN (VALUES ('2023_24', DATE '2023-08-11', DATE '2024-05-19'),
                              ('2024_25', DATE '2024-08-16', DATE '2025-05-25'),
                              ('2025_26', DATE '2025-08-15', DATE '2026-05-24'))
    calendar (season_label, start_date, end_date) USING (season_label)
GROUP BY season_label, league, start_date, end_date
"""
