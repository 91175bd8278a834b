"""DuckDB SQL queries that flatten the feed responses."""

from goalmouth.ingest.clean_sql import number

SEASON_LABEL = "printf('%d_%02d', season, (season + 1) % 100)"


def _extract_text(path: str, json_column: str = "record") -> str:
    return f"({json_column} ->> '$.{path}')"


def _extract_number(path: str, sql_type: str, json_column: str = "record") -> str:
    return number(_extract_text(path, json_column), sql_type)


def _fields(sql_type: str, *paths: str) -> str:
    exprs = (
        (
            _extract_text(path)
            if sql_type == "VARCHAR"
            else _extract_number(path, sql_type)
        )
        for path in paths
    )
    return ", ".join(
        f"{expr} AS {path.lower().replace('.', '_')}"
        for expr, path in zip(exprs, paths)
    )


def _filter_json_responses(responses: str, json_type: str) -> str:
    parse_query = (
        f"SELECT DISTINCT * REPLACE (try_cast(body AS JSON) AS body) FROM {responses}"
    )
    return f"(FROM ({parse_query}) WHERE json_type(body) = '{json_type}')"


def _records(dataset: str) -> str:
    responses = _filter_json_responses(
        f"feed_leagues WHERE dataset = '{dataset}'", "ARRAY"
    )
    return f"(SELECT league, country, season, unnest(body::JSON[]) AS record FROM {responses})"


MATCH_LIST = f"""
SELECT league, {SEASON_LABEL} AS season_label, {_fields("BIGINT", "id")}, {_extract_text("isResult")}::BOOLEAN AS isresult,
       {_fields("VARCHAR", "datetime")},
       {_extract_number("h.id", "BIGINT")} AS home_id, {_extract_text("h.title")} AS home_title, {_extract_text("h.short_title")} AS home_short,
       {_extract_number("a.id", "BIGINT")} AS away_id, {_extract_text("a.title")} AS away_title, {_extract_text("a.short_title")} AS away_short,
       {_extract_number("goals.h", "INT")} AS home_goals, {_extract_number("goals.a", "INT")} AS away_goals,
       {_extract_number("xG.h", "DOUBLE")} AS home_xg, {_extract_number("xG.a", "DOUBLE")} AS away_xg,
       {_fields("DOUBLE", "forecast.w", "forecast.d", "forecast.l")}
FROM {_records("matches")}
"""

PLAYER_LIST = f"""
SELECT league, {SEASON_LABEL} AS season_label, {_fields("BIGINT", "id")},
       {_fields("VARCHAR", "player_name", "position", "team_title")}, {_fields("INT", "games", "goals")},
       {_fields("DOUBLE", "xG", "xA", "npxG", "xGChain", "xGBuildup")}
FROM {_records("players")}
"""

TEAM_HISTORY = f"""
SELECT league, season, team_name, {_fields("VARCHAR", "h_a", "date", "result")},
       {_fields("DOUBLE", "xG", "xGA", "npxG", "npxGA", "npxGD", "xpts")},
       {_fields("INT", "deep", "deep_allowed", "scored", "missed")},
       {_fields("INT", "ppda.att", "ppda.def", "ppda_allowed.att", "ppda_allowed.def")}
FROM (SELECT league, season, team.key AS team_name, unnest((team.value -> 'history')::JSON[]) AS record
      FROM (SELECT league, season, unnest(map_entries(body::MAP(VARCHAR, JSON))) AS team
            FROM {_filter_json_responses("feed_leagues WHERE dataset = 'teams'", "OBJECT")}))
"""

INDEXED_SHOTS = f"""
WITH lists AS (
    SELECT match_id, unnest(['h', 'a']) AS h_a, unnest([(body -> 'h')::JSON[], (body -> 'a')::JSON[]]) AS entries
    FROM {_filter_json_responses("feed_shots", "OBJECT")}
), listed_shots AS (
    SELECT match_id, h_a, unnest(entries) AS record, generate_subscripts(entries, 1) AS place FROM lists
), fixtures AS (
    SELECT league, season, record AS fixture FROM {_records("matches")} WHERE {_extract_text("isResult")} = 'true'
)
SELECT league, season, {_fields("BIGINT", "id")}, {number("match_id", "BIGINT")} AS match_id,
       {_fields("BIGINT", "player_id")}, {_fields("VARCHAR", "player")}, {_extract_text("h.title", "fixture")} AS h_team,
       {_extract_text("a.title", "fixture")} AS a_team, h_a, {_fields("DOUBLE", "xG", "X", "Y")},
       {_fields("VARCHAR", "result", "situation", "shotType")}, {_fields("INT", "minute")},
       {_extract_number("goals.h", "INT", "fixture")} AS h_goals, {_extract_number("goals.a", "INT", "fixture")} AS a_goals,
       {_extract_text("datetime", "fixture")} AS date, {_fields("VARCHAR", "player_assisted", "lastAction")}, place
FROM listed_shots JOIN fixtures ON match_id = {_extract_text("id", "fixture")}
"""

MATCH_SHOTS = f"SELECT * EXCLUDE (place) FROM ({INDEXED_SHOTS})"

UNANSWERED_MATCHES = f"""
SELECT *, if(match_id IN (SELECT match_id FROM feed_shots), 'unreadable', 'no_response') AS reason
FROM (SELECT league, season, {_extract_text("id")} AS match_id FROM {_records("matches")} WHERE {_extract_text("isResult")} = 'true')
ANTI JOIN {_filter_json_responses("feed_shots", "OBJECT")} USING (match_id)
"""
