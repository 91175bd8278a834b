"""DuckDB SQL for the post-load tables and the load summary."""

from goalmouth.ingest.resolve_sql import (
    MERGED_PLAYERS,
    NEW_SEASONS,
    NEW_TEAMS,
    select_new_matches,
    new_shots,
    select_new_team_stats,
)
from goalmouth.ingest.rules_sql import build_rule_report_query
from goalmouth.schema import WAREHOUSE_TABLES


def _union_new_rows(table: str, new_rows_query: str) -> str:
    return f"SELECT *, false AS inserted FROM {table} UNION ALL SELECT *, true FROM ({new_rows_query})"


LOADED_SEASONS = _union_new_rows("seasons", NEW_SEASONS)
LOADED_TEAMS = _union_new_rows("teams", NEW_TEAMS)
LOADED_PLAYERS = MERGED_PLAYERS
LOADED_MATCHES = _union_new_rows("league_matches", select_new_matches())
LOADED_SHOTS = _union_new_rows("shots", new_shots())
LOADED_TEAM_MATCH_STATS = _union_new_rows("team_match_stats", select_new_team_stats())

_TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before,
        (SELECT count(*) FROM merged_{name}) - count(*) AS rows_new FROM {name}"""
    for name in WAREHOUSE_TABLES
)

LOAD_SUMMARY = f"""
WITH merged_seasons AS MATERIALIZED ({LOADED_SEASONS}),
merged_teams AS MATERIALIZED ({LOADED_TEAMS}),
merged_players AS MATERIALIZED ({LOADED_PLAYERS}),
merged_league_matches AS MATERIALIZED ({_union_new_rows("league_matches", select_new_matches("merged_seasons"))}),
merged_shots AS MATERIALIZED ({_union_new_rows("shots", new_shots("merged_teams"))}),
merged_team_match_stats AS MATERIALIZED (
    {_union_new_rows("team_match_stats", select_new_team_stats("merged_teams", "merged_league_matches"))}
),
checked AS (SELECT *, (SELECT sum(violations) = 0 FROM ({build_rule_report_query("merged_")})) AS committed FROM ({_TABLE_ROW_COUNTS}))
SELECT *, rows_before + if(committed, rows_new, 0) AS rows_after FROM checked
"""
