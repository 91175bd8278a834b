"""DuckDB SQL queries that resolve foreign keys against named lookup tables and select each table's new rows."""

from goalmouth.ingest.clean_sql import (
    CLEAN_MATCHES,
    CLEAN_PLAYERS,
    CLEAN_SHOTS,
    CLEAN_TEAM_STATS,
    SEASON_MASTER,
    TEAM_MASTER,
    number,
    trimmed,
)


def _cast_decimals(precision: int, **columns: str) -> str:
    return ", ".join(
        f"try_cast({expr} AS DECIMAL({precision}, 4)) AS {name}"
        for name, expr in columns.items()
    )


def _resolve_match_keys(seasons_table: str) -> str:
    season_lookup = f"SELECT max(season_id) FROM {seasons_table} s WHERE s.league = c.league AND s.season_name = c.season_name"
    return f"(SELECT *, ({season_lookup}) AS season_id FROM ({CLEAN_MATCHES}) c)"


def _resolve_shot_keys(teams_table: str) -> str:
    team_lookup = f"SELECT max(team_id) FROM {teams_table} WHERE team_name = if(h_a = 'h', home_team_name, away_team_name)"
    return f"(SELECT *, ({team_lookup}) AS team_id FROM ({CLEAN_SHOTS}))"


def _resolve_team_stat_keys(teams_table: str, matches_table: str) -> str:
    team_lookup = f"SELECT team_id FROM {teams_table} WHERE team_id = {number(trimmed('c.team_name'), 'BIGINT')}"
    match_lookup = f"""SELECT min(match_id) FROM {matches_table} m WHERE m.match_date::DATE = t.match_date::DATE
        AND team_id = CASE h_a WHEN 'h' THEN home_team_id WHEN 'a' THEN away_team_id END"""
    return f"(SELECT *, ({match_lookup}) AS match_id FROM (SELECT *, ({team_lookup}) AS team_id FROM ({CLEAN_TEAM_STATS}) c) t)"


NEW_SEASONS = f"""
SELECT (SELECT coalesce(max(season_id), 0) FROM seasons) + row_number() OVER (ORDER BY league, season_name)
           AS season_id, *
FROM ({SEASON_MASTER}) ANTI JOIN seasons USING (season_name, league)
"""

NEW_TEAMS = f"FROM ({TEAM_MASTER}) ANTI JOIN teams USING (team_id)"

MERGED_PLAYERS = f"""
WITH latest AS (
    FROM ({CLEAN_PLAYERS}) QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY season_name DESC, row_no DESC) = 1
)
SELECT *, 'kept' AS action FROM players ANTI JOIN latest USING (player_id)
UNION ALL
SELECT latest.player_id, latest.full_name, latest.position, nationality,
       if(players.player_id IS NULL, 'inserted', 'updated')
FROM latest LEFT JOIN players ON players.player_id = latest.player_id
"""


def select_new_matches(seasons_table: str = "seasons") -> str:
    return f"""
    SELECT match_id, season_id, home_team_id, away_team_id, match_date, NULL::INT AS gw, home_goals, away_goals,
           {_cast_decimals(6, home_xg="home_xg", away_xg="away_xg")},
           {_cast_decimals(5, forecast_w="forecast_w", forecast_d="forecast_d", forecast_l="forecast_l")}
    FROM {_resolve_match_keys(seasons_table)} ANTI JOIN league_matches USING (match_id)
    WHERE season_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY row_no) = 1
    """


def new_shots(teams_table: str = "teams") -> str:
    return f"""
    SELECT shot_id, match_id, player_id, team_id, {_cast_decimals(6, xg_value="xg_value")}, is_goal, result, situation,
           body_part, minute, {_cast_decimals(5, x_coord="x_coord", y_coord="y_coord")}, player_assisted, last_action
    FROM {_resolve_shot_keys(teams_table)} ANTI JOIN shots USING (shot_id)
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY row_no) = 1
    """


def select_new_team_stats(
    teams_table: str = "teams", matches_table: str = "league_matches"
) -> str:
    return f"""
    SELECT (SELECT coalesce(max(stat_id), 0) FROM team_match_stats) + row_number() OVER (ORDER BY match_id, team_id)
               AS stat_id,
           match_id, team_id, h_a, {_cast_decimals(6, xg_for="xg", xg_against="xga", npxg_for="npxg", npxg_against="npxga")},
           ppda_att, ppda_def, ppda_allowed_att, ppda_allowed_def, deep, deep_allowed, {_cast_decimals(5, xpts="xpts")},
           result, scored, missed
    FROM (FROM {_resolve_team_stat_keys(teams_table, matches_table)} ANTI JOIN team_match_stats USING (match_id, team_id)
          WHERE match_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY row_no) = 1)
    """


SKIP_AUDIT = f"""
SELECT 'league_matches' AS table_name, unnest(['accepted', 'no_season']) AS outcome,
       unnest([count(season_id), count(*) - count(season_id)]) AS row_count
FROM {_resolve_match_keys("seasons")}
UNION ALL
SELECT 'shots', unnest(['accepted', 'no_team']), unnest([count(team_id), count(*) - count(team_id)])
FROM {_resolve_shot_keys("teams")}
UNION ALL
SELECT 'shots', 'own_goal', count(*) FROM raw_shots WHERE result = 'OwnGoal'
UNION ALL
SELECT 'team_match_stats', unnest(['accepted', 'no_team', 'no_match']),
       unnest([count(match_id), count(*) - count(team_id), count(team_id) - count(match_id)])
FROM {_resolve_team_stat_keys("teams", "league_matches")}
"""
