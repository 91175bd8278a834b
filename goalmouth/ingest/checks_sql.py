"""DuckDB SQL implementation of the row-level data quality checks."""

from goalmouth.ingest.clean_sql import null_if_missing, measure, parse_timestamp

_SHOT_VIOLATION_CONDITIONS = {
    "repeated_id": "row_no > (SELECT min(row_no) FROM raw_shots earlier WHERE earlier.id = shot.id)",
    "missing_xg": "xg IS NULL OR isnan(xg)",
    "out_of_range": " OR ".join(
        f"(NOT isnan({column}) AND ({column} < 0 OR {column} > 1))"
        for column in ("xg", "x", "y")
    ),
    "missing_player": "player_id IS NULL",
    "unknown_player": """player_id IS NOT NULL
        AND player_id NOT IN (SELECT player_id FROM players UNION SELECT id FROM raw_players)""",
    "unknown_match": "match_id NOT IN (SELECT match_id FROM league_matches UNION SELECT id FROM raw_matches)",
    "bad_date": f"{parse_timestamp('date')} IS NULL",
    "too_long": """greatest(length(result), length(shottype)) > 20
        OR greatest(length(situation), length(lastaction)) > 30 OR length(player_assisted) > 100""",
}

DELIVERED_SHOT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT row_no, '{rule}' AS rule, id AS shot_id FROM raw_shots shot WHERE {condition}"
    for rule, condition in _SHOT_VIOLATION_CONDITIONS.items()
)

DELIVERY_CORRECTIONS = f"""
SELECT shot_id, shots.match_id, xg_value::DOUBLE AS stored_xg, {measure("xg")} AS delivered_xg,
       shots.result AS stored_result, {null_if_missing("latest.result")} AS delivered_result,
       shots.minute AS stored_minute, latest.minute AS delivered_minute
FROM shots JOIN (FROM raw_shots QUALIFY row_no = max(row_no) OVER (PARTITION BY id)) latest ON id = shot_id
WHERE stored_xg IS DISTINCT FROM delivered_xg OR stored_result IS DISTINCT FROM delivered_result
   OR stored_minute IS DISTINCT FROM delivered_minute
"""

MATCH_TOTAL_DISCREPANCIES = """
WITH sides AS (
    SELECT match_id, unnest(['h', 'a']) AS side, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([home_goals, away_goals]) AS match_goals
    FROM league_matches
    WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM shots WHERE match_id = s.match_id AND team_id = s.team_id) AS shot_count,
           (SELECT count(*) FROM shots WHERE match_id = s.match_id AND team_id = s.team_id AND is_goal) AS shot_goals,
           (SELECT count(*) FROM team_match_stats WHERE match_id = s.match_id AND team_id = s.team_id) AS stat_rows,
           (SELECT first(scored ORDER BY stat_id) FROM team_match_stats
            WHERE match_id = s.match_id AND team_id = s.team_id) AS stat_goals
    FROM sides s
)
FROM counted
WHERE (shot_count > 0 AND stat_rows = 1 AND shot_goals = match_goals AND stat_goals = match_goals) IS NOT TRUE
"""
