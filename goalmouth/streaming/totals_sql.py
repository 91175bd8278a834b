"""DuckDB reference queries for the final results of the streaming aggregations."""

from goalmouth.analysis.form_sql import ROLLING_FORM
from goalmouth.ingest.clean_sql import null_if_missing, parse_timestamp

MATCH_SCOREBOARD = """
SELECT match_id, count(*) FILTER (home) AS home_shots, count(*) FILTER (NOT home) AS away_shots,
       count(*) FILTER (home AND is_goal) AS home_goals, count(*) FILTER (NOT home AND is_goal) AS away_goals,
       coalesce(sum(xg_value) FILTER (home), 0)::DOUBLE AS home_xg,
       coalesce(sum(xg_value) FILTER (NOT home), 0)::DOUBLE AS away_xg, max(minute) AS last_minute,
       (home_goals > away_goals AND home_xg < away_xg) OR (home_goals < away_goals AND home_xg > away_xg)
           AS against_play
FROM (SELECT shots.*, team_id = home_team_id AS home
      FROM shots JOIN league_matches USING (match_id) WHERE team_id IN (home_team_id, away_team_id))
GROUP BY match_id
"""

LIVE_FORM = f"""
SELECT team_id, match_id, season_name, match_num, match_xg, match_goals, rolling_5_xg, rolling_5_goals
FROM ({ROLLING_FORM})
"""

WEEKLY_SITUATIONS = f"""
SELECT {null_if_missing("league")} AS league, date_trunc('week', {parse_timestamp("date")})::DATE AS week_start,
       {null_if_missing("situation")} AS situation, count(*) AS shots, count(*) FILTER (result = 'Goal') AS goals, sum(xg) AS xg
FROM (FROM raw_shots
      WHERE result IS DISTINCT FROM 'OwnGoal' AND xg BETWEEN 0 AND 1 AND {parse_timestamp("date")} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1)
GROUP BY 1, 2, 3
"""
