"""DuckDB SQL for a full recompute of the refreshed team season totals."""

from goalmouth.analysis.totals_sql import GOALS, SEASON_SHOTS
from goalmouth.ingest.clean_sql import SEASON_NAME, measure

REFRESHED_TEAM_SEASON_XG = f"""
WITH delivered AS (
    SELECT *, if(h_a = 'h', h_team, a_team) AS club
    FROM raw_shots
    WHERE result IS DISTINCT FROM 'OwnGoal' AND xg BETWEEN 0 AND 1 AND club IN (SELECT team_name FROM teams)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
), counted AS (
    SELECT team_name, season_name, xg_value, is_goal, false AS is_new FROM {SEASON_SHOTS} JOIN teams USING (team_id)
    UNION ALL
    SELECT club, {SEASON_NAME}, ({measure("xg")})::DECIMAL(6, 4), result = 'Goal', true
    FROM delivered ANTI JOIN shots ON shot_id = id
)
SELECT team_name, season_name, count(*) AS total_shots, count(*) FILTER (is_new) AS new_shots, {GOALS} AS actual_goals,
       round(sum(xg_value), 2)::DOUBLE AS total_xg, round({GOALS} - sum(xg_value), 2)::DOUBLE AS xg_delta
FROM counted
GROUP BY 1, 2
"""
