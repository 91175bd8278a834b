"""DuckDB SQL for team xG computed directly from the feeds. Checks only the warehouse's shooter and xG constraints."""

from goalmouth.ingest.clean_sql import measure
from goalmouth.ingest.feeds_sql import (
    MATCH_LIST,
    INDEXED_SHOTS,
    PLAYER_LIST,
    SEASON_LABEL,
)

FEED_TEAM_XG_SQL = f"""
WITH titles AS (
    SELECT title
    FROM (SELECT season_label, id, unnest([1, 2]) AS turn, unnest([home_id, away_id]) AS team_id,
                 unnest([home_title, away_title]) AS title
          FROM ({MATCH_LIST}))
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY turn, season_label, id) = 1
), attempts AS (
    SELECT if(h_a = 'h', h_team, a_team) AS team_name, replace({SEASON_LABEL}, '_', '/') AS season_name, result,
           ({measure("xg")})::DECIMAL(18, 4) AS xg_value, player_id IN (SELECT id FROM ({PLAYER_LIST})) AS known
    FROM ({INDEXED_SHOTS})
    WHERE result IS DISTINCT FROM 'OwnGoal' AND team_name IN (FROM titles)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_id, h_a DESC, place) = 1
)
SELECT team_name, season_name, count(*) AS total_shots, count(*) FILTER (result = 'Goal') AS actual_goals,
       round(sum(xg_value), 2)::DOUBLE AS total_xg, round(actual_goals - sum(xg_value), 2)::DOUBLE AS xg_delta
FROM attempts
WHERE NOT EXISTS (FROM attempts WHERE known IS NOT TRUE OR xg_value IS NULL)
GROUP BY 1, 2
"""
