"""DuckDB SQL for the row counts reported by the landing and cleaning jobs."""

from goalmouth.ingest import clean_sql, feeds_sql

LANDED_ROW_COUNTS = f"""
WITH landed AS (
    SELECT season_label, 'matches' AS dataset FROM ({feeds_sql.MATCH_LIST})
    UNION ALL SELECT season_label, 'players' FROM ({feeds_sql.PLAYER_LIST})
    UNION ALL SELECT {feeds_sql.SEASON_LABEL}, 'team_stats' FROM ({feeds_sql.TEAM_HISTORY})
    UNION ALL SELECT {feeds_sql.SEASON_LABEL}, 'shots' FROM ({feeds_sql.MATCH_SHOTS})
), files AS (
    SELECT DISTINCT {feeds_sql.SEASON_LABEL} AS season_label,
           unnest(['matches', 'players', 'team_stats', 'shots']) AS dataset
    FROM feed_leagues
)
SELECT season_label, dataset, count(landed.dataset) AS row_count
FROM files LEFT JOIN landed USING (season_label, dataset)
GROUP BY 1, 2
"""

_UNDATED = "count(*) FILTER (match_date IS NULL)"

CLEAN_ROW_COUNTS = f"""
SELECT 'shots_clean' AS dataset, count(*) AS row_count, {_UNDATED} AS undated, count(*) FILTER (is_goal) AS goals
FROM ({clean_sql.CLEAN_SHOTS})
UNION ALL SELECT 'players_clean', count(*), NULL, NULL FROM raw_players
UNION ALL SELECT 'matches_clean', count(*), {_UNDATED}, NULL FROM ({clean_sql.CLEAN_MATCHES})
UNION ALL SELECT 'team_stats_clean', count(*), {_UNDATED}, NULL FROM ({clean_sql.CLEAN_TEAM_STATS})
UNION ALL SELECT 'teams_master', count(*), NULL, NULL FROM ({clean_sql.TEAM_MASTER})
UNION ALL SELECT 'seasons_master', count(*), NULL, NULL FROM ({clean_sql.SEASON_MASTER})
"""
