"""DuckDB SQL for the warehouse summary: row counts and xG totals per table and season."""

_MATCH_SEASON_JOIN = (
    "LEFT JOIN league_matches USING (match_id) LEFT JOIN seasons USING (season_id)"
)

WAREHOUSE_CONTENTS_SQL = f"""
SELECT table_name, season_name, count(*) AS row_count, sum(xg)::DOUBLE AS xg_sum
FROM (SELECT 'shots' AS table_name, season_name, xg_value AS xg FROM shots {_MATCH_SEASON_JOIN}
      UNION ALL SELECT 'team_match_stats', season_name, xg_for FROM team_match_stats {_MATCH_SEASON_JOIN}
      UNION ALL SELECT 'league_matches', season_name, home_xg FROM league_matches LEFT JOIN seasons USING (season_id)
      UNION ALL SELECT 'seasons', season_name, NULL FROM seasons
      UNION ALL SELECT 'teams', NULL, NULL FROM teams
      UNION ALL SELECT 'players', NULL, NULL FROM players)
GROUP BY 1, 2
"""
