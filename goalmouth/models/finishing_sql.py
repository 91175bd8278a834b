"""DuckDB SQL implementation of the finishing skill estimate."""

FINISHING_SKILL_SQL = """
WITH kept AS (
    SELECT player_id, count(*) AS shots, count(*) FILTER (is_goal) AS goals, sum(xg_value)::DOUBLE AS xg,
           sum(xg_value::DECIMAL(18, 4) * (1 - xg_value))::DOUBLE AS luck
    FROM shots
    GROUP BY player_id
    HAVING xg > 0 AND luck > 0
), spread AS (
    SELECT *, xg ^ 2 * greatest(sum((goals - xg) ^ 2 - luck) OVER () / sum(xg ^ 2) OVER (), 0) AS explained FROM kept
)
SELECT player_id, shots, goals, xg, explained / (explained + luck) AS weight, 1 + weight * (goals / xg - 1) AS skill
FROM spread
"""
