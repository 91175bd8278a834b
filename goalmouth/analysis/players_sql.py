"""DuckDB reference queries for the player analyses."""

from goalmouth.analysis.totals_sql import GOALS, SEASON_SHOTS, rounded_ratio

_ENRICHED_SHOTS = (
    f"{SEASON_SHOTS} JOIN teams USING (team_id) JOIN players USING (player_id)"
)

_FINISHING_METRICS = f"""count(*) AS shots, {GOALS} AS goals, round(sum(xg_value), 2)::DOUBLE AS xg,
       round({GOALS} - sum(xg_value), 2)::DOUBLE AS xg_delta,
       {rounded_ratio(GOALS, "sum(xg_value)", 3)} AS finishing_ratio"""

PLAYER_FINISHING = f"""
SELECT player_id, full_name, position, team_name, season_name, {_FINISHING_METRICS},
       rank() OVER (PARTITION BY season_name ORDER BY xg_delta DESC) AS season_rank
FROM {_ENRICHED_SHOTS}
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 20
"""

PLAYER_TOP_FINISHERS = f"""
SELECT season_name, season_rank AS rank, player_id, full_name, team_name, position, shots, goals, xg, xg_delta,
       finishing_ratio
FROM ({PLAYER_FINISHING})
WHERE season_rank <= 10
ORDER BY season_name, rank, player_id, team_name
"""

PLAYER_WORST_FINISHERS = f"""
SELECT full_name, position, team_name, season_name, {_FINISHING_METRICS}
FROM {_ENRICHED_SHOTS}
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 20
ORDER BY xg_delta, full_name, position NULLS LAST, team_name, season_name
LIMIT 10
"""

PLAYER_CONSISTENCY = f"""
WITH counted AS (
    SELECT player_id, season_name, round({GOALS} - sum(xg_value), 2) AS delta
    FROM {SEASON_SHOTS}
    GROUP BY 1, 2
    HAVING count(*) >= 20
)
SELECT player_id, full_name, count(*) AS seasons_played, sum(delta)::DOUBLE AS total_xg_delta,
       {rounded_ratio("sum(delta)", "count(*)", 2)} AS avg_xg_delta_per_season,
       array_to_string(list(concat(season_name, ': ', delta) ORDER BY season_name), ' | ') AS season_breakdown
FROM counted JOIN players USING (player_id)
GROUP BY 1, 2
HAVING count(*) = 3 AND sum(delta) > 0
ORDER BY sum(delta) DESC, player_id
LIMIT 10
"""

PENALTY_TAKERS = f"""
SELECT full_name, count(*) AS penalties, {GOALS} AS scored, round(sum(xg_value), 3)::DOUBLE AS total_xg,
       {rounded_ratio(f"100 * {GOALS}", "count(*)", 1)} AS conversion_pct,
       round({GOALS} - sum(xg_value), 2)::DOUBLE AS xg_delta
FROM shots JOIN players USING (player_id)
WHERE situation = 'Penalty'
GROUP BY full_name
HAVING count(*) >= 3
ORDER BY conversion_pct DESC, full_name
"""

ASSIST_PARTNERSHIPS = f"""
SELECT team_id, season_name, player_assisted, player_id, full_name, count(*) AS shots, {GOALS} AS goals,
       sum(xg_value)::DOUBLE AS xg, rank() OVER (PARTITION BY team_id, season_name ORDER BY sum(xg_value) DESC) AS rank
FROM {SEASON_SHOTS} JOIN players USING (player_id)
WHERE player_assisted <> ''
GROUP BY 1, 2, 3, 4, 5
QUALIFY rank <= 3
"""

FINISHING_PERSISTENCE = f"""
WITH rates AS (
    SELECT player_id, position, season_name,
           (({GOALS} - sum(xg_value)) * 10000)::BIGINT / (10000 * count(*)) AS finishing,
           (sum(xg_value) * 10000)::BIGINT / (10000 * count(*)) AS quality
    FROM {SEASON_SHOTS} JOIN players USING (player_id)
    GROUP BY 1, 2, 3
    HAVING count(*) >= 20
), calendar AS (
    SELECT season_name, lead(season_name) OVER (ORDER BY season_name) AS next_season_name
    FROM (SELECT DISTINCT season_name FROM seasons)
)
SELECT a.season_name, a.position, next_season_name, count(*) AS players,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.finishing) > 1 AND count(DISTINCT b.finishing) > 1
            THEN corr(a.finishing, b.finishing) END AS finishing_corr,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.quality) > 1 AND count(DISTINCT b.quality) > 1
            THEN corr(a.quality, b.quality) END AS quality_corr
FROM rates a
JOIN calendar ON calendar.season_name = a.season_name
JOIN rates b ON b.player_id = a.player_id AND b.season_name = next_season_name
GROUP BY 1, 2, 3
"""
