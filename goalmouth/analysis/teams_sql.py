"""DuckDB SQL equivalents of the team analyses."""

from goalmouth.analysis.totals_sql import GOALS, SEASON_SHOTS, rounded_ratio

TEAM_SEASON_XG = f"""
SELECT team_name, season_name, count(*) AS total_shots, round(sum(xg_value), 2)::DOUBLE AS total_xg,
       {GOALS} AS actual_goals, round({GOALS} - sum(xg_value), 2)::DOUBLE AS xg_delta,
       {rounded_ratio(GOALS, "sum(xg_value)", 3)} AS conversion_ratio
FROM {SEASON_SHOTS} JOIN teams USING (team_id)
GROUP BY team_name, season_name
ORDER BY season_name, xg_delta DESC, team_name
"""

TEAM_OVERPERFORMERS = (
    f"FROM ({TEAM_SEASON_XG}) ORDER BY xg_delta DESC, team_name, season_name LIMIT 10"
)

TEAM_UNDERPERFORMERS = (
    f"FROM ({TEAM_SEASON_XG}) ORDER BY xg_delta, team_name, season_name LIMIT 10"
)

TEAM_BEST_CONVERSION = f"""
SELECT season_name, team_name, conversion_ratio
FROM ({TEAM_SEASON_XG})
QUALIFY row_number() OVER (PARTITION BY season_name ORDER BY conversion_ratio DESC NULLS FIRST, team_name) = 1
ORDER BY season_name
"""

LEAGUE_TABLE = """
WITH played AS (
    FROM league_matches WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT season_id, match_id, home_team_id AS team_id, home_goals AS own, away_goals AS other FROM played
    UNION ALL
    SELECT season_id, match_id, away_team_id, away_goals, home_goals FROM played
), expected AS (
    SELECT match_id, team_id, xpts AS match_xpts
    FROM team_match_stats
    QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY stat_id) = 1
), standings AS (
    SELECT season_id, team_id, count(*) AS played, count(*) FILTER (own > other) AS wins,
           count(*) FILTER (own = other) AS draws, count(*) FILTER (own < other) AS losses,
           sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against, 3 * wins + draws AS points,
           sum(match_xpts)::DOUBLE AS xpts,
           sum(3 * (own > other)::INT + (own = other)::INT - match_xpts)::DOUBLE AS points_over_expected
    FROM sides LEFT JOIN expected USING (match_id, team_id)
    GROUP BY season_id, team_id
)
SELECT season_id, team_id,
       rank() OVER (PARTITION BY season_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
           AS place,
       * EXCLUDE (season_id, team_id)
FROM standings
"""

TEAM_PRESSING_BY_VENUE = """
WITH figures AS (
    FROM team_match_stats QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY stat_id) = 1
), venues AS (
    SELECT *, 'all' AS venue FROM figures
    UNION ALL SELECT *, 'home' FROM figures WHERE h_a = 'h'
    UNION ALL SELECT *, 'away' FROM figures WHERE h_a = 'a'
)
SELECT team_id, season_name, venue, count(*) AS matches,
       sum(ppda_att) FILTER (ppda_def IS NOT NULL) / nullif(sum(ppda_def) FILTER (ppda_att IS NOT NULL), 0) AS ppda,
       sum(ppda_allowed_att) FILTER (ppda_allowed_def IS NOT NULL)
           / nullif(sum(ppda_allowed_def) FILTER (ppda_allowed_att IS NOT NULL), 0) AS ppda_allowed,
       avg(deep) AS deep_per_match, sum(npxg_for - npxg_against)::DOUBLE AS npxg_diff
FROM venues JOIN league_matches USING (match_id) JOIN seasons USING (season_id)
GROUP BY team_id, season_name, venue
"""

GAME_STATE_XG = f"""
WITH timed AS (
    SELECT *, CASE WHEN team_id = home_team_id THEN 1 ELSE -1 END AS direction
    FROM {SEASON_SHOTS}
    WHERE minute IS NOT NULL AND team_id IN (home_team_id, away_team_id)
), scored AS (
    SELECT *, direction * sum(direction * is_goal::INT) OVER (
               PARTITION BY match_id ORDER BY minute::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS margin
    FROM timed
)
SELECT team_id, season_name,
       CASE WHEN margin > 0 THEN 'leading' WHEN margin < 0 THEN 'trailing' ELSE 'level' END AS state,
       count(*) AS shots, {GOALS} AS goals, sum(xg_value)::DOUBLE AS xg
FROM scored
GROUP BY ALL
"""

SHOT_ZONE_MAP = f"""
WITH placed AS (
    SELECT *, x_coord BETWEEN 0 AND 1 AND y_coord BETWEEN 0 AND 1 AS on_pitch FROM {SEASON_SHOTS}
), zones AS (
    SELECT team_id, season_name,
           CASE WHEN on_pitch THEN least(floor(10 * x_coord), 9) END::INT AS cell_x,
           CASE WHEN on_pitch THEN least(floor(5 * y_coord), 4) END::INT AS cell_y,
           count(*) AS shots, {GOALS} AS goals, sum(xg_value)::DOUBLE AS xg
    FROM placed
    GROUP BY ALL
)
SELECT *, shots / sum(shots) OVER (PARTITION BY team_id, season_name) AS shot_share FROM zones
"""
