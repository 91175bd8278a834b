"""DuckDB reference queries for the form analyses."""

from goalmouth.analysis.totals_sql import GOALS, SEASON_SHOTS

ROLLING_TOTALS = f"""
SELECT *, sum(xg) OVER frame AS frame_xg, (sum(goals) OVER frame)::BIGINT AS frame_goals,
       (sum(attempts) OVER frame)::BIGINT AS frame_shots, lag(xg) OVER frame AS xg_before,
       row_number() OVER (PARTITION BY team_id, season_name ORDER BY kick_off NULLS LAST, match_id) AS match_num
FROM (
    SELECT team_id, match_id, team_name, season_name, match_date AS kick_off,
           round(sum(xg_value), 3) AS xg, {GOALS} AS goals, count(*) AS attempts
    FROM {SEASON_SHOTS} JOIN teams USING (team_id)
    GROUP BY ALL
)
WINDOW frame AS (PARTITION BY team_id ORDER BY kick_off NULLS LAST, match_id ROWS 4 PRECEDING)
"""

ROLLING_FORM = f"""
SELECT team_id, match_id, team_name, season_name, kick_off::DATE AS match_date, xg::DOUBLE AS match_xg,
       goals AS match_goals, attempts AS match_shots, frame_xg::DOUBLE AS rolling_5_xg, frame_goals AS rolling_5_goals,
       (frame_goals - frame_xg)::DOUBLE AS rolling_5_xg_delta, frame_shots AS rolling_5_shots, match_num
FROM ({ROLLING_TOTALS})
"""

FORM_PEAKS = f"""
SELECT team_id, match_id, team_name, season_name, kick_off::DATE AS match_date, match_num,
       round(frame_xg, 2)::DOUBLE AS rolling_5_xg, frame_goals AS rolling_5_goals
FROM ({ROLLING_TOTALS})
WHERE match_num >= 5
ORDER BY rolling_5_xg DESC, team_id, match_id
LIMIT 10
"""

FORM_VOLATILITY = f"""
SELECT team_name, season_name, max(level)::DOUBLE AS peak_rolling_xg, min(level)::DOUBLE AS trough_rolling_xg,
       (max(level) - min(level))::DOUBLE AS xg_volatility
FROM (SELECT *, round(frame_xg, 2) AS level FROM ({ROLLING_TOTALS}) WHERE match_num >= 5)
GROUP BY 1, 2
ORDER BY xg_volatility DESC, team_name, season_name
LIMIT 15
"""

FORM_COLLAPSE = f"""
WITH peaks AS (
    SELECT *, max(frame_xg) OVER (PARTITION BY team_id, season_name ORDER BY match_num) AS peak
    FROM ({ROLLING_TOTALS})
    WHERE match_num >= 5
)
SELECT team_id, season_name, match_id AS trough_match_id, peak::DOUBLE AS peak_xg, frame_xg::DOUBLE AS trough_xg,
       (peak - frame_xg)::DOUBLE AS xg_fall
FROM peaks
QUALIFY row_number() OVER (PARTITION BY team_id, season_name ORDER BY peak - frame_xg DESC, match_num) = 1
"""

FORM_LAST_60_DAYS = """
WITH fixtures AS (
    SELECT *, match_date::DATE AS played_on FROM league_matches
    WHERE match_date IS NOT NULL AND home_team_id <> away_team_id
), sides AS (
    SELECT match_id, played_on, home_team_id AS team_id, sign(home_goals::BIGINT - away_goals) AS outcome,
           home_xg AS made, away_xg AS allowed
    FROM fixtures
    UNION ALL
    SELECT match_id, played_on, away_team_id, sign(away_goals::BIGINT - home_goals), away_xg, home_xg FROM fixtures
), history AS (
    SELECT now.match_id, now.team_id, past.outcome, past.made, past.allowed, now.played_on - past.played_on AS ago,
           ago <= 60 AND past.outcome + past.made + past.allowed IS NOT NULL AS counts
    FROM sides now LEFT JOIN sides past ON past.team_id = now.team_id AND past.played_on < now.played_on
)
SELECT match_id, team_id, count(*) FILTER (counts) AS matches,
       coalesce(sum([0, 1, 3][2 + outcome]) FILTER (counts), 0)::BIGINT AS points,
       coalesce(sum(made) FILTER (counts), 0)::DOUBLE AS xg_for,
       coalesce(sum(allowed) FILTER (counts), 0)::DOUBLE AS xg_against, min(ago)::INT AS rest_days
FROM history
GROUP BY 1, 2
"""
