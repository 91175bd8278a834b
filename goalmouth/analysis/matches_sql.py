"""DuckDB reference queries for the match analyses."""

from goalmouth.analysis.totals_sql import rounded_ratio

_MATCHES_WITH_SHOTS = (
    "FROM league_matches m WHERE match_id IN (SELECT match_id FROM shots)"
)

_SHOT_XG = f"""
SELECT * REPLACE (
    (SELECT round(sum(xg_value), 2) FROM shots WHERE match_id = m.match_id AND team_id = home_team_id) AS home_xg,
    (SELECT round(sum(xg_value), 2) FROM shots WHERE match_id = m.match_id AND team_id = away_team_id) AS away_xg
) {_MATCHES_WITH_SHOTS}
"""


def _classify_matches(matches_query: str) -> str:
    return f"""
    SELECT *,
           ['away', 'draw', 'home'][2 + coalesce(sign(home_goals::BIGINT - away_goals), 0)] AS actual_winner,
           ['away', 'draw', 'home'][2 + coalesce(sign(home_xg - away_xg), 0)] AS xg_winner,
           CASE WHEN 'draw' IN (actual_winner, xg_winner)
                THEN if(home_goals = away_goals AND abs(home_xg - away_xg) > 1, 'misleading_draw', 'draw_matched_xg')
                WHEN actual_winner = xg_winner THEN 'deserved_' || actual_winner || '_win'
                ELSE actual_winner || '_lucky_win' END AS verdict
    FROM ({matches_query})
    """


def _format_match_verdicts(matches_query: str) -> str:
    return f"""
    SELECT match_id, hosts.team_name AS home_team, guests.team_name AS away_team, season_name,
           match_date::DATE AS match_date, home_goals, away_goals, round(home_xg, 2)::DOUBLE AS home_xg,
           round(away_xg, 2)::DOUBLE AS away_xg, actual_winner, xg_winner, verdict
    FROM ({_classify_matches(matches_query)})
    JOIN seasons USING (season_id)
    JOIN teams hosts ON hosts.team_id = home_team_id
    JOIN teams guests ON guests.team_id = away_team_id
    """


MATCH_SHADOW = _format_match_verdicts(_SHOT_XG)

MATCH_EARLIEST_VERDICTS = f"FROM ({_format_match_verdicts(_MATCHES_WITH_SHOTS)}) ORDER BY match_date NULLS LAST, match_id LIMIT 20"

MATCH_LUCKY_WINS = f"""
SELECT team_name, count(*) AS lucky_wins
FROM ({_classify_matches(_SHOT_XG)}) JOIN teams ON team_id = if(actual_winner = 'home', home_team_id, away_team_id)
WHERE verdict LIKE '%lucky_win'
GROUP BY team_name
ORDER BY lucky_wins DESC, team_name
LIMIT 15
"""

MATCH_UNLUCKY_LOSSES = f"""
SELECT team_name, count(*) AS unlucky_losses
FROM ({_classify_matches(_SHOT_XG)}) JOIN teams ON team_id = if(xg_winner = 'home', home_team_id, away_team_id)
WHERE verdict LIKE '%lucky_win'
GROUP BY team_name
ORDER BY unlucky_losses DESC, team_name
LIMIT 15
"""

MATCH_VERDICT_DISTRIBUTION = f"""
SELECT verdict, count(*) AS matches, {rounded_ratio("100 * count(*)", "(SELECT count(*) FROM league_matches)", 1)} AS pct
FROM ({_classify_matches(_SHOT_XG)})
GROUP BY verdict
ORDER BY matches DESC, verdict
"""

FORECAST_ACCURACY = """
WITH known AS (
    SELECT league, season_name, forecast_w::DOUBLE AS w, forecast_d::DOUBLE AS d, forecast_l::DOUBLE AS l,
           (home_goals > away_goals)::INT AS won, (home_goals = away_goals)::INT AS drawn,
           (home_goals < away_goals)::INT AS lost
    FROM league_matches JOIN seasons USING (season_id)
    WHERE w + d + l + won IS NOT NULL
)
SELECT league, season_name, count(*) AS matches, avg((w - won) ^ 2 + (d - drawn) ^ 2 + (l - lost) ^ 2) AS brier,
       avg(-ln(greatest(w * won + d * drawn + l * lost, 0.0001))) AS log_loss,
       avg(CASE WHEN w >= d AND w >= l THEN won WHEN d >= l THEN drawn ELSE lost END) AS hit_rate
FROM known
GROUP BY league, season_name
"""

DERIVE_GAMEWEEKS = """
WITH numbered AS (
    SELECT match_id, team_id, row_number() OVER (PARTITION BY season_id, team_id ORDER BY match_date, match_id) AS n
    FROM (SELECT DISTINCT match_id, season_id, match_date, unnest([home_team_id, away_team_id]) AS team_id
          FROM league_matches WHERE match_date IS NOT NULL)
)
SELECT m.match_id, season_id, h.n::INT AS home_match_num, a.n::INT AS away_match_num, greatest(h.n, a.n)::INT AS gw
FROM league_matches m
LEFT JOIN numbered h ON h.match_id = m.match_id AND h.team_id = home_team_id
LEFT JOIN numbered a ON a.match_id = m.match_id AND a.team_id = away_team_id
"""
