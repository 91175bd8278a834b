"""DuckDB SQL equivalents of the reports, using their default arguments."""

from goalmouth.analysis.form_sql import ROLLING_TOTALS
from goalmouth.analysis.matches_sql import MATCH_SHADOW
from goalmouth.analysis.players_sql import PLAYER_FINISHING
from goalmouth.analysis.reports import FEATURED_CLUB
from goalmouth.analysis.situations_sql import SHOT_SITUATIONS
from goalmouth.analysis.teams_sql import TEAM_SEASON_XG
from goalmouth.analysis.totals_sql import rounded_ratio

REPORT_TEAM_SUMMARY = f"""
SELECT * EXCLUDE (season_name) FROM ({TEAM_SEASON_XG}) WHERE season_name = '2023/24' ORDER BY xg_delta DESC, team_name
"""

REPORT_PLAYER_RANKING = f"""
SELECT season_rank AS rank, player_id, full_name, team_name, position, shots, goals, xg, xg_delta, finishing_ratio
FROM ({PLAYER_FINISHING})
WHERE season_name = '2024/25' AND season_rank <= 15
ORDER BY rank, player_id, team_name
"""

REPORT_LUCKY_MATCHES = f"""
SELECT * EXCLUDE (season_name, actual_winner, xg_winner)
FROM ({MATCH_SHADOW})
WHERE season_name = '2023/24' AND verdict LIKE '%lucky_win'
ORDER BY match_date NULLS LAST, match_id
"""

REPORT_SITUATION_QUALITY = f"""
SELECT * EXCLUDE (verdict), {rounded_ratio("100 * goals", "shots", 2)} AS actual_conv_pct, verdict
FROM ({SHOT_SITUATIONS})
ORDER BY avg_xg_per_shot DESC, situation, body_part, season_name
"""

REPORT_SITUATIONS = f"""
FROM ({REPORT_SITUATION_QUALITY}) WHERE season_name = '2024/25' ORDER BY avg_xg_per_shot DESC, situation, body_part
"""

_CLUB_ROLLING_TOTALS = f"FROM ({ROLLING_TOTALS}) WHERE team_name = '{FEATURED_CLUB}'"
_MATCH_ORDER_BY = "ORDER BY team_id, kick_off NULLS LAST, match_id"
_FORM_METRICS = """xg::DOUBLE AS match_xg, goals AS match_goals, frame_xg::DOUBLE AS rolling_5_xg,
       frame_goals AS rolling_5_goals, (frame_goals - frame_xg)::DOUBLE AS rolling_5_xg_delta"""

FORM_TEAM_TIMELINE = f"""
SELECT team_id, match_id, match_num, kick_off::DATE AS match_date, season_name, {_FORM_METRICS},
       xg_before::DOUBLE AS prev_match_xg
{_CLUB_ROLLING_TOTALS}
{_MATCH_ORDER_BY}
"""

REPORT_ROLLING_FORM = f"""
SELECT team_id, match_id, season_name, match_num, kick_off::DATE AS match_date, {_FORM_METRICS}
{_CLUB_ROLLING_TOTALS} AND match_num >= 5
{_MATCH_ORDER_BY}
"""

REPORT_SEASON_FORM = f"""
SELECT team_id, match_id, match_num, match_date, rolling_5_xg, rolling_5_xg_delta
FROM ({REPORT_ROLLING_FORM})
WHERE season_name = '2023/24'
ORDER BY team_id, match_num
"""

REPORT_SEASON_PODIUM = f"""
SELECT player_id, full_name, team_name, season_name, xg_delta, season_rank
FROM ({PLAYER_FINISHING})
WHERE season_rank <= 3
ORDER BY season_name, season_rank, player_id, team_name
"""

REPORT_VERDICT_COUNTS = f"SELECT verdict, count(*) AS matches FROM ({MATCH_SHADOW}) GROUP BY 1 ORDER BY 2 DESC, 1"
