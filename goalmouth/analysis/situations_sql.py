"""DuckDB SQL equivalents of the situation analyses."""

from goalmouth.analysis.totals_sql import GOALS, SEASON_SHOTS, rounded_ratio

_MEAN_XG = rounded_ratio("sum(xg_value)", "count(*)", 4)
_GOAL_PERCENT = rounded_ratio(f"100 * {GOALS}", "count(*)", 2)

_RATES = f"""count(*) AS shots, {GOALS} AS goals, {_MEAN_XG} AS avg_xg_per_shot,
       {rounded_ratio(GOALS, "count(*)", 4)} AS actual_conv_rate"""

_VERDICT = "['under_expected', 'on_expected', 'over_expected'][2 + sign(actual_conv_rate - avg_xg_per_shot)] AS verdict"

SHOT_SITUATIONS = f"""
SELECT situation, body_part, season_name, {_RATES}, {_VERDICT}
FROM {SEASON_SHOTS}
GROUP BY 1, 2, 3
HAVING count(*) >= 30
"""

SITUATION_BODY_PART = f"""
SELECT situation, body_part, {_RATES}, {rounded_ratio("100 * sum(xg_value)", "count(*)", 2)} AS model_conv_pct,
       {_GOAL_PERCENT} AS actual_conv_pct, {_VERDICT}
FROM shots
GROUP BY 1, 2
HAVING count(*) >= 50
ORDER BY avg_xg_per_shot DESC, situation, body_part
"""

SITUATION_DANGER = f"""
SELECT situation, count(*) AS total_shots, {_MEAN_XG} AS avg_xg, {GOALS} AS goals, {_GOAL_PERCENT} AS conversion_pct,
       round(sum(xg_value), 1)::DOUBLE AS total_xg,
       {rounded_ratio("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS shot_share_pct
FROM shots
GROUP BY situation
ORDER BY avg_xg DESC, situation
"""

SITUATION_SEASON_TREND = f"""
SELECT season_name, situation, count(*) AS shots, {_MEAN_XG} AS avg_xg, {_GOAL_PERCENT} AS conversion_pct
FROM {SEASON_SHOTS}
GROUP BY 1, 2
ORDER BY season_name, avg_xg DESC, situation
"""

XG_CALIBRATION = f"""
SELECT body_part, least(greatest(floor(20 * xg_value), 0), 19)::INT AS band, count(*) AS shots, {GOALS} AS goals,
       avg(xg_value) AS mean_xg, avg(is_goal::INT) AS goal_rate, avg((xg_value - is_goal::INT) ^ 2) AS brier
FROM shots
GROUP BY 1, 2
"""

XG_QUANTILES = """
SELECT situation, body_part, count(*) AS shots,
       list_sort(list(xg_value))[(10 * count(*) + 99) // 100]::DOUBLE AS p10,
       list_sort(list(xg_value))[(50 * count(*) + 99) // 100]::DOUBLE AS p50,
       list_sort(list(xg_value))[(90 * count(*) + 99) // 100]::DOUBLE AS p90,
       list_sort(list(xg_value))[(99 * count(*) + 99) // 100]::DOUBLE AS p99
FROM shots
GROUP BY 1, 2
"""
