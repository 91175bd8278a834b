"""DuckDB reference queries for the career analyses."""

from goalmouth.analysis.totals_sql import GOALS

_DATED_SHOTS = "shots JOIN league_matches USING (match_id) WHERE match_date IS NOT NULL"

PLAYER_CLUB_SPELLS = f"""
WITH appearances AS (
    SELECT player_id, match_id, team_id, match_date, count(*) AS attempts, {GOALS} AS scored, sum(xg_value) AS chances,
           row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id, team_id) AS in_career,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_date, match_id) AS at_club
    FROM {_DATED_SHOTS}
    GROUP BY 1, 2, 3, 4
)
SELECT player_id, (row_number() OVER career)::INT AS spell_no, team_id, lag(team_id) OVER career AS previous_team_id,
       min(match_date)::DATE AS first_day, max(match_date)::DATE AS last_day, count(*) AS matches,
       sum(attempts)::BIGINT AS shots, sum(scored)::BIGINT AS goals, sum(chances)::DOUBLE AS xg
FROM appearances
GROUP BY player_id, team_id, in_career - at_club
WINDOW career AS (PARTITION BY player_id ORDER BY min(in_career))
"""

PLAYER_GOAL_DROUGHTS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id, minute, shot_id) AS shot_no,
           row_number() OVER (PARTITION BY player_id, is_goal ORDER BY match_date, match_id, minute, shot_id) AS alike,
           count(*) OVER (PARTITION BY player_id) AS career_shots
    FROM {_DATED_SHOTS}
)
SELECT player_id, count(*) AS shots, sum(xg_value)::DOUBLE AS xg,
       arg_min(shot_id, shot_no) AS first_shot_id, arg_max(shot_id, shot_no) AS last_shot_id,
       min(match_date)::DATE AS first_day, max(match_date)::DATE AS last_day,
       max(shot_no) = max(career_shots) AS ongoing
FROM numbered
WHERE NOT is_goal
GROUP BY player_id, shot_no - alike
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, min(shot_no)) = 1
"""

CLUB_TRANSFER_GROUPS = """
WITH RECURSIVE squads AS (
    SELECT DISTINCT player_id, team_id FROM shots
), links AS (
    SELECT DISTINCT a.team_id, b.team_id AS other_id FROM squads a JOIN squads b USING (player_id)
), reached (team_id, origin) AS (
    SELECT team_id, team_id FROM links GROUP BY team_id HAVING min(other_id) = team_id
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (team_id)
), grouped AS (
    SELECT team_id, min(origin) AS group_id FROM reached GROUP BY team_id
)
SELECT team_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, linked_teams
FROM grouped JOIN (SELECT team_id, count(*) - 1 AS linked_teams FROM links GROUP BY team_id) USING (team_id)
"""
