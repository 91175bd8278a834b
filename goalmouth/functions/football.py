"""SQL expressions for football logic: season names, roles, sides, points and result classification."""

from __future__ import annotations

from goalmouth.functions.text import strip_whitespace

# Maps each raw position prefix to its role.
ROLES = {"GK": "GK", "D": "DF", "M": "MF", "F": "FW"}

LUCKY_VERDICTS = ("home_lucky_win", "away_lucky_win")

IS_OWN_GOAL = "result <=> 'OwnGoal'"
IS_GOAL = "result <=> 'Goal'"


def season_label(start_year: str) -> str:
    """Format a start year as the season label used in file names: 2023 becomes 2023_24."""
    return f"concat({start_year}, '_', lpad(pmod({start_year} + 1L, 100), 2, '0'))"


def season_name(label: str) -> str:
    """Convert a season label to the warehouse format: 2023_24 becomes 2023/24."""
    return f"replace({label}, '_', '/')"


def primary_role(position: str) -> str:
    """Return the role of the first position in a list such as `D M S`."""
    position_prefix = (
        f"regexp_extract(upper({strip_whitespace(position)}), '^({'|'.join(ROLES)})')"
    )
    when_clauses = " ".join(
        f"WHEN '{prefix}' THEN '{role}'" for prefix, role in ROLES.items()
    )
    return f"CASE {position_prefix} {when_clauses} ELSE 'Unknown' END"


def last_club(team_names: str) -> str:
    """Return the last (most recent) team in a comma-separated list."""
    return strip_whitespace(f"substring_index({team_names}, ',', -1)")


def shooting_club(home_team: str, away_team: str) -> str:
    """Return the shooting team of a raw shot; any side other than `h` is treated as away."""
    return f"IF(h_a = 'h', {home_team}, {away_team})"


def points(goals_for: str, goals_against: str) -> str:
    """Return three points for a win, one for a draw and zero otherwise."""
    return f"CASE WHEN {goals_for} > {goals_against} THEN 3 WHEN {goals_for} = {goals_against} THEN 1 ELSE 0 END"


def winner(home: str, away: str) -> str:
    """Return the side with the higher value; equal or null values are treated as a draw."""
    return f"CASE WHEN {home} > {away} THEN 'home' WHEN {home} < {away} THEN 'away' ELSE 'draw' END"


def match_verdict(goal_margin: str, xg_margin: str, draw_threshold: float = 1) -> str:
    """Classify a result using the home side's goal and xG margins.

    A win is deserved if the margins have the same sign and lucky if they have opposite signs. A draw is misleading
    if the absolute xG margin exceeds `draw_threshold`. Everything else, including nulls, is `draw_matched_xg`.
    """
    return f"""CASE sign({goal_margin}) * sign({xg_margin})
        WHEN 1 THEN IF({goal_margin} > 0, 'deserved_home_win', 'deserved_away_win')
        WHEN -1 THEN IF({goal_margin} > 0, 'home_lucky_win', 'away_lucky_win')
        ELSE IF({goal_margin} = 0 AND abs({xg_margin}) > {draw_threshold:f}, 'misleading_draw', 'draw_matched_xg') END"""


def conversion_verdict(actual: str, expected: str) -> str:
    """Classify shot conversion as above, below or equal to what xG predicts."""
    return f"""CASE sign({actual} - {expected})
        WHEN 1 THEN 'over_expected' WHEN -1 THEN 'under_expected' ELSE 'on_expected' END"""
