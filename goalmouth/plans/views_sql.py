"""DuckDB SQL for the per-season row counts of the published views."""

from goalmouth.analysis.form_sql import ROLLING_FORM
from goalmouth.analysis.matches_sql import MATCH_SHADOW
from goalmouth.analysis.players_sql import PLAYER_FINISHING
from goalmouth.analysis.situations_sql import SHOT_SITUATIONS
from goalmouth.analysis.teams_sql import TEAM_SEASON_XG

_VIEWS = {
    "v_team_season_xg": TEAM_SEASON_XG,
    "v_player_finishing": PLAYER_FINISHING,
    "v_match_shadow": MATCH_SHADOW,
    "v_shot_situations": SHOT_SITUATIONS,
    "v_rolling_form": ROLLING_FORM,
}

VIEW_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, season_name, count(*) AS row_count FROM ({query}) GROUP BY season_name"
    for name, query in _VIEWS.items()
)
