"""DuckDB reference queries for the final results of the streaming loads."""

from goalmouth.ingest.feeds_sql import MATCH_SHOTS
from goalmouth.plans.load_sql import LOADED_PLAYERS, LOADED_SHOTS

STREAMED_FEED_SHOTS = f"""
SELECT league, season, match_id, id, player_id, h_a, if(h_a = 'h', h_team, a_team) AS team, minute, xg, result
FROM ({MATCH_SHOTS})
"""

INSERTED_SHOTS = f"SELECT * EXCLUDE (inserted) FROM ({LOADED_SHOTS}) WHERE inserted"

UPSERTED_PLAYERS = f"SELECT * EXCLUDE (action) FROM ({LOADED_PLAYERS})"
