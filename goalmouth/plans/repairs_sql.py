"""DuckDB SQL for the corrected shots table and the removed duplicates."""

from goalmouth.functions.text import MISSING_MARKERS
from goalmouth.ingest.clean_sql import measure
from goalmouth.schema import SHOTS, TEAM_MATCH_STATS, Table

CORRECTED_SHOTS = f"""
WITH latest AS (
    SELECT id AS shot_id, row_no, xg, {measure("xg")} AS new_xg, minute AS new_minute,
           if(result IN {MISSING_MARKERS}, NULL, result) AS new_result
    FROM raw_shots QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no DESC) = 1
), judged AS (
    SELECT *, CASE
        WHEN row_no IS NULL OR (new_xg IS NOT DISTINCT FROM xg_value::DOUBLE AND new_result IS NOT DISTINCT FROM result
            AND new_minute IS NOT DISTINCT FROM minute) THEN 'kept'
        WHEN new_result = 'OwnGoal' THEN 'removed'
        WHEN xg IS NULL OR xg NOT BETWEEN 0 AND 1 OR length(new_result) > 20 THEN 'rejected'
        ELSE 'updated' END AS action
    FROM shots LEFT JOIN latest USING (shot_id)
)
SELECT * EXCLUDE (row_no, xg, new_xg, new_minute, new_result) REPLACE (
    if(action = 'updated', new_xg::DECIMAL(6, 4), xg_value) AS xg_value,
    if(action = 'updated', new_result IS NOT DISTINCT FROM 'Goal', is_goal) AS is_goal,
    if(action = 'updated', new_result, result) AS result,
    if(action = 'updated', new_minute, minute) AS minute
)
FROM judged WHERE action <> 'removed'
"""


def _select_duplicates(table: Table, dedup_keys: list[str]) -> str:
    values_expr = f"({', '.join(table.columns[1:])})"
    return f"""
    SELECT '{table.name}' AS table_name, {table.key} AS removed_id, kept_id, match_id, team_id,
           {values_expr} IS DISTINCT FROM kept AS conflicting, count(*) FILTER ({table.key} = kept_id) OVER () AS rows_after
    FROM (SELECT *, first({table.key}) OVER alike AS kept_id, first({values_expr}) OVER alike AS kept
          FROM {table.name} WINDOW alike AS (PARTITION BY {", ".join(dedup_keys)} ORDER BY {table.key}))
    QUALIFY removed_id <> kept_id"""


REMOVED_DUPLICATES = f"""{_select_duplicates(SHOTS, SHOTS.columns[1:])}
UNION ALL {_select_duplicates(TEAM_MATCH_STATS, ["match_id", "team_id"])}"""
