"""DuckDB SQL queries that profile the raw datasets."""

from goalmouth.ingest.clean_sql import DICT_KEY_PATTERN, null_if_missing, is_dict
from goalmouth.ingest.profile import CATEGORY_COLUMNS, DICT_COLUMNS
from goalmouth.schema import RAW_DATASETS


def _column_profile(dataset: str, column: str, column_type: str) -> str:
    value_expr = {
        "string": null_if_missing(column),
        "double": f"if(isnan({column}), NULL, {column})",
    }.get(column_type, column)
    range_expr = (
        value_expr if column == "xg" and dataset != "matches" else "NULL::DOUBLE"
    )
    return f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{column_type}' AS data_type,
        count(*) AS row_count, count(*) FILTER ({value_expr} IS NULL) AS null_count,
        min({range_expr}) AS min_value, max({range_expr}) AS max_value FROM raw_{dataset}"""


def _unpivot_columns(columns: dict[str, tuple[str, ...]]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{dataset}' AS dataset, '{name}' AS column_name, {null_if_missing(f"{name}::VARCHAR")} AS value
            FROM raw_{dataset}"""
        for dataset, names in columns.items()
        for name in names
    )


COLUMN_PROFILE = "\nUNION ALL\n".join(
    _column_profile(dataset, *column)
    for dataset, schema in RAW_DATASETS.items()
    for column in schema.items()
)

VALUE_COUNTS = f"""
SELECT dataset, column_name, value, count(*) AS row_count
FROM ({_unpivot_columns(CATEGORY_COLUMNS)})
GROUP BY ALL
ORDER BY dataset, column_name, row_count DESC, value
"""

MULTI_CLUB_PLAYERS = """
SELECT row_no, id AS player_id, season_label, player_name, team_title, position, count(*) OVER () AS total_rows
FROM raw_players
WHERE team_title LIKE '%,%'
"""

DICT_KEYS = f"""
WITH cells AS (
    SELECT *, list_distinct([token[2:-2] FOR token IN regexp_extract_all(value, {DICT_KEY_PATTERN}, 1)]) AS found,
           CASE WHEN value IS NULL THEN 'missing' WHEN NOT {is_dict("value")} THEN 'broken'
                WHEN found = [] THEN 'empty' ELSE 'present' END AS status
    FROM ({_unpivot_columns(DICT_COLUMNS)})
)
SELECT dataset, column_name, status, dict_key, count(*) AS row_count
FROM (SELECT *, unnest(if(status = 'present', found, [NULL])) AS dict_key FROM cells)
GROUP BY ALL
"""

FIRST_SHOT_ROWS = "FROM raw_shots ORDER BY row_no LIMIT 3"
