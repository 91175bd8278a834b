"""Register the tables and the five analysis views for ad-hoc SQL queries."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.form import rolling_form
from goalmouth.analysis.matches import match_shadow
from goalmouth.analysis.players import player_finishing
from goalmouth.analysis.situations import shot_situations
from goalmouth.analysis.teams import team_season_xg
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import run_concurrently
from goalmouth.sources.files import Folder
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables
from goalmouth.sources.warehouse import Warehouse

VIEWS = {
    "v_team_season_xg": team_season_xg,
    "v_player_finishing": player_finishing,
    "v_match_shadow": match_shadow,
    "v_shot_situations": shot_situations,
    "v_rolling_form": rolling_form,
}

# Views that aggregate shots by season.
_SEASON_VIEWS = ("v_team_season_xg", "v_player_finishing", "v_shot_situations")

_CATALOG_LOCK = Lock()

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_STATEMENT = re.compile(
    rf"""(?:{_COMMENT}|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|[^;])+""", re.DOTALL
)
_EMPTY_STATEMENT = re.compile(rf"(?>{_COMMENT}|\s)*", re.DOTALL)


def _build_view_definitions(
    spark: SparkSession, tables: Tables, pack_seasons: bool
) -> dict[str, DataFrame]:
    """Build DataFrames for the tables (parents first) and views. Reads no rows, except matches for `pack_seasons`."""
    tables = tables.packed_ahead() if pack_seasons else tables.unpacked()
    table_dfs = {name: tables[name] for name in WAREHOUSE_TABLES} | {
        "matches": tables["league_matches"]
    }
    return table_dfs | dict(
        zip(
            VIEWS,
            run_concurrently(
                spark,
                [partial(build_view, spark, tables) for build_view in VIEWS.values()],
            ),
        )
    )


def _global_view_name(warehouse: Warehouse, name: str) -> str:
    """Return the qualified global temp view name for a warehouse table or view."""
    database = warehouse.spark.conf.get("spark.sql.globalTempDatabase")
    return f"{database}.goalmouth_{hashlib.sha256(warehouse.root.encode()).hexdigest()[:16]}_{name}"


def _refresh_global_views(
    warehouse: Warehouse, pack_seasons: bool = False
) -> list[str]:
    """Recreate the global temp views from the latest commit and return the table and view names they expose."""
    with _CATALOG_LOCK:
        definitions = _build_view_definitions(
            warehouse.spark,
            Warehouse.open(warehouse.spark, warehouse.root),
            pack_seasons,
        )
        for name, df in definitions.items():
            df.createOrReplaceGlobalTempView(
                _global_view_name(warehouse, name).partition(".")[2]
            )
    return list(definitions)


def publish(spark: SparkSession, source: Source, pack_seasons: bool = False) -> None:
    """Register the six tables and the five views in the session. `matches` is an alias for `league_matches`.

    For a warehouse, they select from global temp views that every commit refreshes, so they reflect the latest load
    from any session of this Spark application. To see a load made by another application, publish again.

    No Spark job runs unless `pack_seasons` is set. In that case matches are read eagerly and, if the packed
    match-to-season lookup fits within the lookup limit, the views aggregate shots by season without a shuffle join.
    """
    tables = open_tables(spark, source)
    if isinstance(tables, Warehouse):
        for name in _refresh_global_views(tables, pack_seasons):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {_global_view_name(tables, name)}"
            )
    else:
        for name, df in _build_view_definitions(spark, tables, pack_seasons).items():
            df.createOrReplaceTempView(name)


def refresh_published_views(warehouse: Warehouse) -> Warehouse:
    """Make a newly committed version visible to all sessions that have published this warehouse."""
    if warehouse.spark.catalog.tableExists(_global_view_name(warehouse, "shots")):
        _refresh_global_views(warehouse)
    return warehouse


def run_sql(
    spark: SparkSession,
    source: Source,
    sql_text: str,
    args: Mapping[str, Any] | None = None,
) -> Iterator[DataFrame]:
    """Run semicolon-separated SQL statements against the latest state of `source`, binding `:name` from `args`."""
    publish(
        spark,
        source,
        pack_seasons=any(name in sql_text.lower() for name in _SEASON_VIEWS),
    )
    for statement in _STATEMENT.findall(sql_text):
        if not _EMPTY_STATEMENT.fullmatch(statement):
            yield spark.sql(statement, args=dict(args or {}))


def run_sql_file(
    spark: SparkSession,
    source: Source,
    path: str,
    args: Mapping[str, Any] | None = None,
) -> Iterator[DataFrame]:
    """Read a SQL file and run its statements with `run_sql`."""
    return run_sql(spark, source, Folder(spark, path).read().decode(), args)


def publish_views(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the tables and views, and verify them by querying each view's row count per season."""
    count_query = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, season_name, count(*) AS row_count FROM {name} GROUP BY season_name"
        for name in VIEWS
    )
    return next(run_sql(spark, source, count_query))
