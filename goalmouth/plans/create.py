"""Initial full load of a new warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.sizes import sort_task_count
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import run_concurrently, new_scratch_folder
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import SEASON_PARTITIONED_TABLES, Tables
from goalmouth.sources.warehouse import Segment, Warehouse

XG_COLUMNS = {
    "league_matches": "home_xg",
    "shots": "xg_value",
    "team_match_stats": "xg_for",
}


def _populate_warehouse(warehouse: Warehouse, tables: Tables) -> Warehouse:
    def write_table(name: str) -> list[Segment]:
        min_tasks = sort_task_count(tables[name])
        num_tasks = max(min_tasks, warehouse.spark.sparkContext.defaultParallelism)
        if name in ("shots", "team_match_stats") and tables.shuffles_for_season(name):
            return [
                warehouse.write_segment(name, tables.in_match_ranges(name, num_tasks))
            ]
        df = (
            tables.with_season(name, "left")
            if name in SEASON_PARTITIONED_TABLES
            else tables[name]
        )
        if min_tasks > 1:
            return [warehouse.write_segment(name, df, files=num_tasks)]
        return [warehouse.write_segment(name, df, bulk=True)]

    segments = run_concurrently(
        warehouse.spark, [partial(write_table, name) for name in WAREHOUSE_TABLES]
    )
    return warehouse.with_segments(dict(zip(WAREHOUSE_TABLES, segments)))


def describe_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and xG control total for each table and season."""
    tables = open_tables(spark, source)
    table_dfs = [
        tables.with_season(name, "left").selectExpr(
            f"'{name}' AS table_name", "season_name", f"{xg_col} AS xg"
        )
        for name, xg_col in XG_COLUMNS.items()
    ]
    table_dfs.append(
        tables["seasons"].selectExpr("'seasons' AS table_name", "season_name")
    )
    table_dfs += [
        tables[name].selectExpr(f"'{name}' AS table_name")
        for name in ("teams", "players")
    ]
    totals = aliased_columns(row_count="count(*)", xg_sum="CAST(sum(xg) AS DOUBLE)")
    return union_by_name(table_dfs).groupBy("table_name", "season_name").agg(*totals)


def create_warehouse(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Load the six tables from `source` into a new warehouse partitioned by season, and summarize its contents.

    An existing warehouse at `root` is left unchanged.
    """
    warehouse = Warehouse.open(spark, root or new_scratch_folder(spark, "warehouse"))
    if not warehouse.version:
        _populate_warehouse(warehouse, open_tables(spark, source)).commit()
    return describe_warehouse(spark, warehouse.root)
