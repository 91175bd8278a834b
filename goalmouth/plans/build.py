"""End-to-end pipeline from landed feed responses to a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.functions.football import season_label
from goalmouth.ingest.clean import clean_datasets, build_season_records
from goalmouth.plans.delivery import land, write_clean_files
from goalmouth.plans.load import load_clean_files
from goalmouth.plans.views import publish
from goalmouth.session import new_scratch_folder
from goalmouth.sources.commits import has_output
from goalmouth.sources.season_files import read_delivery
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.warehouse import Warehouse


def _feed_seasons(feed_leagues: DataFrame) -> DataFrame:
    league_seasons = feed_leagues.groupBy(
        "league", *aliased_columns(season_label=season_label("season"))
    )
    return build_season_records(
        league_seasons.agg(*aliased_columns(country="min(country)"))
    )


def build_from_feeds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Land, clean, load and publish the feeds as a new warehouse, and return its team xG.

    The stages write to `raw`, `clean` and `warehouse` under `output`. Completed stages are skipped, so an
    interrupted build resumes where it stopped. The result is empty if the load fails validation.
    """
    feeds, output = open_tables(spark, source), output or new_scratch_folder(
        spark, "build"
    )
    raw_path, clean_path, warehouse_path = (
        f"{output}/{stage}" for stage in ("raw", "clean", "warehouse")
    )
    if not has_output(spark, raw_path):
        land(spark, feeds, raw_path)
    if not has_output(spark, clean_path):
        seasons_df = _feed_seasons(feeds["feed_leagues"])
        write_clean_files(
            spark,
            clean_datasets(spark, read_delivery(spark, raw_path), seasons_df),
            clean_path,
        )
    if not has_output(spark, warehouse_path):
        load_clean_files(spark, clean_path, warehouse_path)
    publish(spark, Warehouse.open(spark, warehouse_path))
    return spark.table("v_team_season_xg").select(
        "team_name",
        "season_name",
        "total_shots",
        "actual_goals",
        "total_xg",
        "xg_delta",
    )
