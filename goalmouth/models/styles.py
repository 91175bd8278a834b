"""Shooting styles: player similarity and clustering based on shot location and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.players import MIN_SHOTS
from goalmouth.functions import aliased_columns
from goalmouth.operators.clusters import k_means
from goalmouth.operators.neighbours import nearest_neighbours
from goalmouth.session import materialize, new_scratch_folder
from goalmouth.sources.commits import atomic_overwrite
from goalmouth.sources.source import Source, open_tables

# A shot profile is the mean of each feature over a player's shots.
_FEATURES = {
    "quality": "xg_value",
    "depth": "x_coord",
    "width": "abs(y_coord - 0.5)",
    "headers": "IF(body_part = 'Head', 1, 0)",
}


def shot_profiles(
    spark: SparkSession, source: Source, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Return z-scores of the four features for each player who has at least `min_shots` shots with coordinates."""
    # Divide integers so that equal means give identical doubles and constant features can be detected.
    mean_exprs = {
        feature: f"CAST(sum({expr}) * 10000 AS BIGINT) / (count(*) * 10000)"
        for feature, expr in _FEATURES.items()
    }
    profiles_df = materialize(
        open_tables(spark, source)["shots"]
        .filter("x_coord IS NOT NULL AND y_coord IS NOT NULL")
        .groupBy("player_id")
        .agg(*aliased_columns(shots="count(*)", **mean_exprs))
        .filter(f"shots >= {min_shots:d}")
    )
    stats_exprs = {
        feature: f"array(avg({feature}), IF(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
        for feature in _FEATURES
    }
    z_score_exprs = {
        feature: f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in profiles_df.select(
            *aliased_columns(**stats_exprs)
        )
        .first()
        .asDict()
        .items()
    }
    return profiles_df.select("player_id", "shots", *aliased_columns(**z_score_exprs))


def similar_players(
    spark: SparkSession, source: Source, k: int = 5, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Find the `k` nearest neighbours by shot profile, across all leagues, for each player meeting `min_shots`."""
    neighbours_df = nearest_neighbours(
        shot_profiles(spark, source, min_shots), "player_id", list(_FEATURES), k
    )
    return neighbours_df.withColumnRenamed("neighbour", "similar_player_id")


def cluster_shooting_styles(
    spark: SparkSession,
    source: Source,
    styles: int = 5,
    min_shots: int = MIN_SHOTS,
    output: str | None = None,
) -> DataFrame:
    """Cluster players meeting `min_shots` into styles with k-means, initialised from shot quality quantiles.

    Each cluster's size and centroid are written to `output`.
    """
    clustered_df = k_means(
        shot_profiles(spark, source, min_shots), list(_FEATURES), styles, name="style"
    )
    summary_df = clustered_df.groupBy("style").agg(
        *aliased_columns(
            players="count(*)", **{feature: f"avg({feature})" for feature in _FEATURES}
        )
    )
    with atomic_overwrite(
        spark, output or new_scratch_folder(spark, "shooting-styles")
    ) as run_path:
        summary_df.write.parquet(run_path)
    return clustered_df.select("player_id", "shots", "style")
