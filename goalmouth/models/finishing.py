"""Empirical Bayes estimates of player finishing skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.totals import EXACT_XG, SHOT_AGGREGATIONS
from goalmouth.functions import aliased_columns
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables


def estimate_finishing_skill(spark: SparkSession, source: Source) -> DataFrame:
    """Shrink each player's goals-to-xG ratio towards 1, with stronger shrinkage for smaller samples.

    The sampling variance of goals around xG (`luck`) is the sum of xG * (1 - xG). The excess variance across all
    players estimates the variance of true skill, and `weight` is the share of a player's variance explained by skill.
    """
    # Scaling xG by 10,000 makes the products integers, which keeps the positive-variance check exact.
    scaled_xg = "rint(CAST(xg_value AS DOUBLE) * 1e4)"
    players = materialize(
        open_tables(spark, source)["shots"]
        .groupBy("player_id")
        .agg(
            *aliased_columns(
                **SHOT_AGGREGATIONS,
                luck=f"sum({scaled_xg} * (1e4 - {scaled_xg})) / 1e8",
            )
        )
        .filter("xg > 0 AND luck > 0")
        .select("player_id", "shots", "goals", *aliased_columns(xg=EXACT_XG), "luck")
    )
    skill_variance = players.selectExpr(
        "greatest(sum(pow(goals - xg, 2) - luck) / sum(xg * xg), 0)"
    ).scalar()
    return (
        players.withColumn("spread", skill_variance)
        .selectExpr(
            "player_id",
            "shots",
            "goals",
            "xg",
            "spread * xg * xg / (spread * xg * xg + luck) AS weight",
        )
        .selectExpr("*", "1 + weight * (goals / xg - 1) AS skill")
    )
