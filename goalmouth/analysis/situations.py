"""Shot quality and xG accuracy by situation and body part."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import season_subtotals, season_totals, aggregate_shots
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import conversion_verdict
from goalmouth.functions.numbers import percent, ratio, rounded
from goalmouth.session import new_scratch_folder
from goalmouth.sources.commits import atomic_overwrite
from goalmouth.sources.source import Source, open_tables

_MEAN_XG = ratio("xg", "shots", 4)
_GOAL_PERCENT = percent("goals", "shots", 2)

# 2^14 registers give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _compute_conversion_rates(
    totals: DataFrame, min_shots: int, **extra_metrics: str
) -> DataFrame:
    metrics = aliased_columns(
        avg_xg_per_shot=_MEAN_XG,
        actual_conv_rate=ratio("goals", "shots", 4),
        **extra_metrics,
    )
    rates_df = totals.filter(f"shots >= {min_shots:d}").select("*", *metrics).drop("xg")
    return rates_df.withColumn(
        "verdict", F.expr(conversion_verdict("actual_conv_rate", "avg_xg_per_shot"))
    )


def shot_situations(
    spark: SparkSession, source: Source, min_shots: int = 30
) -> DataFrame:
    """Compare predicted with actual conversion per situation, body part and season."""
    return _compute_conversion_rates(
        season_totals(open_tables(spark, source), "situation", "body_part"), min_shots
    )


def situation_body_part(
    spark: SparkSession, source: Source, min_shots: int = 50
) -> DataFrame:
    """Compare predicted with actual conversion per situation and body part across all seasons."""
    totals = aggregate_shots(
        open_tables(spark, source)["shots"], "situation", "body_part"
    )
    rates_df = _compute_conversion_rates(
        totals,
        min_shots,
        model_conv_pct=percent("xg", "shots", 2),
        actual_conv_pct=_GOAL_PERCENT,
    )
    return rates_df.orderBy(
        F.desc("avg_xg_per_shot"),
        F.asc_nulls_last("situation"),
        F.asc_nulls_last("body_part"),
    )


def situation_danger(spark: SparkSession, source: Source) -> DataFrame:
    """Return shot metrics and share of all shots per situation, highest average xG first."""
    shots_df = open_tables(spark, source)["shots"]
    metrics = aliased_columns(
        total_shots="shots",
        avg_xg=_MEAN_XG,
        goals="goals",
        conversion_pct=_GOAL_PERCENT,
        total_xg=rounded("xg", 1),
        shot_share_pct=percent("shots", "all_shots", 1),
    )
    return (
        aggregate_shots(shots_df, "situation")
        .withColumn("all_shots", shots_df.selectExpr("count(*)").scalar())
        .select("situation", *metrics)
        .orderBy(F.desc("avg_xg"), F.asc_nulls_last("situation"))
    )


def situation_season_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return shot quality and conversion per season and situation."""
    return (
        season_totals(open_tables(spark, source), "situation")
        .select(
            "season_name",
            "situation",
            "shots",
            *aliased_columns(avg_xg=_MEAN_XG, conversion_pct=_GOAL_PERCENT),
        )
        .orderBy("season_name", F.desc("avg_xg"), F.asc_nulls_last("situation"))
    )


def xg_calibration(spark: SparkSession, source: Source, bands: int = 20) -> DataFrame:
    """Measure the calibration of the provider's xG per body part and equal-width xG bin."""
    totals_by_xg_df = aggregate_shots(
        open_tables(spark, source)["shots"], "body_part", "xg_value"
    )
    band_expr = (
        f"CAST(least(greatest(floor(xg_value * {bands:d}), 0), {bands - 1}) AS INT)"
    )
    return totals_by_xg_df.groupBy("body_part", *aliased_columns(band=band_expr)).agg(
        *aliased_columns(
            shots="sum(shots)",
            goals="sum(goals)",
            mean_xg="CAST(sum(xg) AS DOUBLE) / sum(shots)",
            goal_rate="sum(goals) / sum(shots)",
            brier="sum(goals * pow(1 - xg_value, 2) + (shots - goals) * pow(xg_value, 2)) / sum(shots)",
        )
    )


def approx_xg_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute xG percentiles per situation and body part.

    xG has four decimal places, so counts per distinct value are as compact as a sketch and give exact results.
    """
    partition_clause = "PARTITION BY situation, body_part"
    percentiles = {
        f"p{p:d}": f"CAST(min(IF(100 * up_to >= {p} * shots, xg_value, NULL)) AS DOUBLE)"
        for p in percents
    }
    return (
        open_tables(spark, source)["shots"]
        .groupBy("situation", "body_part", "xg_value")
        .count()
        .select(
            "*",
            *aliased_columns(
                up_to=f"sum(count) OVER ({partition_clause} ORDER BY xg_value)",
                shots=f"sum(count) OVER ({partition_clause})",
            ),
        )
        .groupBy("situation", "body_part", "shots")
        .agg(*aliased_columns(**percentiles))
    )


def approx_distinct_shooters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct shooters per situation, by season and overall (null `season_name`).

    One HyperLogLog sketch per season and situation is written to `output`. The overall estimates merge
    these sketches, which avoids rescanning the shots.
    """
    sketches_df = (
        season_subtotals(open_tables(spark, source), "situation", "player_id")
        .groupBy("situation", "season_name")
        .agg(
            *aliased_columns(
                shots="sum(shots)",
                sketch=f"hll_sketch_agg(player_id, {_HLL_LG_CONFIG_K})",
            )
        )
    )
    with atomic_overwrite(
        spark, output or new_scratch_folder(spark, "shooter-sketches")
    ) as folder:
        sketches_df.write.parquet(folder)
    stored_df = spark.read.schema(sketches_df.schema).parquet(folder)
    return stored_df.groupingSets(
        [["situation", "season_name"], ["situation"]], "situation", "season_name"
    ).agg(
        *aliased_columns(
            shots="sum(shots)", shooters="hll_sketch_estimate(hll_union_agg(sketch))"
        )
    )
