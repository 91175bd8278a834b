"""Expected goals (xG) models: a logistic regression trained on shots, and a calibration of the provider's xG."""

from __future__ import annotations

import json
import logging

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.schema import XG
from goalmouth.session import (
    create_empty_df,
    materialize,
    new_scratch_folder,
    materialize_as_parquet,
)
from goalmouth.sources.commits import get_current_output, atomic_overwrite
from goalmouth.sources.files import Folder
from goalmouth.sources.source import Source, open_tables

log = logging.getLogger(__name__)

# Pitch and goal dimensions in metres.
_PITCH_LENGTH = 105
_PITCH_WIDTH = 68
_GOAL_WIDTH = 7.32

_CATEGORIES = ("situation", "body_part", "last_action")
_MIN_PROBABILITY = 1e-6

# A shot's distance from the goal line and its lateral offset from the centre of the pitch.
_GOAL_LINE_DISTANCE = f"(1 - CAST(x_coord AS DOUBLE)) * {_PITCH_LENGTH}"
_LATERAL_OFFSET = f"abs(CAST(y_coord AS DOUBLE) - 0.5D) * {_PITCH_WIDTH}"


def _snap_to_grid(cell_metres: float) -> list[Column]:
    """Return `ahead` and `aside` rounded to the nearest grid point. Training and scoring never use exact locations."""
    cell_size = f"{float(cell_metres)}D"
    return aliased_columns(
        ahead=f"rint({_GOAL_LINE_DISTANCE} / {cell_size}) * {cell_size}",
        aside=f"rint({_LATERAL_OFFSET} / {cell_size}) * {cell_size}",
    )


def _with_features(shots: DataFrame, category_slots: int) -> DataFrame:
    """Build `features` from `ahead`, `aside` and the categorical columns. Hashing gives unseen values no weight."""
    geometry_exprs = {
        "distance": "hypot(ahead, aside)",
        "log_distance": "log1p(hypot(ahead, aside))",
        "goal_angle": f"atan2({_GOAL_WIDTH} * ahead, ahead * ahead + aside * aside - {(_GOAL_WIDTH / 2) ** 2}D)",
        "on_pitch": "1D",
    }
    is_on_pitch = f"ahead BETWEEN 0 AND {_PITCH_LENGTH} AND aside <= {_PITCH_WIDTH / 2}"
    geometry_df = shots.select(
        "*",
        *aliased_columns(
            **{
                name: f"IF({is_on_pitch}, {expr}, 0)"
                for name, expr in geometry_exprs.items()
            }
        ),
    )
    hasher = FeatureHasher(
        inputCols=list(_CATEGORIES), outputCol="categories", numFeatures=category_slots
    )
    assembler = VectorAssembler(
        inputCols=[*geometry_exprs, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(geometry_df))


def _clip_probability(chance: str) -> str:
    return f"least(greatest(CAST({chance} AS DOUBLE), {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"


def _log_loss(chance: str) -> str:
    return f"avg(-ln(IF(is_goal, {_clip_probability(chance)}, 1 - {_clip_probability(chance)})))"


def score_shots(shots: DataFrame, model_folder: str) -> DataFrame:
    """Add a `model_xg` column using the latest model that `learn_shot_xg` saved to `model_folder`."""
    run_folder = Folder(
        shots.sparkSession, get_current_output(shots.sparkSession, model_folder)
    )
    model = LogisticRegressionModel.load(f"{run_folder.path}/model")
    feature_config = json.loads(run_folder.read("features.json"))
    snapped_df = shots.select("*", *_snap_to_grid(feature_config["cell_metres"]))
    predictions_df = model.transform(
        _with_features(snapped_df, feature_config["category_slots"])
    )
    probabilities_df = predictions_df.withColumn(
        "chances", vector_to_array("probability")
    )
    return probabilities_df.select(
        *shots.columns, *aliased_columns(model_xg=_clip_probability("chances[1]"))
    )


def learn_shot_xg(
    spark: SparkSession,
    source: Source,
    model_folder: str | None = None,
    cell_metres: float = 1.0,
    category_slots: int = 1024,
    regularisation: float = 1e-4,
) -> DataFrame:
    """Train a logistic xG model on the earlier seasons, save it and score the latest season's shots.

    Features are the shot location, snapped to a grid of `cell_metres`, and the categorical columns, hashed into
    `category_slots` buckets. The provider's xG is not a feature. Shots are pre-aggregated by cell and category,
    so they are scanned once regardless of the number of training iterations. The holdout log loss of both this
    model and the provider's is logged and saved as `evaluation.json`.
    Returns an empty DataFrame if there is no earlier season to train on.
    """
    tables = open_tables(spark, source)
    model_folder = model_folder or new_scratch_folder(spark, "shot-xg-model")
    grid_and_label_cols = [
        *_snap_to_grid(cell_metres),
        *aliased_columns(label="CAST(is_goal AS DOUBLE)"),
    ]
    counts_df = materialize(
        tables.with_season("shots")
        .groupBy("season_name", *_CATEGORIES, *grid_and_label_cols)
        .count()
    )
    first_season, latest_season = counts_df.selectExpr(
        "min(season_name)", "max(season_name)"
    ).first()
    if first_season == latest_season:
        return create_empty_df(
            spark, "shot_id bigint, is_goal boolean, model_xg double"
        )

    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=regularisation, tol=1e-5
    )
    with atomic_overwrite(spark, model_folder) as run_path:
        estimator.fit(
            _with_features(
                counts_df.where(counts_df["season_name"] != latest_season),
                category_slots,
            )
        ).save(f"{run_path}/model")
        feature_config = {"cell_metres": cell_metres, "category_slots": category_slots}
        Folder(spark, run_path).create("features.json", json.dumps(feature_config))

    scored_df = score_shots(
        tables.of_season(latest_season).with_season("shots"), model_folder
    )
    scored_df = materialize_as_parquet(
        scored_df.select("shot_id", "is_goal", "model_xg", "xg_value"), "scored-shots"
    )
    metric_cols = aliased_columns(
        shots="count(*)",
        model_log_loss=_log_loss("model_xg"),
        provider_log_loss=_log_loss("xg_value"),
    )
    evaluation = {
        "season_name": latest_season,
        **scored_df.select(*metric_cols).first().asDict(),
    }
    Folder(spark, run_path).create("evaluation.json", json.dumps(evaluation))
    log.info("shot model on its unseen season: %s", evaluation)
    return scored_df.drop("xg_value")


def _pool_adjacent_violators(values: pd.DataFrame) -> pd.DataFrame:
    values = values.sort_values("steps")
    pools: list[tuple[int, int, int]] = []
    for goals, shots in zip(values["goals"].tolist(), values["shots"].tolist()):
        pool_size = 1
        while pools and pools[-1][0] * shots >= goals * pools[-1][1]:
            prev_goals, prev_shots, prev_size = pools.pop()
            goals = goals + prev_goals
            shots = shots + prev_shots
            pool_size = pool_size + prev_size
        pools.append((goals, shots, pool_size))
    goals, shots, pool_sizes = np.array(pools).T
    return values.assign(calibrated_xg=np.repeat(goals / shots, pool_sizes))


def recalibrate_xg(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a non-decreasing mapping from the provider's xG to the observed goal rate for each body part.

    Uses isotonic regression, which needs only the counts per xG value (10,001 possible values from 0 to 1).
    """
    schema = (
        "body_part string, steps int, shots bigint, goals bigint, calibrated_xg double"
    )
    return (
        open_tables(spark, source)["shots"]
        .groupBy("body_part", "xg_value")
        .agg(*aliased_columns(shots="count(*)", goals="count_if(is_goal)"))
        .selectExpr(
            "body_part", "CAST(xg_value * 10000 AS INT) AS steps", "shots", "goals"
        )
        .groupBy("body_part")
        .applyInPandas(_pool_adjacent_violators, schema)
        .selectExpr(
            "body_part",
            f"CAST(steps * 0.0001 AS {XG}) AS xg_value",
            "shots",
            "goals",
            "calibrated_xg",
        )
    )
