"""Match result prediction from pre-match features."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.form import compute_prior_form
from goalmouth.analysis.totals import explode_match_sides
from goalmouth.functions import aliased_columns
from goalmouth.operators.merge import union_by_name
from goalmouth.session import (
    create_empty_df,
    create_literal_df,
    materialize,
    new_scratch_folder,
)
from goalmouth.sources.commits import atomic_overwrite
from goalmouth.sources.files import Folder
from goalmouth.sources.source import Source, open_tables

log = logging.getLogger(__name__)

_OUTCOMES = ("home", "draw", "away")
_AVERAGE_POINTS = 1.375
_MIN_PROBABILITY = 1e-6

# A team's historical totals relative to an average team.
_FEATURES = {
    "xg_edge": "CAST(xg_for - xg_against AS DOUBLE)",
    "shot_edge": "shot_margin",
    "points_edge": f"points - {_AVERAGE_POINTS}D * matches",
}


def _with_form(matches: DataFrame, shots: DataFrame, prior_matches: float) -> DataFrame:
    """Return each match's outcome as `label`, with the home-minus-away form differences as features."""
    matches = matches.selectExpr("*", "to_date(match_date) AS day")
    shot_counts = shots.groupBy("match_id", "team_id").count()
    sides = (
        explode_match_sides(matches, "match_id", "day")
        .join(
            shot_counts.toDF("match_id", "team_id", "taken"),
            ["match_id", "team_id"],
            "left",
        )
        .join(
            shot_counts.toDF("match_id", "opponent_id", "faced"),
            ["match_id", "opponent_id"],
            "left",
        )
    )
    totals = compute_prior_form(
        sides, days=None, shot_margin="coalesce(taken, 0) - coalesce(faced, 0)"
    )
    per_match_exprs = ", ".join(
        f"({total}) / (matches + {prior_matches}D) AS {name}"
        for name, total in _FEATURES.items()
    )
    form = materialize(
        totals.selectExpr("team_id", "day", f"struct({per_match_exprs})")
    )
    for side in ("home", "away"):
        matches = matches.join(
            form.toDF(f"{side}_team_id", "day", side), [f"{side}_team_id", "day"]
        )
    feature_diffs = {name: f"home.{name} - away.{name}" for name in _FEATURES}
    label = "1 - sign(CAST(home_goals AS BIGINT) - away_goals)"
    return matches.select(
        "match_id", "season_name", *aliased_columns(label=label, **feature_diffs)
    )


def predict_match_results(
    spark: SparkSession,
    source: Source,
    model_folder: str | None = None,
    prior_matches: float = 6,
    regularisation: float = 1e-2,
) -> DataFrame:
    """Train on earlier seasons and predict home win, draw and away win probabilities for the latest season.

    The model is a multinomial logistic regression with L2 `regularisation`. Features use only the two teams' full
    history up to the day before a match, smoothed with `prior_matches` average matches to stabilise short histories.
    The model is saved along with `evaluation.json`, which records its log loss and that of a class-frequency baseline.
    Returns an empty DataFrame if no earlier season has a played match.
    """
    tables = open_tables(spark, source)
    dated_matches = tables.with_season("league_matches").filter(
        "match_date IS NOT NULL"
    )
    features_df = materialize(
        _with_form(dated_matches, tables["shots"], float(prior_matches))
    )
    label_counts = features_df.groupBy("season_name", "label").count().collect()
    latest_season = max((row.season_name for row in label_counts), default=None)
    train_counts = [
        sum(
            n
            for season, outcome, n in label_counts
            if season != latest_season and outcome == label
        )
        for label in range(3)
    ]
    if not any(train_counts):
        return create_empty_df(
            spark,
            "match_id bigint, outcome string, p_home double, p_draw double, p_away double",
        )

    # Add one pseudo-observation with all-zero features per outcome, so that no class gets zero probability.
    smoothing_df = create_literal_df(spark, [[0.0], [1.0], [2.0]], label="double")
    train_df = features_df.filter(features_df["season_name"] != latest_season).filter(
        "label IS NOT NULL"
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    estimator = LogisticRegression(
        family="multinomial", regParam=regularisation, tol=1e-5
    )
    with atomic_overwrite(
        spark, model_folder or new_scratch_folder(spark, "match-result-model")
    ) as run_dir:
        estimator.fit(
            assembler.transform(union_by_name([train_df, smoothing_df]).fillna(0.0))
        ).save(f"{run_dir}/model")

    test_df = assembler.transform(
        features_df.filter(features_df["season_name"] == latest_season)
    )
    predictions = (
        LogisticRegressionModel.load(f"{run_dir}/model")
        .transform(test_df)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "match_id",
            "CAST(label AS INT)",
            f"transform(chances, chance -> {_MIN_PROBABILITY} + (1 - 3 * {_MIN_PROBABILITY}) * chance) AS chances",
        )
    )
    class_priors = ", ".join(
        f"{max(count / sum(train_counts), _MIN_PROBABILITY)}D" for count in train_counts
    )
    metrics = aliased_columns(
        matches="count(label)",
        model_log_loss="avg(-ln(get(chances, label)))",
        baseline_log_loss=f"avg(-ln(get(array({class_priors}), label)))",
    )
    evaluation = {
        "season_name": latest_season,
        **predictions.select(*metrics).first().asDict(),
    }
    Folder(spark, run_dir).create("evaluation.json", json.dumps(evaluation))
    log.info("result model on its unseen season: %s", evaluation)
    probability_exprs = {
        f"p_{outcome}": f"chances[{label}]" for label, outcome in enumerate(_OUTCOMES)
    }
    return predictions.select(
        "match_id",
        *aliased_columns(
            outcome=f"get(array{_OUTCOMES!r}, label)", **probability_exprs
        ),
    )
