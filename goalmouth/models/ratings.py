"""Team ratings: attack and defence from xG, and Elo from results."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.totals import explode_match_sides
from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import map_whole_groups, split_by_group_size
from goalmouth.operators.joins import join_grouped
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables

_STRENGTH_SCHEMA = (
    "season_id bigint, team_id bigint, matches bigint, attack double, defence double"
)
_ELO_SCHEMA = (
    "league string, team_id bigint, matches bigint, rating double, peak_rating double"
)

ELO_START = 1500.0


def _fit_strengths_local(sides: pd.DataFrame, iterations: int) -> pd.DataFrame:
    aggregations = {
        "matches": ("made", "size"),
        "made": ("made", "sum"),
        "allowed": ("allowed", "sum"),
    }
    teams = sides.groupby(["season_id", "team_id"]).agg(**aggregations)
    team_index, opponent_index = (
        teams.index.get_indexer(pd.MultiIndex.from_frame(sides[["season_id", column]]))
        for column in ("team_id", "opponent_id")
    )
    mean_xg = (
        sides.groupby("season_id")["made"]
        .mean()[teams.index.get_level_values("season_id")]
        .to_numpy()
    )
    xg_for = teams["made"].to_numpy()
    xg_against = teams["allowed"].to_numpy()
    attack = defence = np.ones(len(teams))
    for _ in range(iterations):
        attack = (1 + xg_for) / (
            1 + mean_xg * np.bincount(team_index, defence[opponent_index])
        )
        defence = (1 + xg_against) / (
            1 + mean_xg * np.bincount(team_index, attack[opponent_index])
        )
    return teams[["matches"]].assign(attack=attack, defence=defence).reset_index()


def _fit_strengths_distributed(sides: DataFrame, iterations: int) -> DataFrame:
    """Fit the same ratings as `_fit_strengths_local` with one join per update, for seasons too large for a single task."""
    team_keys = ["season_id", "team_id"]
    aggregations = aliased_columns(
        meetings="count(*)", made="sum(made)", allowed="sum(allowed)"
    )
    season_means = sides.groupBy("season_id").agg(*aliased_columns(mean="avg(made)"))
    pairings = materialize(
        join_grouped(
            sides.groupBy(*team_keys, "opponent_id").agg(*aggregations),
            season_means,
            ["season_id"],
        )
    )

    def update_ratings(xg_column: str, opponent_ratings: DataFrame) -> DataFrame:
        joined = pairings.join(
            opponent_ratings.withColumnRenamed("team_id", "opponent_id"),
            ["season_id", "opponent_id"],
        )
        rating_expr = f"(1 + sum({xg_column})) / (1 + sum(mean * meetings * rating))"
        return materialize(
            joined.groupBy(*team_keys).agg(*aliased_columns(rating=rating_expr))
        )

    teams = pairings.groupBy(*team_keys).agg(*aliased_columns(matches="sum(meetings)"))
    attack = defence = teams.selectExpr(*team_keys, "1D AS rating")
    for _ in range(iterations):
        attack = update_ratings("made", defence)
        defence = update_ratings("allowed", attack)
    return teams.join(attack.toDF(*team_keys, "attack"), team_keys).join(
        defence.toDF(*team_keys, "defence"), team_keys
    )


def team_strength_ratings(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Rate each team's attack and defence per league season from xG, adjusted for opponent strength.

    A rating is a team's xG for (or against) divided by that expected of an average team facing the same opponents,
    with add-one smoothing to stabilise short seasons. 1 is average; a lower defence rating is better.
    """
    matches = open_tables(spark, source)["league_matches"]
    valid_matches = matches.where(
        "home_team_id <> away_team_id AND home_xg >= 0 AND away_xg >= 0"
    )
    xg_columns = aliased_columns(
        made="CAST(xg_for AS DOUBLE)", allowed="CAST(xg_against AS DOUBLE)"
    )
    sides = explode_match_sides(valid_matches, "season_id").select(
        "season_id", "team_id", "opponent_id", *xg_columns
    )
    small_groups, large_groups = split_by_group_size(
        sides, ["season_id"], census=sides.select("season_id")
    )
    ratings = map_whole_groups(
        small_groups,
        ["season_id"],
        partial(_fit_strengths_local, iterations=iterations),
        _STRENGTH_SCHEMA,
    )
    return (
        ratings
        if large_groups is None
        else ratings.unionByName(_fit_strengths_distributed(large_groups, iterations))
    )


def _compute_league_elo(
    match_batches: Iterator[pd.DataFrame], k_factor: float
) -> pd.DataFrame:
    """Compute one league's Elo ratings from chronologically ordered batches, keeping only per-team state in memory."""
    index_by_team: dict[int, int] = {}
    ratings, peak_ratings, match_counts = [], [], []
    for matches in match_batches:
        codes, teams = pd.factorize(
            matches[["home_team_id", "away_team_id"]].to_numpy().ravel()
        )
        team_indices = np.array(
            [
                index_by_team.setdefault(team, len(index_by_team))
                for team in teams.tolist()
            ]
        )[codes]
        for values, initial_value in (
            (ratings, ELO_START),
            (peak_ratings, ELO_START),
            (match_counts, 0),
        ):
            values += [initial_value] * (len(index_by_team) - len(values))
        for home, away, score in zip(
            team_indices[::2].tolist(),
            team_indices[1::2].tolist(),
            matches["score"].tolist(),
        ):
            delta = k_factor * (
                score - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
            )
            ratings[home] += delta
            ratings[away] -= delta
            match_counts[home] += 1
            match_counts[away] += 1
            gaining_team = home if delta > 0 else away
            if ratings[gaining_team] > peak_ratings[gaining_team]:
                peak_ratings[gaining_team] = ratings[gaining_team]
    return pd.DataFrame(
        {
            "team_id": list(index_by_team),
            "matches": match_counts,
            "rating": ratings,
            "peak_rating": peak_ratings,
        }
    )


def _rate_leagues(
    batches: Iterator[pd.DataFrame], k_factor: float
) -> Iterator[pd.DataFrame]:
    keyed_batches = (
        item for batch in batches for item in batch.groupby("league", sort=False)
    )
    for league, league_batches in groupby(keyed_batches, lambda item: item[0]):
        yield _compute_league_elo(
            (matches for _, matches in league_batches), k_factor
        ).assign(league=league)


def team_elo_ratings(
    spark: SparkSession, source: Source, k_factor: float = 20
) -> DataFrame:
    """Compute team Elo ratings per league from match results, in chronological order across seasons.

    Each update depends on the ratings after the previous match, so the work is partitioned by league and each
    league streams through its task in one sorted pass.
    """
    tables = open_tables(spark, source)
    played_matches = tables["league_matches"].dropna(
        subset=["match_date", "home_goals", "away_goals"]
    )
    derived_columns = aliased_columns(
        kick_off="timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', match_date)",
        score="(1 + sign(CAST(home_goals AS BIGINT) - away_goals)) / 2",
    )
    matches = (
        played_matches.where("home_team_id <> away_team_id")
        .join(tables["seasons"], "season_id")
        .select("league", "match_id", "home_team_id", "away_team_id", *derived_columns)
    )
    sorted_matches = matches.repartition("league").sortWithinPartitions(
        "league", "kick_off", "match_id"
    )
    return sorted_matches.mapInPandas(
        partial(_rate_leagues, k_factor=k_factor), _ELO_SCHEMA
    )
