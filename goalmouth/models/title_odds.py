"""Monte Carlo estimates of each team's probability of finishing a league season first or last.

Each match uses a random generator seeded with its id, so the results are deterministic regardless of
row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import map_whole_groups, split_by_group_size
from goalmouth.operators.joins import join_grouped
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables

_TEAM_KEYS = ["season_id", "team_id"]
_ODDS_SCHEMA = (
    "season_id bigint, team_id bigint, p_first double, p_last double, mean_place double"
)

# A task holds every team's points for every run, so each match counts as this many rows towards the group limit.
_ROWS_PER_MATCH = 500


def _simulate_matches(
    matches: pd.DataFrame, runs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate the matches and return the team ids and a points matrix of shape (teams, runs)."""
    team_ids, team_indices = np.unique(
        matches[["home_team_id", "away_team_id"]].to_numpy(), return_inverse=True
    )
    points = np.zeros((len(team_ids), runs), np.int32)
    seeds = matches["match_id"].to_numpy().view(np.uint64)
    for seed, (home_idx, away_idx), p_win, p_no_loss in zip(
        seeds, team_indices.reshape(-1, 2), matches["win"], matches["no_loss"]
    ):
        samples = np.random.default_rng(seed).random(runs)
        home_won = (samples < p_win).view(np.int8)
        home_unbeaten = (samples < p_no_loss).view(np.int8)
        points[home_idx] += 2 * home_won + home_unbeaten
        points[away_idx] += 3 - 2 * home_unbeaten - home_won
    return team_ids, points


def _simulate_seasons_local(matches: pd.DataFrame, runs: int) -> pd.DataFrame:
    odds_rows, run_indices = [], np.arange(runs)
    for season_id, season_matches in matches.groupby("season_id"):
        team_ids, points = _simulate_matches(season_matches, runs)
        points_histogram = np.zeros((points.max() + 1, runs), np.int32)
        for team_points in points:
            points_histogram[team_points, run_indices] += 1
        cum_counts = np.cumsum(points_histogram, axis=0, out=points_histogram)
        for team_id, team_points in zip(team_ids, points):
            num_above = len(team_ids) - cum_counts[team_points, run_indices]
            num_below = cum_counts[team_points - 1, run_indices] * (team_points > 0)
            num_tied = len(team_ids) - num_above - num_below
            run_metrics = (
                (num_above == 0) / num_tied,
                (num_below == 0) / num_tied,
                num_above + (num_tied + 1) / 2,
            )
            odds_rows.append((season_id, team_id, *np.mean(run_metrics, axis=1)))
    return pd.DataFrame(
        odds_rows, columns=[*_TEAM_KEYS, "p_first", "p_last", "mean_place"]
    )


def _simulate_seasons_distributed(matches: DataFrame, runs: int) -> DataFrame:
    """Simulate seasons too large for one task, with one row per team and run. Equivalent to `_simulate_seasons_local`."""

    def simulate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (season_id, _), chunk in batch.groupby(
                ["season_id", np.arange(len(batch)) // 256]
            ):
                team_ids, points = _simulate_matches(chunk, runs)
                yield pd.DataFrame(
                    {
                        "season_id": season_id,
                        "team_id": team_ids,
                        "points": list(points),
                    }
                )

    repartitioned_df = matches.repartition("match_id").sortWithinPartitions(
        "season_id", "home_team_id", "away_team_id"
    )
    simulated_df = repartitioned_df.mapInPandas(
        simulate_batches, "season_id bigint, team_id bigint, points array<int>"
    )
    by_run = simulated_df.selectExpr(
        *_TEAM_KEYS, "posexplode(points) AS (run, points)"
    ).groupBy(*_TEAM_KEYS, "run")
    totals_df = materialize(by_run.agg(*aliased_columns(points="sum(points)")))
    rank_keys = ["season_id", "run", "points"]
    preceding_count_template = (
        "sum(count(*)) OVER (PARTITION BY season_id, run ORDER BY points {}) - count(*)"
    )
    rank_cols = aliased_columns(
        level="count(*)",
        above=preceding_count_template.format("DESC"),
        below=preceding_count_template.format("ASC"),
    )
    ranks_df = totals_df.groupBy(*rank_keys).agg(*rank_cols)
    odds_cols = aliased_columns(
        p_first="avg(int(above = 0) / level)",
        p_last="avg(int(below = 0) / level)",
        mean_place="avg(above + (level + 1) / 2)",
    )
    return (
        join_grouped(totals_df, ranks_df, rank_keys)
        .groupBy(*_TEAM_KEYS)
        .agg(*odds_cols)
    )


def season_title_odds(
    spark: SparkSession, source: Source, runs: int = 6400
) -> DataFrame:
    """Return each team's expected points, probabilities of finishing first and last, and expected position.

    Outcomes are sampled from the provider's forecasts, normalised to sum to 1. Matches with a missing or negative
    forecast are excluded. Teams tied on points share their positions evenly. Expected points are exact; the other
    metrics are estimated from `runs` simulations. By default, each probability has a standard error of at most 0.007.
    """
    is_valid = "home_team_id <> away_team_id AND least(forecast_w, forecast_d, forecast_l) >= 0 AND total > 0"
    matches = open_tables(spark, source)["league_matches"]
    matches = matches.selectExpr(
        "*", "double(forecast_w + forecast_d + forecast_l) AS total"
    ).where(is_valid)
    team_matches_df = matches.selectExpr(
        "*",
        "stack(2, home_team_id, forecast_w, away_team_id, forecast_l) AS (team_id, win)",
    )
    # Sum as decimals so that the result does not depend on row order.
    points_expr = "double(sum(CAST((3 * win + forecast_d) / total AS DECIMAL(28, 22))))"
    expected_points_df = team_matches_df.groupBy(*_TEAM_KEYS).agg(
        *aliased_columns(matches="count(*)", expected_points=points_expr)
    )

    probability_cols = aliased_columns(
        win="forecast_w / total", no_loss="(forecast_w + forecast_d) / total"
    )
    fixtures_df = matches.select(
        "season_id", "match_id", "home_team_id", "away_team_id", *probability_cols
    )
    small_seasons_df, large_seasons_df = split_by_group_size(
        fixtures_df,
        ["season_id"],
        fixtures_df.select("season_id"),
        weight=_ROWS_PER_MATCH,
    )
    odds_df = map_whole_groups(
        small_seasons_df,
        ["season_id"],
        partial(_simulate_seasons_local, runs=runs),
        _ODDS_SCHEMA,
        spread=True,
    )
    return expected_points_df.join(
        (
            odds_df
            if large_seasons_df is None
            else odds_df.unionByName(
                _simulate_seasons_distributed(large_seasons_df, runs)
            )
        ),
        _TEAM_KEYS,
    )
