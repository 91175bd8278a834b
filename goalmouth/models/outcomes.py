"""Match outcome probabilities computed from shot xG.

A side's goal distribution is the convolution of its per-shot distributions. There is no subtractive cancellation
or truncation, so impossible outcomes are exactly 0 and tiny probabilities keep their precision for any number
of shots. The shot count affects only the order in which the factors are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import map_whole_groups, split_by_group_size
from goalmouth.operators.sizes import sort_task_count
from goalmouth.sources.source import Source, open_tables

_OUTCOME_SCHEMA = "match_id bigint, p_home double, p_draw double, p_away double"

# Matches with up to this many shots are computed shot by shot, vectorized over thousands of matches.
_MAX_STEPWISE_SHOTS = 512
# Each side of a match that exceeds the group size limit is split across this many tasks.
_NUM_CHUNKS = 32


class _GoalDistribution(NamedTuple):
    """A goal count PMF where `chances[i]` is the probability of `fewest + i` goals. The omitted tails underflow a double."""

    fewest: int
    chances: np.ndarray

    def trimmed(self) -> _GoalDistribution:
        first, last = np.flatnonzero(self.chances)[[0, -1]]
        return _GoalDistribution(self.fewest + first, self.chances[first : last + 1])


def _binomial(shots: int, chance: float) -> _GoalDistribution:
    """Compute the binomial PMF for shots with equal xG, working outward from the mode by the ratio of adjacent terms."""
    if chance in (0, 1):
        return _GoalDistribution(int(shots * chance), np.ones(1))
    mode = int((shots + 1) * chance)
    odds = chance / (1 - chance)
    # By Bernstein's inequality, probabilities further from the mode underflow to 0.
    half_width = int(39 * np.sqrt(shots * chance * (1 - chance))) + 510
    upper = np.arange(mode, min(mode + half_width, shots))
    lower = np.arange(mode, max(mode - half_width, 0), -1)
    lower_tail = np.cumprod(lower / (shots - lower + 1) / odds)
    upper_tail = np.cumprod((shots - upper) / (upper + 1) * odds)
    weights = np.concatenate([lower_tail[::-1], [1], upper_tail])
    return _GoalDistribution(mode - len(lower), weights / weights.sum()).trimmed()


def _convolve_distributions(parts: Iterable[_GoalDistribution]) -> _GoalDistribution:
    """Convolve independent goal distributions pairwise to keep the intermediate arrays short."""
    parts = list(parts) or [_GoalDistribution(0, np.ones(1))]
    if len(parts) == 1:
        return parts[0]
    left = _convolve_distributions(parts[::2])
    right = _convolve_distributions(parts[1::2])
    return _GoalDistribution(
        left.fewest + right.fewest, np.convolve(left.chances, right.chances)
    ).trimmed()


def _outcome_probabilities(
    match_ids: Iterable[int], home: np.ndarray, away: np.ndarray
) -> pd.DataFrame:
    """Compute outcome probabilities from goal distributions aligned on the same support, one column per match."""

    def compute_win_probability(team: np.ndarray, opponent: np.ndarray) -> np.ndarray:
        return (team[1:] * opponent.cumsum(axis=0)[:-1]).sum(axis=0).clip(max=1)

    probs = {
        "p_home": compute_win_probability(home, away),
        "p_draw": (home * away).sum(axis=0),
        "p_away": compute_win_probability(away, home),
    }
    return pd.DataFrame({"match_id": match_ids, **probs})


def _solve_stepwise(shots: pd.DataFrame) -> pd.DataFrame:
    match_index, match_ids = pd.factorize(shots["match_id"])
    side_index = 2 * match_index + shots["away"].to_numpy()
    shot_index = np.arange(len(side_index)) - np.searchsorted(side_index, side_index)
    shot_probs = np.zeros((shot_index.max() + 1, 2 * len(match_ids)))
    shot_probs[shot_index, side_index] = shots["chance"]

    goal_pmf = np.zeros((len(shot_probs) + 1, 2 * len(match_ids)))
    goal_pmf[0] = 1
    for shot_number, prob in enumerate(shot_probs, start=1):
        scored_mass = goal_pmf[:shot_number] * prob
        goal_pmf[:shot_number] *= 1 - prob
        goal_pmf[1 : shot_number + 1] += scored_mass
    return _outcome_probabilities(match_ids, goal_pmf[:, ::2], goal_pmf[:, 1::2])


def _solve_chunk(counted: pd.DataFrame) -> pd.DataFrame:
    """Reduce a chunk of one side's shot counts per xG value to a single row holding their goal distribution."""
    counted = counted.sort_values("chance")
    distribution = _convolve_distributions(
        map(_binomial, counted["count"], counted["chance"])
    )
    return (
        counted[["match_id", "away"]]
        .head(1)
        .assign(fewest=distribution.fewest, chances=[distribution.chances])
    )


def _combine_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    by_side = (chunks[chunks["away"] == is_away] for is_away in (False, True))
    sides = [
        _convolve_distributions(
            map(_GoalDistribution, group["fewest"], group["chances"])
        )
        for group in by_side
    ]
    support = np.union1d(
        *(side.fewest + np.arange(len(side.chances)) for side in sides)
    )
    aligned = np.zeros((2, len(support), 1))
    for column, side in zip(aligned, sides):
        column[np.searchsorted(support, side.fewest) :][
            : len(side.chances), 0
        ] = side.chances
    return _outcome_probabilities(chunks["match_id"].head(1), *aligned)


def _solve_matches(shots: pd.DataFrame) -> pd.DataFrame:
    shot_counts = shots.groupby("match_id")["chance"].transform("size").to_numpy()
    is_large = shot_counts > _MAX_STEPWISE_SHOTS
    # Bucket matches by shot count, one matrix per bucket, so that small matches are not padded to the largest.
    size_buckets = shots[~is_large].groupby(
        np.log2(shot_counts[~is_large].clip(64)).astype(int)
    )
    results = [_solve_stepwise(bucket) for _, bucket in size_buckets]
    for _, match_shots in shots[is_large].groupby("match_id"):
        sides = match_shots.value_counts().reset_index().groupby("away")
        results.append(
            _combine_chunks(pd.concat(_solve_chunk(side) for _, side in sides))
        )
    return pd.concat(results)


def match_outcome_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each match's exact outcome probabilities and each side's expected points.

    Every shot by either team is modelled as an independent Bernoulli trial with its xG as the scoring probability.
    """
    tables = open_tables(spark, source)
    num_partitions = max(
        sort_task_count(tables["shots"]), spark.sparkContext.defaultParallelism
    )
    shots = (
        tables["shots"]
        .repartition(num_partitions, "match_id")
        .join(
            tables["league_matches"]
            .where("home_team_id <> away_team_id")
            .repartition(num_partitions, "match_id"),
            "match_id",
        )
        .where("team_id IN (home_team_id, away_team_id)")
        .select(
            "match_id",
            *aliased_columns(
                away="team_id = away_team_id",
                chance="least(greatest(double(xg_value), 0), 1)",
            ),
        )
    )
    small_groups, large_groups = split_by_group_size(
        shots, ["match_id"], census=tables["shots"].select("match_id")
    )
    probs = map_whole_groups(
        small_groups,
        ["match_id"],
        _solve_matches,
        _OUTCOME_SCHEMA,
        order=["away", "chance"],
        tasks=num_partitions,
    )
    if large_groups is not None:
        # xG has four decimal places, so grouping by xG leaves at most 10,001 rows per side.
        shot_counts = large_groups.groupBy("match_id", "away", "chance").count()
        chunks = shot_counts.groupBy(
            "match_id",
            "away",
            *aliased_columns(chunk=f"pmod(xxhash64(chance), {_NUM_CHUNKS})"),
        ).applyInPandas(
            _solve_chunk,
            "match_id bigint, away boolean, fewest bigint, chances array<double>",
        )
        probs = probs.unionByName(
            chunks.groupBy("match_id").applyInPandas(_combine_chunks, _OUTCOME_SCHEMA)
        )
    return probs.select(
        "*",
        *aliased_columns(
            home_xpts="3 * p_home + p_draw", away_xpts="3 * p_away + p_draw"
        ),
    )
