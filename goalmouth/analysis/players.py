"""Player analyses: finishing versus expected goals, penalties and assist partnerships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import (
    EXACT_XG,
    GOALS_PER_XG,
    ROUNDED_XG,
    XG_DELTA,
    roll_up_totals,
    season_totals,
    aggregate_shots,
    with_team_name,
)
from goalmouth.functions import aliased_columns
from goalmouth.functions.numbers import percent, ratio, rounded
from goalmouth.operators.lookups import pack_lookup
from goalmouth.operators.ranking import top_k_per_group, with_rank
from goalmouth.operators.sizes import fits_broadcast
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

# Minimum sample size for a player's finishing metrics to be meaningful.
MIN_SHOTS = 20

_PLAYER_CLUB_KEYS = ("player_id", "full_name", "position", "team_name", "season_name")
_FINISHING_COLUMNS = ("shots", "goals", "xg", "xg_delta", "finishing_ratio")


def _aggregate_finishing(
    tables: Tables, keys: tuple[str, ...], min_shots: int
) -> DataFrame:
    totals = with_team_name(season_totals(tables, "player_id", "team_id"), tables).join(
        tables["players"], "player_id"
    )
    metrics = aliased_columns(
        xg=ROUNDED_XG, xg_delta=XG_DELTA, finishing_ratio=GOALS_PER_XG
    )
    return (
        roll_up_totals(totals, *keys)
        .filter(f"shots >= {min_shots:d}")
        .select(*keys, "shots", "goals", *metrics)
    )


def player_finishing(
    spark: SparkSession, source: Source, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Rank players by goals above xG within each season, across all leagues. A player gets one row per club."""
    finishing = _aggregate_finishing(
        open_tables(spark, source), _PLAYER_CLUB_KEYS, min_shots
    )
    return with_rank(finishing, ["season_name"], ["xg_delta"], "season_rank")


def player_top_finishers(
    spark: SparkSession, source: Source, k: int = 10, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Return each season's top `k` finishers by goals above xG, including ties."""
    finishing = _aggregate_finishing(
        open_tables(spark, source), _PLAYER_CLUB_KEYS, min_shots
    )
    return (
        top_k_per_group(finishing, ["season_name"], ["xg_delta"], k, "rank")
        .select(
            "season_name",
            "rank",
            "player_id",
            "full_name",
            "team_name",
            "position",
            *_FINISHING_COLUMNS,
        )
        .orderBy("season_name", "rank", "player_id", "team_name")
    )


def player_worst_finishers(
    spark: SparkSession, source: Source, k: int = 10, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Return the bottom `k` player seasons by goals minus xG. Players sharing a name, position and club are merged."""
    keys = ("full_name", "position", "team_name", "season_name")
    finishing = _aggregate_finishing(open_tables(spark, source), keys, min_shots)
    return finishing.orderBy("xg_delta", *map(F.asc_nulls_last, keys)).limit(k)


def player_consistency(
    spark: SparkSession,
    source: Source,
    seasons: int = 3,
    min_shots: int = MIN_SHOTS,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` players by goals above xG, among those with exactly `seasons` qualifying seasons.

    A season qualifies with at least `min_shots` shots, summed across the player's clubs. The total xG delta
    must be positive, though individual seasons need not be.
    """
    tables = open_tables(spark, source)
    careers = (
        season_totals(tables, "player_id")
        .filter(f"shots >= {min_shots:d}")
        .selectExpr("player_id", "season_name", "round(goals - xg, 2) AS delta")
        .groupBy("player_id")
        .agg(
            *aliased_columns(
                seasons_played="count(*)",
                total="sum(delta)",
                season_breakdown="listagg(concat(season_name, ': ', delta), ' | ') WITHIN GROUP (ORDER BY season_name)",
            )
        )
        .filter(f"seasons_played = {seasons:d} AND total > 0")
    )
    delta_columns = aliased_columns(
        total_xg_delta=rounded("total", 2),
        avg_xg_delta_per_season=ratio("total", "seasons_played", 2),
    )
    return (
        careers.join(tables["players"], "player_id")
        .select(
            "player_id",
            "full_name",
            "seasons_played",
            *delta_columns,
            "season_breakdown",
        )
        .orderBy(F.desc("total_xg_delta"), "player_id")
        .limit(k)
    )


def penalty_takers(
    spark: SparkSession, source: Source, min_penalties: int = 3
) -> DataFrame:
    """Compare each regular penalty taker's conversion with their penalty xG. Players sharing a name are merged."""
    tables = open_tables(spark, source)
    penalty_totals = aggregate_shots(
        tables["shots"].filter("situation = 'Penalty'"), "player_id"
    )
    metrics = aliased_columns(
        penalties="shots",
        scored="goals",
        total_xg=rounded("xg", 3),
        conversion_pct=percent("goals", "shots", 1),
        xg_delta=XG_DELTA,
    )
    return (
        roll_up_totals(penalty_totals.join(tables["players"], "player_id"), "full_name")
        .filter(f"shots >= {min_penalties:d}")
        .select("full_name", *metrics)
        .orderBy(F.desc("conversion_pct"), "full_name")
    )


def assist_partnerships(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return each team season's top `k` passer-shooter pairs by xG, including ties."""
    tables = open_tables(spark, source)
    pairs = season_totals(tables, "team_id", "player_assisted", "player_id").filter(
        "player_assisted <> ''"
    )
    shooters = tables["players"].select("player_id", "full_name")
    # If player ids are small enough to broadcast but names are not, defer the name join until after the top-k filter.
    if not fits_broadcast(shooters) and (
        id_lookup := pack_lookup(shooters.select("player_id"), "player_id")
    ):
        top_pairs = top_k_per_group(
            id_lookup.join(pairs), ["team_id", "season_name"], ["xg"], k, "rank"
        ).join(shooters, "player_id")
    else:
        top_pairs = top_k_per_group(
            pairs.join(shooters, "player_id"),
            ["team_id", "season_name"],
            ["xg"],
            k,
            "rank",
        )
    pair_columns = (
        "team_id",
        "season_name",
        "player_assisted",
        "player_id",
        "full_name",
    )
    return top_pairs.select(
        *pair_columns, "shots", "goals", *aliased_columns(xg=EXACT_XG), "rank"
    )


def _correlation(earlier: str, later: str) -> str:
    both_have_variance = (
        f"min({earlier}) < max({earlier}) AND min({later}) < max({later})"
    )
    pearson = f"try_divide(covar_pop({earlier}, {later}), stddev_pop({earlier}) * stddev_pop({later}))"
    return f"IF(count(*) >= 3 AND {both_have_variance}, {pearson}, NULL)"


def finishing_persistence(
    spark: SparkSession, source: Source, min_shots: int = MIN_SHOTS
) -> DataFrame:
    """Compute the season-over-season correlation of finishing and of shot quality, by position.

    Finishing is goals minus xG per shot and quality is xG per shot. Each is correlated with the same
    player's value in the next season; the result is null for fewer than three players or constant values.
    """
    tables = open_tables(spark, source)
    # The collected set stays small: there is one season name per year, regardless of the number of leagues.
    consecutive_seasons = (
        tables["seasons"]
        .agg(*aliased_columns(names="sort_array(collect_set(season_name))"))
        .selectExpr(
            "inline(arrays_zip(names, slice(names, 2, size(names)))) AS (season_name, next_season_name)"
        )
    )
    # Scale to integers before dividing, so equal ratios yield identical doubles and zero variance is detected.
    per_shot_metrics = aliased_columns(
        finishing="CAST((goals - xg) * 10000 AS BIGINT) / (shots * 10000)",
        quality="CAST(xg * 10000 AS BIGINT) / (shots * 10000)",
    )
    lead_expr = "lead(struct(season_name, finishing, quality)) OVER (PARTITION BY player_id ORDER BY season_name)"
    return (
        season_totals(tables, "player_id")
        .filter(f"shots >= {min_shots:d}")
        .select("player_id", "season_name", *per_shot_metrics)
        .withColumn("later", F.expr(lead_expr))
        .join(tables["players"], "player_id")
        .join(consecutive_seasons, "season_name")
        .filter("later.season_name = next_season_name")
        .groupBy("season_name", "position", "next_season_name")
        .agg(
            *aliased_columns(
                players="count(*)",
                finishing_corr=_correlation("finishing", "later.finishing"),
                quality_corr=_correlation("quality", "later.quality"),
            )
        )
    )
