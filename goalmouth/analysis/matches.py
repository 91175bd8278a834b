"""Match analyses: actual results versus xG, forecast accuracy and gameweeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import aggregate_shots, with_team_name
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import LUCKY_VERDICTS, match_verdict, winner
from goalmouth.functions.numbers import percent, rounded
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.ordered import over_ordered_groups
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

_FIXTURE_COLUMNS = (
    "match_id",
    "season_id",
    "home_team_id",
    "away_team_id",
    "match_date",
    "home_goals",
    "away_goals",
)


def _with_shot_xg(tables: Tables) -> DataFrame:
    """Sum home and away xG, to two decimal places, for matches with shots. A side without shots gets null."""
    side_xg = {
        f"{side}_xg": f"round(max(IF(team_id = {side}_team_id, xg, NULL)), 2)"
        for side in ("home", "away")
    }
    team_totals = aggregate_shots(tables["shots"], "match_id", "team_id")
    return (
        team_totals.join(tables["league_matches"], "match_id")
        .groupBy(*_FIXTURE_COLUMNS)
        .agg(*aliased_columns(**side_xg))
    )


def _classify_matches(matches: DataFrame, draw_gap: float = 1) -> DataFrame:
    verdict = match_verdict(
        "CAST(home_goals AS BIGINT) - away_goals", "home_xg - away_xg", draw_gap
    )
    return matches.withColumn("verdict", F.expr(verdict))


def _format_match_verdicts(classified_matches: DataFrame, tables: Tables) -> DataFrame:
    matches = tables.join_season(classified_matches)
    for side in ("home", "away"):
        matches = with_team_name(matches, tables, f"{side}_team_id", f"{side}_team")
    return matches.selectExpr(
        "match_id",
        "home_team",
        "away_team",
        "season_name",
        "to_date(match_date) AS match_date",
        "home_goals",
        "away_goals",
        f"{rounded('home_xg', 2)} AS home_xg",
        f"{rounded('away_xg', 2)} AS away_xg",
        f"{winner('home_goals', 'away_goals')} AS actual_winner",
        f"{winner('home_xg', 'away_xg')} AS xg_winner",
        "verdict",
    )


def match_shadow(spark: SparkSession, source: Source, draw_gap: float = 1) -> DataFrame:
    """Compare each match's score with its shot xG and classify the result as deserved, lucky or misleading."""
    tables = open_tables(spark, source)
    return _format_match_verdicts(
        _classify_matches(_with_shot_xg(tables), draw_gap), tables
    )


def match_earliest_verdicts(
    spark: SparkSession, source: Source, k: int = 20, draw_gap: float = 1
) -> DataFrame:
    """Classify the `k` earliest matches with shots, using the provider's match xG instead of summed shot xG."""
    tables = open_tables(spark, source)
    matches_with_shots = tables["league_matches"].join(
        tables["shots"].select("match_id").distinct(), "match_id"
    )
    verdicts = _format_match_verdicts(
        _classify_matches(matches_with_shots, draw_gap), tables
    )
    return verdicts.orderBy(F.asc_nulls_last("match_date"), "match_id").limit(k)


def _rank_teams_in_lucky_matches(
    tables: Tables, team_id: str, name: str, k: int
) -> DataFrame:
    lucky_matches = _classify_matches(_with_shot_xg(tables)).filter(
        F.col("verdict").isin(*LUCKY_VERDICTS)
    )
    counts_by_id = lucky_matches.groupBy(*aliased_columns(team_id=team_id)).count()
    counts_by_name = (
        with_team_name(counts_by_id, tables)
        .groupBy("team_name")
        .agg(F.sum("count").alias(name))
    )
    return counts_by_name.orderBy(F.desc(name), "team_name").limit(k)


def match_lucky_wins(spark: SparkSession, source: Source, k: int = 15) -> DataFrame:
    """Find the `k` clubs that most often won with less xG than their opponent."""
    winning_team = "IF(home_goals > away_goals, home_team_id, away_team_id)"
    return _rank_teams_in_lucky_matches(
        open_tables(spark, source), winning_team, "lucky_wins", k
    )


def match_unlucky_losses(spark: SparkSession, source: Source, k: int = 15) -> DataFrame:
    """Find the `k` clubs that most often lost with more xG than their opponent."""
    losing_team = "IF(home_goals < away_goals, home_team_id, away_team_id)"
    return _rank_teams_in_lucky_matches(
        open_tables(spark, source), losing_team, "unlucky_losses", k
    )


def match_verdict_distribution(
    spark: SparkSession, source: Source, total: int | None = None
) -> DataFrame:
    """Return each verdict's count and percentage of `total`, which defaults to all matches, with or without shots."""
    tables = open_tables(spark, source)
    total_matches = (
        tables["league_matches"].selectExpr("count(*)").scalar()
        if total is None
        else F.lit(total)
    )
    return (
        _classify_matches(_with_shot_xg(tables))
        .groupBy("verdict")
        .agg(*aliased_columns(matches="count(*)"))
        .withColumn("total", total_matches)
        .selectExpr("verdict", "matches", f"{percent('matches', 'total', 1)} AS pct")
        .orderBy(F.desc("matches"), "verdict")
    )


def forecast_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the provider's win/draw/loss probabilities per league season: Brier score, log loss and hit rate."""
    tables = open_tables(spark, source)
    forecast_columns = ("forecast_w", "forecast_d", "forecast_l")
    matches = (
        tables["league_matches"]
        .dropna(subset=["home_goals", "away_goals", *forecast_columns])
        .selectExpr(
            "season_id",
            f"CAST(array({', '.join(forecast_columns)}) AS ARRAY<DOUBLE>) AS chances",
            "CASE WHEN home_goals > away_goals THEN 0 WHEN home_goals = away_goals THEN 1 ELSE 2 END AS outcome",
        )
    )
    squared_error = " + ".join(
        f"pow(chances[{index}] - IF(outcome = {index}, 1, 0), 2)" for index in range(3)
    )
    metrics = {
        "brier": squared_error,
        "log_loss": "-ln(greatest(chances[outcome], 0.0001D))",
        "hit_rate": "IF(array_position(chances, array_max(chances)) = outcome + 1, 1, 0)",
    }
    return (
        matches.groupBy("season_id")
        .agg(
            *aliased_columns(
                matches="count(*)",
                **{name: f"sum({expr})" for name, expr in metrics.items()},
            )
        )
        .join(tables["seasons"], "season_id")
        .groupBy("league", "season_name")
        .agg(
            *aliased_columns(
                matches="sum(matches)",
                **{name: f"sum({name}) / sum(matches)" for name in metrics},
            )
        )
    )


def derive_gameweeks(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the gameweek, which the feed lacks, as the higher of the two teams' match numbers in the season."""
    matches = open_tables(spark, source)["league_matches"]
    sides = matches.filter("match_date IS NOT NULL").selectExpr(
        "match_id",
        "season_id",
        "match_date",
        "home_team_id",
        "away_team_id",
        "explode(array_distinct(array(home_team_id, away_team_id))) AS team_id",
    )
    numbered_sides = over_ordered_groups(
        sides,
        keys=["season_id", "team_id"],
        order=["match_date", "match_id"],
        calculate=lambda rows, windows: windows.running_sum(rows, match_num="1"),
        census=sides.select("season_id", "team_id"),
    )
    gameweeks = numbered_sides.groupBy("match_id", "season_id").agg(
        *aliased_columns(
            home_match_num="CAST(max(IF(team_id = home_team_id, match_num, NULL)) AS INT)",
            away_match_num="CAST(max(IF(team_id = away_team_id, match_num, NULL)) AS INT)",
            gw="CAST(max(match_num) AS INT)",
        )
    )
    return union_by_name(
        [
            gameweeks,
            matches.filter("match_date IS NULL").select("match_id", "season_id"),
        ]
    )
