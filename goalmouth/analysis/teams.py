"""Team analyses: goals versus expected goals, standings, pressing, game state and shot zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import (
    EXACT_XG,
    GOALS_PER_XG,
    ROUNDED_XG,
    XG_DELTA,
    roll_up_totals,
    project_as_totals,
    explode_match_sides,
    season_totals,
    aggregate_shots,
    with_team_name,
)
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import points
from goalmouth.operators.groups import has_large_group
from goalmouth.operators.merge import first_per_key
from goalmouth.operators.ranking import with_rank
from goalmouth.operators.sizes import sort_task_count
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables


def team_season_totals(tables: Tables) -> DataFrame:
    """Aggregate shots by `team_name` and `season_name` across leagues. Teams sharing a name are combined."""
    return roll_up_totals(
        with_team_name(season_totals(tables, "team_id"), tables),
        "team_name",
        "season_name",
    )


def compute_team_season_metrics(totals: DataFrame) -> DataFrame:
    """Compute rounded reporting metrics from exact team-season totals."""
    metrics = aliased_columns(
        total_shots="shots",
        total_xg=ROUNDED_XG,
        actual_goals="goals",
        xg_delta=XG_DELTA,
        conversion_ratio=GOALS_PER_XG,
    )
    return totals.select("team_name", "season_name", *metrics)


def _load_team_season_metrics(spark: SparkSession, source: Source) -> DataFrame:
    return compute_team_season_metrics(team_season_totals(open_tables(spark, source)))


def team_season_xg(spark: SparkSession, source: Source) -> DataFrame:
    """Compare goals with expected goals per team and season, ordered by season and descending `xg_delta`."""
    return _load_team_season_metrics(spark, source).orderBy(
        "season_name", F.desc("xg_delta"), "team_name"
    )


def team_overperformers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the `k` team-seasons with the highest goals minus xG."""
    return (
        _load_team_season_metrics(spark, source)
        .orderBy(F.desc("xg_delta"), "team_name", "season_name")
        .limit(k)
    )


def team_underperformers(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the `k` team-seasons with the lowest goals minus xG."""
    return (
        _load_team_season_metrics(spark, source)
        .orderBy("xg_delta", "team_name", "season_name")
        .limit(k)
    )


def team_best_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's team with the most goals per xG. A team without xG has a null ratio and sorts first."""
    ratios_df = _load_team_season_metrics(spark, source).select(
        "season_name", "team_name", "conversion_ratio"
    )
    return first_per_key(
        ratios_df, ["season_name"], ["-conversion_ratio", "team_name"]
    ).orderBy("season_name")


def league_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the standings for each league season and compare actual with expected points.

    Teams are ranked by points, goal difference and goals scored. Only matches that have expected points count
    towards `points_over_expected`.
    """
    tables = open_tables(spark, source)
    played_matches_df = tables["league_matches"].filter(
        "home_goals IS NOT NULL AND away_goals IS NOT NULL AND home_team_id <> away_team_id"
    )
    xpts_df = (
        tables["team_match_stats"]
        .groupBy("match_id", "team_id")
        .agg(*aliased_columns(xpts="min_by(xpts, stat_id)"))
    )
    points_expr = points("goals_for", "goals_against")
    standings_df = (
        explode_match_sides(played_matches_df, "season_id", "match_id")
        .join(xpts_df, ["match_id", "team_id"], "left")
        .groupBy("season_id", "team_id")
        .agg(
            *aliased_columns(
                played="count(*)",
                wins="count_if(goals_for > goals_against)",
                draws="count_if(goals_for = goals_against)",
                losses="count_if(goals_for < goals_against)",
                goals_for="sum(goals_for)",
                goals_against="sum(goals_against)",
                points=f"sum({points_expr})",
                xpts="CAST(sum(xpts) AS DOUBLE)",
                points_over_expected=f"CAST(sum({points_expr} - xpts) AS DOUBLE)",
            )
        )
    )
    with_goal_diff_df = standings_df.selectExpr(
        "*", "goals_for - goals_against AS goal_difference"
    )
    ranked_df = with_rank(
        with_goal_diff_df,
        ["season_id"],
        ["points", "goal_difference", "goals_for"],
        "place",
    )
    return ranked_df.select("season_id", "team_id", "place", *standings_df.columns[2:])


def _passes_per_action(passes_col: str, actions_col: str) -> str:
    not_null_filter = (
        f"FILTER (WHERE {passes_col} IS NOT NULL AND {actions_col} IS NOT NULL)"
    )
    return f"try_divide(sum({passes_col}) {not_null_filter}, sum({actions_col}) {not_null_filter})"


def team_pressing_by_venue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate pressing, deep passes and non-penalty xG per team and season: home, away and overall.

    `ppda` is the opponent's passes per defensive action; lower values mean more intense pressing.
    Stats are deduplicated by match and team, keeping the lowest `stat_id`.
    """
    tables = open_tables(spark, source)
    stats_df = tables["team_match_stats"].selectExpr(
        "match_id",
        "team_id",
        "stat_id",
        "h_a",
        "ppda_att",
        "ppda_def",
        "ppda_allowed_att",
        "ppda_allowed_def",
        "deep",
        "npxg_for - npxg_against AS npxg_margin",
    )
    venues_expr = "CASE h_a WHEN 'h' THEN array('home', 'all') WHEN 'a' THEN array('away', 'all') ELSE array('all') END"
    return (
        tables.join_season(
            first_per_key(stats_df, ["match_id", "team_id"], ["stat_id"])
        )
        .selectExpr("*", f"explode({venues_expr}) AS venue")
        .groupBy("team_id", "season_name", "venue")
        .agg(
            *aliased_columns(
                matches="count(*)",
                ppda=_passes_per_action("ppda_att", "ppda_def"),
                ppda_allowed=_passes_per_action("ppda_allowed_att", "ppda_allowed_def"),
                deep_per_match="avg(deep)",
                npxg_diff="CAST(sum(npxg_margin) AS DOUBLE)",
            )
        )
    )


def game_state_xg(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shots and xG by team, season and game state (leading, level or trailing).

    The score at the time of a shot includes only goals from earlier minutes.
    """
    tables = open_tables(spark, source)
    timed_shots_df = tables["shots"].filter("minute IS NOT NULL")
    # If `match_id` is skewed, pre-aggregate by minute so that match length bounds the window partition size.
    to_totals = (
        aggregate_shots
        if has_large_group(timed_shots_df.select("match_id"))
        else project_as_totals
    )
    side_sign = "IF(team_id = home_team_id, 1, -1)"
    prior_minutes_window = "PARTITION BY match_id ORDER BY CAST(minute AS BIGINT) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    goal_diff_expr = (
        f"{side_sign} * sum({side_sign} * goals) OVER ({prior_minutes_window})"
    )
    num_partitions = max(
        sort_task_count(tables["shots"]), spark.sparkContext.defaultParallelism
    )
    game_states_df = (
        to_totals(timed_shots_df, "match_id", "team_id", "minute")
        .repartition(num_partitions, "match_id")
        .join(
            tables.match_lookup("home_team_id", "away_team_id").repartition(
                num_partitions, "match_id"
            ),
            "match_id",
        )
        .filter("team_id IN (home_team_id, away_team_id)")
        .selectExpr(
            "*",
            f"CASE sign({goal_diff_expr}) WHEN 1 THEN 'leading' WHEN -1 THEN 'trailing' ELSE 'level' END AS state",
        )
    )
    return roll_up_totals(game_states_df, "team_id", "season_name", "state").withColumn(
        "xg", F.expr(EXACT_XG)
    )


def shot_zone_map(
    spark: SparkSession, source: Source, columns: int = 10, rows: int = 5
) -> DataFrame:
    """Aggregate shots by team, season and pitch grid cell. Missing or out-of-range coordinates map to a null cell."""

    def bin_coordinate(coordinate: str, num_bins: int) -> str:
        on_pitch = "x_coord BETWEEN 0 AND 1 AND y_coord BETWEEN 0 AND 1"
        return f"IF({on_pitch}, least(CAST({coordinate} * {num_bins:d} AS INT), {num_bins - 1}), NULL)"

    cell_columns = aliased_columns(
        cell_x=bin_coordinate("x_coord", columns),
        cell_y=bin_coordinate("y_coord", rows),
    )
    zones_df = season_totals(open_tables(spark, source), "team_id", *cell_columns)
    metrics = aliased_columns(
        xg=EXACT_XG,
        shot_share="shots / sum(shots) OVER (PARTITION BY team_id, season_name)",
    )
    return zones_df.select(
        "team_id", "season_name", "cell_x", "cell_y", "shots", "goals", *metrics
    )
