"""Team form analyses: xG and goals over rolling windows of matches or days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import (
    explode_match_sides,
    aggregate_shots,
    with_team_name,
)
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import points
from goalmouth.functions.numbers import rounded
from goalmouth.operators.frames import Timelines
from goalmouth.operators.groups import group_limit
from goalmouth.operators.joins import filter_by_keys
from goalmouth.operators.merge import first_per_key
from goalmouth.operators.ordered import over_ordered_groups
from goalmouth.operators.sizes import stored_bytes
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

# Number of matches in the rolling window. It appears in output column names, such as `rolling_5_xg`.
DEFAULT_WINDOW_SIZE = 5


def with_match_details(team_matches: DataFrame, tables: Tables) -> DataFrame:
    """Inner join date, season and team name onto totals per team and match, dropping unmatched rows."""
    return with_team_name(
        team_matches.join(tables.match_lookup("match_date"), "match_id"), tables
    )


def find_skewed_teams(team_matches: DataFrame, tables: Tables) -> DataFrame | None:
    """Return teams with too many matches for one task, or None if the match table is too small to have any."""
    max_group_size = group_limit(team_matches.sparkSession)
    if stored_bytes(tables["league_matches"]) <= max_group_size:
        return None
    # Reference every total to prevent column pruning, so Spark reuses the shuffle instead of rescanning the shots.
    match_counts = team_matches.groupBy("team_id").agg(
        *aliased_columns(matches="count(shots + goals + xg)")
    )
    return match_counts.filter(f"matches > {max_group_size}").select("team_id")


def with_rolling_totals(
    team_matches: DataFrame,
    skewed_teams: DataFrame | None,
    frame: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Add sums over the current and `frame - 1` preceding matches, the previous match's xG and the match number.

    Windows span seasons and leagues while `match_num` resets each season, so `match_num >= frame` selects
    full windows within a single season. Match xG is rounded to three decimal places before it is summed.
    Rows for `skewed_teams` are split across tasks.
    """

    def build_window_exprs(window_spec: str) -> dict[str, str]:
        sum_columns = {
            "frame_xg": "match_xg",
            "frame_goals": "goals",
            "frame_shots": "shots",
        }
        sums = {
            name: f"sum({column}) OVER ({window_spec} ROWS {frame - 1:d} PRECEDING)"
            for name, column in sum_columns.items()
        }
        return sums | {
            "prev_match_xg": f"CAST(lag(match_xg) OVER ({window_spec}) AS DOUBLE)"
        }

    timelines = Timelines(
        "team_id",
        "match_date",
        "match_id",
        "season_name",
        "match_num",
        frame,
        build_window_exprs,
    )
    return timelines.frame(
        team_matches.withColumn("match_xg", F.expr("round(xg, 3)")), skewed_teams
    )


def with_form_metrics(
    rolling_totals: DataFrame, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Add form metrics, with their output column names and types, to the result of `with_rolling_totals`."""
    metrics = {
        "match_date": "to_date(match_date)",
        "match_xg": "CAST(match_xg AS DOUBLE)",
        "match_goals": "goals",
        "match_shots": "shots",
        f"rolling_{frame}_xg": "CAST(frame_xg AS DOUBLE)",
        f"rolling_{frame}_goals": "frame_goals",
        f"rolling_{frame}_xg_delta": "CAST(frame_goals - frame_xg AS DOUBLE)",
        f"rolling_{frame}_shots": "frame_shots",
    }
    return rolling_totals.withColumns(
        {name: F.expr(expr) for name, expr in metrics.items()}
    )


def _rolling_column_names(frame: int, *metrics: str) -> list[str]:
    return [f"rolling_{frame}_{metric}" for metric in metrics]


def _compute_rolling_totals(shots: DataFrame, tables: Tables, frame: int) -> DataFrame:
    # The joins would drop null keys anyway. Filtering here lets skew detection reuse the aggregation's shuffle.
    team_matches = aggregate_shots(
        shots.filter("team_id IS NOT NULL AND match_id IS NOT NULL"),
        "team_id",
        "match_id",
    )
    return with_rolling_totals(
        with_match_details(team_matches, tables),
        find_skewed_teams(team_matches, tables),
        frame,
    )


def _load_rolling_totals(spark: SparkSession, source: Source, frame: int) -> DataFrame:
    tables = open_tables(spark, source)
    return _compute_rolling_totals(tables["shots"], tables, frame)


def rolling_form(
    spark: SparkSession, source: Source, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute each team's rolling xG, goals and shots over the last `frame` matches in which it had shots."""
    return with_form_metrics(_load_rolling_totals(spark, source, frame), frame).select(
        "team_id",
        "match_id",
        "team_name",
        "season_name",
        "match_date",
        "match_xg",
        "match_goals",
        "match_shots",
        *_rolling_column_names(frame, "xg", "goals", "xg_delta", "shots"),
        "match_num",
    )


def team_timeline(
    spark: SparkSession, source: Source, team: str, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return match-by-match form for all clubs named `team`, including the previous match's xG."""
    tables = open_tables(spark, source)
    shots = filter_by_keys(
        tables["shots"], tables["teams"].filter(F.col("team_name") == team), "team_id"
    )
    sorted_totals = _compute_rolling_totals(shots, tables, frame).orderBy(
        "team_id", F.asc_nulls_last("match_date"), "match_id"
    )
    return with_form_metrics(sorted_totals, frame).select(
        "team_id",
        "match_id",
        "match_num",
        "match_date",
        "season_name",
        "match_xg",
        "match_goals",
        *_rolling_column_names(frame, "xg", "goals", "xg_delta"),
        "prev_match_xg",
    )


def form_peaks(
    spark: SparkSession, source: Source, k: int = 10, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return the top `k` full windows by rolling xG across all teams. Windows for the same club may overlap."""
    xg_col, goals_col = _rolling_column_names(frame, "xg", "goals")
    metrics = {
        "match_date": "to_date(match_date)",
        "match_num": "match_num",
        xg_col: rounded("frame_xg", 2),
    }
    return (
        _load_rolling_totals(spark, source, frame)
        .filter(f"match_num >= {frame:d}")
        .select(
            "team_id",
            "match_id",
            "team_name",
            "season_name",
            *aliased_columns(**metrics, **{goals_col: "frame_goals"}),
        )
        .orderBy(F.desc(xg_col), "team_id", "match_id")
        .limit(k)
    )


def form_volatility(
    spark: SparkSession, source: Source, k: int = 15, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Return the `k` team seasons with the largest range of rolling xG, using full windows only."""
    peak = "round(max(frame_xg), 2)"
    trough = "round(min(frame_xg), 2)"
    return (
        _load_rolling_totals(spark, source, frame)
        .filter(f"match_num >= {frame:d}")
        .groupBy("team_name", "season_name")
        .agg(
            *aliased_columns(
                peak_rolling_xg=f"CAST({peak} AS DOUBLE)",
                trough_rolling_xg=f"CAST({trough} AS DOUBLE)",
                xg_volatility=f"CAST({peak} - {trough} AS DOUBLE)",
            )
        )
        .orderBy(F.desc("xg_volatility"), "team_name", "season_name")
        .limit(k)
    )


def form_collapse(
    spark: SparkSession, source: Source, frame: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute each team season's maximum drawdown (peak to trough) in rolling xG, keeping the earliest on ties."""
    partition_keys = ["team_id", "season_name"]
    full_windows = _load_rolling_totals(spark, source, frame).filter(
        f"match_num >= {frame:d}"
    )
    full_windows = materialize(
        full_windows.select(*partition_keys, "match_num", "match_id", "frame_xg")
    )
    running_peaks = over_ordered_groups(
        full_windows,
        keys=partition_keys,
        order=["match_num"],
        calculate=lambda rows, windows: windows.running_max(rows, peak="frame_xg"),
        census=full_windows.select(*partition_keys),
    )
    drawdowns = running_peaks.selectExpr(
        "team_id",
        "season_name",
        "match_num",
        "match_id AS trough_match_id",
        "CAST(peak AS DOUBLE) AS peak_xg",
        "CAST(frame_xg AS DOUBLE) AS trough_xg",
        "CAST(peak - frame_xg AS DOUBLE) AS xg_fall",
    )
    return first_per_key(
        drawdowns, ["team_id", "season_name"], ["-xg_fall", "match_num"]
    ).drop("match_num")


def compute_prior_form(
    sides: DataFrame, days: int | None, **extra_metrics: str
) -> DataFrame:
    """Sum each team's results over the `days` days before each match day, or all earlier days if `days` is None.

    `sides` is the output of `explode_match_sides` with a `day` column. Rows are pre-aggregated by day, so a
    team's window partition is bounded by the number of calendar days regardless of its match count.
    """
    not_null_filter = "FILTER (WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL AND xg_for + xg_against IS NOT NULL)"
    metrics = {
        "matches": "1",
        "points": points("goals_for", "goals_against"),
        "xg_for": "xg_for",
    }
    metrics |= {"xg_against": "xg_against", **extra_metrics}
    daily_sums = {
        name: f"sum({expr}) {not_null_filter}" for name, expr in metrics.items()
    }
    window_spec = "PARTITION BY team_id ORDER BY day"
    lookback_window = f"{window_spec} RANGE BETWEEN {'UNBOUNDED' if days is None else int(days)} PRECEDING AND 1 PRECEDING"
    rolling_sums = {
        name: f"coalesce(sum({name}) OVER ({lookback_window}), 0)"
        for name in daily_sums
    }
    return (
        sides.groupBy("team_id", "day")
        .agg(*aliased_columns(**daily_sums))
        .select(
            "team_id",
            "day",
            *aliased_columns(
                **rolling_sums,
                rest_days=f"datediff(day, lag(day) OVER ({window_spec}))",
            ),
        )
    )


def form_last_60_days(spark: SparkSession, source: Source, days: int = 60) -> DataFrame:
    """Compute recent form for both teams in every dated fixture, using only data from before match day."""
    matches = open_tables(spark, source)["league_matches"]
    fixtures = matches.filter("match_date IS NOT NULL AND home_team_id <> away_team_id")
    sides = explode_match_sides(fixtures, "match_id", "to_date(match_date) AS day")
    return (
        sides.select("match_id", "team_id", "day")
        .join(compute_prior_form(sides, days), ["team_id", "day"])
        .selectExpr(
            "match_id",
            "team_id",
            "matches",
            "points",
            "CAST(xg_for AS DOUBLE) AS xg_for",
            "CAST(xg_against AS DOUBLE) AS xg_against",
            "rest_days",
        )
    )
