"""Shot, goal and xG aggregations shared by most analyses.

Shots are by far the largest table, so they are aggregated by ID before names are joined. The xG sum
stays an exact decimal until a metric is derived from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from goalmouth.functions import aliased_columns
from goalmouth.functions.numbers import ratio, rounded
from goalmouth.operators.sizes import materialize_in_small_tasks
from goalmouth.sources.tables import Tables

SHOT_AGGREGATIONS = {
    "shots": "count(*)",
    "goals": "count_if(is_goal)",
    "xg": "sum(xg_value)",
}
ROLLUP_AGGREGATIONS = {"shots": "sum(shots)", "goals": "sum(goals)", "xg": "sum(xg)"}

EXACT_XG = "CAST(xg AS DOUBLE)"
ROUNDED_XG = rounded("xg", 2)
XG_DELTA = rounded("goals - xg", 2)
GOALS_PER_XG = ratio("goals", "xg", 3)


def aggregate_shots(shots: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate shot-level rows by `keys` into `shots`, `goals` and `xg`."""
    return shots.groupBy(*keys).agg(*aliased_columns(**SHOT_AGGREGATIONS))


def roll_up_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain given by `keys`."""
    return totals_df.groupBy(*keys).agg(*aliased_columns(**ROLLUP_AGGREGATIONS))


def project_as_totals(shots: DataFrame, *columns: str | Column) -> DataFrame:
    """Project shot-level rows to the totals schema without aggregating."""
    return shots.select(
        *columns,
        *aliased_columns(shots="1", goals="CAST(is_goal AS INT)", xg="xg_value"),
    )


def _merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
    return roll_up_totals(
        subtotals_df,
        *(
            column
            for column in subtotals_df.columns
            if column not in ROLLUP_AGGREGATIONS
        ),
    )


def _preaggregate_by_match(tables: Tables, *keys: str | Column) -> DataFrame:
    match_totals_df = aggregate_shots(tables["shots"], *keys, "match_id")
    totals_df = _merge_subtotals(tables.join_season(match_totals_df).drop("match_id"))
    return (
        materialize_in_small_tasks(totals_df, tables["shots"])
        if tables.may_start_jobs
        else totals_df
    )


def season_subtotals(tables: Tables, *keys: str | Column) -> DataFrame:
    """Return `keys`, `season_name` and partial aggregates for shots whose match and season exist.

    Shot-level rows are never shuffled: if the season join needs a shuffle, they are pre-aggregated by match.
    """
    if tables.shuffles_for_season("shots"):
        return _preaggregate_by_match(tables, *keys)
    return project_as_totals(tables.with_season("shots"), *keys, "season_name")


def season_totals(tables: Tables, *keys: str | Column) -> DataFrame:
    """Aggregate shots by `keys` and `season_name`, excluding those with an unknown match or season."""
    subtotals_df = season_subtotals(tables, *keys)
    return (
        subtotals_df
        if tables.shuffles_for_season("shots")
        else _merge_subtotals(subtotals_df)
    )


def with_team_name(
    df: DataFrame, tables: Tables, id_col: str = "team_id", name_col: str = "team_name"
) -> DataFrame:
    """Add the team name with an inner join on `id_col`, dropping rows with no matching team."""
    return df.join(
        tables["teams"].selectExpr(f"team_id AS {id_col}", f"team_name AS {name_col}"),
        id_col,
    )


def explode_match_sides(matches_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each match into two rows, one from each team's perspective, keeping the given match columns."""

    def build_side_struct(side: str, team_prefix: str, opponent_prefix: str) -> str:
        return f"""struct('{side}' AS side, {team_prefix}_team_id AS team_id, {opponent_prefix}_team_id AS opponent_id,
            {team_prefix}_goals AS goals_for, {opponent_prefix}_goals AS goals_against, {team_prefix}_xg AS xg_for, {opponent_prefix}_xg AS xg_against)"""

    return matches_df.selectExpr(
        *columns,
        f"inline(array({build_side_struct('h', 'home', 'away')}, {build_side_struct('a', 'away', 'home')}))",
    )
