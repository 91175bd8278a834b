"""Row-level data quality checks: delivery validation, revisions to stored shots and reconciliation of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.totals import explode_match_sides
from goalmouth.functions import aliased_columns
from goalmouth.functions.numbers import round_to_four_places
from goalmouth.functions.text import parse_timestamp, null_if_missing
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.merge import last_per_key, union_by_name
from goalmouth.schema import SHOTS
from goalmouth.sources.source import Source, open_tables

# Maps each raw string column to its column in the shots table.
_RAW_TO_STORED_COLUMNS = {
    "result": "result",
    "situation": "situation",
    "shottype": "body_part",
    "player_assisted": "player_assisted",
    "lastaction": "last_action",
}


def validate_delivered_shots(spark: SparkSession, source: Source) -> DataFrame:
    """Validate raw shots before loading, returning one row per shot and violated key, range or length rule.

    Player and match references are valid if they are already stored or arrive in the same delivery.
    """
    tables = open_tables(spark, source)
    shots_df = tables["raw_shots"]
    value_rules = {
        "missing_xg": "xg IS NULL OR isnan(xg)",
        "out_of_range": " OR ".join(
            f"nanvl({column}, NULL) NOT BETWEEN 0 AND 1" for column in ("xg", "x", "y")
        ),
        "missing_player": "player_id IS NULL",
        "bad_date": f"{parse_timestamp('date')} IS NULL",
        "too_long": " OR ".join(
            f"length({raw}) > {SHOTS.field(stored).max_length}"
            for raw, stored in _RAW_TO_STORED_COLUMNS.items()
        ),
    }
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in value_rules.items()
    )
    value_violations_df = shots_df.selectExpr(
        "row_no", f"explode(array({violation_exprs})) AS rule", "id"
    ).filter("rule IS NOT NULL")

    def find_orphaned_shots(
        foreign_key: str, stored_table: str, raw_table: str
    ) -> DataFrame:
        known_keys_df = (
            tables[stored_table]
            .select(foreign_key)
            .union(tables[raw_table].select("id").distinct())
        )
        return shots_df.filter(f"{foreign_key} IS NOT NULL").join(
            known_keys_df, foreign_key, "left_anti"
        )

    duplicate_ids_df = (
        shots_df.groupBy("id")
        .agg(*aliased_columns(first_row="min(row_no)", copies="count(*)"))
        .filter("copies > 1")
    )
    key_violations_by_rule = {
        "repeated_id": join_grouped(shots_df, duplicate_ids_df, ["id"]).filter(
            "row_no > first_row"
        ),
        "unknown_player": find_orphaned_shots("player_id", "players", "raw_players"),
        "unknown_match": find_orphaned_shots(
            "match_id", "league_matches", "raw_matches"
        ),
    }
    key_violation_dfs = [
        df.selectExpr("row_no", f"'{rule}' AS rule", "id")
        for rule, df in key_violations_by_rule.items()
    ]
    return union_by_name([value_violations_df, *key_violation_dfs]).withColumnRenamed(
        "id", "shot_id"
    )


def delivery_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored shots whose xG, result or minute the provider has since revised. Loads ignore these revisions."""
    tables = open_tables(spark, source)
    delivered_df = tables["raw_shots"].select(
        "row_no",
        *aliased_columns(
            shot_id="id",
            delivered_xg=round_to_four_places("xg"),
            delivered_result=null_if_missing("result"),
            delivered_minute="minute",
        ),
    )
    stored_df = tables["shots"].select(
        "shot_id",
        "match_id",
        *aliased_columns(
            stored_xg="CAST(xg_value AS DOUBLE)",
            stored_result="result",
            stored_minute="minute",
        ),
    )
    compared_columns = ("xg", "result", "minute")
    return (
        stored_df.join(last_per_key(delivered_df, ["shot_id"], ["row_no"]), "shot_id")
        .filter(
            " OR ".join(
                f"stored_{name} IS DISTINCT FROM delivered_{name}"
                for name in compared_columns
            )
        )
        .select(
            "shot_id",
            "match_id",
            *(
                f"{prefix}_{name}"
                for name in compared_columns
                for prefix in ("stored", "delivered")
            ),
        )
    )


def reconcile_match_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Find sides of played matches whose score, shots and team stats are inconsistent or incomplete.

    Own goals count towards the score but are excluded from shots, so they are also reported as discrepancies.
    """
    tables = open_tables(spark, source)
    join_keys = ["match_id", "team_id"]
    played_matches_df = tables["league_matches"].dropna(
        subset=["home_goals", "away_goals"]
    )
    shot_totals_df = (
        tables["shots"]
        .groupBy(*join_keys)
        .agg(*aliased_columns(shot_count="count(*)", shot_goals="count_if(is_goal)"))
    )
    team_stats_df = (
        tables["team_match_stats"]
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(stat_rows="count(*)", stat_goals="min_by(scored, stat_id)")
        )
    )
    return (
        explode_match_sides(played_matches_df, "match_id")
        .withColumnRenamed("goals_for", "match_goals")
        .join(shot_totals_df, join_keys, "left")
        .join(team_stats_df, join_keys, "left")
        .fillna(0, ["shot_count", "shot_goals", "stat_rows"])
        .filter(
            "shot_count = 0 OR stat_rows <> 1 OR shot_goals <> match_goals OR NOT stat_goals <=> match_goals"
        )
        .select(
            "match_id",
            "side",
            "team_id",
            "match_goals",
            "shot_count",
            "shot_goals",
            "stat_rows",
            "stat_goals",
        )
    )
