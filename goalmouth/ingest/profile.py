"""Profile the raw datasets and reconcile raw values with their cleaned equivalents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns, quote_identifier
from goalmouth.functions.dict_text import decode_dict_maps
from goalmouth.functions.text import null_if_missing
from goalmouth.ingest.clean import clean_datasets, clean_players, clean_shots
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.sizes import repartition_if_small
from goalmouth.schema import CLEAN_DATASETS, RAW_DATASETS
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables

CATEGORY_COLUMNS = {
    "matches": ("isresult",),
    "shots": ("result", "situation", "shottype", "h_a", "season"),
    "players": ("position",),
    "team_stats": ("result", "h_a"),
}

DICT_COLUMNS = {
    "matches": ("h", "a", "goals", "xg", "forecast"),
    "team_stats": ("ppda", "ppda_allowed"),
}


def _compute_column_stats(rows: DataFrame, dataset: str) -> DataFrame:
    def build_stats_expr(column: str, column_type: str) -> str:
        quoted_column = quote_identifier(column)
        value_expr = {
            "string": null_if_missing(quoted_column),
            "double": f"nanvl({quoted_column}, NULL)",
        }.get(column_type, quoted_column)
        range_expr = (
            value_expr
            if (column, column_type) == ("xg", "double")
            else "CAST(NULL AS DOUBLE)"
        )
        return f"""struct(count(*) AS row_count, count(*) - count({value_expr}) AS null_count,
            min({range_expr}) AS min_value, max({range_expr}) AS max_value)"""

    names, types = zip(*rows.dtypes)
    return (
        rows.selectExpr(
            f"array({', '.join(map(build_stats_expr, names, types))}) AS figures"
        )
        .withColumns(
            {"column_name": F.lit(list(names)), "data_type": F.lit(list(types))}
        )
        .selectExpr("inline(arrays_zip(column_name, data_type, figures))")
        .selectExpr(f"'{dataset}' AS dataset", "column_name", "data_type", "figures.*")
    )


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw column's type, row count and null count, plus min and max xG, in one pass per dataset."""
    tables = open_tables(spark, source)
    return union_by_name(
        _compute_column_stats(tables[f"raw_{dataset}"], dataset)
        for dataset in RAW_DATASETS
    )


def _unpivot_columns(
    spark: SparkSession, source: Source, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot the given columns into a string `value` column, converting missing-value markers to null."""
    tables = open_tables(spark, source)

    def unpivot_dataset(dataset: str) -> DataFrame:
        df = (
            clean_datasets(spark, tables)[dataset]
            if dataset in CLEAN_DATASETS
            else tables[f"raw_{dataset}"]
        )
        string_df = df.selectExpr(
            *(
                f"CAST({quote_identifier(column)} AS STRING)"
                for column in columns[dataset]
            )
        )
        unpivoted = string_df.unpivot([], None, "column_name", "value")
        return unpivoted.selectExpr(
            f"'{dataset}' AS dataset",
            "column_name",
            f"{null_if_missing('value')} AS value",
        )

    return union_by_name(map(unpivot_dataset, columns))


def profile_value_counts(
    spark: SparkSession,
    source: Source,
    columns: Mapping[str, Sequence[str]] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Return value counts for the raw categorical columns, including nulls.

    Use `columns` to profile other columns of raw or cleaned datasets, e.g. `{"shots_clean": ["is_goal"]}`.
    """
    return (
        _unpivot_columns(spark, source, columns)
        .groupBy("dataset", "column_name", "value")
        .agg(*aliased_columns(row_count="count(*)"))
        .orderBy(
            "dataset", "column_name", F.desc("row_count"), F.asc_nulls_last("value")
        )
    )


def reconcile_cleaned_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cleaned goal flags and player positions, and map each back to its raw values.

    Each distinct raw value is run through the actual cleaning function in a synthetic, otherwise null row.
    A shot result whose row is filtered out is reported as `dropped`.
    """
    tables = open_tables(spark, source)

    def map_raw_to_clean(
        dataset: str, raw_column: str, clean_fn, clean_column: str
    ) -> DataFrame:
        counts = (
            tables[f"raw_{dataset}"]
            .groupBy(*aliased_columns(raw_value=null_if_missing(raw_column)))
            .count()
        )
        counts = materialize(
            counts.withColumn("row_no", F.monotonically_increasing_id())
        )
        null_exprs = {
            name: f"CAST(NULL AS {column_type})"
            for name, column_type in RAW_DATASETS[dataset].items()
        }
        synthetic_rows = counts.select(
            *aliased_columns(
                **null_exprs | {"row_no": "row_no", raw_column: "raw_value"}
            )
        )
        cleaned = counts.join(
            clean_fn(spark, {f"raw_{dataset}": synthetic_rows}), "row_no", "left"
        )
        value_expr = f"coalesce(string({clean_column}), 'dropped') AS clean_value"
        return cleaned.selectExpr(
            f"'{dataset}' AS dataset", "raw_value", value_expr, "count AS row_count"
        )

    goal_flags = map_raw_to_clean("shots", "result", clean_shots, "is_goal")
    mappings = goal_flags.union(
        map_raw_to_clean("players", "position", clean_players, "position")
    )
    # Safe to broadcast: there are only three cleaned values for shots and five for players.
    totals = (
        mappings.groupBy("dataset", "clean_value")
        .agg(*aliased_columns(clean_count="sum(row_count)"))
        .hint("broadcast")
    )
    return mappings.join(totals, ["dataset", "clean_value"]).select(
        *mappings.columns, "clean_count"
    )


def filter_multi_club_players(raw_players: DataFrame) -> DataFrame:
    """Return raw player-season rows whose `team_title` contains a comma, indicating multiple clubs."""
    return raw_players.filter("contains(team_title, ',')")


def profile_multi_club_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw player-season rows with multiple clubs, each with the total count of such rows."""
    players = filter_multi_club_players(open_tables(spark, source)["raw_players"])
    projected = players.selectExpr(
        "row_no",
        "id AS player_id",
        "season_label",
        "player_name",
        "team_title",
        "position",
    )
    return projected.withColumn("total_rows", players.selectExpr("count(*)").scalar())


def profile_dict_keys(spark: SparkSession, source: Source) -> DataFrame:
    """For each dict string column, count the rows containing each key and the missing, malformed or empty values."""
    tables = open_tables(spark, source)
    repartitioned = {
        f"raw_{dataset}": repartition_if_small(tables[f"raw_{dataset}"], "row_no")
        for dataset in DICT_COLUMNS
    }
    unpivoted = _unpivot_columns(spark, repartitioned, DICT_COLUMNS).selectExpr(
        "*", "value IS NULL AS missing"
    )
    status_expr = """CASE WHEN missing THEN 'missing' WHEN value IS NULL THEN 'broken'
        WHEN size(value) = 0 THEN 'empty' ELSE 'present' END"""
    return (
        decode_dict_maps(unpivoted, "value")
        .selectExpr(
            "dataset",
            "column_name",
            f"{status_expr} AS status",
            "array_distinct(map_keys(value)) AS keys",
        )
        .withColumn("dict_key", F.explode_outer("keys"))
        .groupBy("dataset", "column_name", "status", "dict_key")
        .agg(*aliased_columns(row_count="count(*)"))
    )


def profile_first_rows(
    spark: SparkSession, source: Source, dataset: str = "shots", n: int = 3
) -> DataFrame:
    """Return the first `n` rows of a raw dataset by `row_no`, regardless of storage order."""
    df = open_tables(spark, source)[f"raw_{dataset}"]
    # Compute the cutoff from `row_no` alone so the scan can skip most of the data in the other columns.
    max_row_no = (
        df.select("row_no")
        .orderBy("row_no")
        .limit(n)
        .selectExpr("max(row_no)")
        .scalar()
    )
    return df.filter(F.col("row_no") <= max_row_no).orderBy("row_no").limit(n)
