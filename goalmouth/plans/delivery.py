"""Jobs that land a full delivery from the feeds, audit it and clean it."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns, quote_identifier
from goalmouth.functions.football import season_label
from goalmouth.ingest import profile
from goalmouth.ingest.clean import (
    SEASON_CALENDAR,
    Calendar,
    build_season_master,
    clean_datasets,
    clean_players,
)
from goalmouth.ingest.extra_fields import column_to_field_key
from goalmouth.ingest.feeds import (
    raw_matches,
    raw_players,
    raw_shots,
    raw_team_stats,
    report_unanswered_matches,
    join_shot_responses,
)
from goalmouth.operators.merge import union_by_name
from goalmouth.schema import CLEAN_DATASETS, RAW_DATASETS
from goalmouth.session import create_literal_df, run_concurrently, new_scratch_folder
from goalmouth.sources.commits import get_current_output, atomic_overwrite
from goalmouth.sources.csv_files import csv_writer, read_csv
from goalmouth.sources.season_files import (
    read_delivery,
    write_delivery,
    write_season_files,
)
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

log = logging.getLogger(__name__)


def _season_labels(leagues_df: DataFrame) -> list[str]:
    return sorted(
        label
        for (label,) in leagues_df.selectExpr(season_label("season"))
        .distinct()
        .collect()
    )


def land(spark: SparkSession, feeds: Tables, output: str) -> list[str]:
    """Write the feeds as season files, atomically overwriting `output`, and return the season labels.

    Extra fields added by the provider get their own columns; see `ingest.extra_fields`.
    """
    labels = _season_labels(feeds["feed_leagues"])
    builders = {
        "matches": raw_matches,
        "players": raw_players,
        "team_stats": raw_team_stats,
    }

    def write_dataset(name: str) -> None:
        write_season_files(
            builders[name](feeds["feed_leagues"]), run_path, name, labels
        )

    def write_shots() -> None:
        responses_df = join_shot_responses(feeds, all_fields=True)
        write_season_files(raw_shots(responses_df), run_path, "shots", labels)
        report_unanswered_matches(responses_df, run_path)

    with atomic_overwrite(spark, output) as run_path:
        run_concurrently(
            spark, [write_shots, *(partial(write_dataset, name) for name in builders)]
        )
    return labels


def extract_passthrough_player_fields(leagues_df: DataFrame, output: str) -> DataFrame:
    """Land and clean the player lists under `output`, and return the passthrough fields from the clean files.

    These are the fields that cleaning does not transform, including games and goals, with their original text.
    The result has one row per record and `field` with a non-null `value`.
    """
    spark = leagues_df.sparkSession
    with atomic_overwrite(spark, f"{output}/raw") as raw_path:
        write_season_files(
            raw_players(leagues_df, ["games", "goals"]),
            raw_path,
            "players",
            _season_labels(leagues_df),
        )
    with atomic_overwrite(spark, f"{output}/clean") as clean_path:
        csv_writer(clean_players(spark, read_delivery(spark, raw_path))).save(
            f"{clean_path}/players_clean"
        )
    players_df = read_clean_files(spark, clean_path)["players_clean"]
    extra_cols = [
        col for col in players_df.columns if col not in CLEAN_DATASETS["players_clean"]
    ]
    field_map = F.create_map(
        [
            expr
            for col in extra_cols
            for expr in (F.lit(column_to_field_key(col)), F.col(quote_identifier(col)))
        ]
    )
    field_entries = F.explode(field_map.cast("map<string, string>")).alias(
        "field", "value"
    )
    return players_df.select(
        "league", "season_name", "player_id", field_entries
    ).filter("value IS NOT NULL")


def land_feeds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write landed feed responses as four raw CSV datasets per season, then read them back and return row counts.

    Finished matches without a parseable shot response are reported alongside them in `unanswered_matches`.
    """
    output = output or new_scratch_folder(spark, "delivery")
    labels = land(spark, open_tables(spark, source), output)
    raw_tables = read_delivery(spark, output, labels)

    def read_dataset(name: str) -> DataFrame:
        return raw_tables[f"raw_{name}"].selectExpr(
            "season_label", f"'{name}' AS dataset", "row_no"
        )

    dfs = run_concurrently(
        spark, [partial(read_dataset, name) for name in RAW_DATASETS]
    )
    expected_files = [(label, name) for label in labels for name in RAW_DATASETS]
    expected_df = create_literal_df(
        spark, expected_files, season_label="string", dataset="string"
    )
    return (
        union_by_name([*dfs, expected_df])
        .groupBy("season_label", "dataset")
        .agg(*aliased_columns(row_count="count(row_no)"))
    )


def audit_delivery(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Profile the four raw datasets, write the audit report as JSON Lines and return its column profile.

    The other sections contain categorical value counts, multi-club players, dict keys and the first rows
    of each dataset.
    """
    tables = open_tables(spark, source)
    preview_dfs = [
        profile.profile_first_rows(spark, tables, name).selectExpr(
            f"'{name}' AS dataset", f"struct(*) AS {name}"
        )
        for name in RAW_DATASETS
    ]
    sections = {
        "columns": profile.profile_columns(spark, tables),
        "value_counts": profile.profile_value_counts(spark, tables),
        "multi_club_players": profile.filter_multi_club_players(
            tables["raw_players"]
        ).selectExpr("count(*) AS row_count"),
        "dict_keys": profile.profile_dict_keys(spark, tables),
        "first_rows": union_by_name(preview_dfs),
    }
    with atomic_overwrite(
        spark, output or new_scratch_folder(spark, "audit")
    ) as report_path:
        run_concurrently(
            spark,
            [
                partial(df.write.json, f"{report_path}/{name}")
                for name, df in sections.items()
            ],
        )
    log.info("the audit report is in %s", report_path)
    return spark.read.schema(sections["columns"].schema).json(f"{report_path}/columns")


def write_clean_files(spark: SparkSession, clean_tables: Tables, output: str) -> None:
    """Write the six clean datasets as CSV, atomically overwriting `output`."""
    with atomic_overwrite(spark, output) as run_path:

        def write_dataset(name: str) -> None:
            csv_writer(clean_tables[name]).save(f"{run_path}/{name}")

        run_concurrently(
            spark, [partial(write_dataset, name) for name in CLEAN_DATASETS]
        )


def read_clean_files(spark: SparkSession, folder: str) -> Tables:
    """Open the six datasets written by `write_clean_files`."""
    current_path = get_current_output(spark, folder)
    return Tables(
        lambda name: read_csv(spark, current_path, name, CLEAN_DATASETS[name])
    )


def describe_clean_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean dataset's row count and, where applicable, its counts of null match dates and goals."""
    clean_tables = read_clean_files(spark, folder)
    return union_by_name(
        clean_tables[name].select(
            *aliased_columns(
                dataset=f"'{name}'",
                row_count="count(*)",
                undated=(
                    "count_if(match_date IS NULL)"
                    if "match_date" in schema
                    else "CAST(NULL AS BIGINT)"
                ),
                goals=(
                    "count_if(is_goal)"
                    if "is_goal" in schema
                    else "CAST(NULL AS BIGINT)"
                ),
            )
        )
        for name, schema in CLEAN_DATASETS.items()
    )


def clean_season_files(
    spark: SparkSession,
    folder: str,
    output: str,
    seasons: Iterable[str] | None = None,
    defaults: Mapping[str, str] | None = None,
    calendar: Calendar = SEASON_CALENDAR,
    line_breaks: bool = True,
) -> DataFrame:
    """Clean a folder of season files into six CSV datasets, then read them back and return a summary.

    Only seasons in `calendar` can be loaded. See `read_season_files` for the other options.
    """
    raw_tables = read_delivery(spark, folder, seasons, defaults, line_breaks)
    write_clean_files(
        spark,
        clean_datasets(
            spark, raw_tables, build_season_master(spark, raw_tables, calendar)
        ),
        output,
    )
    return describe_clean_files(spark, output)


def clean_delivery(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a delivery's source tables to `output`/raw, clean them into `output`/clean and summarize the result."""
    output = output or new_scratch_folder(spark, "delivery")
    write_delivery(spark, open_tables(spark, source), f"{output}/raw")
    return clean_season_files(spark, f"{output}/raw", f"{output}/clean")
