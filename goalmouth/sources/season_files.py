"""Read and write raw deliveries: one CSV per dataset and season, named like `shots_2023_24`.

Each may be a single `.csv` file or a folder of Spark part files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import quote_identifier
from goalmouth.functions.text import null_if_missing
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.sizes import repartition_large_files
from goalmouth.schema import RAW_DATASETS
from goalmouth.session import create_empty_df, run_concurrently
from goalmouth.sources.commits import get_current_output, atomic_overwrite
from goalmouth.sources.csv_files import csv_writer, read_csv_text, with_types
from goalmouth.sources.files import NULL_PARTITION, Folder
from goalmouth.sources.tables import Tables


def write_season_files(
    rows: DataFrame, folder: str, dataset: str, seasons: Iterable[str] = ()
) -> None:
    """Write a dataset partitioned by `season_label` in one pass. Any of `seasons` without rows gets a header only."""
    output_dir = Folder(rows.sparkSession, folder)
    staging_path = f"_written/{dataset}/{uuid.uuid4().hex}"
    csv_writer(rows).partitionBy("season_label").save(f"{folder}/{staging_path}")
    written_seasons = set()
    for partition in output_dir.names(staging_path):
        if partition.startswith("season_label="):
            label = partition.removeprefix("season_label=").replace(NULL_PARTITION, "")
            output_dir.rename(f"{staging_path}/{partition}", f"{dataset}_{label}")
            written_seasons.add(unquote(label))
    header = ",".join(rows.drop("season_label").columns) + "\n"
    for label in set(seasons) - written_seasons:
        output_dir.create(f"{dataset}_{quote(label, safe='')}/header.csv", header)


def write_delivery(spark: SparkSession, raw_tables: Tables, folder: str) -> None:
    """Write the four raw tables as season files, atomically replacing the folder's previous delivery."""
    with atomic_overwrite(spark, folder) as run_path:
        run_concurrently(
            spark,
            [
                partial(write_season_files, raw_tables[f"raw_{name}"], run_path, name)
                for name in RAW_DATASETS
            ],
        )


def _find_files(
    input_dir: Folder, dataset: str, seasons: Iterable[str] | None
) -> dict[str, str]:
    """Map each requested season to its file name, in season order."""
    prefix = f"{dataset}_"
    file_names = [name for name in input_dir.names() if name.startswith(prefix)]
    files_by_season = {
        unquote(name.removeprefix(prefix).removesuffix(".csv")): name
        for name in file_names
    }
    labels = sorted(files_by_season if seasons is None else set(seasons))
    missing = [label for label in labels if label not in files_by_season]
    # A dataset that was written empty has no season files but should not be reported as missing.
    if missing or (not labels and not input_dir.exists(f"_written/{dataset}")):
        raise FileNotFoundError(
            f"no {dataset} file for {', '.join(missing) or 'any season'} in {input_dir.path}"
        )
    return {label: files_by_season[label] for label in labels}


def read_season_files(
    spark: SparkSession,
    folder: str,
    dataset: str,
    seasons: Iterable[str] | None = None,
    defaults: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a dataset's season files (all seasons by default) into one typed DataFrame.

    Columns are matched by header name, `season_label` comes from the file name and missing-value markers
    become null. `defaults` fills missing columns, such as `league` in a single-league delivery. If `row_no`
    is absent, rows are numbered in read order. A season with no file raises `FileNotFoundError`.

    Set `line_breaks` if values may span multiple lines. Each file is then read by a single task, and large
    files are repartitioned for parsing. Otherwise the read itself is split across tasks.
    """
    input_dir = Folder(spark, get_current_output(spark, folder))
    types = RAW_DATASETS[dataset]
    season_dfs = [
        read_csv_text(spark, input_dir, name, types, line_breaks).withColumn(
            "season_label", F.lit(label)
        )
        for label, name in _find_files(input_dir, dataset, seasons).items()
    ]
    text_df = union_by_name(
        season_dfs or [create_empty_df(spark, "season_label string")]
    )
    if "row_no" not in text_df.columns:
        text_df = text_df.withColumn(
            "row_no", F.monotonically_increasing_id().cast("string")
        )
    if line_breaks:
        text_df = repartition_large_files(text_df, "row_no")
    quoted_columns = [
        quote_identifier(column)
        for column in text_df.columns
        if column != "season_label"
    ]
    text_df = text_df.selectExpr(
        "season_label",
        *(f"{null_if_missing(column)} AS {column}" for column in quoted_columns),
    )
    missing_columns = types.keys() - text_df.columns
    default_columns = {
        column: F.lit(value)
        for column, value in (defaults or {}).items()
        if column in missing_columns
    }
    return with_types(text_df.withColumns(default_columns), types)


def read_delivery(
    spark: SparkSession,
    folder: str,
    seasons: Iterable[str] | None = None,
    defaults: Mapping[str, str] | None = None,
    line_breaks: bool = True,
) -> Tables:
    """Open a folder of season files as the tables `raw_matches`, `raw_shots`, `raw_players` and `raw_team_stats`."""
    options = (None if seasons is None else list(seasons), defaults, line_breaks)
    return Tables(
        lambda name: read_season_files(
            spark, folder, name.removeprefix("raw_"), *options
        )
    )
