"""Command-line interface: `goalmouth <command> ...` or `python -m goalmouth <command> ...`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from itertools import islice
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis import (
    careers,
    form,
    matches,
    players,
    reports,
    situations,
    teams,
)
from goalmouth.ingest import checks, profile
from goalmouth.ingest.clean import SEASON_CALENDAR
from goalmouth.ingest.rules import check_rules
from goalmouth.models import (
    finishing,
    match_results,
    network,
    outcomes,
    ratings,
    shot_xg,
    styles,
    title_odds,
)
from goalmouth.plans import build, compaction, create, delivery, repairs, views
from goalmouth.plans.load import load_clean_files
from goalmouth.plans.load_database import load_database
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import build_session, create_literal_df
from goalmouth.sources.commits import ConcurrentCommitError, has_output
from goalmouth.sources.csv_files import csv_writer
from goalmouth.sources.database import Database
from goalmouth.sources.feed_files import read_feed_files
from goalmouth.sources.files import Folder
from goalmouth.sources.season_files import read_delivery
from goalmouth.sources.source import open_tables
from goalmouth.sources.tables import parquet_path
from goalmouth.sources.warehouse import Warehouse

KeyValuePairs = Sequence[tuple[str, str]]

_ANALYSIS_MODULES = (
    teams,
    players,
    careers,
    matches,
    situations,
    form,
    reports,
    checks,
    profile,
)
_MODEL_MODULES = (
    outcomes,
    ratings,
    network,
    finishing,
    shot_xg,
    match_results,
    styles,
    title_odds,
)

_ROWS_PER_PAGE = 5000

_JOBS = {
    name: job
    for module in (*_ANALYSIS_MODULES, *_MODEL_MODULES)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
}


def _land(spark: SparkSession, feeds: str, output: str, json_files: bool) -> DataFrame:
    """Convert landed feed responses to season files."""
    return delivery.land_feeds(
        spark, read_feed_files(spark, feeds) if json_files else feeds, output
    )


def _build(spark: SparkSession, feeds: str, output: str, json_files: bool) -> DataFrame:
    """Land, clean and load feed responses into a new warehouse, resuming any interrupted run."""
    report_df = build.build_from_feeds(
        spark, read_feed_files(spark, feeds) if json_files else feeds, output
    )
    if not has_output(spark, f"{output}/warehouse"):
        raise SystemExit("nothing was loaded: the feeds break the warehouse rules")
    return report_df


def _audit(
    spark: SparkSession,
    raw: str,
    output: str,
    seasons: list[str] | None,
    default: KeyValuePairs,
    line_breaks: bool,
) -> DataFrame:
    """Audit a folder of season files and write the report."""
    return delivery.audit_delivery(
        spark, read_delivery(spark, raw, seasons, dict(default), line_breaks), output
    )


def _clean(
    spark: SparkSession,
    raw: str,
    output: str,
    default: KeyValuePairs,
    calendar: Sequence[tuple],
    **options,
) -> DataFrame:
    """Clean a folder of season files into six CSV datasets."""
    options |= {"defaults": dict(default), "calendar": SEASON_CALENDAR | dict(calendar)}
    return delivery.clean_season_files(spark, raw, output, **options)


def _load(spark: SparkSession, clean: str, root: str) -> DataFrame:
    """Atomically load a cleaned delivery into all six warehouse tables."""
    if Folder(spark, parquet_path(root, "shots")).exists():
        raise SystemExit(
            f"{root} holds plain tables; make a warehouse of them with the create command"
        )
    result = load_clean_files(spark, clean, root)
    if not result.committed:
        raise SystemExit(f"nothing was loaded: {result.rules.explain()}")
    rows = [
        (name, *entry)
        for name, counts in result.outcomes.items()
        for entry in sorted(counts.items())
    ]
    return create_literal_df(
        spark, rows, table_name="string", outcome="string", row_count="bigint"
    )


def _load_database(
    spark: SparkSession,
    clean: str,
    url: str,
    properties: str | None,
    table: KeyValuePairs,
) -> DataFrame:
    """Load a cleaned delivery into a relational database, creating any missing tables."""
    if unknown_tables := dict(table).keys() - WAREHOUSE_TABLES.keys():
        raise SystemExit(
            f"there is no table {min(unknown_tables)}; they are {', '.join(WAREHOUSE_TABLES)}"
        )
    database = Database(
        spark,
        url,
        json.loads(Path(properties).read_text()) if properties else None,
        names=dict(table),
    )
    database.create_tables()
    summary_df = load_database(database, delivery.read_clean_files(spark, clean))
    if error := summary_df.first().error:
        raise SystemExit(f"nothing was loaded: {error}")
    return summary_df


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse.open(spark, root)
    if not warehouse.version:
        raise FileNotFoundError(f"no warehouse at {root}")
    return warehouse


def _compact(spark: SparkSession, root: str, file_mb: int) -> DataFrame:
    """Compact the warehouse's small files and list unused folders."""
    unused_folders = compaction.compact(
        _open_existing_warehouse(spark, root), file_mb << 20
    ).unused_folders()
    return create_literal_df(
        spark, [[folder] for folder in unused_folders], unused_folder="string"
    )


def _correct(spark: SparkSession, raw: str, root: str) -> list[DataFrame]:
    """Apply a delivery's corrections to stored shots; show the previous values and rejected corrections."""
    repair = repairs.correct_shots(
        _open_existing_warehouse(spark, root), read_delivery(spark, raw)["raw_shots"]
    )
    return list(repair.set_aside.values())


def _deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate shots and team match stats, and list the removed rows."""
    return repairs.describe_removed_duplicates(
        repairs.remove_duplicates(_open_existing_warehouse(spark, root))
    )


def _check(spark: SparkSession, source: str) -> None:
    """Check the warehouse rules and fail on any violation."""
    validation = check_rules(spark, open_tables(spark, source))
    if not validation.holds:
        raise SystemExit(validation.explain())


def _sql(
    spark: SparkSession, source: str, file: str, arg: KeyValuePairs
) -> list[DataFrame]:
    """Run a file of SQL statements against the tables and views."""
    return list(views.run_sql_file(spark, source, file, dict(arg)))


def _parse_scalar(text: str) -> int | float | str:
    return json.loads(text) if re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", text) else text


def _run(
    spark: SparkSession, name: str, source: str, option: KeyValuePairs
) -> DataFrame:
    """Run any analysis, check or model by function name."""
    valid_options = list(inspect.signature(_JOBS[name]).parameters)[2:]
    if unknown_options := [key for key, _ in option if key not in valid_options]:
        raise SystemExit(
            f"{name} has no option {unknown_options[0]}; it takes {', '.join(valid_options) or 'none'}"
        )
    return _JOBS[name](
        spark, source, **{key: _parse_scalar(value) for key, value in option}
    )


# Maps each command to its job and the CLI arguments passed to it as keyword arguments.
_COMMANDS: dict[str, tuple[Callable, str]] = {
    "land": (_land, "feeds output --json-files"),
    "audit": (_audit, "raw output --seasons --default --no-line-breaks"),
    "clean": (_clean, "raw output --seasons --default --calendar --no-line-breaks"),
    "create": (create.create_warehouse, "source root"),
    "load": (_load, "clean root"),
    "load-database": (_load_database, "clean url --properties --table"),
    "build": (_build, "feeds output --json-files"),
    "compact": (_compact, "root --file-mb"),
    "correct": (_correct, "raw root"),
    "deduplicate": (_deduplicate, "root"),
    "check": (_check, "source"),
    "sql": (_sql, "source file --arg"),
    "run": (_run, "name source --option"),
    "team-summary": (reports.report_team_summary, "source season"),
    "player-ranking": (reports.report_player_ranking, "source season"),
    "match-shadow": (reports.report_lucky_matches, "source season"),
    "rolling-form": (reports.report_rolling_form, "source team --season"),
    "situations": (reports.report_situations, "source season"),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_season_dates(text: str) -> tuple[str, tuple[date, date]]:
    season, date_range = text.split("=", 1)
    start_date, end_date = map(date.fromisoformat, date_range.split(":"))
    return season, (start_date, end_date)


_KEY_VALUE_ARG_OPTIONS = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

_ARGUMENTS = {
    "source": {"help": "a warehouse, or a folder of <table>.parquet datasets"},
    "root": {"help": "the warehouse's folder"},
    "feeds": {
        "help": "a folder with the tables feed_leagues.parquet and feed_shots.parquet"
    },
    "name": {"help": "one of: %(choices)s", "choices": list(_JOBS), "metavar": "name"},
    "raw": {"help": "a folder of season files, named like shots_2023_24.csv"},
    "clean": {"help": "the folder that the clean command wrote"},
    "output": {"help": "the folder to write to"},
    "url": {"help": "the database's JDBC URL"},
    "file": {"help": "SQL statements, separated by semicolons"},
    "season": {"help": "a season, like 2023/24"},
    "team": {"help": "a club's exact name"},
    "--season": {"help": "show only this season"},
    "--seasons": {"help": "read exactly these seasons, like 2023_24", "nargs": "+"},
    "--default": {
        "help": "a value for a column that the files lack, like league=Highland",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--calendar": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "a further season that may be loaded, like 2026_27=2026-08-21:2027-05-30",
        "type": _parse_season_dates,
        "metavar": "SEASON=FIRST:LAST",
    },
    "--no-line-breaks": {
        "help": "no cell holds a line break, so that several tasks can read one file",
        "action": "store_false",
        "dest": "line_breaks",
    },
    "--file-mb": {
        "help": "the size to merge files up to",
        "type": int,
        "default": compaction.TARGET_FILE_BYTES >> 20,
    },
    "--table": {
        "help": "the name that a table has in the database, like league_matches=matches",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--properties": {
        "help": "a JSON file of connection properties, such as user and password"
    },
    "--json-files": {
        "help": "the feeds are one JSON file per response",
        "action": "store_true",
    },
    "--option": {
        "help": "an argument of the function, like k=5",
        **_KEY_VALUE_ARG_OPTIONS,
    },
    "--arg": {"help": "a value for :NAME in the statements", **_KEY_VALUE_ARG_OPTIONS},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="goalmouth", description="Expected-goals analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, help="show only so many rows of a result"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write whole results as CSV instead of showing them",
        )
    return parser


def _print_table(df: DataFrame) -> None:
    """Print all rows, fetching one partition at a time. Column widths grow to fit the widest value seen so far."""
    rows = (
        ["NULL" if cell is None else str(cell) for cell in row]
        for row in df.toLocalIterator()
    )
    page = [
        df.columns,
        ["-" * len(name) for name in df.columns],
        *islice(rows, _ROWS_PER_PAGE),
    ]
    widths = [0] * len(df.columns)
    while page:
        widths = [
            max(width, *map(len, cells)) for width, cells in zip(widths, zip(*page))
        ]
        print(
            "\n".join("  ".join(map(str.ljust, row, widths)).rstrip() for row in page)
        )
        page = list(islice(rows, _ROWS_PER_PAGE))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a non-zero status on a rejected load or rule violation."""
    arguments = vars(_parser().parse_args(argv))
    job, row_limit, output_folder = (
        arguments.pop(name) for name in ("job", "rows", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("goalmouth").setLevel(logging.INFO)
    try:
        job_result = job(
            SparkSession.getActiveSession() or build_session(), **arguments
        )
    except (FileNotFoundError, ConcurrentCommitError, AnalysisException) as error:
        raise SystemExit(str(error)) from error
    for index, df in enumerate(
        [job_result] if isinstance(job_result, DataFrame) else job_result or [], start=1
    ):
        if output_folder:
            csv_writer(df).save(f"{output_folder}/result-{index}")
        else:
            _print_table(df if row_limit is None else df.limit(row_limit))
