"""Load a delivery into the Parquet warehouse, either all six tables atomically or a single table.

Jobs that take a `folder` read both the raw delivery and the existing tables from it, and load into the
warehouse at `root`, which is initialized as a copy of those tables. Every load logs its accepted and
skipped row counts, by reason, and stores them in its commit record.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.ingest.clean import clean_datasets
from goalmouth.ingest.resolve import CHANGES, LOAD_STEPS
from goalmouth.ingest.rules import RuleReport, check_rules
from goalmouth.operators.merge import union_by_name
from goalmouth.plans.delivery import read_clean_files
from goalmouth.plans.views import refresh_published_views
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import (
    background_executor,
    create_literal_df,
    run_concurrently,
    new_scratch_folder,
)
from goalmouth.sources.commits import CommitLog, get_current_run
from goalmouth.sources.tables import SEASON_PARTITIONED_TABLES, Tables
from goalmouth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Delivered row counts by table and outcome, e.g. {"shots": {"accepted": 950, "no_team": 3}}.
MergeCounts = dict[str, dict[str, int]]
StepCallback = Callable[[Sequence[str]], None]


@dataclass(frozen=True)
class LoadResult:
    """Result of a load. `merged` is the post-merge warehouse, which is committed only if validation passes."""

    merged: Warehouse
    row_counts: dict[str, int]
    outcomes: MergeCounts
    rules: RuleReport

    @property
    def committed(self) -> bool:
        return self.rules.holds


def _merge(
    name: str, draft: Warehouse, clean: Tables, lookups: Tables
) -> tuple[Warehouse, dict[str, int]]:
    """Merge a cleaned delivery into one draft table and count rows by outcome, without committing."""
    change = CHANGES[name](clean, lookups)
    for outcome, rows in sorted(change.outcomes.items()):
        if outcome == "accepted":
            log.info("%s: %d rows accepted", name, rows)
        else:
            log.warning("%s: %d rows skipped as %s", name, rows, outcome)
    if change.updates is None:
        rows = (
            lookups.join_season(change.rows, "left")
            if name in SEASON_PARTITIONED_TABLES
            else change.rows
        )
        retained_segments = draft.segments[name]
        new_segment = draft.write_segment(name, rows)
    else:
        write_task = partial(
            draft.write_segment, name, change.rows.unionByName(change.updates)
        )
        retained_segments, new_segment = run_concurrently(
            draft.spark, [partial(draft.without_rows, name, change.updates), write_task]
        )
    return (
        draft.with_segments({name: [*retained_segments, new_segment]}),
        change.outcomes,
    )


def _merge_all_tables(
    warehouse: Warehouse, clean: Tables, delivery_name: str, after_step: StepCallback
) -> tuple[Warehouse, MergeCounts]:
    """Merge all tables, checkpointing each step and skipping steps completed by an earlier attempt on this version.

    The merges run concurrently, and each blocks only when it needs a parent table that is not merged yet.
    """
    checkpoint_log = CommitLog(
        warehouse.spark,
        f"{warehouse.root}/_progress/{delivery_name}/{warehouse.version}",
    )
    completed_steps, checkpoint = checkpoint_log.latest()
    draft = resumed = warehouse.with_listing(checkpoint.get("tables", {}))
    outcomes = checkpoint.get("outcomes", {})
    futures = {}

    def resolve_table(upstream_futures: dict[str, Future], name: str) -> DataFrame:
        return (
            upstream_futures[name].result()[0] if name in upstream_futures else resumed
        )[name]

    with background_executor(warehouse.spark, len(WAREHOUSE_TABLES)) as submit:
        for name in chain(*LOAD_STEPS[completed_steps:]):
            futures[name] = submit(
                partial(
                    _merge,
                    name,
                    resumed,
                    clean,
                    Tables(partial(resolve_table, dict(futures))),
                )
            )
        for step in range(completed_steps, len(LOAD_STEPS)):
            for name in LOAD_STEPS[step]:
                merged, outcomes[name] = futures[name].result()
                draft = draft.with_segments({name: merged.segments[name]})
            checkpoint_log.publish(
                {"tables": draft.listing(), "outcomes": outcomes}, after=step
            )
            after_step(LOAD_STEPS[step])
    return draft, outcomes


def _validate_stored_rows(warehouse: Warehouse, delivery_name: str) -> bool:
    """Return whether the stored rows pass validation. The result is saved for retries on this version."""
    if warehouse.checked or not any(warehouse.segments.values()):
        return True
    validation_log = CommitLog(
        warehouse.spark,
        f"{warehouse.root}/_progress/{delivery_name}/{warehouse.version}-rules",
    )
    log_version, result = validation_log.latest()
    if not log_version:
        result = {"holds": check_rules(warehouse.spark, warehouse).holds}
        validation_log.publish(result, after=0)
    return result["holds"]


def load(
    warehouse: Warehouse,
    clean: Tables,
    delivery_name: str | None = None,
    after_step: StepCallback = lambda tables: None,
) -> LoadResult:
    """Merge a cleaned delivery into all six tables and commit if the validation rules pass.

    A failed or interrupted load leaves the warehouse unchanged and is safe to retry. Given a
    `delivery_name`, which must uniquely identify this delivery, the retry skips completed steps.
    `after_step` is called with the names of the tables merged in each step.
    """
    spark = warehouse.spark
    delivery_name = delivery_name or uuid.uuid4().hex
    merge_task = partial(_merge_all_tables, warehouse, clean, delivery_name, after_step)
    (draft, outcomes), stored_valid = run_concurrently(
        spark, [merge_task, partial(_validate_stored_rows, warehouse, delivery_name)]
    )
    # New rows have new keys and no key is deleted, so stored rows that were valid need no revalidation.
    validate_task = partial(
        check_rules,
        spark,
        draft.added_since(warehouse) if stored_valid else draft,
        parents=draft,
    )
    rule_report, row_counts = run_concurrently(
        spark, [validate_task, partial(count_rows, draft)]
    )
    merged = (
        refresh_published_views(draft.commit(checked=True, report=outcomes))
        if rule_report.holds
        else draft
    )
    return LoadResult(merged, row_counts, outcomes, rule_report)


def load_clean_files(spark: SparkSession, folder: str, root: str) -> LoadResult:
    """Load a folder of clean datasets into the warehouse at `root`, resuming any interrupted load of the same files."""
    run = get_current_run(spark, folder)
    return load(
        Warehouse.open(spark, root),
        read_clean_files(spark, f"{folder}/{run}" if run else folder),
        run,
    )


def count_rows(warehouse: Warehouse) -> dict[str, int]:
    """Count the rows of each table in a single query."""
    tagged_rows = union_by_name(
        warehouse[name].selectExpr(f"'{name}' AS table_name")
        for name in WAREHOUSE_TABLES
    )
    return dict.fromkeys(WAREHOUSE_TABLES, 0) | dict(
        tagged_rows.groupBy("table_name").count().collect()
    )


def open_working_copy(
    spark: SparkSession, folder: str, root: str | None = None
) -> Warehouse:
    """Open the warehouse at `root` (a new scratch folder by default), initialized from the tables in `folder`."""
    return Warehouse.copy_of(
        spark, folder, root or new_scratch_folder(spark, "warehouse")
    )


def load_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Clean and atomically load a delivery; return the commit status and initial, new and final row counts per table."""
    before = open_working_copy(spark, folder, root)
    load_task = partial(load, before, clean_datasets(spark, folder))
    result, counts_before = run_concurrently(
        spark, [load_task, partial(count_rows, before)]
    )
    counts_merged = result.row_counts
    counts_after = counts_merged if result.committed else counts_before
    return create_literal_df(
        spark,
        [
            (
                name,
                counts_before[name],
                counts_merged[name] - counts_before[name],
                result.committed,
                counts_after[name],
            )
            for name in WAREHOUSE_TABLES
        ],
        table_name="string",
        rows_before="bigint",
        rows_new="bigint",
        committed="boolean",
        rows_after="bigint",
    )


def _load_single_table(before: Warehouse, clean: Tables, name: str) -> Warehouse:
    draft, outcomes = _merge(name, before, clean, before)
    refresh_published_views(draft.commit(report={name: outcomes}))
    return Warehouse.open(before.spark, before.root)


def _load_new_rows(
    spark: SparkSession, folder: str, root: str | None, name: str
) -> DataFrame:
    """Load one insert-only table without rule validation, and return it with an `inserted` flag."""
    before = open_working_copy(spark, folder, root)
    added = _load_single_table(before, clean_datasets(spark, folder), name).added_since(
        before
    )
    return (
        before[name]
        .withColumn("inserted", F.lit(False))
        .union(added[name].withColumn("inserted", F.lit(True)))
    )


def load_seasons(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert the delivery's new league seasons with sequential surrogate keys and return the table."""
    return _load_new_rows(spark, folder, root, "seasons")


def load_teams(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert the delivery's new teams and return the table."""
    return _load_new_rows(spark, folder, root, "teams")


def load_matches(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert the delivery's new matches for existing seasons and return the table."""
    return _load_new_rows(spark, folder, root, "league_matches")


def load_shots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert the delivery's new shots for existing teams and return the table."""
    return _load_new_rows(spark, folder, root, "shots")


def load_team_match_stats(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert the delivery's new team stats for existing matches and return the table."""
    return _load_new_rows(spark, folder, root, "team_match_stats")


def load_players(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert each delivered player's latest name and position, and return the table with an `action` column."""
    before = open_working_copy(spark, folder, root)
    clean = clean_datasets(spark, folder)
    delivered_ids = (
        clean["players_clean"].selectExpr("player_id", "true AS delivered").distinct()
    )
    player_flags = delivered_ids.join(
        before["players"].selectExpr("player_id", "true AS stored"), "player_id", "left"
    )
    players = _load_single_table(before, clean, "players")["players"]
    action_expr = "CASE WHEN stored THEN 'updated' WHEN delivered THEN 'inserted' ELSE 'kept' END AS action"
    return players.join(player_flags, "player_id", "left").selectExpr(
        *players.columns, action_expr
    )
