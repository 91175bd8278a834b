"""Apply provider corrections to stored rows and deduplicate them. Regular loads do neither.

A repair rewrites only the files that contain an affected row, in a single commit. Replaced and removed rows
are archived under `<root>/_repairs`, in a folder referenced by the commit record.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.functions.football import IS_GOAL, IS_OWN_GOAL
from goalmouth.functions.numbers import round_to_four_places
from goalmouth.functions.text import null_if_missing
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.lookups import join_selective, estimate_shuffle_fraction
from goalmouth.operators.merge import last_per_key, union_by_name
from goalmouth.operators.sizes import limit_scan_partition_size
from goalmouth.plans.load import open_working_copy
from goalmouth.plans.views import refresh_published_views
from goalmouth.schema import SHOTS, TEAM_MATCH_STATS, XG, Table
from goalmouth.session import materialize, run_concurrently
from goalmouth.sources.source import open_tables
from goalmouth.sources.warehouse import Warehouse

# Rows of a table that match on these columns are duplicates.
_DEDUP_KEYS = {SHOTS: SHOTS.columns[1:], TEAM_MATCH_STATS: ["match_id", "team_id"]}


class RepairResult(NamedTuple):
    """The repaired warehouse and the archived rows, keyed by dataset name."""

    warehouse: Warehouse
    set_aside: dict[str, DataFrame]


def _publish(
    before: Warehouse, draft: Warehouse, to_archive: Mapping[str, DataFrame]
) -> RepairResult:
    spark = before.spark
    folder = f"_repairs/{uuid.uuid4().hex}"

    def archive_rows(name: str) -> DataFrame:
        to_archive[name].write.parquet(f"{before.root}/{folder}/{name}")
        return spark.read.schema(to_archive[name].schema).parquet(
            f"{before.root}/{folder}/{name}"
        )

    archived = run_concurrently(
        spark, [partial(archive_rows, name) for name in to_archive]
    )
    return RepairResult(
        refresh_published_views(draft.commit(before.checked, {"set_aside": folder})),
        dict(zip(to_archive, archived)),
    )


def _find_revised_shots(raw_shots: DataFrame, shots: DataFrame) -> DataFrame:
    """Return stored shots that differ from their latest delivered row, with the new values in `revised`.

    If an id is stored more than once, its unchanged copies are included with `differs` false. Shots are matched and
    compared in one scan. If that would shuffle too many full rows, the delivery is pre-filtered on the compared columns.
    """
    rejection_reason = f"""CASE WHEN {IS_OWN_GOAL} THEN NULL
        WHEN nanvl(xg, NULL) IS NULL THEN 'missing_xg'
        WHEN xg NOT BETWEEN 0 AND 1 THEN 'out_of_range'
        WHEN length(result) > {SHOTS.field("result").max_length} THEN 'too_long' END"""
    revised_fields = aliased_columns(
        xg=round_to_four_places("xg"),
        result=null_if_missing("result"),
        minute="minute",
        is_goal=IS_GOAL,
        removes=IS_OWN_GOAL,
        fault=rejection_reason,
    )
    delivered = raw_shots.select(
        F.col("id").alias("shot_id"),
        "row_no",
        F.struct(revised_fields).alias("revised"),
    )
    unchanged_expr = "double(xg_value) <=> revised.xg AND result <=> revised.result AND minute <=> revised.minute"
    latest = last_per_key(delivered, ["shot_id"], ["row_no"])
    stored_values = shots.selectExpr(
        "shot_id AS stored_id", "xg_value", "result", "minute"
    )
    if estimate_shuffle_fraction(shots, raw_shots) > len(stored_values.columns) / len(
        shots.columns
    ):
        latest = latest.join(
            stored_values,
            F.expr(f"shot_id = stored_id AND NOT ({unchanged_expr})"),
            "left_semi",
        )
    return (
        join_selective(shots, materialize(latest), "shot_id")
        .selectExpr("*", f"NOT ({unchanged_expr}) AS differs")
        .selectExpr("*", "bool_or(differs) OVER (PARTITION BY shot_id) AS _any_differs")
        .filter("_any_differs")
        .drop("_any_differs")
    )


def correct_shots(warehouse: Warehouse, raw_shots: DataFrame) -> RepairResult:
    """Update the xG, result and minute of stored shots to the latest delivered values, and remove own goals.

    Revisions with an invalid xG or result are not applied. The previous values of updated and removed shots
    are archived as `earlier`, and invalid revisions, with their rejection reason, as `rejected`.
    """
    matched_shots = materialize(
        _find_revised_shots(raw_shots, warehouse.with_file("shots"))
    )
    revisions = matched_shots.filter("differs")
    accepted = revisions.filter("revised.fault IS NULL")
    new_values = {
        name: F.col(f"revised.{name}") for name in ("result", "minute", "is_goal")
    }
    updated = accepted.filter("NOT revised.removes").withColumns(
        new_values | {"xg_value": F.col("revised.xg").cast(XG)}
    )
    with limit_scan_partition_size(warehouse.spark):
        segments = warehouse.without_rows(
            "shots", matched_shots.filter("revised.fault IS NULL")
        )
    if not updated.isEmpty():
        segments.append(warehouse.write_segment("shots", updated))
    previous = accepted.selectExpr(
        *SHOTS.columns, "IF(revised.removes, 'removed', 'updated') AS action"
    )
    rejected = revisions.filter("revised.fault IS NOT NULL").selectExpr(
        "shot_id",
        "row_no",
        "revised.xg",
        "revised.result",
        "revised.minute",
        "revised.fault AS reason",
    )
    return _publish(
        warehouse,
        warehouse.with_segments({"shots": segments}),
        {"earlier": previous, "rejected": rejected},
    )


def apply_delivery_corrections(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Apply a delivery's revisions to a copy of the stored shots; return the shots marked updated, rejected or kept."""
    repaired, archived = correct_shots(
        open_working_copy(spark, folder, root), open_tables(spark, folder)["raw_shots"]
    )
    rejected = archived["rejected"].selectExpr("shot_id", "'rejected' AS action")
    actions = archived["earlier"].select("shot_id", "action").union(rejected)
    return join_selective(repaired["shots"], actions, "shot_id", "left").fillna(
        "kept", ["action"]
    )


def _find_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Return rows that duplicate one with a lower id (`kept_id`), flagged `conflicting` if their values differ.

    Only a hash of each row's deduplication key is shuffled. The few rows that share a hash are then compared in full.
    """
    keys_expr, values_expr = (
        f"struct({', '.join(columns)})"
        for columns in (_DEDUP_KEYS[table], table.columns[1:])
    )
    hashed = df.selectExpr(
        "*", f"{keys_expr} AS _keys", f"xxhash64({keys_expr}) AS _hash"
    )
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        join_selective(hashed, duplicate_hashes, "_hash", "left_semi")
    )
    retained = candidates.groupBy("_keys").agg(
        *aliased_columns(
            kept_id=f"min({table.key})", _kept=f"min_by({values_expr}, {table.key})"
        )
    )
    duplicates = join_grouped(candidates, retained, ["_keys"]).filter(
        f"{table.key} > kept_id"
    )
    return materialize(
        duplicates.selectExpr(
            *table.columns, "kept_id", f"{values_expr} <> _kept AS conflicting"
        )
    )


def remove_duplicates(warehouse: Warehouse) -> RepairResult:
    """Deduplicate shots on all columns but the shot id, and team stats on match and team, keeping the lowest id.

    Removed rows are archived in full under their table's name.
    """

    def deduplicate_table(table: Table):
        duplicates = _find_duplicates(warehouse[table.name], table)
        return duplicates, warehouse.without_rows(table.name, duplicates)

    names = [table.name for table in _DEDUP_KEYS]
    with limit_scan_partition_size(warehouse.spark):
        removed, segments = zip(
            *run_concurrently(
                warehouse.spark,
                [partial(deduplicate_table, table) for table in _DEDUP_KEYS],
            )
        )
    return _publish(
        warehouse,
        warehouse.with_segments(dict(zip(names, segments))),
        dict(zip(names, removed)),
    )


def deduplicate_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Deduplicate a copy of the stored shots and team stats, and list the removed rows."""
    return describe_removed_duplicates(
        remove_duplicates(open_working_copy(spark, folder, root))
    )


def describe_removed_duplicates(repair: RepairResult) -> DataFrame:
    """List the rows removed by `remove_duplicates`, with the retained row's id and the table's final row count."""
    return union_by_name(
        repair.set_aside[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS removed_id",
            "kept_id",
            "match_id",
            "team_id",
            "conflicting",
            f"{repair.warehouse[table.name].count()}L AS rows_after",
        )
        for table in _DEDUP_KEYS
    )
