"""Incrementally refresh persisted team season totals without re-aggregating historical shots."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analysis.teams import team_season_totals
from goalmouth.analysis.totals import (
    ROLLUP_AGGREGATIONS,
    ROUNDED_XG,
    XG_DELTA,
    aggregate_shots,
)
from goalmouth.functions import aliased_columns
from goalmouth.functions.football import (
    IS_GOAL,
    IS_OWN_GOAL,
    season_name,
    shooting_club,
)
from goalmouth.functions.numbers import round_to_four_places
from goalmouth.ingest.resolve import stored_again
from goalmouth.operators.merge import first_per_key, union_by_name, filter_new_rows
from goalmouth.schema import XG, to_ddl
from goalmouth.session import (
    create_empty_df,
    materialize,
    run_concurrently,
    new_scratch_folder,
)
from goalmouth.sources.commits import Commit, CommitLog
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables
from goalmouth.sources.warehouse import Warehouse

_TEAM_SEASON_KEYS = ("team_name", "season_name")

_TYPES = {
    "totals": {
        "team_name": "string",
        "season_name": "string",
        "shots": "bigint",
        "new_shots": "bigint",
        "goals": "bigint",
        "xg": "decimal(18,4)",
    },
    "pending_shots": {
        "shot_id": "bigint",
        "team_name": "string",
        "season_name": "string",
        "xg_value": XG,
        "is_goal": "boolean",
    },
}


def _get_valid_delivered_shots(raw_shots: DataFrame, tables: Tables) -> DataFrame:
    """Return the first valid delivered row per shot: known team, xG between 0 and 1, and not an own goal."""
    attempts = raw_shots.filter(f"NOT {IS_OWN_GOAL} AND xg BETWEEN 0 AND 1")
    columns = aliased_columns(
        shot_id="id",
        team_name=shooting_club("h_team", "a_team"),
        season_name=season_name("season_label"),
        xg_value=f"CAST({round_to_four_places('xg')} AS {XG})",
        is_goal=IS_GOAL,
    )
    valid_shots = attempts.select("row_no", *columns).join(
        tables["teams"], "team_name", "left_semi"
    )
    return first_per_key(valid_shots, ["shot_id"], ["row_no"])


def _get_shots_state(tables: Tables) -> dict:
    """Return the shots table's state for change detection: a file listing for a warehouse, otherwise an id checksum."""
    if isinstance(tables, Warehouse):
        return {
            "root": tables.root,
            "tables": json.loads(json.dumps({"shots": tables.listing()["shots"]})),
        }
    return {
        "ids": list(
            tables["shots"].selectExpr("count(*)", "bit_xor(xxhash64(shot_id))").first()
        )
    }


def _filter_loaded_since(tables: Tables, shots_state: dict) -> Tables | None:
    """Filter a warehouse to shots loaded since `shots_state`, or return None if its file listing cannot identify them."""
    if not isinstance(tables, Warehouse) or shots_state.get("root") != tables.root:
        return None
    previous = tables.with_listing(shots_state["tables"])
    if previous.added_since(tables).segments["shots"]:
        return None
    return tables.with_segments(
        {"shots": tables.added_since(previous).segments["shots"]}
    )


class TeamSeasonTotals:
    """Exact team season totals persisted in a folder.

    Each commit records the totals, the state of the shots table they cover, and the pending shots:
    those counted from a delivery but not yet loaded into the shots table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def catch_up(self, tables: Tables) -> None:
        """Bring the totals up to date with the stored shots.

        After warehouse loads, only the newly loaded shots are aggregated. The first run and any other
        change, such as a repair or a compaction, trigger a full recompute.
        """
        commit = self._log.latest()
        shots_state = _get_shots_state(tables)
        if shots_state == commit.content.get("stored"):
            return
        totals = self._read(commit, "totals")
        pending = self._read(commit, "pending_shots")
        increment = _filter_loaded_since(tables, commit.content.get("stored", {}))
        loaded_ids = stored_again((increment or tables)["shots"], pending)
        still_pending = pending.join(loaded_ids, "shot_id", "left_anti")
        if increment:
            already_counted = aggregate_shots(
                pending.join(loaded_ids, "shot_id", "left_semi"), *_TEAM_SEASON_KEYS
            )
            subtotals = [
                totals,
                already_counted.select(
                    *_TEAM_SEASON_KEYS,
                    *aliased_columns(shots="-shots", goals="-goals", xg="-xg"),
                ),
            ]
        else:
            subtotals = [
                totals.select(*_TEAM_SEASON_KEYS, "new_shots"),
                aggregate_shots(still_pending, *_TEAM_SEASON_KEYS),
            ]
        self._publish(
            commit,
            shots_state,
            [*subtotals, team_season_totals(increment or tables)],
            still_pending,
        )

    def add_delivery(self, raw_shots: DataFrame, tables: Tables) -> None:
        """Add `raw_shots` to the totals, skipping stored or pending shots. Safe to call before or after loading them."""
        self.catch_up(tables)
        commit = self._log.latest()
        pending = self._read(commit, "pending_shots")
        counted_ids = tables["shots"].select("shot_id").union(pending.select("shot_id"))
        existing_ids = stored_again(counted_ids, raw_shots.selectExpr("id AS shot_id"))
        new_shots = materialize(
            filter_new_rows(
                existing_ids, _get_valid_delivered_shots(raw_shots, tables), ["shot_id"]
            ).drop("row_no")
        )
        deltas = aggregate_shots(new_shots, *_TEAM_SEASON_KEYS).selectExpr(
            "*", "shots AS new_shots"
        )
        self._publish(
            commit,
            commit.content["stored"],
            [self._read(commit, "totals"), deltas],
            union_by_name([pending, new_shots]),
        )

    def read(self) -> DataFrame:
        """Return the current totals; `new_shots` counts the shots added from deliveries."""
        metrics = aliased_columns(
            total_shots="shots",
            new_shots="new_shots",
            actual_goals="goals",
            total_xg=ROUNDED_XG,
            xg_delta=XG_DELTA,
        )
        return self._read(self._log.latest(), "totals").select(
            *_TEAM_SEASON_KEYS, *metrics
        )

    def _read(self, commit: Commit, dataset: str) -> DataFrame:
        if dataset not in commit.content:
            return create_empty_df(self._spark, to_ddl(_TYPES[dataset]))
        return self._spark.read.schema(to_ddl(_TYPES[dataset])).parquet(
            f"{self._folder}/{commit.content[dataset]}"
        )

    def _publish(
        self,
        base_commit: Commit,
        shots_state: dict,
        subtotals: Sequence[DataFrame],
        pending: DataFrame,
    ) -> None:
        aggregations = aliased_columns(
            **ROLLUP_AGGREGATIONS, new_shots="coalesce(sum(new_shots), 0)"
        )
        totals = (
            union_by_name(subtotals)
            .groupBy(*_TEAM_SEASON_KEYS)
            .agg(*aggregations)
            .filter("shots > 0")
        )
        datasets = {"totals": totals, "pending_shots": pending}

        def write_dataset(dataset: str) -> str:
            path = f"{dataset}/{uuid.uuid4().hex}"
            typed_df = datasets[dataset].selectExpr(
                *(f"CAST({name} AS {dtype})" for name, dtype in _TYPES[dataset].items())
            )
            typed_df.write.parquet(f"{self._folder}/{path}")
            return path

        paths = run_concurrently(
            self._spark, [partial(write_dataset, dataset) for dataset in datasets]
        )
        self._log.publish(
            {"stored": shots_state, **dict(zip(datasets, paths))},
            after=base_commit.version,
        )


def refresh_team_season_xg(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delivery: Source | None = None,
) -> DataFrame:
    """Refresh the team season totals in `output` from the stored and delivered shots, and return them.

    Delivered shots are read from `delivery` if given, otherwise from `source`.
    """
    tables = open_tables(spark, source)
    totals = TeamSeasonTotals(
        spark, output or new_scratch_folder(spark, "team-season-totals")
    )
    totals.add_delivery(open_tables(spark, delivery or tables)["raw_shots"], tables)
    return totals.read()
