"""Streaming ingestion of shot responses, shots and players."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions.football import shooting_club
from goalmouth.ingest.clean import clean_players, clean_shots
from goalmouth.ingest.feeds import finished_matches, parse_shot_responses, unnest_shots
from goalmouth.ingest.resolve import (
    ACCEPTED,
    PLAYER_ORDER,
    latest_players,
    offered_shots,
    resolve_shots,
    stored_again,
)
from goalmouth.operators.joins import covering_filter
from goalmouth.operators.merge import first_per_key, filter_new_rows
from goalmouth.schema import PLAYERS, RAW_DATASETS, SHOTS, to_ddl
from goalmouth.session import materialize, run_concurrently, new_scratch_folder
from goalmouth.sources.commits import get_current_output, has_output, atomic_overwrite
from goalmouth.sources.source import open_tables
from goalmouth.sources.tables import Tables
from goalmouth.streaming.jobs import StreamJob, replay_table
from goalmouth.streaming.sinks import AppendTable, KeyedTable


def _write_concurrently(
    writes: dict[AppendTable | KeyedTable, DataFrame], batch_id: int
) -> None:
    spark = next(iter(writes.values())).sparkSession
    run_concurrently(
        spark, [partial(table.write, df, batch_id) for table, df in writes.items()]
    )


def open_unreadable_responses_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of matches whose response `feed_shots_job` could not parse."""
    return AppendTable(spark, f"{folder}/unreadable", "match_id string")


def feed_shots_job(responses: DataFrame, feeds: Tables, folder: str) -> StreamJob:
    """Unnest shot responses into raw shots, partitioned by season. Responses are deduplicated across batches."""
    spark = responses.sparkSession
    column_types = {
        name: dtype
        for name, dtype in RAW_DATASETS["shots"].items()
        if name not in ("row_no", "season_label")
    }
    shots_table = AppendTable(
        spark, f"{folder}/shots", to_ddl(column_types), partition_by=["season"]
    )
    unreadable_table = open_unreadable_responses_table(spark, folder)
    matches = materialize(finished_matches(feeds["feed_leagues"]))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits deduplication state only once the batch is fully consumed, so read it even if nothing is written.
        parsed = materialize(parse_shot_responses(batch))
        new_shots = unnest_shots(matches.join(parsed, "match_id"))
        _write_concurrently(
            {shots_table: new_shots, unreadable_table: parsed.filter("lists IS NULL")},
            batch_id,
        )

    return StreamJob(
        responses.dropDuplicates(["match_id"]), folder, process_batch, shots_table.read
    )


def stream_feed_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the landed shot responses through `feed_shots_job` and return the shots, each with its team."""
    responses = replay_table(spark, folder, "feed_shots")
    shots = feed_shots_job(
        responses, open_tables(spark, folder), new_scratch_folder(spark, "feed-shots")
    ).catch_up()
    team_expr = f"{shooting_club('h_team', 'a_team')} AS team"
    return shots.selectExpr(
        "league",
        "season",
        "match_id",
        "id",
        "player_id",
        "h_a",
        team_expr,
        "minute",
        "xg",
        "result",
    )


def open_inserted_shots_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of shots inserted by `load_shots_job`, each with its source `row_no`."""
    schema = to_ddl({**SHOTS.types, "row_no": "bigint"})
    return KeyedTable(
        spark, f"{folder}/inserted", schema, keys=["shot_id"], precedence=["-row_no"]
    )


def open_skipped_shots_table(spark: SparkSession, folder: str) -> AppendTable:
    """Open the table of rows skipped by `load_shots_job`, each with its unmatched club name."""
    return AppendTable(
        spark, f"{folder}/skipped", "row_no bigint, shot_id bigint, team_name string"
    )


def _read_initial_shots(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(SHOTS.types)).parquet(
        get_current_output(spark, f"{folder}/initial")
    )


def read_live_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full shot table that `load_shots_job` maintains in `folder`."""
    return _read_initial_shots(spark, folder).unionByName(
        open_inserted_shots_table(spark, folder).read().drop("row_no")
    )


def load_shots_job(raw_shots: DataFrame, stored: Tables, folder: str) -> StreamJob:
    """Clean incoming shots and insert new ones on top of an immutable snapshot of the shot table.

    As in the batch load, each shot's lowest `row_no` is kept, even if it arrives out of order. Rows with unknown clubs
    are skipped (see `open_skipped_shots_table`). The snapshot is sorted by id, so a batch scans only its own id range.
    """
    spark = raw_shots.sparkSession
    inserted_table = open_inserted_shots_table(spark, folder)
    skipped_table = open_skipped_shots_table(spark, folder)
    if not has_output(spark, f"{folder}/initial"):
        with atomic_overwrite(spark, f"{folder}/initial") as snapshot_path:
            stored["shots"].orderBy("shot_id").write.parquet(snapshot_path)
    initial_shots = _read_initial_shots(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = materialize(resolve_shots(batch, stored))
        existing = stored_again(
            initial_shots.filter(covering_filter(resolved, "shot_id")), resolved
        )
        new_shots = filter_new_rows(
            existing,
            first_per_key(offered_shots(resolved), ["shot_id"], ["row_no"]),
            ["shot_id"],
        )
        _write_concurrently(
            {
                inserted_table: new_shots,
                skipped_table: resolved.filter(f"NOT {ACCEPTED}"),
            },
            batch_id,
        )

    cleaned = clean_shots(spark, {"raw_shots": raw_shots})
    return StreamJob(
        cleaned, folder, process_batch, partial(read_live_shots, spark, folder)
    )


def stream_load_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw shots through `load_shots_job` and return the inserted rows."""
    output_folder = new_scratch_folder(spark, "live-shots")
    load_shots_job(
        replay_table(spark, folder, "raw_shots"),
        open_tables(spark, folder),
        output_folder,
    ).catch_up()
    return open_inserted_shots_table(spark, output_folder).read().drop("row_no")


def _open_player_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the player table, with the season and `row_no` of each player's last update (null if never updated)."""
    schema = to_ddl(PLAYERS.types | {"season_name": "string", "row_no": "bigint"})
    return KeyedTable(spark, f"{folder}/players", schema, keys=["player_id"])


def read_live_players(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full player table that `upsert_players_job` maintains in `folder`."""
    return _open_player_table(spark, folder).read().select(*PLAYERS.columns)


def upsert_players_job(
    raw_players: DataFrame, stored: Tables, folder: str
) -> StreamJob:
    """Upsert incoming player seasons into a copy of the player table. Late data never overwrites a newer season."""
    spark = raw_players.sparkSession
    version_expr = f"struct({', '.join(PLAYER_ORDER)})"
    players_table = _open_player_table(spark, folder)
    players_table.write(
        stored["players"].selectExpr(
            "*", *(f"NULL AS {column}" for column in PLAYER_ORDER)
        ),
        batch_id=-1,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_players = players_table.read(only=batch.select("player_id"))
        existing = affected_players.selectExpr(
            "player_id", "nationality", f"{version_expr} AS before"
        )
        joined = latest_players(batch).join(existing, "player_id", "left")
        players_table.write(
            joined.filter(f"before IS NULL OR {version_expr} > before"), batch_id
        )

    cleaned = clean_players(spark, {"raw_players": raw_players})
    return StreamJob(
        cleaned, folder, process_batch, partial(read_live_players, spark, folder)
    )


def stream_upsert_players(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw player seasons through `upsert_players_job` and return the player table."""
    raw_players = replay_table(spark, folder, "raw_players")
    return upsert_players_job(
        raw_players,
        open_tables(spark, folder),
        new_scratch_folder(spark, "live-players"),
    ).catch_up()
