"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import threading
from functools import partialmethod

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from goalmouth.analysis import teams_sql
from goalmouth.ingest import feeds_sql
from goalmouth.plans import load_sql
from goalmouth.session import create_literal_df
from goalmouth.sources.source import open_tables
from goalmouth.streaming import loads, loads_sql, totals, totals_sql
from goalmouth.streaming.jobs import StreamJob, read_file_stream, replay_table
from goalmouth.streaming.sinks import AppendTable, KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_scanned,
    make_small_delivery,
    table,
    values,
)

REPLAYS = {
    loads.stream_feed_shots: loads_sql.STREAMED_FEED_SHOTS,
    loads.stream_load_shots: loads_sql.INSERTED_SHOTS,
    loads.stream_upsert_players: loads_sql.UPSERTED_PLAYERS,
    totals.stream_team_season_xg: teams_sql.TEAM_SEASON_XG,
    totals.stream_match_scoreboard: totals_sql.MATCH_SCOREBOARD,
    totals.stream_rolling_form: totals_sql.LIVE_FORM,
    totals.stream_weekly_situations: totals_sql.WEEKLY_SITUATIONS,
}


def weekly_situations_job(raw_shots, stored, folder):
    return totals.weekly_situations_job(raw_shots, folder)


JOBS = {
    loads.feed_shots_job: ("feed_shots", feeds_sql.MATCH_SHOTS),
    loads.load_shots_job: ("raw_shots", load_sql.LOADED_SHOTS),
    loads.upsert_players_job: ("raw_players", loads_sql.UPSERTED_PLAYERS),
    totals.team_season_xg_job: ("shots", teams_sql.TEAM_SEASON_XG),
    totals.match_scoreboard_job: ("shots", totals_sql.MATCH_SCOREBOARD),
    totals.rolling_form_job: ("shots", totals_sql.LIVE_FORM),
    weekly_situations_job: ("raw_shots", totals_sql.WEEKLY_SITUATIONS),
}


@pytest.mark.parametrize("job", REPLAYS)
def test_table_replay_matches_sql(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), small_data, REPLAYS[job])


@pytest.mark.parametrize("files", [1, 9])
def test_replay_emits_each_row_once_across_three_batches(spark, tmp_path, files):
    spark.range(90, numPartitions=files).selectExpr("id AS shot_id").write.parquet(
        f"{tmp_path}/shots.parquet"
    )
    batches = []
    stream = replay_table(spark, str(tmp_path), "shots", ["shot_id"])
    StreamJob(
        stream,
        str(tmp_path),
        lambda batch_df, _: batches.append(values(batch_df, "shot_id")),
        list,
    ).catch_up()
    assert len(batches) == 3 and sorted(sum(batches, [])) == list(range(90))


@pytest.mark.parametrize("job", JOBS)
def test_stream_handles_out_of_order_input_and_crash_after_write(
    spark, unruly_data, tmp_path, monkeypatch, job
):
    table_name, sql = JOBS[job]
    source_table = pq.read_table(f"{unruly_data}/{table_name}.parquet")
    input_dir = tmp_path / "arrivals"
    shuffled_indices = random.Random(2).sample(
        range(len(source_table)), len(source_table)
    )
    input_dir.mkdir()

    def ingest_part(part):
        pq.write_table(
            source_table.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )
        stream = read_file_stream(spark, input_dir, table_name, files_per_batch=1)
        return job(
            stream, open_tables(spark, unruly_data), str(tmp_path / "live")
        ).catch_up()

    remaining_writes = threading.Semaphore(1)

    def write_and_crash(sink, original_write, batch_df, batch_id):
        if batch_id < 0:
            return original_write(sink, batch_df, batch_id)
        if remaining_writes.acquire(blocking=False):
            original_write(sink, batch_df, batch_id)
        raise OSError("crashed")

    ingest_part(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        for sink_class in (AppendTable, KeyedTable):
            patch.setattr(
                sink_class, "write", partialmethod(write_and_crash, sink_class.write)
            )
        ingest_part(1)
    result_df = ingest_part(2)
    assert_matches_sql(
        result_df, unruly_data, f"SELECT {', '.join(result_df.columns)} FROM ({sql})"
    )


def test_running_stream_reports_unreadable_responses(spark, tmp_path):
    # The second and third bodies are intentionally invalid.
    responses = [
        {"match_id": str(match_id), "body": body}
        for match_id, body in enumerate(["{}", '{"h": [', None])
    ]
    table(spark, "feed_shots", *responses).write.parquet(f"{tmp_path}/arrivals")
    feeds = open_tables(spark, {"feed_leagues": table(spark, "feed_leagues")})
    job = loads.feed_shots_job(
        read_file_stream(spark, tmp_path / "arrivals", "feed_shots"),
        feeds,
        f"{tmp_path}/live",
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        values(
            loads.open_unreadable_responses_table(spark, f"{tmp_path}/live").read(),
            "match_id",
        )
    ) == ["1", "2"]
    assert job.result().isEmpty()


def test_shots_with_unknown_teams_are_recorded_as_skipped(spark, tmp_path):
    make_small_delivery(spark)["raw_shots"].write.parquet(f"{tmp_path}/arrivals")
    stored = {
        "teams": table(spark, "teams", {"team_id": 1, "team_name": "North Town"}),
        "shots": table(spark, "shots"),
    }
    stream = read_file_stream(spark, tmp_path / "arrivals", "raw_shots")
    folder = f"{tmp_path}/live"
    assert values(
        loads.load_shots_job(stream, open_tables(spark, stored), folder).catch_up(),
        "shot_id",
    ) == [10]
    assert values(loads.open_skipped_shots_table(spark, folder).read()) == [
        (1, 11, "Nowhere")
    ]
    assert values(loads.read_live_shots(spark.newSession(), folder), "shot_id") == [10]


def test_stream_output_folder_contains_full_player_table(spark, tmp_path):
    make_small_delivery(spark)["raw_players"].write.parquet(f"{tmp_path}/arrivals")
    existing_players = [
        {"player_id": n, "full_name": "Before", "nationality": "Inland"} for n in (7, 8)
    ]
    stream = read_file_stream(spark, tmp_path / "arrivals", "raw_players")
    folder = f"{tmp_path}/live"
    stored = open_tables(spark, {"players": table(spark, "players", *existing_players)})
    loads.upsert_players_job(stream, stored, folder).catch_up()
    actual = sorted(values(loads.read_live_players(spark.newSession(), folder)))
    assert actual == [(7, "Ada", "FW", "Inland"), (8, "Before", None, "Inland")]


def test_small_batch_avoids_full_table_scan_and_full_compaction(spark, tmp_path):
    sink = KeyedTable(
        spark, str(tmp_path), "key bigint, value int", keys=["key"], fold_size=2
    )
    sink.write(
        spark.range(2_000_000).selectExpr("id * 7 % 2000000 AS key", "1 AS value"),
        batch_id=-1,
    )
    batch_keys_df = spark.range(1_995_000, 2_005_000).union(spark.range(3)).toDF("key")
    assert count_rows_scanned(sink.read(only=batch_keys_df)) < 100_000
    for batch_id in range(4):
        sink.accumulate(batch_keys_df.selectExpr("key", "1 AS value"), batch_id)
    assert dict(values(sink.read(only=batch_keys_df).groupBy("value").count())) == {
        5: 5003,
        4: 5000,
    }
    assert {
        path.split("/")[-2].rpartition("-")[0] for path in sink.read().inputFiles()
    } == {"part--1", "part-3"}


def test_keyed_table_compacts_parts_and_ignores_duplicate_batch_ids(spark, tmp_path):
    sink = KeyedTable(
        spark, str(tmp_path), "key string, value int", keys=["key"], fold_size=3
    )
    assert sink.read().isEmpty()
    for batch_id, rows in [
        (0, [("a", 1), (None, 1)]),
        (1, [("b", 2), (None, 2)]),
        (1, [("b", 9)]),
        (2, [("a", 3)]),
    ]:
        sink.write(create_literal_df(spark, rows, key="string", value="int"), batch_id)
    assert_same_rows(values(sink.read()), [("a", 3), ("b", 2), (None, 2)])
    assert values(sink.read(only=create_literal_df(spark, [[None]], key="string"))) == [
        (None, 2)
    ]
    assert all("part-2-" in path for path in sink.read().inputFiles())
