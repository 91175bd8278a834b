"""Tests for creating, loading, publishing and refreshing the warehouse."""

import re

import pyarrow.parquet as pq
import pytest

from goalmouth.analysis import form_sql, players, players_sql, reports, reports_sql
from goalmouth.ingest.clean import clean_datasets
from goalmouth.plans import (
    create,
    create_sql,
    load,
    load_sql,
    recovery,
    refresh,
    refresh_sql,
    views,
    views_sql,
)
from goalmouth.plans.compaction import compact
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.sources.source import open_tables
from goalmouth.sources.tables import Tables
from goalmouth.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_jobs_started,
    get_physical_plan,
    override_settings,
    make_small_delivery,
    table,
    values,
)


def get_changed_row_counts(before, after):
    return dict(values(recovery.count_changed_rows(before, after)))


def test_new_warehouse_preserves_source_rows_and_query_results(
    spark, any_data, no_data, tmp_path
):
    root = str(tmp_path)
    assert_matches_sql(
        create.create_warehouse(spark, any_data, root),
        any_data,
        create_sql.WAREHOUSE_CONTENTS_SQL,
    )
    create.create_warehouse(spark, no_data, root)
    warehouse = Warehouse.open(spark, root)
    for name in WAREHOUSE_TABLES:
        assert_matches_sql(warehouse[name], any_data, f"FROM {name}")
    assert_matches_sql(
        players.player_finishing(spark, root), any_data, players_sql.PLAYER_FINISHING
    )
    assert_matches_sql(
        reports.report_lucky_matches(spark, root),
        any_data,
        reports_sql.REPORT_LUCKY_MATCHES,
    )


def test_season_filter_prunes_other_partitions(spark, small_data, tmp_path):
    create.create_warehouse(spark, small_data, str(tmp_path))
    other_files = [
        path
        for path in tmp_path.glob("*/*/season_name=*/*.parquet")
        if "2023" not in path.parent.name
    ]
    assert other_files
    for path in other_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"not parquet")
    shots_df = Warehouse.open(spark, tmp_path).read(
        "shots", ["shot_id"], season="2023/24"
    )
    season_filter = "JOIN league_matches USING (match_id) JOIN seasons USING (season_id) WHERE season_name = '2023/24'"
    assert_matches_sql(
        shots_df, small_data, f"SELECT shot_id FROM shots {season_filter}"
    )
    summary_df = reports.report_team_summary(spark, str(tmp_path), "2023/24")
    assert "match_id" not in get_physical_plan(summary_df)
    assert_matches_sql(summary_df, small_data, reports_sql.REPORT_TEAM_SUMMARY)


def test_season_files_are_range_partitioned_by_match_id(spark, small_data, tmp_path):
    tables = open_tables(spark, small_data)
    repartitioned = {
        name: tables[name].repartition(4, spec.key)
        for name, spec in WAREHOUSE_TABLES.items()
    }
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        create.create_warehouse(spark, repartitioned, str(tmp_path))
    files = sorted(tmp_path.glob("shots/*/season_name=2024*/*.parquet"))
    match_ids = [
        match_id
        for path in files
        for match_id in pq.ParquetFile(path).read()["match_id"].to_pylist()
    ]
    assert len(files) > 1 and match_ids == sorted(match_ids)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (load.load_seasons, load_sql.LOADED_SEASONS),
        (load.load_teams, load_sql.LOADED_TEAMS),
        (load.load_players, load_sql.LOADED_PLAYERS),
        (load.load_matches, load_sql.LOADED_MATCHES),
        (load.load_shots, load_sql.LOADED_SHOTS),
        (load.load_team_match_stats, load_sql.LOADED_TEAM_MATCH_STATS),
    ],
    ids=list(WAREHOUSE_TABLES),
)
def test_table_load_matches_sql_and_is_idempotent(
    spark, unruly_data, tmp_path, job, sql
):
    first_run_df = job(spark, unruly_data, str(tmp_path))
    assert_matches_sql(first_run_df, unruly_data, sql)
    second_run_df = job(spark, unruly_data, str(tmp_path))
    assert_same_rows(
        values(second_run_df.drop("inserted", "action")),
        values(first_run_df.drop("inserted", "action")),
    )


def test_warehouse_load_commits_only_if_validation_passes(spark, any_data):
    assert_matches_sql(
        load.load_warehouse(spark, any_data), any_data, load_sql.LOAD_SUMMARY
    )


def test_load_restart_is_atomic_and_idempotent(spark, small_data):
    expected_sql = f"""SELECT table_name, rows_before AS rows_after_stop, 0::BIGINT AS changed_by_stop,
        rows_before + rows_new AS rows_after_restart, 0::BIGINT AS changed_by_repeat FROM ({load_sql.LOAD_SUMMARY})"""
    assert_matches_sql(
        recovery.verify_load_restart(spark, small_data), small_data, expected_sql
    )


def test_change_detection_catches_value_moved_between_columns(spark):
    def make_tables(*teams):
        return Tables(
            lambda name: table(spark, name, *(teams if name == "teams" else ()))
        )

    before = make_tables({"team_id": 1, "country": "X"}, {"team_id": 2}, {"team_id": 3})
    after = make_tables({"team_id": 1, "league": "X"}, {"team_id": 3}, {"team_id": 4})
    assert get_changed_row_counts(before, after) == {"teams": 3}


def test_published_views_are_queryable_by_name(spark, any_data):
    assert_matches_sql(
        views.publish_views(spark, any_data), any_data, views_sql.VIEW_ROW_COUNTS
    )


def test_sql_file_runs_with_bound_parameters(spark, small_data, tmp_path):
    script = tmp_path / "questions.sql"
    script.write_text("""-- it's a comment; not a statement
        SELECT 'a;b' AS `c;d`; /* nor; this */ ;
        SELECT DISTINCT season_name FROM v_match_shadow JOIN matches USING (match_id) WHERE season_name = :season;
        -- the end""")
    results = views.run_sql_file(spark, small_data, str(script), {"season": "2024/25"})
    assert [values(df) for df in results] == [[("a;b",)], [("2024/25",)]]


def test_refresh_is_idempotent_and_does_not_reaggregate_stored_shots(
    spark, any_data, tmp_path
):
    refreshed_df = refresh.refresh_team_season_xg(spark, any_data, str(tmp_path))
    assert_matches_sql(refreshed_df, any_data, refresh_sql.REFRESHED_TEAM_SEASON_XG)
    tables = open_tables(spark, any_data)
    ids_only = {
        "shots": tables["shots"].select("shot_id"),
        "teams": tables["teams"],
        "raw_shots": tables["raw_shots"],
    }
    assert_same_rows(
        values(refresh.refresh_team_season_xg(spark, ids_only, str(tmp_path))),
        values(refreshed_df),
    )


def test_totals_count_shot_once_regardless_of_load_and_refresh_order(spark, tmp_path):
    def load_match(match_id):
        return load.load(
            Warehouse.open(spark, tmp_path),
            clean_datasets(spark, make_small_delivery(spark, match_id)),
        ).merged

    def refresh_totals(warehouse, match_id):
        delivery = make_small_delivery(spark, match_id)
        tables = {name: warehouse[name] for name in WAREHOUSE_TABLES} | delivery
        by_files_df = refresh.refresh_team_season_xg(
            spark, warehouse, f"{tmp_path}/by-files", delivery
        )
        by_checksum_df = refresh.refresh_team_season_xg(
            spark, tables, f"{tmp_path}/by-checksum"
        )
        assert values(by_files_df) == values(by_checksum_df)
        return values(by_files_df, "total_shots", "new_shots", "total_xg")

    assert refresh_totals(load_match(1), 2) == [(2, 1, 0.5)]
    assert refresh_totals(load_match(3), 3) == [(3, 1, 0.75)]
    assert refresh_totals(load_match(2), 2) == [(3, 1, 0.75)]


def test_views_reflect_load_from_another_session(spark, tmp_path):
    views.publish(spark, Warehouse.open(spark, tmp_path))
    assert spark.table("v_team_season_xg").isEmpty()
    other_spark = spark.newSession()
    load.load(
        Warehouse.open(other_spark, tmp_path),
        clean_datasets(other_spark, make_small_delivery(other_spark)),
    )
    assert (
        values(spark.table("v_team_season_xg"), "total_shots") == [1]
        and spark.table("matches").count() == 1
    )


def test_publish_is_lazy_and_team_filter_is_pushed_down_to_shots(
    spark, large_data, limit_groups
):
    limit_groups(10_000)
    jobs_before = count_jobs_started(spark)
    views.publish(spark, large_data)
    assert count_jobs_started(spark) == jobs_before
    (team_id,) = spark.table("shots").select("team_id").first()
    team_form_df = spark.table("v_rolling_form").filter(f"team_id = {team_id}")
    scans = re.findall(
        r"FileScan parquet \[[^]]*xg_value.*", get_physical_plan(team_form_df)
    )
    assert scans and all(
        re.search(rf"\(team_id#\w+ = {team_id}\)|EqualTo\(team_id,{team_id}\)", scan)
        for scan in scans
    )
    assert_matches_sql(
        team_form_df,
        large_data,
        f"FROM ({form_sql.ROLLING_FORM}) WHERE team_id = {team_id}",
    )


def test_new_surrogate_keys_are_contiguous_across_partitions(spark, data):
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(
            load.load_team_match_stats(spark, data),
            data,
            load_sql.LOADED_TEAM_MATCH_STATS,
        )
