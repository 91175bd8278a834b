"""Test landing, auditing and cleaning full deliveries, and building a warehouse from feeds."""

import json
from pathlib import Path

import pytest

from goalmouth.ingest import clean, clean_sql, feeds, feeds_sql, profile_sql
from goalmouth.plans import build, build_sql, delivery, delivery_sql
from goalmouth.sources.commits import get_current_output, has_output
from goalmouth.sources.season_files import read_delivery
from tests.support import assert_matches_sql, assert_same_rows, table, values


def match(match_id, home="North Town", played=True):
    clubs = {
        "h": {"id": "1", "title": home},
        "a": {"id": "2", "title": "King's \\ Vale", "short_title": None},
    }
    return {
        "id": str(match_id),
        "isResult": played,
        "goals": {"h": "1", "a": None},
        **clubs,
    }


def make_shot(shot_id, xg, player=7):
    return {"id": str(shot_id), "xG": xg, "result": "Goal", "player_id": str(player)}


def make_feed_tables(spark, matches, shots, season=2031):
    datasets = {"matches": matches, "players": [{"id": "7", "player_name": "Ada"}]}
    metadata = {"league": "North", "country": "Inland", "season": season}
    league_rows = [
        metadata | {"dataset": name, "body": json.dumps(body)}
        for name, body in datasets.items()
    ]
    shot_rows = [
        {"match_id": str(match_id), "body": json.dumps(body)}
        for match_id, body in shots.items()
    ]
    return {
        "feed_leagues": table(spark, "feed_leagues", *league_rows),
        "feed_shots": table(spark, "feed_shots", *shot_rows),
    }


def test_landing_returns_row_count_per_file(spark, any_data):
    assert_matches_sql(
        delivery.land_feeds(spark, any_data), any_data, delivery_sql.LANDED_ROW_COUNTS
    )


def test_finds_matches_without_shot_response(spark, any_data):
    assert_matches_sql(
        feeds.find_unanswered_matches(spark, any_data),
        any_data,
        feeds_sql.UNANSWERED_MATCHES,
    )


def test_landed_shots_match_flattened_feed(spark, data, tmp_path):
    delivery.land_feeds(spark, data, str(tmp_path))
    shots_df = read_delivery(spark, tmp_path)["raw_shots"]
    # The feed encodes a missing last action as the string "None", which the season file reader parses as null.
    expected_sql = f"SELECT * REPLACE (nullif(lastaction, 'None') AS lastaction) FROM ({feeds_sql.MATCH_SHOTS})"
    assert_matches_sql(
        shots_df.select(*feeds.flatten_match_shots(spark, data).columns),
        data,
        expected_sql,
    )
    assert shots_df.select("row_no").distinct().count() == shots_df.count()


def test_audit_writes_all_report_sections(spark, any_data, tmp_path):
    assert_matches_sql(
        delivery.audit_delivery(spark, any_data, str(tmp_path)),
        any_data,
        profile_sql.COLUMN_PROFILE,
    )
    report = {
        section.name: [
            json.loads(line)
            for part in section.glob("*.json")
            for line in part.read_bytes().splitlines()
        ]
        for section in Path(get_current_output(spark, tmp_path)).iterdir()
    }
    assert len(report["first_rows"]) == 12
    assert report["multi_club_players"][0]["row_count"] > 0
    assert {record["status"] for record in report["dict_keys"]} == {
        "present",
        "missing",
        "broken",
        "empty",
    }
    assert "OwnGoal" in {record.get("value") for record in report["value_counts"]}


def test_clean_files_match_reference_sql(spark, unruly_data, tmp_path):
    summary_df = delivery.clean_delivery(spark, unruly_data, str(tmp_path))
    assert_matches_sql(summary_df, unruly_data, delivery_sql.CLEAN_ROW_COUNTS)
    clean_tables = delivery.read_clean_files(spark, tmp_path / "clean")
    sql_by_table = {
        "shots_clean": clean_sql.CLEAN_SHOTS,
        "players_clean": clean_sql.CLEAN_PLAYERS,
        "matches_clean": clean_sql.CLEAN_MATCHES,
        "team_stats_clean": clean_sql.CLEAN_TEAM_STATS,
        "teams_master": clean_sql.TEAM_MASTER,
        "seasons_master": clean_sql.SEASON_MASTER,
    }
    for name, sql in sql_by_table.items():
        assert_matches_sql(clean_tables[name], unruly_data, sql)


def test_unknown_player_columns_pass_through_cleaning(spark):
    players_df = table(spark, "raw_players", {"id": 1}).selectExpr(
        "*", "'NA' AS `key.passes`"
    )
    assert (
        clean.clean_players(spark, {"raw_players": players_df}).first()["key.passes"]
        == "NA"
    )


def test_interrupted_build_resumes_from_last_completed_stage(
    spark, data, tmp_path, monkeypatch
):
    def fail(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "load_clean_files", fail)
        build.build_from_feeds(spark, data, str(tmp_path))
    monkeypatch.setattr(build, "land", fail)
    monkeypatch.setattr(build, "write_clean_files", fail)
    assert_matches_sql(
        build.build_from_feeds(spark, data, str(tmp_path)),
        data,
        build_sql.FEED_TEAM_XG_SQL,
    )


def test_build_deduplicates_team_titles_and_shots_keeping_first(spark):
    shots = {
        10: {"h": [make_shot(3, "0.9")], "a": [make_shot(2, "0.8")]},
        9: {
            "a": [make_shot(1, "0.7"), make_shot(2, "0.2")],
            "h": [make_shot(1, "0.1"), make_shot(1, "0.6")],
        },
    }
    result_df = build.build_from_feeds(
        spark, make_feed_tables(spark, [match(10, "Renamed"), match(9)], shots)
    )
    expected = [
        ("North Town", "2031/32", 1, 1, 0.1, 0.9),
        ("King's \\ Vale", "2031/32", 1, 1, 0.2, 0.8),
    ]
    assert_same_rows(values(result_df), expected)


def test_shots_with_unknown_team_title_are_dropped_before_deduplication(spark):
    shots = {
        1: {"h": [make_shot(1, "0.1")]},
        2: {"h": [make_shot(5, "0.9")]},
        3: {"h": [make_shot(5, "0.4")]},
    }
    result_df = build.build_from_feeds(
        spark, make_feed_tables(spark, [match(1), match(2, "Renamed"), match(3)], shots)
    )
    assert values(result_df, "team_name", "total_shots", "total_xg") == [
        ("North Town", 2, 0.5)
    ]


def test_landing_preserves_unknown_fields_in_matches_histories_and_shots(
    spark, tmp_path
):
    tables = make_feed_tables(
        spark,
        [match(1) | {"Venue": {"roof": True}}],
        {1: {"h": [make_shot(1, "0.1"), {"speed": 3}]}},
    )
    history = json.dumps(
        {
            "1": {"history": [{"xG": 1.5}]},
            "2": {"history": [{"xG": 2}, {"xG": 3, "corners": 4}]},
        }
    )
    teams_df = table(
        spark,
        "feed_leagues",
        {"league": "North", "season": 2031, "dataset": "teams", "body": history},
    )
    delivery.land_feeds(
        spark,
        tables | {"feed_leagues": tables["feed_leagues"].union(teams_df)},
        str(tmp_path),
    )
    raw_tables = read_delivery(spark, tmp_path)
    assert values(raw_tables["raw_matches"], "Venue") == ['{"roof":true}']
    assert values(raw_tables["raw_shots"].orderBy("row_no"), "xg", "speed") == [
        (0.1, None),
        (None, "3"),
    ]
    assert values(raw_tables["raw_team_stats"].orderBy("row_no"), "xg", "corners") == [
        (1.5, None),
        (2, None),
        (3, "4"),
    ]


def test_arbitrarily_named_player_fields_pass_through_verbatim(spark, tmp_path):
    fields = {
        "games": "07",
        "Games": " a\n",
        "league": "own",
        "XG": "1",
        "": "x",
        "a.b `c`,%41": 'é"',
        "_metadata": "y",
    }
    duplicate_record = {
        "id": "x",
        "cards": [1, {"a": None}],
        "gone": None,
        "marker": "NA",
    }
    records = [{"id": "1", "xG": "2", **fields}, duplicate_record, duplicate_record]
    response = {
        "league": "North",
        "season": 2031,
        "dataset": "players",
        "body": json.dumps(records),
    }
    # The last response body is intentionally truncated.
    feed_df = table(
        spark,
        "feed_leagues",
        response,
        response,
        response | {"season": 2030, "body": '[{"lost": "1"}'},
    )
    expected = [(1, *item) for item in fields.items()] + [
        (None, "cards", '[1,{"a":null}]')
    ] * 2
    passthrough_df = delivery.extract_passthrough_player_fields(feed_df, str(tmp_path))
    assert_same_rows(
        values(passthrough_df), [("North", "2031/32", *row) for row in expected]
    )
    assert delivery.extract_passthrough_player_fields(
        feed_df.limit(0), str(tmp_path)
    ).isEmpty()


def test_build_publishes_nothing_on_constraint_violation(spark, tmp_path):
    tables = make_feed_tables(
        spark,
        [match(1)],
        {1: {"h": [make_shot(1, "0.1"), make_shot(2, "0.1", player=8)]}},
    )
    assert build.build_from_feeds(spark, tables, str(tmp_path)).isEmpty()
    assert not has_output(spark, tmp_path / "warehouse")
