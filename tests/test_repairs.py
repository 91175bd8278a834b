"""Tests for corrections, deduplication and compaction."""

import math
from decimal import Decimal

import pytest

from goalmouth.ingest.clean import clean_datasets
from goalmouth.plans import (
    compaction,
    create,
    load,
    recovery,
    refresh,
    repairs,
    repairs_sql,
)
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_small_delivery,
    table,
    values,
)


def make_warehouse(spark, root, **rows_by_table):
    tables = {
        name: table(spark, name, *rows_by_table.get(name, ()))
        for name in WAREHOUSE_TABLES
    }
    create.create_warehouse(spark, tables, str(root))
    return Warehouse.open(spark, root)


def load_match_deliveries(spark, root, *match_ids):
    for match_id in match_ids:
        assert load.load(
            Warehouse.open(spark, root),
            clean_datasets(spark, make_small_delivery(spark, match_id)),
        ).committed
    return Warehouse.open(spark, root)


def test_corrections_match_sql_and_are_idempotent(spark, any_data, tmp_path):
    first_run_df = repairs.apply_delivery_corrections(spark, any_data, str(tmp_path))
    assert_matches_sql(first_run_df, any_data, repairs_sql.CORRECTED_SHOTS)
    corrected = Warehouse.open(spark, tmp_path)
    assert (
        repairs.apply_delivery_corrections(spark, any_data, str(tmp_path))
        .filter("action = 'updated'")
        .isEmpty()
    )
    assert Warehouse.open(spark, tmp_path).segments == corrected.segments


def test_corrections_update_remove_or_reject_shots(spark, tmp_path):
    shot = {
        "xg_value": Decimal("0.5"),
        "is_goal": True,
        "result": "Goal",
        "minute": 9,
        "body_part": "Head",
    }
    corrections = [
        (1, 0.9, "Goal"),
        (1, 0.50004, "Goal"),
        (2, 0.25, "NA"),
        (3, math.nan, "OwnGoal"),
    ]
    corrections += [
        (4, 1.00001, "Goal"),
        (5, None, "Goal"),
        (6, 0.5, "x" * 21),
        (7, 0.1, "Goal"),
    ]
    raw_rows = [
        dict(zip(("row_no", "id", "xg", "result", "minute"), (n, *row, 9)))
        for n, row in enumerate(corrections)
    ]
    before = make_warehouse(
        spark, tmp_path, shots=[shot | {"shot_id": shot_id} for shot_id in range(1, 7)]
    )
    after, audit_dfs = repairs.correct_shots(
        before, table(spark, "raw_shots", *raw_rows)
    )

    unchanged = [
        (shot_id, Decimal("0.5"), True, "Goal", "Head") for shot_id in (1, 4, 5, 6)
    ]
    actual = values(
        after["shots"], "shot_id", "xg_value", "is_goal", "result", "body_part"
    )
    assert sorted(actual) == sorted(
        [*unchanged, (2, Decimal("0.25"), False, None, "Head")]
    )
    previous_rows = sorted(values(audit_dfs["earlier"], "shot_id", "result", "action"))
    assert previous_rows == [(2, "Goal", "updated"), (3, "Goal", "removed")]
    expected_reasons = {4: "out_of_range", 5: "missing_xg", 6: "too_long"}
    assert dict(values(audit_dfs["rejected"], "shot_id", "reason")) == expected_reasons


@pytest.mark.parametrize(
    "bystanders", [0, 5000], ids=["large delivery", "small delivery"]
)
def test_correction_updates_all_rows_with_matching_id_and_skips_null_ids(
    spark, tmp_path, bystanders
):
    def write_shots(*rows):
        records = [
            {"shot_id": shot_id, "minute": minute, "xg_value": Decimal("0.5")}
            for shot_id, minute in rows
        ]
        return empty.write_segment("shots", table(spark, "shots", *records).coalesce(1))

    empty = Warehouse.open(spark, tmp_path)
    unaffected = [(None, 1), *((key, 1) for key in range(10, 10 + bystanders))]
    segments = [
        write_shots((1, 1), (2, 1), (2, 2), (3, 1), *unaffected),
        write_shots((1, 9)),
        write_shots((3, 9), (4, 9)),
    ]
    corrections = [(None, 0.5), (1, 0.5), (2, 0.5), (3, 2.0), (4, 0.5), (5, 0.5)]
    raw_rows = [
        {"row_no": n, "id": shot_id, "xg": xg, "minute": 9}
        for n, (shot_id, xg) in enumerate(corrections)
    ]
    before = empty.with_segments({"shots": segments}).commit()
    after, audit_dfs = repairs.correct_shots(
        before, table(spark, "raw_shots", *raw_rows)
    )

    expected = [(1, 9), (2, 9), (2, 9), (3, 1), (3, 9), (4, 9), *unaffected]
    assert_same_rows(values(after["shots"], "shot_id", "minute"), expected)
    assert sorted(values(audit_dfs["earlier"], "shot_id", "minute")) == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert (
        values(audit_dfs["rejected"], "shot_id") == [3, 3]
        and segments[2] in after.segments["shots"]
    )


def test_deduplication_matches_sql_and_is_idempotent(spark, any_data, tmp_path):
    create.create_warehouse(spark, any_data, str(tmp_path))
    removed_df = repairs.deduplicate_warehouse(spark, any_data, str(tmp_path))
    assert_matches_sql(removed_df, any_data, repairs_sql.REMOVED_DUPLICATES)
    assert repairs.deduplicate_warehouse(spark, any_data, str(tmp_path)).isEmpty()


def test_deduplication_uses_null_safe_equality_per_column(spark, tmp_path):
    text_fields = [
        {"result": "a"},
        {"situation": "a"},
        {"result": "a"},
        {"result": "a "},
    ]
    stats = [
        {"stat_id": n, "match_id": 1, "team_id": 1, "deep": deep}
        for n, deep in enumerate([None, None, 3])
    ]
    shots = [
        fields | {"shot_id": shot_id} for shot_id, fields in enumerate(text_fields)
    ]
    repair = repairs.remove_duplicates(
        make_warehouse(spark, tmp_path, shots=shots, team_match_stats=stats)
    )
    expected = [
        ("shots", 2, 0, False, 3),
        ("team_match_stats", 1, 0, False, 1),
        ("team_match_stats", 2, 0, True, 1),
    ]
    assert_same_rows(
        values(repairs.describe_removed_duplicates(repair).drop("match_id", "team_id")),
        expected,
    )


def test_player_upsert_rewrites_only_affected_files(spark, tmp_path):
    first = load_match_deliveries(spark, tmp_path, 1)
    unaffected_segment = first.write_segment(
        "players", table(spark, "players", {"player_id": 8, "full_name": "Bo"})
    )
    first = first.with_segments(
        {"players": [*first.segments["players"], unaffected_segment]}
    ).commit()
    second = load_match_deliveries(spark, tmp_path, 2)
    assert second.added_since(first)["players"].isEmpty()
    third = load.load(
        second, clean_datasets(spark, make_small_delivery(spark, name="Renamed"))
    ).merged
    assert values(third.added_since(second)["players"], "full_name") == ["Renamed"]
    assert sorted(values(third["players"], "full_name")) == ["Bo", "Renamed"]


def test_compaction_between_loads_and_refreshes(spark, tmp_path, monkeypatch):
    root = tmp_path / "warehouse"
    totals = refresh.TeamSeasonTotals(spark, f"{tmp_path}/totals")
    before = load_match_deliveries(spark, root, 1, 2)
    totals.catch_up(before)
    assert compaction.compact(before, target_bytes=10) is before

    with monkeypatch.context() as patch, pytest.raises(
        compaction.ChecksumMismatchError
    ):
        original_write = Warehouse.write_segment
        patch.setattr(
            Warehouse,
            "write_segment",
            lambda self, name, df, **_: original_write(self, name, df.limit(1)),
        )
        compaction.compact(before)
    assert Warehouse.open(spark, root).version == before.version

    after = compaction.compact(before)
    assert [after.data_files(name).count() for name in WAREHOUSE_TABLES] == [
        1
    ] * 6 and after.stores_season("shots")
    assert (
        recovery.count_changed_rows(before, after).isEmpty()
        and compaction.compact(after) is after
    )
    totals.catch_up(load_match_deliveries(spark, root, 2, 3))
    assert values(totals.read(), "total_shots", "new_shots") == [(3, 0)]


def test_compaction_preserves_null_and_duplicate_keys_and_merges_empty_files(
    spark, tmp_path
):
    empty = Warehouse.open(spark, tmp_path)
    shots_df = table(
        spark,
        "shots",
        {"shot_id": 1},
        {"shot_id": 1, "result": "a"},
        {"result": "b"},
        {},
    )
    tables = {
        "shots": shots_df.selectExpr("*", "result AS season_name"),
        "teams": table(spark, "teams"),
    }
    segments = {
        name: [empty.write_segment(name, df) for _ in range(2)]
        for name, df in tables.items()
    }
    after = compaction.compact(empty.with_segments(segments).commit())
    assert_same_rows(values(after["shots"]), 2 * values(shots_df))
    assert [after.data_files(name).count() for name in tables] == [3, 1] and after[
        "teams"
    ].isEmpty()


def test_bucket_comparison_returns_changed_row_counts_and_new_snapshot_totals(spark):
    def make_snapshot(*shots):
        rows = [{"shot_id": shot_id, "minute": minute} for shot_id, minute in shots]
        return {
            name: table(spark, name, *(rows if name == "shots" else ()))
            for name in WAREHOUSE_TABLES
        }

    before = make_snapshot((1, 5), (2, 6), (3, 7), (None, 8))
    after = make_snapshot((1, 5), (1, 5), (2, None), (None, 8), (4, 1))
    buckets_df = recovery.compare_buckets(before, after, shots={"minutes": "minute"})
    assert values(buckets_df.groupBy("table_name").sum("row_count", "minutes")) == [
        ("shots", 5, 19)
    ]
    assert values(recovery.count_changed_rows(before, after, buckets_df)) == [
        ("shots", 4)
    ]


def test_compacting_empty_warehouse_is_noop(spark, tmp_path):
    empty = make_warehouse(spark, tmp_path)
    assert compaction.compact(empty) is empty and empty.data_files("shots").isEmpty()
