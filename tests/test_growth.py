"""Shuffle and sort behaviour of jobs whose lookup tables are too large to broadcast directly."""

import re
from contextlib import contextmanager

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from goalmouth.analysis import form_sql, players, players_sql, teams, teams_sql
from goalmouth.ingest.clean import clean_datasets
from goalmouth.ingest.rules import check_rules
from goalmouth.models import outcomes, shot_xg
from goalmouth.operators.lookups import (
    join_selective,
    join_range_partitioned,
    pack_lookup,
)
from goalmouth.operators.sizes import (
    LOOKUP_LIMIT_SETTING,
    TASK_ROWS_SETTING,
    limit_scan_partition_size,
)
from goalmouth.plans import (
    compaction,
    create,
    create_sql,
    load,
    recovery,
    repairs,
    repairs_sql,
    views,
    views_sql,
)
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import create_literal_df
from goalmouth.sources.source import open_tables
from goalmouth.sources.tables import Tables
from goalmouth.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_jobs_started,
    get_physical_plan,
    count_rows_read_since,
    override_settings,
    make_small_delivery,
    table,
    values,
)
from tests.unruly import write_tables


@pytest.fixture
def outgrown(spark):
    """Lower the size limits so that the sample tables exceed them."""
    limits = {LOOKUP_LIMIT_SETTING: "8000", TASK_ROWS_SETTING: "2000"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield
    for name in limits:
        spark.conf.unset(name)


@pytest.fixture
def shot_count(spark, data):
    return open_tables(spark, data)["shots"].count()


@pytest.fixture(scope="module")
def far_apart(data, tmp_path_factory):
    """Write a copy of the sample tables with match ids too sparse for a packed lookup."""
    folder = tmp_path_factory.mktemp("far-apart")
    for name in WAREHOUSE_TABLES:
        rows = pq.read_table(f"{data}/{name}.parquet")
        if "match_id" in rows.column_names:
            rows = rows.set_column(
                rows.column_names.index("match_id"),
                "match_id",
                pc.multiply(rows["match_id"], 1009),
            )
        pq.write_table(rows, folder / f"{name}.parquet", row_group_size=1000)
    return str(folder)


@contextmanager
def assert_shuffle_bytes_at_most(spark, limit):
    def get_shuffle_write_bytes():
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - bytes_before <= limit


@contextmanager
def override_lookup_limit(spark, size):
    spark.conf.set(LOOKUP_LIMIT_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.unset(LOOKUP_LIMIT_SETTING)


def make_keyed_df(spark, keys, value_col):
    return create_literal_df(
        spark,
        [(key, "abc"[(key or 0) % 3]) for key in keys],
        key="bigint",
        **{value_col: "string"},
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join(spark, outgrown, how):
    df = make_keyed_df(spark, [None, 7, 2**63 - 1, *range(-3000, 3000)], "own")
    lookup_df = make_keyed_df(
        spark, [None, 7, 2**63 - 1, *range(-3500, 3500, 7)], "other"
    )
    assert_same_rows(
        values(join_selective(df, lookup_df, "key", how)),
        values(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_packed_lookup_join_matches_plain_join(spark, how):
    df = make_keyed_df(
        spark, [None, 7, 2**63 - 1, -(2**63), *range(-3000, 3000)], "own"
    )
    lookup_df = make_keyed_df(
        spark, [None, 2**63 - 1, -(2**63), *range(-2100, 2100, 7)], "other"
    )
    assert_same_rows(
        values(pack_lookup(lookup_df, "key").join(df, how)),
        values(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "keys", [[1, 2, 2], range(0, 10**9, 10**6)], ids=["repeated", "scattered"]
)
def test_duplicate_or_sparse_keys_are_not_packed(spark, outgrown, keys):
    assert pack_lookup(make_keyed_df(spark, keys, "other"), "key") is None


def test_sparse_keys_are_rejected_before_building_bitmaps(spark, outgrown):
    with assert_shuffle_bytes_at_most(spark, 10_000):
        assert pack_lookup(spark.range(0, 10**9, 10**4, 2), "id") is None


def test_range_partitioned_join_handles_null_skewed_and_extreme_keys(spark, outgrown):
    keys = [*[None, 7] * 4500, 2**63 - 1, -(2**63), *range(-3000, 3000)]
    df = create_literal_df(spark, zip(keys, range(len(keys))), key="bigint", own="int")
    lookup_df = make_keyed_df(
        spark, [None, 7, 14, 2**63 - 1, *range(-3500, 3500, 7)], "other"
    )
    assert_same_rows(
        values(join_range_partitioned(df, lookup_df, "key", 8)),
        values(df.join(lookup_df, "key", "left")),
    )


@pytest.mark.parametrize("key", ["7", "NULL"])
def test_range_partitioned_join_splits_hot_key_across_partitions(spark, outgrown, key):
    df = spark.range(20_000).selectExpr(f"CAST({key} AS BIGINT) AS key", "id")
    joined_df = join_range_partitioned(
        df, make_keyed_df(spark, [7], "other"), "key", 10
    )
    assert (
        max(
            values(
                joined_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 5000
    )


def test_publishing_views_over_large_match_table_starts_no_jobs(spark, data, outgrown):
    jobs_before = count_jobs_started(spark)
    views.publish(spark, data)
    assert count_jobs_started(spark) == jobs_before


def test_run_sql_starts_no_jobs_when_season_totals_are_not_needed(
    spark, data, outgrown
):
    jobs_before = count_jobs_started(spark)
    list(
        views.run_sql(spark, data, "SELECT * FROM teams; SELECT * FROM v_match_shadow")
    )
    assert count_jobs_started(spark) == jobs_before


@pytest.mark.parametrize("linked", [False, True], ids=["folder", "warehouse"])
def test_run_sql_joins_matches_without_shuffling_shots(
    spark, data, shot_count, outgrown, linked
):
    source = load.open_working_copy(spark, data) if linked else data
    with assert_shuffle_bytes_at_most(spark, 15 * shot_count):
        (result,) = views.run_sql(spark, source, "SELECT * FROM V_PLAYER_FINISHING")
        assert_matches_sql(result, data, players_sql.PLAYER_FINISHING)


def test_views_with_packed_season_lookup_match_sql_on_dirty_data(
    spark, unruly_data, outgrown
):
    assert_matches_sql(
        views.publish_views(spark, unruly_data), unruly_data, views_sql.VIEW_ROW_COUNTS
    )


@pytest.mark.parametrize(
    ("match_ids", "counted"), [([1, 2, None], 2), ([1, 1, 2, None], 3)]
)
def test_run_sql_counts_shot_once_per_joined_match_row(
    spark, tmp_path, outgrown, match_ids, counted
):
    rows = {
        "seasons": [{"season_id": 1}],
        "teams": [{"team_id": 1, "team_name": "North"}],
        "league_matches": [
            {"match_id": match_id, "season_id": 1} for match_id in match_ids
        ],
        "shots": [{"match_id": match_id, "team_id": 1} for match_id in (1, 2, 3, None)],
    }
    (result,) = views.run_sql(
        spark, write_tables(tmp_path, rows), "SELECT * FROM v_team_season_xg"
    )
    assert values(result, "season_name", "total_shots") == [(None, counted)]


def test_skewed_teams_are_isolated_without_extra_scan_or_shuffle_join(
    spark, data, shot_count, limit_groups
):
    limit_groups(10_000)
    # The teams table fits under this broadcast threshold, but the matches table does not.
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        (result,) = views.run_sql(spark, data, "SELECT * FROM v_rolling_form")
        assert not re.search(
            r"SortMergeJoin \[team_id#\w+\]", get_physical_plan(result)
        )
        first_job = count_jobs_started(spark)
        assert_matches_sql(result, data, form_sql.ROLLING_FORM)
    assert count_rows_read_since(spark, first_job) < 3 * shot_count


@pytest.mark.parametrize("limit", [1, 100], ids=["busy", "not busy"])
def test_rolling_form_excludes_shots_without_team_or_match(
    spark, tmp_path, limit_groups, limit
):
    limit_groups(limit)
    shots = [(1, 1), (1, 1), (1, 2), (1, 3), (1, None), (None, 1), (None, 2), (2, 1)]
    rows = {
        "seasons": [{"season_id": 1, "season_name": "2023/24"}],
        "teams": [{"team_id": 1}, {}],
        "league_matches": [
            {"match_id": match_id, "season_id": 1} for match_id in (1, 2, None)
        ],
        "shots": [
            {"shot_id": 1, "team_id": team, "match_id": match, "xg_value": 1}
            for team, match in shots
        ],
    }
    (result,) = views.run_sql(
        spark, write_tables(tmp_path, rows), "SELECT * FROM v_rolling_form"
    )
    assert sorted(
        values(result, "team_id", "match_id", "match_num", "rolling_5_shots")
    ) == [(1, 1, 1, 2), (1, 2, 2, 3)]


def test_scan_partition_size_is_restored_after_error(spark):
    original_max_bytes = spark._jconf.filesMaxPartitionBytes()
    with pytest.raises(OSError), limit_scan_partition_size(spark):
        assert spark._jconf.filesMaxPartitionBytes() < original_max_bytes
        raise OSError("stopped")
    assert spark._jconf.filesMaxPartitionBytes() == original_max_bytes


def test_corrections_do_not_shuffle_full_shot_rows(spark, data, shot_count, outgrown):
    with assert_shuffle_bytes_at_most(spark, 40 * shot_count):
        assert_matches_sql(
            repairs.apply_delivery_corrections(spark, data),
            data,
            repairs_sql.CORRECTED_SHOTS,
        )


def test_corrections_scan_shots_once_to_compare_and_once_to_rewrite(
    spark, data, shot_count
):
    warehouse = load.open_working_copy(spark, data)
    incoming_df = open_tables(spark, data)["raw_shots"]
    # The full delivery exceeds this lookup limit, but its changed rows do not.
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ), override_lookup_limit(spark, 200_000):
        first_job = count_jobs_started(spark)
        repairs.correct_shots(warehouse, incoming_df)
        assert shot_count < count_rows_read_since(spark, first_job) < 3 * shot_count
        assert_matches_sql(
            repairs.apply_delivery_corrections(spark, data),
            data,
            repairs_sql.CORRECTED_SHOTS,
        )


def test_redelivering_all_shots_does_not_shuffle_full_rows(spark, data, shot_count):
    warehouse = load.open_working_copy(spark, data)
    incoming_df = warehouse["shots"].selectExpr(
        "*", "shot_id AS id", "shot_id AS row_no", "double(xg_value) AS xg"
    )
    with override_lookup_limit(spark, 1_000_000), assert_shuffle_bytes_at_most(
        spark, 70 * shot_count
    ):
        repairs.correct_shots(warehouse, incoming_df)


def make_segmented_warehouse(spark, data, root, num_segments):
    shots = (
        open_tables(spark, data).with_season("shots").filter("season_name = '2023/24'")
    )
    warehouse = Warehouse.open(spark, root)
    batches = [
        shots.filter(f"match_id % {num_segments} = {index}").coalesce(1)
        for index in range(num_segments)
    ]
    return warehouse.with_segments(
        {"shots": [warehouse.write_segment("shots", batch) for batch in batches]}
    ).commit()


def test_compaction_is_noop_when_no_two_files_fit_target_size(spark, data, tmp_path):
    before = make_segmented_warehouse(spark, data, tmp_path, 3)
    smallest_sizes = sorted(values(before.data_files("shots"), "bytes"))[:2]
    assert compaction.compact(before, target_bytes=sum(smallest_sizes) - 1) is before


def test_multi_range_compaction_sorts_rows_and_preserves_season_partition(
    spark, data, tmp_path, outgrown
):
    before = make_segmented_warehouse(spark, data, tmp_path, 4)
    after = compaction.compact(
        before, target_bytes=sum(values(before.data_files("shots"), "bytes")) // 2 + 1
    )
    files = [
        file
        for segment in after.segments["shots"]
        for file in (tmp_path / segment.path).glob("*/*.parquet")
    ]
    match_ids = [
        match_id
        for file in files
        for match_id in pq.ParquetFile(file).read()["match_id"].to_pylist()
    ]
    assert len(files) == 2 and match_ids == sorted(match_ids)
    assert after.stores_season("shots") and after.read(
        "shots", season="2023/24"
    ).count() == len(match_ids)


def test_compaction_reads_rows_only_to_merge_and_verify_input_and_output(
    spark, data, tmp_path
):
    before = make_segmented_warehouse(spark, data, tmp_path, 3)
    row_count = before["shots"].count()
    first_job = count_jobs_started(spark)
    assert compaction.compact(before).data_files("shots").count() == 1
    assert 3 * row_count <= count_rows_read_since(spark, first_job) < 4 * row_count


def test_comparing_equal_tables_shuffles_only_checksums(spark, large_data):
    tables = open_tables(spark, large_data)
    with assert_shuffle_bytes_at_most(spark, 10 * tables["shots"].count()):
        assert recovery.count_changed_rows(tables, tables).isEmpty()


def min_match_shuffle_partitions(df):
    return min(
        map(
            int,
            re.findall(
                r"hashpartitioning\(match_id#\w+, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def test_game_state_partitions_scale_with_shot_count(spark, data, shot_count, outgrown):
    result = teams.game_state_xg(spark, data)
    assert_matches_sql(result, data, teams_sql.GAME_STATE_XG)
    assert shot_count / min_match_shuffle_partitions(result) <= 2000


def test_outcome_probability_partitions_scale_with_shot_count(
    spark, data, shot_count, outgrown
):
    result = outcomes.match_outcome_probabilities(spark, data)
    with override_settings(spark, {TASK_ROWS_SETTING: str(shot_count)}):
        assert_same_rows(
            values(result), values(outcomes.match_outcome_probabilities(spark, data))
        )
    assert shot_count / min_match_shuffle_partitions(result) <= 2000


def test_shot_model_shuffles_only_counts_and_materializes_scores_as_parquet(
    spark, data, shot_count, outgrown
):
    with assert_shuffle_bytes_at_most(spark, 40 * shot_count):
        scored_df = shot_xg.learn_shot_xg(spark, data)
    assert scored_df.inputFiles() and not scored_df.isEmpty()


def test_retried_load_does_not_revalidate_existing_rows(spark, no_data, monkeypatch):
    warehouse = load.open_working_copy(spark, no_data)
    check_calls = []

    def spy_check_rules(session, tables):
        check_calls.append(tables)
        return check_rules(session, tables)

    def fail_load(tables):
        raise OSError("stopped")

    monkeypatch.setattr(load, "check_rules", spy_check_rules)
    for _ in range(2):
        with pytest.raises(OSError, match="stopped"):
            load.load(
                Warehouse.open(spark, warehouse.root),
                clean_datasets(spark, make_small_delivery(spark)),
                "first",
                fail_load,
            )
    assert len(check_calls) == 1


def test_primary_key_check_distinguishes_duplicates_from_adjacent_keys(spark):
    rows = [
        {"team_id": key}
        for key in (-65, -64, -1, -1, 0, 31, 32, 63, 63, 63, 64, None, None)
    ]
    report = check_rules(
        spark,
        Tables(lambda name: table(spark, name, *(rows if name == "teams" else ()))),
    )
    assert [
        finding.violations for finding in report.broken if finding.rule == "primary_key"
    ] == [4]


def test_partnerships_are_shuffled_once_before_ranking(
    spark, data, shot_count, outgrown
):
    with assert_shuffle_bytes_at_most(spark, 30 * shot_count):
        assert_matches_sql(
            players.assist_partnerships(spark, data),
            data,
            players_sql.ASSIST_PARTNERSHIPS,
        )


def test_create_warehouse_shuffles_shots_once(spark, data, shot_count, outgrown):
    with assert_shuffle_bytes_at_most(spark, 110 * shot_count):
        assert_matches_sql(
            create.create_warehouse(spark, data),
            data,
            create_sql.WAREHOUSE_CONTENTS_SQL,
        )


def test_create_warehouse_shuffles_shots_once_with_sparse_match_ids(
    spark, far_apart, shot_count, outgrown
):
    with assert_shuffle_bytes_at_most(spark, 110 * shot_count):
        assert_matches_sql(
            create.create_warehouse(spark, far_apart),
            far_apart,
            create_sql.WAREHOUSE_CONTENTS_SQL,
        )


@pytest.mark.parametrize("tables", ["data", "far_apart"])
def test_create_warehouse_sorts_shots_in_small_range_partitions(
    spark, request, tables, tmp_path, outgrown
):
    folder = request.getfixturevalue(tables)
    create.create_warehouse(spark, folder, str(tmp_path))
    assert_matches_sql(Warehouse.open(spark, tmp_path)["shots"], folder, "FROM shots")
    for season_dir in tmp_path.glob("shots/*/season_name=*"):
        ids_per_file = [
            pq.ParquetFile(path).read()["match_id"].to_pylist()
            for path in sorted(season_dir.glob("*.parquet"))
        ]
        match_ids = [match_id for ids in ids_per_file for match_id in ids]
        assert max(map(len, ids_per_file)) <= 4000 and match_ids == sorted(match_ids)


def test_range_partitioned_warehouse_load_keeps_rows_without_season(spark, unruly_data):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            create.create_warehouse(spark, unruly_data),
            unruly_data,
            create_sql.WAREHOUSE_CONTENTS_SQL,
        )


def test_shot_zones_are_not_aggregated_per_match(spark, data, outgrown):
    result = teams.shot_zone_map(spark, data)
    assert_matches_sql(result, data, teams_sql.SHOT_ZONE_MAP)
    assert not re.search(
        r"HashAggregate\(keys=\[[^]]*match_id", get_physical_plan(result)
    )


def max_shuffle_rows_per_task(spark, first_job):
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job, count_jobs_started(spark)),
    )
    stage_tasks = [
        context.statusStore().taskList(stage_id, 0, 1000)
        for job in jobs
        for stage_id in job.stageIds
    ]
    metrics = [
        tasks.apply(index).taskMetrics().get()
        for tasks in stage_tasks
        for index in range(tasks.size())
    ]
    return max(
        task_metrics.shuffleReadMetrics().recordsRead() for task_metrics in metrics
    )


def test_shot_zone_partitions_scale_with_shot_count_for_sparse_match_ids(
    spark, far_apart, shot_count, outgrown
):
    # Spark's minimum partition size exceeds the whole sample shots table, so lower it along with the other limits.
    with override_settings(
        spark,
        {
            TASK_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    ):
        original_conf = spark.conf.getAll
        first_job = count_jobs_started(spark)
        assert_matches_sql(
            teams.shot_zone_map(spark, far_apart), far_apart, teams_sql.SHOT_ZONE_MAP
        )
        assert spark.conf.getAll == original_conf
    assert max_shuffle_rows_per_task(spark, first_job) <= shot_count / 20


def test_season_totals_with_small_partitions_match_sql_on_dirty_data(
    spark, unruly_data, outgrown
):
    with override_settings(
        spark, {TASK_ROWS_SETTING: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_matches_sql(
            teams.shot_zone_map(spark, unruly_data),
            unruly_data,
            teams_sql.SHOT_ZONE_MAP,
        )
        assert_matches_sql(
            players.player_finishing(spark, unruly_data),
            unruly_data,
            players_sql.PLAYER_FINISHING,
        )


def test_deduplication_does_not_shuffle_full_shot_rows(
    spark, data, shot_count, outgrown
):
    with override_settings(
        spark, {LOOKUP_LIMIT_SETTING: "4000"}
    ), assert_shuffle_bytes_at_most(spark, 40 * shot_count):
        assert_matches_sql(
            repairs.deduplicate_warehouse(spark, data),
            data,
            repairs_sql.REMOVED_DUPLICATES,
        )
