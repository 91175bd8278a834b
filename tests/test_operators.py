"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from goalmouth.operators.clusters import ConvergenceError, k_means
from goalmouth.operators.frames import Timelines
from goalmouth.operators.graphs import connected_components, count_partners
from goalmouth.operators.groups import map_whole_groups, split_by_group_size
from goalmouth.operators.joins import join_grouped, filter_by_keys
from goalmouth.operators.merge import (
    first_per_key,
    last_per_key,
    filter_new_rows,
    upsert,
)
from goalmouth.operators.neighbours import nearest_neighbours
from goalmouth.operators.numbering import with_position
from goalmouth.operators.ordered import over_ordered_groups
from goalmouth.operators.sizes import fits_broadcast, repartition_if_small
from goalmouth.session import create_literal_df
from tests.support import assert_same_rows, get_physical_plan, override_settings, values

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_first_and_last_per_key_return_full_rows_including_nulls(spark):
    df = create_literal_df(
        spark,
        [(1, 2, "late"), (1, 1, None), (None, 3, "x")],
        key="int",
        turn="int",
        text="string",
    )
    assert_same_rows(
        values(first_per_key(df, ["key"], ["turn"])), [(1, 1, None), (None, 3, "x")]
    )
    assert_same_rows(
        values(last_per_key(df, ["key"], ["turn"])), [(1, 2, "late"), (None, 3, "x")]
    )


def test_inserts_skip_existing_keys_and_upserts_overwrite_with_null(spark):
    existing_df = create_literal_df(
        spark,
        [(1, "a", "stays"), (2, "b", "stays")],
        key="int",
        name="string",
        other="string",
    )
    incoming_df = create_literal_df(
        spark, [(2, None), (3, "c")], key="int", name="string"
    )
    assert values(filter_new_rows(existing_df, incoming_df, ["key"])) == [(3, "c")]
    expected = [
        (1, "a", "stays", "kept"),
        (2, None, "stays", "updated"),
        (3, "c", None, "inserted"),
    ]
    assert_same_rows(
        values(upsert(existing_df, incoming_df, ["key"], ["name"])), expected
    )


def test_fits_broadcast_respects_threshold(spark):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert fits_broadcast(spark.range(100)) and not fits_broadcast(
            spark.range(1000)
        )


def test_repartition_if_small_skips_tiny_and_large_tables(spark):
    for df in (spark.range(10), spark.range(10**12)):
        assert repartition_if_small(df, "id") is df
    repartitioned_df = repartition_if_small(spark.range(40_000, numPartitions=1), "id")
    assert repartitioned_df.rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )


def test_join_grouped_uses_skew_join_for_hot_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with override_settings(spark, skew_join_settings):
        joined_df = join_grouped(df, df.groupBy("key").count(), ["key"])
        assert Counter(row["count"] for row in joined_df.collect()) == {
            20_000: 20_000,
            1: 40_000,
        }
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("wanted", "joins"), [(0, False), (1000, False), (1001, True)])
def test_filter_by_keys_uses_join_only_for_large_key_sets(spark, wanted, joins):
    filtered_df = filter_by_keys(spark.range(5000), spark.range(wanted), "id")
    assert ("Join" in get_physical_plan(filtered_df), filtered_df.count()) == (
        joins,
        wanted,
    )


def test_positions_are_consecutive_across_partitions(spark):
    with override_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_position(
            spark.range(1000).selectExpr("id * 37 % 1000 AS number"),
            ["number"],
            "position",
        )
        assert sorted(values(numbered_df)) == [
            (number, number) for number in range(1000)
        ]


def test_split_by_group_size_isolates_only_groups_over_limit(spark, limit_groups):
    df = spark.range(30).selectExpr("IF(id < 11, 0, id % 2 + 1) AS key")
    limit_groups(11)
    assert split_by_group_size(df, ["key"], census=df) == (df, None)
    assert split_by_group_size(df, ["key"], census=df.union(df))[1] is None
    limit_groups(10)
    small_df, large_df = split_by_group_size(df, ["key"], census=df)
    assert (small_df.count(), values(large_df, "key")) == (19, [0] * 11)


def test_hot_key_window_partitions_stay_within_limit(spark, limit_groups):
    limit_groups(50)
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id % 100) AS key", "id", "nullif(id % 7, 0) AS value"
    )

    def add_window_sums(subset_df, windows):
        subset_df = subset_df.selectExpr(
            "*", "_block AS block" if "_block" in subset_df.columns else "0L AS block"
        )
        return windows.running_sum(
            windows.trailing_sum(subset_df, 3, recent="value"), total="value"
        )

    with override_settings(spark, NO_COALESCE_SETTINGS):
        result = over_ordered_groups(
            df, ["key"], ["id"], add_window_sums, df.select("key")
        ).cache()
        assert max(values(result.groupBy("key", "block").count(), "count")) <= 50
    window_prefix = "sum(value) OVER (PARTITION BY key ORDER BY id"
    expected_df = df.selectExpr(
        "*", f"{window_prefix} ROWS 2 PRECEDING)", f"{window_prefix})"
    )
    assert_same_rows(values(result.drop("block")), values(expected_df))
    result.unpersist()


def test_groups_are_not_split_across_arrow_batches(spark):
    df = spark.range(400).selectExpr("CAST(sqrt(id) AS INT) AS key", "-id AS turn")

    def summarize_groups(pdf):
        grouped = pdf.groupby("key")["turn"]
        return grouped.agg(
            size="size", ordered=lambda series: series.is_monotonic_increasing
        ).reset_index()

    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        actual = values(
            map_whole_groups(
                df,
                ["key"],
                summarize_groups,
                "key int, size int, ordered boolean",
                ["turn"],
            )
        )
    assert sorted(actual) == [(key, 2 * key + 1, True) for key in range(20)]


@pytest.fixture(scope="module")
def memberships():
    """(link, node) pairs with random signed ids: a long chain, two large overlapping links, small groups, singletons."""
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    links = [nodes[index : index + 2] for index in range(150)] + [
        nodes[200:300],
        nodes[250:330],
    ]
    links += [rng.sample(nodes[320:], rng.randint(1, 3)) for _ in range(30)]
    return [(link, node) for link, members in enumerate(links) for node in members]


def get_partners(memberships):
    partners = defaultdict(set)
    for link, node in memberships:
        partners[node].update(
            other for other_link, other in memberships if other_link == link
        )
    return partners


@pytest.mark.parametrize("limit", [10_000, 60])
def test_connected_components_handles_long_chains(
    spark, limit_groups, memberships, limit
):
    limit_groups(limit)
    partners = get_partners(memberships)
    labels = {node: node for node in partners}
    for _ in partners:
        labels = {
            node: min(labels[other] for other in neighbours)
            for node, neighbours in partners.items()
        }
    assert (
        dict(
            values(
                connected_components(
                    create_literal_df(spark, memberships, link="bigint", node="bigint")
                )
            )
        )
        == labels
    )


def test_count_partners_deduplicates_across_shared_links(spark, memberships):
    counts_df = count_partners(
        create_literal_df(spark, memberships, link="bigint", node="bigint")
    )
    assert dict(values(counts_df)) == {
        node: len(partners) - 1 for node, partners in get_partners(memberships).items()
    }


@pytest.mark.parametrize(
    ("count", "cell_points"),
    [(900, 40), (900, 10_000), (3, 10_000), (1, 10_000), (0, 10_000)],
)
def test_nearest_neighbours_are_exact_with_duplicates_ties_and_outliers(
    spark, count, cell_points
):
    rng = np.random.default_rng(5)
    points = np.concatenate(
        [
            rng.normal(size=(450, 3)) ** 3,
            rng.integers(0, 4, (150, 3)),
            np.ones((300, 3)),
        ]
    )
    points = rng.permutation(points)[:count]
    rows = [(key, *point) for key, point in enumerate(points.tolist())]
    df = create_literal_df(spark, rows, id="bigint", x="double", y="double", z="double")
    expected = []
    for key, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbours = sorted(
            (dist, other) for other, dist in enumerate(distances) if other != key
        )
        expected += [
            (key, rank, other, float(dist))
            for rank, (dist, other) in enumerate(neighbours[:5], start=1)
        ]
    assert_same_rows(
        values(nearest_neighbours(df, "id", "xyz", 5, cell_points)), expected
    )


def test_k_means_has_no_empty_clusters_when_first_feature_is_constant(spark):
    points = spark.range(90).selectExpr(
        "id % 3 AS blob", "0D AS x", "id % 3 * 100D + id / 90 AS y"
    )
    clusters = set(values(k_means(points, ["x", "y"], 3, "cluster"), "blob", "cluster"))
    assert len(clusters) == 3 and {cluster for _, cluster in clusters} == {0, 1, 2}


def test_k_means_raises_if_not_converged(spark):
    points = spark.range(300).selectExpr("pow(id / 100, 6) AS x")
    with pytest.raises(ConvergenceError):
        k_means(points, ["x"], 5, "cluster", max_passes=2)


def test_links_containing_all_nodes_are_not_expanded_into_pairs(spark):
    nodes = spark.range(200_000).selectExpr("id * 1000 AS node", "id")
    links_df = nodes.selectExpr(
        "explode(array(-1L, -2L, IF(id % 2 = 0, -3L, -4L), id DIV 2)) AS link", "node"
    )
    assert values(count_partners(links_df).groupBy("partners").count()) == [
        (199_999, 200_000)
    ]


@pytest.mark.parametrize("limit", [1, 7, 100])
def test_blockwise_window_frames_match_single_window(spark, limit_groups, limit):
    limit_groups(limit)
    columns = (
        "IF(id % 3 = 0, -1, id % 50) AS key",
        "nullif(id * id % 11, 0) AS at",
        "id % 13 DIV 5 AS period",
    )
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS serial", "id % 7 AS value", *columns
    )

    def build_lookback_exprs(window):
        return {
            "recent": f"sum(value) OVER ({window} ROWS 2 PRECEDING)",
            "before": f"lag(value) OVER ({window})",
        }

    timelines = Timelines(
        "key", "at", "serial", "period", "number", 2, build_lookback_exprs
    )
    blockwise_df = timelines.frame(df, long_keys=spark.range(-1, 5).toDF("key"))
    single_window_df = timelines.frame(df, long_keys=None)
    assert_same_rows(
        values(blockwise_df, *single_window_df.columns), values(single_window_df)
    )
