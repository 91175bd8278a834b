"""K-means with deterministic initialisation, so the same input always produces the same cluster ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from goalmouth.functions import aliased_columns


class ConvergenceError(RuntimeError):
    """Raised when k-means does not converge within the maximum number of iterations."""


def _assign_clusters(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[list[float]],
    name: str,
) -> DataFrame:
    """Add the index of each point's nearest centroid as column `name`, and the squared distance to it as `_gap`."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - {value}D, 2)"
            for feature, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    nearest_expr = f"CAST(array_position(_gaps, array_min(_gaps)) - 1 AS INT) AS {name}"
    distances_df = points_df.selectExpr("*", f"array({distances_sql}) AS _gaps")
    return distances_df.selectExpr("*", nearest_expr, "array_min(_gaps) AS _gap").drop(
        "_gaps"
    )


def k_means(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    name: str,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> DataFrame:
    """Add a cluster id from 0 to `k - 1`. `points_df` is read once per iteration, so it should be materialized.

    Lloyd's algorithm is initialised with `k` quantile buckets of the first feature and can only improve on them.
    It converges when the fraction of points closer to another centroid than to their own is at most
    `tolerance`. Raises `ConvergenceError` if this takes more than `max_passes` iterations.
    """
    quantiles = points_df.approxQuantile(
        feature_cols[0], [i / k for i in range(1, k + 1)], 1e-4
    )
    bucket_expr = " + ".join(
        [
            "0",
            *(
                f"IF({feature_cols[0]} > {quantile}D, 1, 0)"
                for quantile in quantiles[:-1]
            ),
        ]
    )
    clustered_df = points_df.selectExpr("*", f"{bucket_expr} AS {name}")
    centroid_expr = f"array({', '.join(f'avg({feature})' for feature in feature_cols)})"
    centroids = [
        cluster.centre
        for cluster in sorted(
            clustered_df.groupBy(name)
            .agg(*aliased_columns(centre=centroid_expr))
            .collect()
        )
    ]
    if not centroids:
        return clustered_df

    stats_cols = aliased_columns(
        centre=centroid_expr,
        size="count(*)",
        moved=f"count_if({name} <> _nearest)",
        spread="sum(_gap)",
    )
    for iteration in range(max_passes):
        if len(centroids) < k:
            farthest_point_expr = f"max(array(_gap, {', '.join(feature_cols)}))"
            centroids.append(
                _assign_clusters(points_df, feature_cols, centroids, name)
                .selectExpr(farthest_point_expr)
                .first()[0][1:]
            )
        reassigned_df = _assign_clusters(
            clustered_df, feature_cols, centroids, "_nearest"
        )
        _, means, sizes, reassigned_counts, inertias = zip(
            *sorted(reassigned_df.groupBy("_nearest").agg(*stats_cols).collect())
        )
        all_clusters_retained = len(sizes) == k and all(
            num_reassigned < size
            for num_reassigned, size in zip(reassigned_counts, sizes)
        )
        if (
            iteration
            and all_clusters_retained
            and sum(reassigned_counts) <= tolerance * sum(sizes)
        ):
            return clustered_df
        clustered_df, centroids = _assign_clusters(
            points_df, feature_cols, centroids, name
        ).drop("_gap"), list(means)
        if sum(inertias) < 1e-18:
            return clustered_df
    raise ConvergenceError(
        f"{sum(reassigned_counts)} of {sum(sizes)} points still changed their cluster in pass {max_passes}"
    )
