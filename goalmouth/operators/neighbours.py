"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

A k-d tree splits the space at medians into cells of similar size. Searching a point's own cell gives an upper
bound on the distance to its neighbours, so only cells within that radius need to be searched. The same two
steps run across tasks with large cells and within each task with small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from goalmouth.functions import aliased_columns
from goalmouth.operators.joins import join_grouped
from goalmouth.session import materialize

_LEAF_POINTS = 128
_SAMPLE_PER_CELL = 32
# Caps the sample used to choose the splits at about a million points.
_MAX_DEPTH = 15


@dataclass(frozen=True)
class _KdTree:
    """A full binary k-d tree. Node i routes points with `point[axis[i]] < at[i]` to 2i and the rest to 2i + 1."""

    depth: int
    axis: np.ndarray
    at: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> _KdTree:
        split_axes = np.zeros(2**depth, dtype=int)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: points}
        for node in range(1, 2**depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                split_axes[node] = node_points.var(axis=0).argmax()
                thresholds[node] = np.median(node_points[:, split_axes[node]])
                if thresholds[node] == node_points[:, split_axes[node]].min():
                    thresholds[node] = node_points[:, split_axes[node]].mean()
            is_left = node_points[:, split_axes[node]] < thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[is_left],
                node_points[~is_left],
            )
        return cls(depth, split_axes, thresholds)

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and cell IDs for all cells that may lie within each point's search radius."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            offsets = points[indices, self.axis[nodes]] - self.at[nodes]
            left = offsets < radii[indices]
            right = offsets >= -radii[indices]
            indices = np.r_[indices[left], indices[right]]
            nodes = np.r_[2 * nodes[left], 2 * nodes[right] + 1]
        return indices, nodes

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        indices, cells = self.cells_within(points, np.zeros(len(points)))
        return cells[np.argsort(indices)]


def _depth_for(points: int, points_per_cell: int) -> int:
    return max(math.ceil(math.log2(max(points, 1) / points_per_cell)), 0)


class _LeafIndex:
    """An in-memory index of one task's points, with leaves small enough for brute-force search."""

    def __init__(self, points: np.ndarray, k: int):
        self._points, self._k = points, k
        self._cuts = _KdTree.fit(
            points, _depth_for(len(points), max(_LEAF_POINTS, 4 * k))
        )
        self._members = (
            pd.Series(range(len(points))).groupby(self._cuts.cell_of(points)).indices
        )

    def _compare(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each leaf, yield query indices, point indices, pairwise distances and each query's k-th smallest."""
        indices, cells = self._cuts.cells_within(queries, radii)
        for leaf, positions in pd.Series(indices).groupby(cells).indices.items():
            if leaf in self._members:
                query_indices = indices[positions]
                point_indices = self._members[leaf]
                distances = np.linalg.norm(
                    queries[query_indices, None] - self._points[point_indices], axis=2
                )
                kth_distances = np.full(len(query_indices), np.inf)
                if len(point_indices) >= self._k:
                    kth_distances = np.partition(distances, self._k - 1, axis=1)[
                        :, self._k - 1
                    ]
                yield query_indices, point_indices, distances, kth_distances

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's search radius: a strict upper bound on the distance to its k-th neighbour."""
        radii = np.full(len(queries), np.inf)
        for query_indices, _, _, kth_distances in self._compare(
            queries, np.zeros(len(queries))
        ):
            radii[query_indices] = kth_distances * (1 + 1e-9) + 1e-12
        return radii

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> pd.DataFrame:
        """Return up to k nearest points within each query's search radius, breaking ties by lowest point index."""
        candidates = [(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))]
        for query_indices, point_indices, distances, kth_distances in self._compare(
            queries, radii
        ):
            rows, columns = np.nonzero(
                distances <= np.minimum(kth_distances, radii[query_indices])[:, None]
            )
            candidates.append(
                (query_indices[rows], point_indices[columns], distances[rows, columns])
            )
        pairs_pdf = pd.DataFrame(
            dict(
                zip(
                    ("query", "point", "distance"),
                    map(np.concatenate, zip(*candidates)),
                )
            )
        )
        return (
            pairs_pdf.sort_values(["distance", "point"]).groupby("query").head(self._k)
        )


def nearest_neighbours(
    points: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    k: int,
    points_per_cell: int = 10_000,
) -> DataFrame:
    """Return each point's `k` nearest neighbours as `key`, `rank`, `neighbour` and Euclidean `distance`.

    `key` must be a unique bigint; ties are broken by lowest key. `points` is read twice.
    Queries are deduplicated by coordinates, so any number of points may share a location.
    """
    axes = list(coordinate_cols)
    axes_sql = ", ".join(coordinate_cols)
    axes_schema = ", ".join(f"{axis} double" for axis in axes)
    numbered_df = points.selectExpr(
        key,
        *axes,
        f"row_number() OVER (PARTITION BY {axes_sql} ORDER BY {key}) AS copy",
    )
    # Use k + 1 throughout because each point also matches itself.
    candidates_df = materialize(numbered_df.where(f"copy <= {k + 1}"))
    row_count = candidates_df.count()
    depth = min(_depth_for(row_count, points_per_cell), _MAX_DEPTH)
    sample_df = candidates_df.select(*axes).sample(
        min(_SAMPLE_PER_CELL * 2**depth / max(row_count, 1), 1.0), seed=0
    )
    tree = _KdTree.fit(sample_df.toArrow().to_pandas().to_numpy(), depth)

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.assign(cell=tree.cell_of(batch[axes].to_numpy())) for batch in batches
        )

    def route_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries_pdf = cell_pdf.loc[cell_pdf["copy"] == 1, axes]
        radii = _LeafIndex(cell_pdf[axes].to_numpy(), k + 1).reach(
            queries_pdf.to_numpy()
        )
        indices, cells = tree.cells_within(queries_pdf.to_numpy(), radii)
        return queries_pdf.iloc[indices].assign(reach=radii[indices], visited=cells)

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        cell_pdf = cell_pdf.sort_values(key)
        leaf_index = _LeafIndex(cell_pdf[axes].to_numpy(), k + 1)
        pairs_pdf = leaf_index.nearest(
            queries_pdf[axes].to_numpy(), queries_pdf["reach"].to_numpy()
        )
        hits = {
            "neighbour": cell_pdf[key].to_numpy()[pairs_pdf["point"]],
            "distance": pairs_pdf["distance"].to_numpy(),
        }
        return queries_pdf[axes].iloc[pairs_pdf["query"]].assign(**hits)

    indexed_df = candidates_df.mapInPandas(
        assign_cells, f"{key} bigint, {axes_schema}, copy int, cell bigint"
    )
    queries_df = indexed_df.groupBy("cell").applyInPandas(
        route_queries, f"{axes_schema}, reach double, visited bigint"
    )
    nearest_df = (
        queries_df.groupBy("visited")
        .cogroup(indexed_df.toDF(*indexed_df.columns).groupBy("cell"))
        .applyInPandas(search_cell, f"{axes_schema}, neighbour bigint, distance double")
        .groupBy(*axes)
        .agg(
            *aliased_columns(
                nearest=f"slice(sort_array(collect_list(struct(distance, neighbour))), 1, {k + 1})"
            )
        )
    )
    explode_sql = f"posexplode(slice(filter(nearest, found -> found.neighbour <> {key}), 1, {k:d})) AS (index, found)"
    exploded_df = join_grouped(points, nearest_df, axes).selectExpr(key, explode_sql)
    return exploded_df.selectExpr(
        key, "index + 1 AS rank", "found.neighbour", "found.distance"
    )
