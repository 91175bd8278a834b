"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi et al., 2012).

When split into m segments, two fingerprints within distance d have a segment that differs in at most d // m bits.
Each segment is indexed as a hash table, which a fingerprint probes with the small Hamming ball around its own
value. Candidates are then verified on all 64 bits. There are no false negatives.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.llm.batches import sizes_to_offsets
from goalmouth.operators.graphs import EDGE_SCHEMA, to_stars
from goalmouth.operators.groups import group_limit, map_whole_groups
from goalmouth.operators.sizes import prepare_lookup

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
# Tiles with more candidate pairs per row than this use graph traversal instead of all-pairs comparison.
_MIN_SEARCH_SIZE = 32


class Segment(NamedTuple):
    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """List the masks that flip at most `radius` bits of the segment."""
        flipped = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(range(self.width), count)
        )
        return [sum(1 << bit for bit in bits) for bits in flipped]


def split_segments(count: int, max_distance: int) -> list[Segment]:
    """Split 64 bits evenly, choosing radii so that exceeding all of them takes `max_distance` + 1 bit flips."""
    radius, remainder = divmod(max_distance, count)
    bounds = pairwise(64 - 64 * (count - index) // count for index in range(count + 1))
    segments = [
        Segment(low, high - low, radius - (index > remainder))
        for index, (low, high) in enumerate(bounds)
    ]
    return [segment for segment in segments if segment.radius >= 0]


def best_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the segment count with the lowest probe and collision cost. Larger inputs get fewer, wider segments."""

    def estimate_cost(count: int) -> float:
        return sum(
            math.comb(width, flips) * (_PROBE_COST + n_fingerprints / 2**width)
            for _, width, radius in split_segments(count, max_distance)
            for flips in range(radius + 1)
        )

    return min(range(2, min(max(max_distance + 1, 2), 64) + 1), key=estimate_cost)


def _bucket_entries(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    """Return one row per fingerprint and probed `bucket`, with `stored` marking the fingerprint's own bucket.

    Only the higher of two values probes the lower, since each edge only needs to be found once.
    """
    tables = [
        F.struct(
            F.lit(index << 32).cast("bigint").alias("table"),
            F.expr(
                f"shiftrightunsigned(fingerprint, {segment.shift}) & {(1 << segment.width) - 1}L AS value"
            ),
            F.expr(
                f"array({', '.join(f'{mask}L' for mask in segment.ball())}) AS ball"
            ),
        )
        for index, segment in enumerate(segments)
    ]
    segment_values = fingerprints.select("fingerprint", F.inline(F.array(tables)))
    exploded = segment_values.selectExpr(
        "fingerprint", "table", "value", "explode(ball) AS flips"
    )
    probes = exploded.where("value ^ flips <= value")
    return probes.selectExpr(
        "table + (value ^ flips) AS bucket", "fingerprint", "flips = 0 AS stored"
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split skewed buckets into a grid of tiles, so each stored fingerprint is paired with each probe exactly once.

    A bucket of up to `tile_rows` rows is a single tile. Beyond that, the replication factor and the tile size (capped
    by the group limit) grow with the square root of the bucket size. `probes` and `stored` are a row's roles in a tile.
    """
    side = f"greatest(least(sqrt(count(*) * {tile_rows:d}), {group_limit(entries.sparkSession) // 4}), {tile_rows:d})"
    grid_sizes = entries.groupBy("bucket").agg(
        *aliased_columns(
            across=f"ceil(count(*) / {side})", down=f"ceil(count_if(stored) / {side})"
        )
    )
    with_grid = entries.join(
        prepare_lookup(grid_sizes.where("across > 1")), "bucket", "left"
    )
    as_probe = "struct(line * across + pmod(xxhash64(fingerprint), across) AS tile, true AS probes, false AS stored)"
    as_stored = "struct(pmod(xxhash64(fingerprint), down) * across + place AS tile, false AS probes, true AS stored)"
    tiles = f"""CASE WHEN across IS NULL THEN array(struct(0L AS tile, true AS probes, stored))
        WHEN down > 0 THEN concat(
            transform(sequence(0, down - 1), line -> {as_probe}),
            IF(stored, transform(sequence(0, across - 1), place -> {as_stored}), array())
        ) END"""
    return with_grid.selectExpr("bucket", "fingerprint", f"inline({tiles})")


def _within_distance(
    left: np.ndarray, right: np.ndarray | int, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _search_components(
    probes: np.ndarray, stored: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return edges spanning the connected components of one large tile, skipping already visited fingerprints."""
    unvisited, edges = [probes, stored], []
    while len(unvisited[0]) and len(unvisited[1]):
        root, unvisited[0] = int(unvisited[0][0]), unvisited[0][1:]
        stack = [(root, 1)]
        while stack:
            value, side = stack.pop()
            if (
                is_match := _within_distance(unvisited[side], value, max_distance)
            ).any():
                neighbors, unvisited[side] = (
                    unvisited[side][is_match].tolist(),
                    unvisited[side][~is_match],
                )
                stack += [(neighbor, 1 - side) for neighbor in neighbors]
                edges += [(neighbor, root) for neighbor in neighbors]
    return np.array(edges, np.int64).reshape(-1, 2)


def _verify_candidates(tiles: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    """Compare probes with stored fingerprints in each complete tile, and reduce the matches to a spanning forest."""
    keys = tiles[["bucket", "tile"]].to_numpy()
    values = tiles["fingerprint"].to_numpy()
    tile_ids = sizes_to_offsets((keys[1:] != keys[:-1]).any(axis=1))
    is_probe = tiles["probes"].to_numpy()
    is_stored = tiles["stored"].to_numpy()
    n_probes, n_stored = (
        np.bincount(tile_ids[mask], minlength=tile_ids[-1] + 1)
        for mask in (is_probe, is_stored)
    )
    probes = values[is_probe]
    stored = values[is_stored]
    probe_offsets = sizes_to_offsets(n_probes)
    stored_offsets = sizes_to_offsets(n_stored)

    is_large = n_probes * n_stored > _MIN_SEARCH_SIZE * (n_probes + n_stored)
    edges = [
        _search_components(
            probes[probe_offsets[i] :][: n_probes[i]],
            stored[stored_offsets[i] :][: n_stored[i]],
            max_distance,
        )
        for i in np.flatnonzero(is_large)
    ]
    n_pairs = np.where(is_large, 0, n_stored)[tile_ids[is_probe]]
    stored_indices = np.repeat(
        stored_offsets[tile_ids[is_probe]] - sizes_to_offsets(n_pairs)[:-1], n_pairs
    ) + np.arange(n_pairs.sum())
    pairs = np.column_stack([np.repeat(probes, n_pairs), stored[stored_indices]])
    is_match = _within_distance(pairs[:, 0], pairs[:, 1], max_distance) & (
        pairs[:, 0] != pairs[:, 1]
    )
    return to_stars(
        pd.DataFrame(np.concatenate([*edges, pairs[is_match]]), columns=["high", "low"])
    )


def hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Connect the distinct values of `fingerprint` that differ in at most `max_distance` bits.

    Returns edges (`high`, `low`) with the same connected components as the graph of all matching pairs. Each task
    reduces its matches to a spanning forest, so a large cluster of near-duplicates never expands to all pairs. Neither
    the number of `segments`, chosen from the input size by default, nor `tile_rows` affects the components.
    """
    n_segments = segments or best_segment_count(fingerprints.count(), max_distance)
    if n_segments < 2 or max_distance < 0:
        raise ValueError(
            "there must be two segments or more, and the distance must not be negative"
        )
    tiles = _assign_tiles(
        _bucket_entries(fingerprints, split_segments(n_segments, max_distance)),
        tile_rows,
    )
    return map_whole_groups(
        tiles,
        ["bucket", "tile"],
        partial(_verify_candidates, max_distance=max_distance),
        EDGE_SCHEMA,
    )
