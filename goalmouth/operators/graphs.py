"""Graph algorithms over distinct (`link`, `node`) membership rows, where nodes that share a link are neighbours.

A link with n nodes implies O(n^2) pairs, so these operators never enumerate the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import group_limit
from goalmouth.operators.joins import join_grouped
from goalmouth.operators.numbering import with_position
from goalmouth.session import materialize

EDGE_SCHEMA = "high bigint, low bigint"

# Links with more nodes than this are considered wide and are never expanded per node.
_WIDE_LINK_THRESHOLD = 64


def to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Reduce edges to a star forest, with one edge from each non-root node to the lowest node in its component."""
    nodes, endpoints = np.unique(edges[["high", "low"]].to_numpy(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"high": nodes, "low": nodes[root]})[nodes != nodes[root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014), preserving connected components."""
    min_neighbour_df = edges.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
    large_star_df = join_grouped(
        edges, min_neighbour_df.withColumnRenamed("high", "low"), ["low"], "left"
    )
    large_star_df = large_star_df.selectExpr("high", "coalesce(lowest, low) AS low")
    small_star_df = join_grouped(
        large_star_df,
        large_star_df.groupBy("high").agg(*aliased_columns(lowest="min(low)")),
        ["high"],
    )
    return small_star_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*aliased_columns(unsettled="sum(down) > 0 AND count(*) > 1"))
        .where("unsettled")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce edges (`high` > `low`) to one per non-root node, pointing to the lowest node in its component.

    Each iteration finds components within task-sized batches of edges, then contracts the paths between
    batches, so the number of iterations is logarithmic in the length of the longest path.
    """
    max_batch_size = group_limit(edges.sparkSession)
    edges = materialize(edges.distinct())
    while True:
        num_batches = max(math.ceil(edges.count() / max_batch_size), 1)
        edges = edges.groupBy(
            *aliased_columns(batch=f"pmod(xxhash64(high, low), {num_batches})")
        ).applyInPandas(to_stars, EDGE_SCHEMA)
        edges = materialize(edges)
        if num_batches == 1 or _is_star_forest(edges):
            return edges
        edges = materialize(_contract_edges(edges))


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Label each `node` with the lowest node in its connected component, as `component`."""
    link_roots_df = memberships_df.groupBy("link").agg(
        *aliased_columns(low="min(node)")
    )
    star_edges_df = join_grouped(memberships_df, link_roots_df, ["link"]).where(
        "node > low"
    )
    edges = find_component_roots(star_edges_df.selectExpr("node AS high", "low"))
    nodes_df = memberships_df.select("node").distinct()
    labelled_df = nodes_df.join(edges.withColumnRenamed("high", "node"), "node", "left")
    return labelled_df.selectExpr("node", "coalesce(low, node) AS component")


def count_partners(memberships_df: DataFrame) -> DataFrame:
    """Count the distinct neighbours of each `node` (other nodes that share a link with it), as `partners`.

    Nodes get dense indices, so a link's members can be stored as 64-bit masks. Nodes with the same set of wide
    links form an equivalence class (`circle`), and the union of those links is computed once per class. Only narrow
    links are expanded per node, to add members outside that union. The cost is linear as long as there are few classes.
    """
    node_index_df = with_position(
        memberships_df.select("node").distinct(), ["node"], "place"
    )
    link_sizes_df = (
        memberships_df.groupBy("link")
        .agg(*aliased_columns(size="count(*)"))
        .where("size > 1")
    )
    shared_links_df = materialize(
        join_grouped(memberships_df, link_sizes_df, ["link"]).join(
            node_index_df, "node"
        )
    )
    masks_df = shared_links_df.groupBy(
        "link", *aliased_columns(word="shiftright(place, 6)")
    ).agg(*aliased_columns(bits="bit_or(shiftleft(1L, CAST(place & 63 AS INT)))"))

    def union_masks(members_df: DataFrame, *keys: str) -> DataFrame:
        return (
            join_grouped(members_df, masks_df, ["link"])
            .groupBy(*keys, "word")
            .agg(*aliased_columns(bits="bit_or(bits)"))
        )

    wide_df = shared_links_df.where(f"size > {_WIDE_LINK_THRESHOLD}")
    narrow_df = shared_links_df.where(f"size <= {_WIDE_LINK_THRESHOLD}")
    signatures_df = wide_df.groupBy("node").agg(
        *aliased_columns(links="sort_array(collect_list(link))")
    )
    classes_df = join_grouped(
        signatures_df,
        signatures_df.groupBy("links").agg(*aliased_columns(circle="min(node)")),
        ["links"],
    )
    classes_df = materialize(classes_df.select("node", "circle"))
    class_masks_df = union_masks(
        wide_df.join(classes_df.where("node = circle"), "node"), "circle"
    ).withColumnRenamed("bits", "counted")
    wide_counts_df = join_grouped(
        classes_df,
        class_masks_df.groupBy("circle").agg(
            *aliased_columns(reached="sum(bit_count(counted))")
        ),
        ["circle"],
    )

    # A node without wide links forms a singleton class with an empty union.
    narrow_masks_df = union_masks(narrow_df, "node").join(classes_df, "node", "left")
    narrow_masks_df = narrow_masks_df.selectExpr(
        "node", "word", "bits", "coalesce(circle, node) AS circle"
    )
    joined_masks_df = join_grouped(
        narrow_masks_df, class_masks_df, ["circle", "word"], "left"
    )
    partial_counts_df = (
        wide_counts_df.select("node", "reached")
        .union(
            joined_masks_df.selectExpr(
                "node", "bit_count(bits & ~coalesce(counted, 0))"
            )
        )
        .union(node_index_df.selectExpr("node", "0"))
    )
    return partial_counts_df.groupBy("node").agg(
        *aliased_columns(partners="greatest(sum(reached) - 1, 0)")
    )
