"""Player centrality in a team's chance creation, measured by PageRank on the assist network."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analysis.totals import season_totals
from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import map_whole_groups, split_by_group_size
from goalmouth.operators.joins import join_grouped
from goalmouth.session import materialize
from goalmouth.sources.source import Source, open_tables

_NETWORK_KEYS = ["team_id", "season_name"]
_SCORE_SCHEMA = "team_id bigint, season_name string, player_name string, score double"


def _pagerank_local(
    links: pd.DataFrame, iterations: int, damping: float
) -> pd.DataFrame:
    endpoints = links.melt(
        _NETWORK_KEYS, ["shooter", "passer"], value_name="player_name"
    )[[*_NETWORK_KEYS, "player_name"]]
    node_ids = endpoints.groupby(list(endpoints), sort=False).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_ids, return_index=True)[1]]
    shooter_ids, passer_ids = np.split(node_ids, 2)
    network_ids = nodes.groupby(_NETWORK_KEYS, sort=False).ngroup().to_numpy()
    network_size = np.bincount(network_ids)[network_ids]
    out_weight = np.bincount(shooter_ids, links["weight"], len(nodes))
    transition_probs = links["weight"].to_numpy() / out_weight[shooter_ids]

    score = 1 / network_size
    for _ in range(iterations):
        dangling_mass = np.bincount(network_ids, score * (out_weight == 0))[network_ids]
        contributions = (
            np.bincount(passer_ids, score[shooter_ids] * transition_probs, len(nodes))
            + dangling_mass / network_size
        )
        score = (1 - damping) / network_size + damping * contributions
    return nodes.assign(score=score)


def _pagerank_distributed(
    links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the same scores as `_pagerank_local` using joins, for networks too large for a single task."""
    endpoints = links.selectExpr(
        *_NETWORK_KEYS, "stack(2, shooter, weight, passer, 0L) AS (player_name, weight)"
    )
    players = endpoints.groupBy(*_NETWORK_KEYS, "player_name").agg(
        *aliased_columns(handed_out="sum(weight)")
    )
    # Key players by `node` ID and networks by their lowest node ID, so the iterations shuffle only numeric columns.
    players = materialize(players.withColumn("node", F.monotonically_increasing_id()))
    networks = players.groupBy(*_NETWORK_KEYS).agg(
        *aliased_columns(network="min(node)", size="count(*)")
    )
    nodes = materialize(
        join_grouped(players, networks, _NETWORK_KEYS).select(
            "node", "network", "size", "handed_out"
        )
    )
    transitions = materialize(
        links.join(
            players.withColumnRenamed("player_name", "shooter"),
            [*_NETWORK_KEYS, "shooter"],
        )
        .join(
            players.selectExpr(
                *_NETWORK_KEYS, "player_name AS passer", "node AS receiver"
            ),
            [*_NETWORK_KEYS, "passer"],
        )
        .selectExpr("node", "receiver", "weight / handed_out AS share")
    )

    scores = nodes.selectExpr("*", "1 / size AS score")
    score_expr = f"(1 - {damping}D) / size + {damping}D * (coalesce(received, 0) + unclaimed / size) AS score"
    for _ in range(iterations):
        contributions = (
            transitions.join(scores, "node")
            .groupBy("receiver")
            .agg(F.expr("sum(score * share)"))
        )
        dangling_mass = scores.groupBy("network").agg(
            *aliased_columns(unclaimed="sum(IF(handed_out = 0, score, 0))")
        )
        joined = join_grouped(nodes, dangling_mass, ["network"]).join(
            contributions.toDF("node", "received"), "node", "left"
        )
        scores = materialize(joined.selectExpr(*nodes.columns, score_expr))
    return scores.join(players, "node").select(*_NETWORK_KEYS, "player_name", "score")


def assist_network_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute player PageRank per team and season, treating each assisted shot as an edge from shooter to passer.

    Passers are identified only by name, so players with the same name are merged. Scores sum to 1 per team and season.
    """
    tables = open_tables(spark, source)
    links = materialize(
        season_totals(tables, "team_id", "player_id", "player_assisted")
        .where("player_assisted <> ''")
        .join(tables["players"], "player_id")
        .where("player_assisted <> full_name")
        .select(
            *_NETWORK_KEYS,
            *aliased_columns(
                shooter="full_name", passer="player_assisted", weight="shots"
            ),
        )
    )
    small_groups, large_groups = split_by_group_size(
        links, _NETWORK_KEYS, census=links.select(*_NETWORK_KEYS)
    )
    compute_pagerank = partial(_pagerank_local, iterations=iterations, damping=damping)
    scores = map_whole_groups(
        small_groups, _NETWORK_KEYS, compute_pagerank, _SCORE_SCHEMA
    )
    return (
        scores
        if large_groups is None
        else scores.unionByName(
            _pagerank_distributed(large_groups, iterations, damping)
        )
    )
