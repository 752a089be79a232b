"""Build league lineages and manager communities using connected components."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.ordering import with_positions
from rosterlake.session import (
    intermediate_tables,
    materialize,
    make_iteration_materializer,
)

# Maximum Arrow batches a task processes at once: 500,000 edges at the default batch size.
_MAX_BATCHES_PER_CHUNK = 50
# Coalesce to fewer tasks as the graph shrinks. More edges per task means fewer iterations.
_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph with edges `(a, b)`.

    The materialized result has the columns `node` and `component`, where `component` is an
    arbitrary representative node. Nodes that have only self-loops are omitted.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020), accelerated by local contraction
    within tasks. In each iteration, tasks find the components of bounded chunks of edges, and every
    node is merged into the node with the lowest hash across its local components. The graph shrinks
    by at least a constant factor in expectation, so even a long chain takes a logarithmic number of
    iterations, and no step needs to hold a whole component or all of a node's neighbors.
    """
    checkpoint_edges = make_iteration_materializer(edges.sparkSession)
    edges = checkpoint_edges(_deduplicate_edges(edges))
    contractions = []
    with intermediate_tables(edges.sparkSession) as materialize_intermediate:
        while (edge_count := edges.count()) or not contractions:
            coalesced = edges.coalesce(edge_count // _EDGES_PER_TASK + 1)
            contractions.append(
                materialize_intermediate(
                    _label_local_components(coalesced, salt=len(contractions))
                )
            )
            for endpoint in "ab":
                endpoint_labels = contractions[-1].withColumnRenamed("node", endpoint)
                edges = (
                    edges.join(endpoint_labels, endpoint)
                    .drop(endpoint)
                    .withColumnRenamed("component", endpoint)
                )
            edges = checkpoint_edges(_deduplicate_edges(edges))

        labels = contractions.pop()
        for contraction in reversed(contractions):
            labels = contraction.join(
                labels.toDF("component", "later"), "component", "left"
            ).select("node", coalesce("later", "component").alias("component"))
        return materialize(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.where(col("a") != col("b")).select(endpoints).distinct()


def _label_local_components(edges: DataFrame, salt: int) -> DataFrame:
    # Nested functions are serialized by value, so executors don't need this package installed.
    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = [
            chunk[[endpoint, f"lot_{endpoint}"]].set_axis(["node", "lot"], axis=1)
            for endpoint in "ab"
        ]
        nodes = pd.concat(endpoints).drop_duplicates("node").sort_values("lot")
        node_ids = pd.Index(nodes["node"])
        edge_index = np.stack(
            [node_ids.get_indexer(chunk[endpoint]) for endpoint in "ab"]
        )
        parents = np.arange(len(nodes))
        while np.ptp(roots := parents[edge_index], axis=0).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        return nodes.assign(
            lot=nodes["lot"].to_numpy()[parents], component=node_ids[parents]
        )

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in itertools.batched(batches, _MAX_BATCHES_PER_CHUNK):
            yield label_chunk(pd.concat(chunk))

    hashed_edges = edges.withColumns(
        {f"lot_{endpoint}": xxhash64(endpoint, lit(str(salt))) for endpoint in "ab"}
    )
    output_schema = (
        hashed_edges.select("a", "lot_a", "b").toDF("node", "lot", "component").schema
    )
    return (
        hashed_edges.mapInPandas(label_partition, output_schema)
        .groupBy("node")
        .agg(min_by("component", "lot").alias("component"))
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each league's `component`, defaulting to `league_id` for isolated leagues."""
    return df.join(
        labels.withColumnRenamed("node", "league_id"), "league_id", "left"
    ).withColumn("component", coalesce("component", "league_id"))


def league_lineage(leagues: DataFrame) -> DataFrame:
    """Group single-season leagues into lineages by following `previous_league_id`.

    `lineage_id` is the ID of the earliest league, and editions are numbered in season order.
    References to missing leagues are ignored.
    """
    edges = leagues.select(
        col("league_id").alias("a"), col("previous_league_id").alias("b")
    )
    known_ids = leagues.select(col("league_id").alias("b"))
    labels = connected_components(edges.join(known_ids, "b", "left_semi"))
    labeled = _with_component(leagues.select("league_id", "season"), labels)
    numbered = with_positions(labeled, ["component"], ["season", "league_id"])
    lineage_ids = numbered.groupBy("component").agg(
        F.min(struct("season", "league_id"))["league_id"].alias("lineage_id")
    )
    return numbered.join(prepare_for_skew_join(lineage_ids), "component").select(
        "league_id",
        "lineage_id",
        col("position").alias("edition"),
        col("group_size").alias("editions"),
    )


def manager_communities(league_users: DataFrame) -> DataFrame:
    """Group managers who are transitively connected through shared leagues.

    The graph's nodes are leagues: each of a manager's leagues gets an edge to the one with the
    lowest ID. This gives at most one edge per membership, regardless of league size or the number
    of leagues per manager.
    """
    memberships = league_users.select("league_id", "user_id").distinct()
    anchor_leagues = materialize(
        memberships.groupBy("user_id").agg(F.min("league_id").alias("league_id"))
    )
    edges = memberships.toDF("a", "user_id").join(
        anchor_leagues.toDF("user_id", "b"), "user_id"
    )
    labels = connected_components(edges)

    managers = _with_component(anchor_leagues, labels)
    league_counts = labels.groupBy("component").agg(count("*").alias("leagues"))
    communities = (
        managers.groupBy("component")
        .agg(F.min("user_id").alias("community_id"), count("*").alias("users"))
        .join(league_counts, "component", "left")
        .fillna(1, "leagues")
    )
    return managers.join(prepare_for_skew_join(communities), "component").select(
        "user_id", "community_id", "users", "leagues"
    )
