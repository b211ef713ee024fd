"""Iterative graph algorithms over edge tables.

Iterations are materialized to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from fraudmart.operators.frames import union_all
from fraudmart.operators.skew import prepare_for_skew_join
from fraudmart.runtime import materialize

_HOPS_PER_STEP = 8


def _materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("rows"))
    )
    return materialized_df, observation.get.get("rows", 0)


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(struct("node", "other"), reverse_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("other").alias("least"))
    return edges_df.join(prepare_for_skew_join(min_neighbour_df, "node"), "node")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``node`` and ``other``. This alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a
    chain of length n takes about log(n) iterations and the number of edges never grows.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    while True:
        # Large-star: connect each node's larger neighbours to the minimum of it and its neighbours.
        large_star_df = (
            _with_min_neighbour(_symmetrize_edges(edges_df))
            .filter(neighbour > node)
            .groupBy(neighbour.alias("node"), least(node, min_neighbour).alias("other"))
            .agg(bool_or(min_neighbour < node).alias("moved"))
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star_df = (
            _with_min_neighbour(materialize(large_star_df))
            .groupBy(
                when(neighbour == min_neighbour, node)
                .otherwise(neighbour)
                .alias("node"),
                min_neighbour.alias("other"),
            )
            .agg(bool_or(col("moved") | (neighbour != min_neighbour)).alias("moved"))
        )
        edges_df, changed_count = _materialize_and_count(small_star_df, col("moved"))
        if not changed_count:
            return edges_df.select("node", neighbour.alias("root"))


def find_nearest_sources(memberships_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes that share a group are adjacent.

    Each materialized step covers several hops. The hops share one shuffle of the adjacency lists,
    and each adds one shuffle of the nodes visited in that step. Nodes finalized in earlier steps
    are not processed again.

    Args:
        memberships_df: ``node`` and ``group`` pairs; groups must be of bounded size.
        sources_df: the distinct source nodes, in ``node``.

    Returns:
        Every reachable ``node`` with its ``hops`` and the smallest ``source`` at that distance.
    """
    groups_df = memberships_df.groupBy("group").agg(
        collect_set("node").alias("members")
    )
    adjacency_df = materialize(
        groups_df.select(explode("members").alias("member"), "members")
    )
    node, hops = col("node"), col("hops")
    step_df = materialize(
        sources_df.select("node", lit(0).alias("hops"), node.alias("source"))
    )
    visited_dfs = [step_df]
    for start_level in count(0, _HOPS_PER_STEP):
        # The graph is undirected, so a revisited node can only be in one of the last two levels.
        step_df = step_df.filter(hops >= start_level - 1)
        for level in range(start_level, start_level + _HOPS_PER_STEP):
            reached_node = explode(coalesce("members", array(node))).alias("met")
            distance = when(col("met") == node, hops).otherwise(hops + 1).alias("hops")
            step_df = (
                step_df.join(
                    adjacency_df, (node == col("member")) & (hops == level), "left"
                )
                .select("node", "hops", "source", reached_node)
                .groupBy(col("met").alias("node"))
                .agg(F.min(struct(distance, "source")).alias("nearest"))
                .select("node", "nearest.*")
            )
        step_df, frontier_size = _materialize_and_count(
            step_df, hops == start_level + _HOPS_PER_STEP
        )
        visited_dfs.append(step_df.filter(hops > start_level))
        if not frontier_size:
            return union_all(visited_dfs)
