"""Iterative connected-component and shortest-distance algorithms over edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    xxhash64,
)

from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.tables import union_all
from specimenflow.storage.scratch import materialize

_STEPS_PER_MERGE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected two-column edge table with its ``component``.

    The label is the component's minimum node ID. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each iteration rehashes the nodes and merges them towards their lowest-hash
    neighbours. The graph shrinks by a constant fraction per iteration regardless of its shape, so
    even a long chain takes a logarithmic number of iterations.
    """
    edges = materialize(edges.toDF("a", "b").dropna().distinct())
    contractions = []
    while not edges.isEmpty():
        contraction = materialize(
            _find_contraction_targets(edges, seed=len(contractions))
        )
        contractions.append(contraction)
        edges = materialize(
            edges.join(contraction.toDF("a", "x"), "a")
            .join(contraction.toDF("b", "y"), "b")
            .filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )
    if not contractions:
        return edges.toDF("node", "component")

    representatives = contractions.pop()
    for contraction in reversed(contractions):
        representatives = contraction.join(
            representatives.toDF("into", "_later"), "into", "left"
        ).select("node", coalesce("_later", "into").alias("into"))
    representatives = materialize(representatives)
    component_ids = representatives.groupBy("into").agg(
        F.min("node").alias("component")
    )
    return join_group_summary(representatives, component_ids, ["into"], "inner").drop(
        "into"
    )


def distances_to(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach a seed, with its shortest ``distance`` to one.

    ``seeds`` has a ``node`` column; seeds are at distance 0. ``edges`` has ``node``, ``kind`` and
    ``target``, with at most one row per node and kind. Distances propagate from the seeds until
    they converge. Each iteration also adds shortcut edges twice as long as the last (pointer
    doubling) along two *lanes*: one follows each node's first edge kind and the other its last. A
    node with one usable edge uses it in both lanes, so a long chain takes a logarithmic number of
    iterations however its edge kinds alternate. Nodes with no incoming edges cannot propagate a
    distance, so they are processed only once, at the end.
    """
    edges = edges.filter("node != target").withColumn("steps", lit(1).cast("bigint"))
    seeds = seeds.selectExpr("node", "0L AS distance")
    internal_edges = materialize(semi_join(edges, "node", edges.select("target")))
    # An edge is usable if its target is a seed or has an outgoing edge.
    usable_targets = internal_edges.select("node").union(seeds.select("node"))
    routes = materialize(semi_join(internal_edges, "target", usable_targets))
    routes, shortcuts = routes.drop("kind"), _explode_targets(routes)
    visited = frontier = materialize(semi_join(seeds, "node", routes.select("target")))
    while not frontier.isEmpty():
        shortcuts = materialize(_twice_as_long(shortcuts))
        routes = routes.unionByName(shortcuts.drop("lane"))
        candidates = _get_candidate_distances(routes, frontier).withColumnRenamed(
            "distance", "offer"
        )
        updated_distances = materialize(
            union_all([visited, candidates])
            .groupBy("node")
            .agg(F.min("distance").alias("before"), F.min("offer").alias("offer"))
        ).withColumn("distance", least("before", "offer"))
        visited = updated_distances.select("node", "distance")
        frontier = updated_distances.filter("NOT (distance <=> before)").select(
            "node", "distance"
        )

    known_distances = seeds.unionByName(visited)
    all_distances = known_distances.unionByName(
        _get_candidate_distances(edges, known_distances)
    )
    return all_distances.groupBy("node").agg(F.min("distance").alias("distance"))


def reachable_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``, including its ``start_nodes``.

    See ``distances_to`` for the ``edges`` schema and the shortcuts that bound the iteration count.
    """
    edges = edges.filter("node != target").withColumn("steps", lit(1).cast("bigint"))
    visited = frontier = materialize(start_nodes.select("origin", "node").distinct())
    candidate_nodes = edges.select("target").union(frontier.select("node"))
    routes = materialize(semi_join(edges, "node", candidate_nodes))
    routes, shortcuts = routes.drop("kind"), _explode_targets(routes)
    while not frontier.isEmpty():
        shortcuts = materialize(_twice_as_long(shortcuts))
        routes = routes.unionByName(shortcuts.drop("lane"))
        successors = (
            frontier.join(routes, "node")
            .selectExpr("origin", "target AS node")
            .distinct()
        )
        frontier = materialize(
            successors.join(visited, ["origin", "node"], "left_anti")
        )
        visited = visited.union(frontier)
    return visited


def _explode_targets(routes: DataFrame) -> DataFrame:
    targets = array(min_by("target", "kind"), max_by("target", "kind"))
    node_targets = routes.groupBy("node", "steps").agg(targets.alias("targets"))
    return node_targets.select(
        "node", "steps", posexplode("targets").alias("lane", "target")
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative by following lowest-hash neighbours for a few hops.

    Every node moves on each hop, so a star of any size contracts to one node. A walk eventually
    oscillates between two nodes, and the smaller one is the representative.
    """
    min_hash_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
        .groupBy("node")
        .agg(min_by("near", xxhash64("near", lit(seed))).alias("into"))
    )
    walks = min_hash_neighbours
    for _ in range(_STEPS_PER_MERGE - 1):
        next_hops = join_group_summary(
            walks, min_hash_neighbours.toDF("into", "onward"), ["into"], "inner"
        )
        walks = next_hops.select(
            "node", col("into").alias("before"), col("onward").alias("into")
        )
    return walks.select("node", least("before", "into").alias("into"))


def _twice_as_long(routes: DataFrame) -> DataFrame:
    """Double each route by joining it to the next in its lane. Lengths overflow only in cycles."""
    next_hops = routes.selectExpr("node AS target", "lane", "target AS beyond")
    return (
        routes.join(next_hops, ["target", "lane"])
        .selectExpr(
            "node", "lane", "beyond AS target", "try_add(steps, steps) AS steps"
        )
        .filter("node != target AND steps IS NOT NULL")
    )


def _get_candidate_distances(routes: DataFrame, distances: DataFrame) -> DataFrame:
    target_distances = distances.selectExpr("node AS target", "distance")
    incoming_routes = join_group_summary(routes, target_distances, ["target"], "inner")
    return incoming_routes.selectExpr("node", "distance + steps AS distance")
