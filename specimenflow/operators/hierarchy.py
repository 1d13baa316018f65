"""Traverse parent-child hierarchies of any depth, tolerating cycles and dangling references.

``nodes`` has one row per ``node`` with its ``parent``, which is null for a root. Traversal uses
pointer jumping (Wyllie's algorithm): each iteration multiplies the distance covered, so the number
of iterations is logarithmic in the depth and the transitive closure is never built. Only *internal*
nodes, which have both a parent and children, take part in the iterations. In a shallow hierarchy
they are a small fraction of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.ordering import max_before
from specimenflow.operators.tables import union_all
from specimenflow.storage.scratch import materialize

_JUMPS_PER_PASS = 3


def trace_roots(
    nodes: DataFrame, label: Column | None = None, separator: str = "/"
) -> DataFrame:
    """Classify each node's parent chain with an ``ending`` of ``root``, ``broken`` or ``cycle``.

    A node that reaches a root also gets ``root_id`` and ``depth`` and, given a non-null ``label``,
    the ``path`` of labels from the root down to itself.
    """
    if label is None:
        label, separator = lit(""), ""
    path_segment = when(isnull("parent"), label).otherwise(
        concat(lit(separator), label)
    )
    labelled = nodes.withColumn("_step", path_segment)
    non_roots = labelled.filter("parent IS NOT NULL")
    internal_nodes = semi_join(non_roots, "node", non_roots.select("parent"))
    ancestors = _resolve_ancestors(
        internal_nodes.selectExpr(
            "node", "parent AS ancestor", "1L AS steps", "_step AS path"
        )
    )
    roots = labelled.filter("parent IS NULL").selectExpr(
        "node AS _end", "_step AS _root_label"
    )

    has_root = isnotnull("_root_label")
    is_root = isnull("parent")
    relative_path = when(~is_root, concat_ws("", "_path", "_step"))
    return (
        # Roots join on their own ID to avoid skew on a null join key.
        labelled.withColumn("_start", coalesce("parent", "node"))
        .join(
            ancestors.toDF("_start", "_last", "_steps", "_path", "_endless"),
            "_start",
            "left",
        )
        .withColumn("_end", coalesce("_last", "_start"))
        .join(roots, "_end", "left")
        .withColumn(
            "_depth", when(is_root, 0).otherwise(coalesce("_steps", lit(0)) + 1)
        )
        .select(
            *nodes.columns,
            when(has_root, "root").when(col("_endless"), "cycle").otherwise("broken"),
            when(has_root, col("_end")),
            when(has_root, col("_depth").cast("int")),
            when(has_root, concat_ws("", "_root_label", relative_path)),
        )
        .toDF(*nodes.columns, "ending", "root_id", "depth", "path")
    )


def descendant_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the count, ``generations`` and measure sums of each non-leaf node's descendants.

    Measures must not be null, and their types must be wide enough for the sums. In a cycle every
    descendant counts once, and no node is its own descendant.
    """
    nodes = nodes.select(
        "node", "parent", lit(1).cast("bigint").alias("descendants"), *measures
    )
    dtypes = dict(nodes.drop("node", "parent").dtypes)
    sum_exprs = [F.sum(name).cast(dtype).alias(name) for name, dtype in dtypes.items()]

    child_totals = nodes.groupBy(col("parent").alias("node")).agg(*sum_exprs)
    parents = materialize(nodes.select("node", "parent").join(child_totals, "node"))
    subtrees = _aggregate_subtrees(
        parents.filter("parent IS NOT NULL"), list(dtypes), sum_exprs
    )
    indirect_totals = subtrees.filter("NOT on_cycle").selectExpr(
        "parent AS node", "height + 2 AS generations", *dtypes
    )
    direct_totals = parents.selectExpr(
        "node", "true AS present", "1L AS generations", *dtypes
    )
    totals = (
        union_all([direct_totals, indirect_totals])
        .groupBy("node")
        .agg(
            F.max("present").alias("present"),
            F.max("generations").alias("generations"),
            *sum_exprs,
        )
        .filter("present")
        .drop("present")
    )

    cycle_nodes = subtrees.filter("on_cycle").select("node", "parent")
    if cycle_nodes.isEmpty():
        return totals
    cycle_members = materialize(
        _assign_cycle_positions(cycle_nodes).join(totals, "node")
    )
    cycle_node_totals = _aggregate_cycle_totals(cycle_members, nodes, dtypes, sum_exprs)
    return totals.join(cycle_nodes, "node", "left_anti").unionByName(cycle_node_totals)


def _resolve_ancestors(edges: DataFrame) -> DataFrame:
    """Advance each edge's ``ancestor`` to the first non-internal node, if there is one."""
    ancestors, max_hops = materialize(edges), 1
    while True:
        next_hops = ancestors.toDF("ancestor", "_ancestor", "_steps", "_path")
        for _ in range(_JUMPS_PER_PASS):
            ancestors = ancestors.join(next_hops, "ancestor", "left").selectExpr(
                "node",
                "coalesce(_ancestor, ancestor) AS ancestor",
                "steps + coalesce(_steps, 0) AS steps",
                "concat_ws('', _path, path) AS path",
            )
        ancestors = materialize(ancestors)
        max_hops = max_hops * (_JUMPS_PER_PASS + 1)
        # A terminating chain contains one of every shorter length. If none has ``max_hops - 1``
        # steps, the chains that reached ``max_hops`` must lead into a cycle.
        if ancestors.filter(col("steps") == max_hops - 1).isEmpty():
            return ancestors.withColumn("endless", col("steps") == max_hops)


def _aggregate_subtrees(
    internal_nodes: DataFrame, measures: list[str], sum_exprs: list[Column]
) -> DataFrame:
    """Sum the measures over each node's subtree of internal nodes, and compute its ``height``.

    After each iteration, a node holds the sums of the nodes fewer than ``max_hops`` steps below it
    and propagates them to its ancestor at that distance. Sums are not valid for ``on_cycle`` nodes.
    """
    subtrees = internal_nodes.selectExpr(
        "node", "parent", "parent AS ancestor", "0L AS height", *measures
    )
    max_hops = 1
    while True:
        next_hops = subtrees.selectExpr("node AS ancestor", "ancestor AS _next")
        current_totals = subtrees.join(next_hops, "ancestor", "left")
        propagated_totals = subtrees.selectExpr(
            "ancestor AS node", f"height + {max_hops} AS height", *measures
        )
        max_hops *= 2
        subtrees = materialize(
            union_all([current_totals, propagated_totals])
            .groupBy("node")
            .agg(
                F.max("parent").alias("parent"),
                F.max("_next").alias("ancestor"),
                F.max("height").alias("height"),
                *sum_exprs,
            )
            .filter("parent IS NOT NULL")
        )
        # As in ``_resolve_ancestors``: if no height is one below the limit, only cycles reach it.
        if subtrees.filter(col("height") == max_hops - 2).isEmpty():
            return subtrees.withColumn("on_cycle", col("height") == max_hops - 1)


def _assign_cycle_positions(cycle_nodes: DataFrame) -> DataFrame:
    """Label each node with its ``cycle`` (minimum node ID) and ``place`` (hops to that node)."""
    positions = cycle_nodes.selectExpr(
        "node", "parent AS ancestor", "node AS cycle", "0L AS place"
    )
    max_hops = 1
    while True:
        next_hops = positions.selectExpr(
            "node AS ancestor",
            "ancestor AS _next",
            "cycle AS _cycle",
            "place AS _place",
        )
        positions = materialize(
            positions.join(next_hops, "ancestor").selectExpr(
                "node",
                "_next AS ancestor",
                "least(cycle, _cycle) AS cycle",
                f"IF(_cycle < cycle, _place + {max_hops}, place) AS place",
                "_cycle < cycle AS improved",
            )
        )
        if positions.filter("improved").isEmpty():
            return positions.select("node", "cycle", "place")
        max_hops *= 2


def _aggregate_cycle_totals(
    cycle_members: DataFrame,
    nodes: DataFrame,
    dtypes: dict[str, str],
    sum_exprs: list[Column],
) -> DataFrame:
    """Compute totals for cycle nodes, whose descendants are all other nodes on or below the cycle.

    ``cycle_members`` holds the totals of each node's children and the trees below them. The
    farthest descendant is the deepest leaf under some member; the path from a member with a lower
    ``place`` wraps around through position 0.
    """
    only_child_is_on_cycle = col("descendants") == 1
    depth = when(only_child_is_on_cycle, 0).otherwise(col("generations")) + col("place")
    cycle_members = cycle_members.withColumn("_depth", depth)
    cycle_totals = cycle_members.groupBy("cycle").agg(
        count("*").alias("_length"), F.max("_depth").alias("_deepest"), *sum_exprs
    )
    positions = cycle_members.select("node", "cycle", "place", "_depth")
    with_running_max = max_before(
        positions, "_deepest_before", col("_depth"), ["cycle"], ["place"]
    )
    return (
        join_group_summary(with_running_max, cycle_totals, ["cycle"], "inner")
        .join(nodes.select("node", struct(*dtypes).alias("_own")), "node")
        .selectExpr(
            "node",
            "greatest(_deepest, _deepest_before + _length) - place AS generations",
            *(
                f"CAST({name} - _own.{name} AS {dtype}) AS {name}"
                for name, dtype in dtypes.items()
            ),
        )
        .filter("descendants > 0")
    )
