"""Validate stored top references against parent chains and aggregate descendants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from specimenflow.operators.hierarchy import descendant_totals, trace_roots
from specimenflow.rules import ACTIVE


def specimen_roots(specimens: DataFrame) -> DataFrame:
    """Return each specimen's resolved root and depth, with a ``verdict`` on its top reference.

    The draw date comes from the top specimen, so a wrong reference gives a wrong date in all pulls.
    """
    nodes = specimens.selectExpr(
        "id AS node", "parent_specimen_id AS parent", "top_specimen_id AS top"
    )
    return trace_roots(nodes).select(
        col("node").alias("specimen_id"), "root_id", "depth", _classify_top_reference()
    )


def container_roots(containers: DataFrame) -> DataFrame:
    """Return each container's resolved root, depth, label path and top reference ``verdict``."""
    nodes = containers.selectExpr(
        "id AS node",
        "parent_container_id AS parent",
        "top_container_id AS top",
        "label",
    )
    return trace_roots(nodes, coalesce("label", lit("?"))).select(
        col("node").alias("container_id"),
        "root_id",
        "depth",
        "path",
        _classify_top_reference(),
    )


def aggregate_descendants(specimens: DataFrame) -> DataFrame:
    """Return descendant counts, generations and active quantity for each non-leaf specimen."""
    is_active = col("activity_status_id").eqNullSafe(ACTIVE)
    active_quantity = coalesce(when(is_active, col("quantity")), lit(0))
    nodes = specimens.select(
        col("id").alias("node"),
        col("parent_specimen_id").alias("parent"),
        is_active.cast("bigint").alias("active_count"),
        active_quantity.cast("decimal(30,10)").alias("active_quantity"),
    )
    return descendant_totals(nodes, ["active_count", "active_quantity"]).selectExpr(
        "node AS specimen_id",
        "descendants AS descendant_count",
        "int(generations) AS generations",
        "active_count",
        "active_quantity",
    )


def _classify_top_reference() -> Column:
    return (
        when(col("ending") != "root", col("ending"))
        .when(isnull("top"), "top_null")
        .when(col("top") == col("root_id"), "ok")
        .otherwise("top_differs")
        .alias("verdict")
    )
