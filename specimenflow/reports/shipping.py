"""Dispatch reports: contents, routes, chains of custody and contact groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from specimenflow.functions.times import hours_between
from specimenflow.operators.graphs import connected_components
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.medians import middle_values
from specimenflow.operators.ordering import previous_row
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.scratch import materialize

SHIPPING_TABLES = ("dispatches", "dispatch_specimens", "specimens")

_ROUTE_KEYS = ["sender_center_id", "receiver_center_id"]


def summarize_dispatches(inventory: Inventory) -> DataFrame:
    """Count specimen links and distinct existing specimens for each dispatch."""
    inventory.load(SHIPPING_TABLES)
    existing_specimens = inventory["specimens"].selectExpr(
        "id AS specimen_id", "true AS present"
    )
    counts_by_dispatch = (
        inventory["dispatch_specimens"]
        .groupBy("dispatch_id", "specimen_id")
        .count()
        .join(existing_specimens, "specimen_id", "left")
        .groupBy("dispatch_id")
        .agg(
            F.sum("count").alias("link_count"), count("present").alias("specimen_count")
        )
    )
    dispatches = _select_dispatches(inventory).select("dispatch_id")
    return dispatches.join(counts_by_dispatch, "dispatch_id", "left").fillna(0)


def summarize_routes(inventory: Inventory) -> DataFrame:
    """Compute volume and exact median transit time for each sender-receiver pair.

    Dispatches received before they were packed are excluded from the median.
    """
    inventory.load(["dispatches", "dispatch_specimens"])
    dispatches = _select_dispatches(inventory).dropna(subset=_ROUTE_KEYS)
    link_counts = inventory["dispatch_specimens"].groupBy("dispatch_id").count()
    volumes = (
        dispatches.join(link_counts, "dispatch_id", "left")
        .groupBy(_ROUTE_KEYS)
        .agg(
            count("*").alias("dispatch_count"),
            coalesce(F.sum("count"), lit(0)).alias("link_count"),
            count_if(isnull("received_at")).alias("unreceived_count"),
        )
    )
    hours = hours_between(col("packed_at"), col("received_at"))
    transit_times = dispatches.select(*_ROUTE_KEYS, hours.alias("hours")).filter(
        "hours >= 0"
    )
    medians = middle_values(transit_times, "hours", _ROUTE_KEYS).selectExpr(
        *_ROUTE_KEYS, "(lower_middle + upper_middle) / 2 AS median_transit_hours"
    )
    return volumes.join(medians, _ROUTE_KEYS, "left")


def build_custody_chains(inventory: Inventory) -> DataFrame:
    """Summarize the chain of custody for each shipped specimen.

    A gap is a leg whose sender differs from the previous leg's receiver. A specimen is
    ``misplaced`` if its last leg was received at a centre other than its recorded current centre.
    """
    order_by = ["packed_at", "dispatch_id"]
    leg_cols = [*order_by, *_ROUTE_KEYS, "received_at"]
    legs = _get_specimen_dispatch_pairs(inventory).select(
        "specimen_id", "current_center_id", *leg_cols
    )
    leg = struct(*leg_cols)
    center_mismatch = col("last.receiver_center_id") != col("current_center_id")
    return (
        previous_row(legs, "before", ["receiver_center_id"], ["specimen_id"], order_by)
        .groupBy("specimen_id", "current_center_id")
        .agg(
            count("*").alias("leg_count"),
            F.min(leg).alias("first"),
            F.max(leg).alias("last"),
            count_if(expr("before.receiver_center_id != sender_center_id")).alias(
                "gap_count"
            ),
        )
        .select(
            "specimen_id",
            "leg_count",
            col("first.sender_center_id").alias("first_sender_id"),
            col("last.dispatch_id").alias("last_dispatch_id"),
            col("last.receiver_center_id").alias("last_receiver_id"),
            "gap_count",
            (isnotnull("last.received_at") & center_mismatch.eqNullSafe(True)).alias(
                "misplaced"
            ),
        )
    )


def find_contact_groups(inventory: Inventory) -> DataFrame:
    """Group dispatches into connected components based on shared specimens.

    A group is the scope of a recall after a contaminated shipment. Each specimen adds an edge from
    its lowest dispatch ID to its other dispatches, which connects them without a pairwise join.
    """
    shipments = materialize(
        _get_specimen_dispatch_pairs(inventory).select("specimen_id", "dispatch_id")
    )
    first_dispatches = shipments.groupBy("specimen_id").agg(
        F.min("dispatch_id").alias("first")
    )
    edges = join_group_summary(
        shipments, first_dispatches, ["specimen_id"], "inner"
    ).filter("first != dispatch_id")
    components = connected_components(edges.select("first", "dispatch_id"))
    # Each specimen belongs to exactly one group, so count it once, under its lowest dispatch ID.
    specimen_counts = first_dispatches.groupBy(
        col("first").alias("dispatch_id")
    ).count()
    group_members = (
        _select_dispatches(inventory)
        .join(components.toDF("dispatch_id", "component"), "dispatch_id", "left")
        .selectExpr("dispatch_id", "coalesce(component, dispatch_id) AS group_id")
    )
    group_sizes = (
        group_members.join(specimen_counts, "dispatch_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("dispatch_count"),
            coalesce(F.sum("count"), lit(0)).alias("specimen_count"),
        )
    )
    return join_group_summary(group_members, group_sizes, ["group_id"], "inner")


def _select_dispatches(inventory: Inventory) -> DataFrame:
    return inventory["dispatches"].withColumnRenamed("id", "dispatch_id")


def _get_specimen_dispatch_pairs(inventory: Inventory) -> DataFrame:
    """Return distinct specimen-dispatch pairs, excluding orphaned links."""
    inventory.load(SHIPPING_TABLES)
    specimens = inventory["specimens"].selectExpr(
        "id AS specimen_id", "current_center_id"
    )
    return (
        inventory["dispatch_specimens"]
        .select("specimen_id", "dispatch_id")
        .distinct()
        .join(specimens, "specimen_id")
        .join(_select_dispatches(inventory), "dispatch_id")
    )
