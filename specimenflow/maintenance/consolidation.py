"""Plan the fewest specimen moves that empty as many partially filled boxes as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from specimenflow.operators.joins import join_group_summary, expand_range, semi_join
from specimenflow.operators.ordering import rank_within, sum_before
from specimenflow.plans import joins
from specimenflow.rules import StockRules
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

MOVES = "moves"
FREED_BOXES = "freed_boxes"

# Specimens only move between boxes of the same capacity in the same freezer.
_GROUP_COLUMNS = ["top_container_id", "capacity"]


def plan_consolidation_moves(
    inventory: Inventory, rules: StockRules = StockRules()
) -> DataFrame:
    """Return one row per specimen to move, with its source and target box.

    Each group retains the fewest boxes that can hold its specimens, preferring the fullest and
    breaking ties by lowest id. Boxes that are empty, over capacity, unlabelled, already pulled or
    not in a known freezer are excluded. The n-th specimen to move is assigned the group's n-th free
    slot, so they can be matched with an equi-join.
    """
    containers = inventory["containers"]
    specimen_ids = inventory["specimens"].select("id")
    positions = semi_join(
        joins.select_positions(inventory), "specimen_id", specimen_ids
    )
    boxes = materialize(
        semi_join(containers, "top_container_id", containers.select("id"))
        .filter(~col("label").startswith(rules.excluded_prefix))
        .select(col("id").alias("container_id"), *_GROUP_COLUMNS)
        .join(
            positions.groupBy("container_id").agg(count("*").alias("load")),
            "container_id",
        )
        .filter("load <= capacity")
    )
    totals = boxes.groupBy(_GROUP_COLUMNS).agg(F.sum("load").alias("total"))
    ranked = rank_within(boxes, "rank", _GROUP_COLUMNS, [desc("load"), "container_id"])
    ranked = materialize(join_group_summary(ranked, totals, _GROUP_COLUMNS, "inner"))
    is_retained = expr("(rank - 1) * capacity < total")

    target_boxes = (
        ranked.filter(is_retained)
        .withColumn("room", expr("capacity - load"))
        .filter("room > 0")
    )
    target_boxes = materialize(
        sum_before(target_boxes, "ahead", col("room"), _GROUP_COLUMNS, ["rank"])
    )
    free_slots = expand_range(
        target_boxes, "turn", expr("ahead + 1"), expr("least(ahead + room, total)")
    )
    free_slots = free_slots.selectExpr(
        *_GROUP_COLUMNS, "turn", "container_id AS to_container_id"
    )
    specimens_to_move = materialize(
        positions.join(ranked.filter(~is_retained), "container_id")
    )
    return (
        rank_within(
            specimens_to_move, "turn", _GROUP_COLUMNS, ["container_id", "specimen_id"]
        )
        .join(free_slots, [*_GROUP_COLUMNS, "turn"])
        .selectExpr(
            "specimen_id",
            "top_container_id",
            "container_id AS from_container_id",
            "position_string AS from_position",
            "to_container_id",
        )
    )


def run_consolidation(inventory: Inventory, destination: Destination) -> Release:
    """Publish the planned ``moves`` and each freezer's ``freed_boxes``. Moves are not applied."""
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(["containers", "specimen_positions", "specimens"])
    with discarding_intermediates(draft.spark):
        draft.write(MOVES, plan_consolidation_moves(inventory))
    moves_by_source = draft.read(MOVES).groupBy(
        "top_container_id", expr("from_container_id AS container_id")
    )
    draft.write(FREED_BOXES, moves_by_source.agg(count("*").alias("specimens_moved")))
    return draft.publish(freed_boxes=draft.read(FREED_BOXES).count())
