"""Check out a completed pull by moving its specimens to new boxes that pulls and exports skip."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit

from specimenflow.operators.joins import semi_join
from specimenflow.operators.ordering import number_rows, rank_within
from specimenflow.operators.tables import union_all
from specimenflow.pulls.matching import REQUEST_TABLES
from specimenflow.pulls.picking import get_pulled_specimens
from specimenflow.rules import PULLED_PREFIX
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release, run_key
from specimenflow.storage.scratch import discarding_intermediates, materialize

MOVES = "moves"

# A box has ten rows, A to J, of ten slots.
_BOX_SIDE = 10
BOX_CAPACITY = _BOX_SIDE * _BOX_SIDE

_TABLES = (*REQUEST_TABLES, "pull_patients")
_MAX_ID = 2**63 - 1


def plan_checkout_moves(inventory: Inventory) -> DataFrame:
    """Assign each specimen from the three pulls to a slot in a new box for its centre.

    Each centre's boxes are filled sequentially, ordered by pull, source container and specimen id.
    """
    pulled = get_pulled_specimens(inventory).selectExpr(
        "specimen_id",
        "pull",
        "center_id",
        "container_id AS old_container_id",
        "position_string AS old_position",
    )
    order_by = ["pull", "old_container_id", "specimen_id"]
    assignments = materialize(
        rank_within(materialize(pulled), "n", ["center_id"], order_by).selectExpr(
            "*",
            f"(n - 1) DIV {BOX_CAPACITY} AS box",
            f"(n - 1) % {BOX_CAPACITY} AS slot",
        )
    )
    boxes = _assign_box_identifiers(
        inventory, assignments.filter("slot = 0").select("center_id", "box")
    )
    return assignments.join(boxes, ["center_id", "box"]).selectExpr(
        *pulled.columns,
        "new_container_id",
        "new_label",
        f"concat(char(ascii('A') + slot DIV {_BOX_SIDE}), slot % {_BOX_SIDE} + 1) AS new_position",
    )


def run_checkout(inventory: Inventory, destination: Destination) -> Release:
    """Publish the ``moves`` and the inventory with updated containers and positions.

    The job is idempotent: a rerun on the same input resumes the same checkout or is a no-op.
    """
    key = run_key("checkout", inventory.load(_TABLES).fingerprint(_TABLES))
    draft = destination.begin(inputs=inventory.paths.values(), run_key=key)
    if draft.already_published:
        return draft.previous
    if not draft.has(MOVES):
        with discarding_intermediates(draft.spark):
            draft.write(MOVES, plan_checkout_moves(inventory))

    moves = draft.read(MOVES)
    positions = inventory["specimen_positions"]
    new_boxes = moves.filter("new_position = 'A1'").selectExpr(
        "new_container_id AS id",
        "new_label AS label",
        "new_container_id AS top_container_id",
        f"{BOX_CAPACITY} AS capacity",
    )
    targets = moves.selectExpr(
        "specimen_id", "new_container_id AS _box", "new_position AS _slot"
    )
    updated_positions = (
        positions.join(targets, "specimen_id", "left")
        .withColumn("container_id", coalesce("_box", "container_id"))
        .withColumn("position_string", coalesce("_slot", "position_string"))
        .select(*positions.columns)
    )
    containers = union_all([inventory["containers"], new_boxes])
    draft.write_all({"containers": containers, "specimen_positions": updated_positions})
    inventory.carry_over(draft)
    return draft.publish(moved_specimens=moves.count())


def _assign_box_identifiers(inventory: Inventory, boxes: DataFrame) -> DataFrame:
    """Add a ``new_container_id`` and a ``new_label`` that are not yet used in the inventory."""
    first_id = _find_free_id_range_start(inventory, boxes.count())
    boxes = number_rows(boxes, "new_container_id", boxes.columns, first_id)
    for dash_count in count(1):
        label = concat(lit(PULLED_PREFIX + "-" * dash_count), "new_container_id")
        labelled = boxes.withColumn("new_label", label)
        if semi_join(
            inventory["containers"], "label", labelled.select("new_label")
        ).isEmpty():
            return labelled


def _find_free_id_range_start(inventory: Inventory, num_ids: int) -> int:
    """Return the start of the highest gap that fits ``num_ids`` unused, unreferenced ids."""
    containers = inventory["containers"]
    id_columns = ("id", "top_container_id", "parent_container_id")
    columns = [column for column in id_columns if column in containers.columns]
    used_ids = containers.select(explode(array(*columns)).alias("id"))
    used_ids = used_ids.union(inventory["specimen_positions"].select("container_id"))
    upper_bound = _MAX_ID
    while True:
        max_used_id = (
            used_ids.filter(col("id") <= upper_bound).agg(F.max("id")).first()[0]
        )
        if max_used_id is None:
            return min(1, upper_bound - num_ids + 1)
        if max_used_id + max(num_ids, 1) <= upper_bound:
            return max_used_id + 1
        upper_bound = max_used_id - 1
