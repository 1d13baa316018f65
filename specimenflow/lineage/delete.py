"""Cascade deletion of specimens and all their descendants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from specimenflow.deletes.cascade import (
    CHANGED_TABLES,
    as_removals,
    cascade,
    get_remaining_rows,
    listed_specimens,
)
from specimenflow.deletes.jobs import REMOVALS
from specimenflow.operators.graphs import distances_to
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.keys import Keys, delete_key_table
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

LINEAGE_TABLES = (*CHANGED_TABLES, "specimen_positions")
REMOVED_SPECIMENS = "removed_specimens"


def find_lineages_to_delete(inventory: Inventory, keys: DataFrame) -> DataFrame:
    """Return the specimens in ``keys`` and all that reach them through parent or top references.

    ``distance`` is the minimum number of hops to a listed specimen. ``had_position`` indicates
    whether the specimen had a storage position.
    """
    specimens = inventory["specimens"]
    seed_nodes = materialize(
        listed_specimens(specimens, keys).selectExpr("specimen_id AS node")
    )
    edges = specimens.withColumnRenamed("id", "node").unpivot(
        "node", ["parent_specimen_id", "top_specimen_id"], "kind", "target"
    )
    positions = inventory["specimen_positions"].selectExpr(
        "specimen_id AS id", "true AS shelved"
    )
    return (
        specimens.join(distances_to(seed_nodes, edges).toDF("id", "distance"), "id")
        .join(positions, "id", "left")
        .selectExpr(
            "id AS specimen_id",
            "inventory_id",
            "int(distance) AS distance",
            "shelved IS NOT NULL AS had_position",
            "collection_event_id",
        )
    )


def run_lineage_delete(
    inventory: Inventory, keys: Keys, destination: Destination
) -> Release:
    """Publish the inventory without the listed specimens and their descendants.

    The delete cascades to their positions and links, and to any dispatch or visit it leaves empty,
    so no remaining row references a deleted specimen. The six tables are published together with
    ``removed_specimens`` and ``removals``.
    """
    keys = delete_key_table(inventory.spark, keys)
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(LINEAGE_TABLES)
    with discarding_intermediates(draft.spark):
        draft.write(REMOVED_SPECIMENS, find_lineages_to_delete(inventory, keys))

    # Every dispatch is checked, so deletion order is irrelevant and the id can serve as seq.
    to_delete = draft.read(REMOVED_SPECIMENS).withColumn("seq", col("specimen_id"))
    positions = to_delete.filter("had_position").select("specimen_id", "seq")
    removals = cascade(inventory, to_delete, all_dispatches=True)
    draft.write(
        REMOVALS,
        removals.union(as_removals("specimen_positions", positions)).drop("seq"),
    )
    draft.write_all(get_remaining_rows(inventory, draft.read(REMOVALS), LINEAGE_TABLES))
    inventory.carry_over(draft)
    return draft.publish()
