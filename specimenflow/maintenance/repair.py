"""Repair inconsistencies found by audits or left behind by deletes. The repair is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from specimenflow.concurrency import map_concurrently
from specimenflow.deletes.cascade import get_remaining_rows
from specimenflow.lineage.trees import container_roots, specimen_roots
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.tables import union_all
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import REFERENCES, key_column
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

CHANGES = "changes"
UNREPAIRABLE = "unrepairable"

# For each hierarchy, the function that finds its roots and the column that should hold the root id.
_HIERARCHIES = {
    "specimens": (specimen_roots, "top_specimen_id"),
    "containers": (container_roots, "top_container_id"),
}
# Rows in these tables are only valid while the rows they reference exist.
_DEPENDENT_TABLES = ("specimen_positions", "dispatch_specimens", "event_attrs")


def run_repair(inventory: Inventory, destination: Destination) -> Release:
    """Publish the inventory with top ids corrected and orphaned rows and duplicate links removed.

    All checks run against the input. ``changes`` lists each updated or removed row. Rows with a
    broken or cyclic parent chain have no root, so they are left unchanged and listed in
    ``unrepairable``.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(
        [*_HIERARCHIES, *_DEPENDENT_TABLES, "dispatches", "collection_events"]
    )
    with discarding_intermediates(draft.spark):
        incorrect_top_ids = union_all(
            map_concurrently(
                draft.spark,
                lambda table: _find_incorrect_top_ids(inventory, table),
                _HIERARCHIES,
            )
        )
        corrections = incorrect_top_ids.filter("new_top_id IS NOT NULL").selectExpr(
            "table_name", "row_id", "'top_reset' AS action", "old_top_id", "new_top_id"
        )
        removals = [
            _find_rows_to_remove(inventory, table) for table in _DEPENDENT_TABLES
        ]
        draft.write_all(
            {
                CHANGES: union_all([corrections, *removals]),
                UNREPAIRABLE: incorrect_top_ids.filter("new_top_id IS NULL").drop(
                    "new_top_id"
                ),
            }
        )
    changes = draft.read(CHANGES)
    corrected_tables = {
        table: _with_corrected_top_ids(inventory, table, changes)
        for table in _HIERARCHIES
    }
    filtered_tables = get_remaining_rows(
        inventory, changes.withColumnRenamed("row_id", "id"), _DEPENDENT_TABLES
    )
    draft.write_all(corrected_tables | filtered_tables)
    inventory.carry_over(draft)
    return draft.publish(changed_rows=changes.count())


def _find_incorrect_top_ids(inventory: Inventory, table: str) -> DataFrame:
    find_roots, top_id_column = _HIERARCHIES[table]
    invalid = find_roots(inventory[table]).filter("verdict != 'ok'")
    expected = invalid.selectExpr(
        f"{invalid.columns[0]} AS row_id", "verdict", "root_id AS new_top_id"
    )
    stored = inventory[table].selectExpr(
        "id AS row_id", f"{top_id_column} AS old_top_id"
    )
    return materialize(
        expected.join(stored, "row_id").select(lit(table).alias("table_name"), "*")
    )


def _find_rows_to_remove(inventory: Inventory, table: str) -> DataFrame:
    foreign_keys = list(REFERENCES[table])
    rows = inventory[table].selectExpr(
        f"{key_column(table)} AS row_id", *foreign_keys, "true AS sound"
    )
    for foreign_key, target in REFERENCES[table].items():
        target_keys = inventory[target].selectExpr(
            f"id AS {foreign_key}", "true AS found"
        )
        rows = rows.join(target_keys, foreign_key, "left")
        rows = rows.withColumn("sound", expr("sound AND found IS NOT NULL")).drop(
            "found"
        )
    removals = rows.filter("NOT sound").selectExpr(
        "row_id", "'orphan_removed' AS action"
    )
    if table == "dispatch_specimens":
        min_ids = (
            inventory[table].groupBy(foreign_keys).agg(F.min("id").alias("first_id"))
        )
        duplicates = join_group_summary(
            rows.filter("sound"), min_ids, foreign_keys, "inner"
        ).filter("row_id != first_id")
        removals = removals.union(duplicates.selectExpr("row_id", "'repeat_removed'"))
    return removals.withColumn("table_name", lit(table))


def _with_corrected_top_ids(
    inventory: Inventory, table: str, changes: DataFrame
) -> DataFrame:
    rows, (_, top_id_column) = inventory[table], _HIERARCHIES[table]
    table_changes = changes.filter(col("table_name") == table)
    corrections = table_changes.selectExpr("row_id AS id", "new_top_id AS _top")
    corrected = rows.join(corrections, "id", "left").withColumn(
        top_id_column, coalesce("_top", top_id_column)
    )
    return corrected.select(*rows.columns)
