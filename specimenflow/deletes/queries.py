"""The deletes over a folder of tables. The changed tables go to the scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.deletes import cascade, jobs, preview
from specimenflow.operators.tables import row_counts
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release


def cascade_delete(spark: SparkSession, source: str) -> DataFrame:
    """Every row that the delete removes, with the key whose turn removes it."""
    return _run_delete(Inventory.open(spark, source)).read(jobs.REMOVALS)


def cascade_delete_log(spark: SparkSession, source: str) -> DataFrame:
    """For every key of the delete, whether it was found and how many rows each step changed."""
    inventory = Inventory.open(spark, source)
    destination = Destination.temporary(spark)
    release = jobs.run_delete_rehearsal(
        inventory, inventory["delete_keys"], destination
    )
    return release.read(jobs.DELETE_LOG)


def cascade_delete_all_dispatches(spark: SparkSession, source: str) -> DataFrame:
    """The dispatches removed when all are tested, and which of them the default would leave."""
    inventory = Inventory.open(spark, source)
    removals = _run_delete(inventory, all_dispatches=True).read(jobs.REMOVALS)
    doomed = removals.filter("table_name = 'specimens'").withColumnRenamed(
        "id", "specimen_id"
    )
    return cascade.emptied_dispatches(
        inventory, cascade.get_dispatch_links(inventory, doomed)
    ).selectExpr(
        "dispatch_id", "removed AS links_deleted", "NOT tested AS left_by_default"
    )


def delete_archive_restore(spark: SparkSession, source: str) -> DataFrame:
    """Each table's size through a delete with an archive, two restores and a check."""
    original = Inventory.open(spark, source)
    deleted = _run_delete(original, archive=True)
    once = jobs.run_restore(
        Inventory.from_release(deleted), deleted, Destination.temporary(spark)
    )
    twice = jobs.run_restore(
        Inventory.from_release(once),
        deleted,
        Destination.temporary(spark),
        expected=original,
    )

    def sizes(column: str, release: Release, archived: bool = False) -> DataFrame:
        tables = {
            table: release.read(jobs.archive_name(table) if archived else table)
            for table in cascade.CHANGED_TABLES
        }
        return row_counts(tables, "table_name", column)

    return (
        sizes("rows_archived", deleted, archived=True)
        .join(sizes("rows_after_delete", deleted), "table_name")
        .join(sizes("rows_after_restore", twice), "table_name")
    )


def clear_top_pointers(spark: SparkSession, source: str) -> DataFrame:
    """All specimens after the listed ones had their top pointers cleared."""
    inventory = Inventory.open(spark, source).load(["specimens", "delete_keys"])
    destination = Destination.temporary(spark)
    release = jobs.run_clear_top_pointers(
        inventory, inventory["delete_keys"], destination
    )
    return release.read("specimens").select("id", "inventory_id", "top_specimen_id")


def delete_key_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Each barcode of the delete, resolved to its specimen, visit and dispatches."""
    inventory = Inventory.open(spark, source)
    return preview.look_up_keys(inventory, inventory["delete_keys"])


def delete_dangling_references(spark: SparkSession, source: str) -> DataFrame:
    """The references that the delete would break."""
    inventory = Inventory.open(spark, source)
    return preview.find_dangling_references(inventory, inventory["delete_keys"])


def delete_pull_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """The pull list entries that the delete would make void."""
    inventory = Inventory.open(spark, source)
    return preview.find_pull_conflicts(inventory, inventory["delete_keys"])


def _run_delete(inventory: Inventory, **options: bool) -> Release:
    keys = inventory.load([*cascade.CHANGED_TABLES, "delete_keys"])["delete_keys"]
    destination = Destination.temporary(inventory.spark)
    return jobs.run_cascade_delete(inventory, keys, destination, **options)
