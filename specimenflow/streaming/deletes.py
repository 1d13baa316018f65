"""Cascading deletes driven by a stream of delete keys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from specimenflow.deletes.cascade import CHANGED_TABLES
from specimenflow.operators.joins import semi_join, semi_join_with_pushdown
from specimenflow.operators.tables import union_all
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, DraftRelease
from specimenflow.storage.scratch import materialize
from specimenflow.streaming.job import StreamJob
from specimenflow.streaming.tables import AppendOnlyTable


class CascadeDeleteStream(StreamJob):
    """Apply each micro-batch of ``delete_keys`` as an incremental cascading delete.

    Keys can arrive in any order, so every dispatch of a deleted specimen is checked. To avoid
    rewriting five large tables, each batch appends ids to a single delete log and publishes the
    original tables with that log applied on read, so all five update atomically. Use
    ``Inventory.open`` to read them from the destination.

    Tables and logs are filtered to the batch's keys and their parents at scan time, so only
    affected rows are shuffled.
    """

    REMOVALS = AppendOnlyTable("removals", sorted_by="id")

    def __init__(self, inventory: Inventory, destination: Destination) -> None:
        super().__init__(destination)
        self._original = inventory.load(CHANGED_TABLES)

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        original = self._original
        specimens = self._newly_listed(batch, draft)
        links = semi_join(
            original["dispatch_specimens"], "specimen_id", specimens.select("id")
        )
        links = materialize(links.select("id", "dispatch_id"))
        dispatches = self._emptied(
            draft, "dispatch_specimens", links, "dispatch_id", "dispatches"
        )
        visits = self._emptied(
            draft, "specimens", specimens, "collection_event_id", "collection_events"
        )
        deletes = {
            "specimens": specimens,
            "dispatch_specimens": links,
            "dispatches": dispatches,
            "event_attrs": semi_join(
                original["event_attrs"], "collection_event_id", visits
            ),
            "collection_events": visits,
        }
        deleted_ids = (
            deletes[name].select(lit(name).alias("table_name"), "id")
            for name in deletes
        )
        self.REMOVALS.append(draft, union_all(deleted_ids))

        original.carry_over(draft)
        log_paths = draft.outputs[self.REMOVALS.name].paths
        for table in CHANGED_TABLES:
            delete_filter = {"paths": log_paths, "table_name": table}
            draft.outputs[table] = replace(draft.outputs[table], without=delete_filter)

    def _newly_listed(self, batch: DataFrame, draft: DraftRelease) -> DataFrame:
        barcodes = batch.select("inventory_id")
        matched = semi_join(self._original["specimens"], "inventory_id", barcodes)
        matched = materialize(matched.select("id", "collection_event_id"))
        if not draft.previous:
            return matched
        already_deleted = self.REMOVALS.read(draft).filter("table_name = 'specimens'")
        return materialize(
            matched.join(
                semi_join_with_pushdown(already_deleted, "id", matched.select("id")),
                "id",
                "left_anti",
            )
        )

    def _emptied(
        self,
        draft: DraftRelease,
        child_table: str,
        deleted_children: DataFrame,
        foreign_key: str,
        parent_table: str,
    ) -> DataFrame:
        """Return the ``id`` of each parent whose last remaining child was deleted in this batch."""
        delete_counts_table = AppendOnlyTable(
            f"{parent_table}_losses", sorted_by=foreign_key
        )
        affected_parents = delete_counts_table.append(
            draft, deleted_children.groupBy(foreign_key).agg(count("*").alias("lost"))
        )
        affected_parents = affected_parents.select(foreign_key)
        original_children = semi_join(
            self._original[child_table], foreign_key, affected_parents
        )
        original_children = original_children.selectExpr(foreign_key, "1L AS n")
        decrements = semi_join_with_pushdown(
            delete_counts_table.read(draft), foreign_key, affected_parents
        ).selectExpr(foreign_key, "-lost AS n")
        remaining_counts = (
            original_children.union(decrements)
            .groupBy(col(foreign_key).alias("id"))
            .agg(F.sum("n").alias("left"))
        )
        existing_parents = semi_join(
            self._original[parent_table].select("id"), "id", affected_parents
        )
        return materialize(
            existing_parents.join(
                remaining_counts.filter("left = 0"), "id", "left_semi"
            )
        )
